"""Backfill missed nightly runs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapweave.date_window import DateWindow, as_date
from tapweave.folders import Folder
from tapweave.plans.link import to_relation_schema
from tapweave.plans.windows import link_by_window
from tapweave.relations.table import open_relations
from tapweave.schemas import LINK_SOURCES
from tapweave.settings import Settings
from tapweave.sources.ticket_data import TicketData

log = logging.getLogger(__name__)

DAYS_PER_PASS = 14


def run_backfill(
    spark: SparkSession,
    settings: Settings,
    destination: str,
    first_end: date | str,
    last_end: date | str,
    progress_dir: str,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Write one partition for each window end date from `first_end` to `last_end`.

    Each partition matches a nightly run over the 365 days ending on its date. Windows are linked
    in batches of `days_per_pass`, so the feeds are read once per batch rather than once per day.

    Completed days are checkpointed in `progress_dir`, and a restart with the same directory skips
    them. Progress cannot be inferred from the partitions themselves: a partition may be left over
    from another run or be legitimately empty.

    Returns:
        The partitions for all requested days.
    """
    end_dates = DateWindow(
        as_date(first_end, "first_end"), as_date(last_end, "last_end")
    ).days()
    data = TicketData.from_catalog(spark, settings, required=LINK_SOURCES)
    relations = open_relations(spark, destination)
    checkpoints = Folder(spark, progress_dir)
    completed_days = set(checkpoints.names())
    if (
        completed_days
        and checkpoints.read(max(completed_days))["destination"] != relations.location
    ):
        raise ValueError(f"{progress_dir} records the backfill of another table")
    pending_days = [end for end in end_dates if end.isoformat() not in completed_days]
    for start in range(0, len(pending_days), days_per_pass):
        windows = [
            DateWindow.ending(end)
            for end in pending_days[start : start + days_per_pass]
        ]
        batch_days = [window.last.isoformat() for window in windows]
        links = to_relation_schema(link_by_window(data, windows), settings.source)
        relations.replace_partitions(links, covering=batch_days)
        for day in batch_days:
            checkpoints.write(day, {"destination": relations.location})
        log.info("backfilled %s in %s", ", ".join(batch_days), relations.location)
    return relations.read(end.isoformat() for end in end_dates)
