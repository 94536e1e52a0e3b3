"""Recompute partitions made stale by late-arriving feed rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.plans.link import with_run_constants
from tapweave.plans.windows import link_by_partition
from tapweave.relations.checks import (
    collect_windows,
    find_late_arriving_rows,
    get_partition_windows,
)
from tapweave.relations.table import open_relations, read_relations
from tapweave.schemas import LINK_SOURCES, TICKET_RELATIONS_SCHEMA
from tapweave.settings import Settings
from tapweave.sources.ticket_data import TicketData

log = logging.getLogger(__name__)


def refresh_stale_partitions(
    spark: SparkSession, settings: Settings, destination: str
) -> DataFrame:
    """Recompute each partition whose window received feed rows after the partition was written.

    A refreshed partition keeps its name and window, but all of its rows are replaced, regardless of
    which source wrote them. Other partitions are untouched. The windows are recorded only in the
    stored rows, so the write is staged, and a restart completes it if it is interrupted.

    Returns:
        The full table after the refresh.
    """
    data = TicketData.from_catalog(spark, settings, required=LINK_SOURCES)
    relations = open_relations(spark, destination)
    data = data.replacing({"ticket_relations": read_relations(relations)})
    stale_partitions = find_late_arriving_rows(data).select("partition").distinct()
    windows = collect_windows(
        get_partition_windows(data).join(stale_partitions, "partition", "left_semi")
    )
    if windows:
        links = with_run_constants(link_by_partition(data, windows), settings.source)
        relations.rewrite_partitions(
            links.withColumn("day", F.col("partition")).select(
                *TICKET_RELATIONS_SCHEMA.names
            ),
            covering=[name or None for name in windows],
        )
    log.info("refreshed %d partitions of %s", len(windows), relations.location)
    return read_relations(relations)
