"""The nightly link job, also used for reruns over a custom date range."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapweave.date_window import DateWindow
from tapweave.plans.link import to_relation_schema, link_tickets, with_period
from tapweave.relations.table import open_relations
from tapweave.schemas import LINK_SOURCES
from tapweave.settings import Settings
from tapweave.sinks.table import PartitionedTable
from tapweave.sources.ticket_data import TicketData

log = logging.getLogger(__name__)


def run_link(
    spark: SparkSession,
    settings: Settings,
    destination: str,
    run_date: date | str | None = None,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
) -> DataFrame:
    """Link tickets over one window and overwrite the destination partition for its last day.

    Dates and source tables are validated before anything is written. The job is safe to rerun or
    restart because it overwrites only its own partition.

    Args:
        spark: The Spark session.
        settings: The four source table names and the sentinel date that marks current versions.
        destination: Catalog name or path of the relation table; created if it is missing.
        run_date: Reference date for the default window; today if omitted.
        date_from: First day of the window; 365 days before the run date if omitted.
        date_to: Last day of the window; the day before the run date if omitted.

    Returns:
        The written partition.
    """
    window = DateWindow.for_run(run_date, date_from, date_to)
    data = TicketData.from_catalog(spark, settings, required=LINK_SOURCES)
    relations = open_relations(spark, destination)
    return publish_links(
        link_tickets(data.within(window)), window, relations, settings.source
    )


def publish_links(
    links: DataFrame, window: DateWindow, relations: PartitionedTable, source: str
) -> DataFrame:
    """Overwrite the partition for the window's last day with `links` and return that partition."""
    partition = window.last.isoformat()
    relations.replace_partition(
        partition, to_relation_schema(with_period(links, window), source)
    )
    log.info(
        "wrote the links of %s to %s to %s",
        window.first,
        window.last,
        relations.location,
    )
    return relations.read([partition])
