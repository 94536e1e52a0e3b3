"""Predefined data quality reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tapweave.quality import coverage, inputs, precision, repairs, unlinked
from tapweave.reporting_period import REPORT_YEAR
from tapweave.sources.ticket_data import TicketData


def unlinked_subway_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's unlinked subway tickets with the reason for each."""
    data = TicketData.from_folder(spark, data_dir)
    return unlinked.unlinked_subway_tickets(data.within(REPORT_YEAR))


def unlinked_surface_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's unlinked surface tickets with the reason for each."""
    data = TicketData.from_folder(spark, data_dir)
    return unlinked.unlinked_surface_tickets(data.within(REPORT_YEAR))


def link_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of subway tickets also used on surface transport, by month and type."""
    return coverage.link_coverage(TicketData.from_folder(spark, data_dir))


def type_map_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rows that appear to be missing from the type map."""
    return coverage.suggest_pairings(TicketData.from_folder(spark, data_dir))


def type_map_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticket numbers linked by each current type map row, and those with same-day matches."""
    return coverage.pairing_usage(TicketData.from_folder(spark, data_dir))


def feed_day_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or repeated loads, duplicates, null keys and late rows for each day of the year."""
    return inputs.feed_day_health(TicketData.from_folder(spark, data_dir), REPORT_YEAR)


def dimension_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps in dimension versions, with counts of the affected passages."""
    return inputs.audit_dimension_versions(TicketData.from_folder(spark, data_dir))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations and routes whose clocks were reset or ran ahead."""
    return repairs.clock_faults(TicketData.from_folder(spark, data_dir))


def type_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misspelt surface names with their inferred corrections."""
    return repairs.name_repairs(TicketData.from_folder(spark, data_dir))


def ticket_link_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's links after correcting misspelt names and setting invalid timestamps to null."""
    return repairs.link_repaired(
        TicketData.from_folder(spark, data_dir).within(REPORT_YEAR)
    )


def link_precision_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each type's manually reviewed links that were confirmed, across all dates."""
    return precision.link_precision(TicketData.from_folder(spark, data_dir))
