"""Predefined identity resolution queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tapweave.identity import chips, claims, misreads, patterns
from tapweave.reporting_period import REPORT_YEAR
from tapweave.sources.ticket_data import TicketData


def missing_uid_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing chip hashes from the nearest passage with the same ticket number."""
    return chips.recover_missing_chips(TicketData.from_folder(spark, data_dir))


def ticket_link_recovered_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's links without the duplicates caused by missing chip hashes."""
    data = TicketData.from_folder(spark, data_dir)
    return chips.link_with_recovered_chips(data.within(REPORT_YEAR))


def ticket_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ticket numbers into identities across chip replacements and renumbered cards."""
    return chips.identity_groups(TicketData.from_folder(spark, data_dir))


def ambiguous_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surface tickets that match multiple subway tickets in the reporting year."""
    return claims.ambiguous_links(
        TicketData.from_folder(spark, data_dir).within(REPORT_YEAR)
    )


def one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's links, resolved to at most one match per ticket."""
    return claims.one_to_one_links(
        TicketData.from_folder(spark, data_dir).within(REPORT_YEAR)
    )


def misread_number_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subway ticket numbers that differ from an unmatched surface code by one digit."""
    return misreads.misread_candidates(TicketData.from_folder(spark, data_dir))


def travel_pattern_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link subway tickets and surface codes with unrelated numbers by their travel patterns."""
    return patterns.link_by_travel_pattern(TicketData.from_folder(spark, data_dir))
