"""Predefined link queries over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapweave.date_window import DateWindow
from tapweave.plans import evidence, link, passages, variants, windows
from tapweave.reporting_period import REPORT_YEAR
from tapweave.sources.ticket_data import TicketData


def ticket_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's links with their usage dates and timestamp counts."""
    return link.link_tickets(_load_report_year(spark, data_dir))


def ticket_link_as_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's links in the relation table schema, without the processing timestamp."""
    links = link.with_period(ticket_link(spark, data_dir), REPORT_YEAR)
    return link.to_relation_schema(links).drop("process_dttm")


def ticket_link_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's links using the dimension versions valid on each ride's date."""
    return variants.link_point_in_time(_load_report_year(spark, data_dir))


def ticket_link_fuzzy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's links, including those that match only after name normalization."""
    return variants.link_loose_names(_load_report_year(spark, data_dir))


def ticket_link_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's links with their expiry date and a flag for use after expiry."""
    return variants.link_with_expiry(_load_report_year(spark, data_dir))


def ticket_link_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's links with approximate distinct timestamp counts."""
    return variants.link_with_estimated_counts(_load_report_year(spark, data_dir))


def ticket_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link changes between the end-of-November run and the year-end run."""
    data = TicketData.from_folder(spark, data_dir)
    return windows.link_changes(
        data, DateWindow.ending(date(2025, 11, 30)), REPORT_YEAR
    )


def link_window_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the year-end run's link counts for lookback windows from one week to one year."""
    return windows.compare_window_lengths(
        TicketData.from_folder(spark, data_dir), REPORT_YEAR.last
    )


def link_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching (passage, pass) pairs for each of the year's links."""
    return evidence.count_pairs(_load_report_year(spark, data_dir))


def ticket_span_either_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's first and last usage date for every ticket number in either feed."""
    return evidence.number_spans(_load_report_year(spark, data_dir))


def prepared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared subway feed for a run on 2026-01-15 with only a start date specified."""
    window = DateWindow.for_run("2026-01-15", date_from="2025-2-1")
    return passages.prepare_passages(
        TicketData.from_folder(spark, data_dir).within(window)
    )


def passages_with_current_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passages with the current subway and surface names of their type."""
    return passages.label_passages(TicketData.from_folder(spark, data_dir))


def passages_with_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passages with their ticket's timestamp statistics."""
    return passages.passages_with_figures(TicketData.from_folder(spark, data_dir))


def _load_report_year(spark: SparkSession, data_dir: str) -> TicketData:
    return TicketData.from_folder(spark, data_dir).within(REPORT_YEAR)
