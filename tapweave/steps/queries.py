"""Queries that each run one job step on a full table from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.functions.dates import iso_weekday
from tapweave.jobs.csv_preview import filter_unstarted_periods
from tapweave.loads.date_checks import check_dates
from tapweave.operators.figures import aggregate_timestamp_stats, with_timestamp_stats
from tapweave.operators.filters import filter_current_versions
from tapweave.operators.joins import join_null_safe
from tapweave.plans.evidence import number_spans
from tapweave.plans.link import with_period, with_run_constants
from tapweave.plans.passages import rename_passage_columns
from tapweave.relations.history import link_versions
from tapweave.reporting_period import REPORT_YEAR, RUN_DATE
from tapweave.schemas import SUBWAY_TICKET_KEY, SURFACE_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sinks.csv_files import PREVIEW_RECORDS, write_preview
from tapweave.sources.catalog import folder_as_catalog, read_parquet_table, read_tables
from tapweave.sources.csv_files import read_headerless_csv
from tapweave.sources.ticket_data import TicketData, to_surface_column_names
from tapweave.workspace import scratch_path


def passes_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the surface feed through an alias-to-name mapping."""
    with folder_as_catalog(spark, data_dir, ["surface_passes"]) as view_names:
        return read_tables(spark, view_names)["surface_passes"]


def current_link_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current link versions, identified by the far-future sentinel date."""
    return filter_current_versions(
        link_versions(read_parquet_table(spark, data_dir, "ticket_relations"))
    )


def passes_in_given_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passes from 2025-03-01 to 2025-11-30, inclusive."""
    window = DateWindow.for_run(date_from="2025-3-1", date_to="2025-11-30")
    return (
        TicketData.from_folder(spark, data_dir).within(window).table("surface_passes")
    )


def passages_in_default_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages in a run's default date window."""
    window = DateWindow.for_run(RUN_DATE)
    return (
        TicketData.from_folder(spark, data_dir).within(window).table("subway_passages")
    )


def periods_not_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold periods whose start exactly matches the far-future date string."""
    return filter_unstarted_periods(
        read_parquet_table(spark, data_dir, "period_extract")
    )


def passages_with_canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subway feed with canonical ticket column names."""
    return rename_passage_columns(TicketData.from_folder(spark, data_dir))


def passages_with_run_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a run's constant columns to each passage, excluding the processing timestamp."""
    passages_df = read_parquet_table(spark, data_dir, "subway_passages").select(
        "psg_id"
    )
    return with_run_constants(with_period(passages_df, REPORT_YEAR)).drop(
        "process_dttm"
    )


def passages_with_subway_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join passages to the current subway names of their ticket type."""
    data = TicketData.from_folder(spark, data_dir)
    enriched_df = data.subway.join(data.subway_names, "ticket_type_id")
    return enriched_df.select("psg_id", *NUMBER_TYPE_KEY, "subway_ticket_type_nm")


def passages_with_both_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join passages that have a ticket number to their current subway and surface type names."""
    data = TicketData.from_folder(spark, data_dir)
    enriched_df = data.named_subway.join(data.subway_names, "ticket_type_id")
    return enriched_df.select(
        "psg_id", *NUMBER_TYPE_KEY, "subway_ticket_type_nm", "public_ticket_type_nm"
    )


def passages_seen_on_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched passages that match a pass on ticket number and surface type name."""
    surface_keys_df = (
        TicketData.from_folder(spark, data_dir)
        .surface.select(*SURFACE_TICKET_KEY)
        .distinct()
    )
    enriched_df = passages_with_both_names(spark, data_dir)
    return join_null_safe(enriched_df, surface_keys_df, SURFACE_TICKET_KEY, "left_semi")


def deduplicated_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surface feed with exact duplicate rows removed."""
    return (
        TicketData.from_folder(spark, data_dir).without_copies().table("surface_passes")
    )


def subway_ticket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last timestamps and distinct timestamp count per subway ticket."""
    return aggregate_timestamp_stats(
        TicketData.from_folder(spark, data_dir).subway, SUBWAY_TICKET_KEY
    )


def passes_with_ticket_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pass with the first and last timestamps of its surface ticket."""
    return _passes_with_metrics(spark, data_dir).drop("moment_cnt")


def passes_with_timestamp_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pass with the exact distinct timestamp count of its surface ticket."""
    return _passes_with_metrics(spark, data_dir).drop("first_moment", "last_moment")


def lifetime_number_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date of each ticket number over both feeds' full history."""
    spans_df = number_spans(TicketData.from_folder(spark, data_dir))
    return spans_df.select("ticket_num", "min_dt", "max_dt")


def passage_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO weekdays of each passage's timestamp and service day."""
    return read_parquet_table(spark, data_dir, "subway_passages").select(
        "psg_id",
        iso_weekday("psg_date").alias("moment_week_day"),
        iso_weekday("day").alias("service_week_day"),
    )


def checked_partition_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each relation row's partition value and parse it as a date."""
    relations_df = read_parquet_table(spark, data_dir, "ticket_relations")
    return check_dates(relations_df, "ticket_num", ["day"])


def first_period_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two records of the extract as a deterministic preview."""
    extract_df = read_parquet_table(spark, data_dir, "period_extract")
    return extract_df.orderBy(F.asc("record_no")).limit(PREVIEW_RECORDS)


def first_period_records_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract preview as headerless CSV and read it back."""
    preview_df = first_period_records(spark, data_dir)
    path = scratch_path(spark, "preview")
    write_preview(preview_df, path)
    return read_headerless_csv(spark, path, preview_df.columns)


def _passes_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    passes_df = TicketData.from_folder(spark, data_dir).surface
    selected_df = passes_df.select("pass_id", *SURFACE_TICKET_KEY, "moment")
    return to_surface_column_names(
        with_timestamp_stats(selected_df, SURFACE_TICKET_KEY)
    )
