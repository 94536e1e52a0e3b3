"""Predefined loads over a directory of Parquet tables. Outputs are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tapweave.loads import date_checks, periods, uploads
from tapweave.sources.catalog import read_parquet_table
from tapweave.workspace import scratch_path


def date_text_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both dates of every sold period and return the valid and rejected values."""
    records = read_parquet_table(spark, data_dir, "period_extract")
    target = scratch_path(spark, "dates")
    valid_df, rejected_df = date_checks.validate_dates(
        records, "record_no", periods.DATE_COLUMNS, target
    )
    return valid_df.union(rejected_df)


def iso_weekday_of_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO weekday of each sold period's start date."""
    records = read_parquet_table(spark, data_dir, "period_extract")
    weekdays = date_checks.with_weekday(records, "period_from_dt")
    return weekdays.select("record_no", "week_day", "malformed")


def surface_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every depot upload line with its validation status and typed fields."""
    lines = read_parquet_table(spark, data_dir, "surface_upload_lines")
    output_dir = scratch_path(spark, "uploads")
    return uploads.store_uploads(
        lines, f"{output_dir}/passes", f"{output_dir}/quarantine", load_id="all"
    )
