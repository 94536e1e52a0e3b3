"""Validation of date strings. Invalid values never fail the job."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import iso_weekday_of_text, parse_date
from tapweave.sinks.table import PartitionedTable


class DateValidationResult(NamedTuple):
    """The valid and rejected rows from date validation."""

    valid: DataFrame
    rejected: DataFrame


def check_dates(records: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per record and column, with its raw text, validity flag and parsed date."""
    parsed_date = parse_date(F.col("date_text"))
    return records.unpivot(key, list(columns), "field_name", "date_text").withColumns(
        {"is_valid": parsed_date.isNotNull(), "parsed_dt": parsed_date}
    )


def validate_dates(
    records: DataFrame, key: str, columns: Sequence[str], target: str
) -> DateValidationResult:
    """Validate dates in one pass and write valid and rejected values to separate partitions."""
    checked_df = check_dates(records, key, columns)
    spark = records.sparkSession
    table = PartitionedTable.open(
        spark, target, checked_df.schema, "is_valid", "Parquet"
    )
    table.replace_partitions(checked_df, covering=["true", "false"])
    stored_df = table.read().select(*checked_df.columns)
    return DateValidationResult(
        valid=stored_df.where("is_valid"), rejected=stored_df.where(~F.col("is_valid"))
    )


def with_weekday(records: DataFrame, column: str) -> DataFrame:
    """Add the ISO `week_day` of a string column and a `malformed` flag for unparseable dates."""
    return records.withColumn(
        "week_day", iso_weekday_of_text(F.col(column))
    ).withColumn("malformed", F.col(column).isNotNull() & F.col("week_day").isNull())
