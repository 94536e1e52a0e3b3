"""Preview sold periods that have not started yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapweave.operators.filters import filter_text_equals
from tapweave.settings import FAR_FUTURE
from tapweave.sinks.csv_files import write_preview
from tapweave.sources.csv_files import read_csv, read_headerless_csv


def filter_unstarted_periods(
    records: DataFrame, far_future: date = FAR_FUTURE
) -> DataFrame:
    """Return the string-typed records whose `period_from_dt` exactly matches `far_future`."""
    return filter_text_equals(records, "period_from_dt", far_future.isoformat())


def run_csv_preview(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    far_future: date = FAR_FUTURE,
    line_separator: str | None = None,
) -> DataFrame:
    """Write any two unstarted periods from a CSV extract to a new directory and return them."""
    records = read_csv(spark, input_path, ["period_from_dt"], line_separator)
    write_preview(filter_unstarted_periods(records, far_future), output_path)
    return read_headerless_csv(spark, output_path, records.columns)
