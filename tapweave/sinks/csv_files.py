"""CSV writers. Both fail if the output folder already exists, leaving it unchanged."""

from pyspark.sql import DataFrame

from tapweave.sources.csv_files import DIALECT

PREVIEW_RECORDS = 2

WRITE_OPTIONS = {
    **DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write all rows in parallel, with a header in each part file."""
    df.write.options(**WRITE_OPTIONS, header=True).csv(path)


def write_preview(df: DataFrame, path: str, max_rows: int = PREVIEW_RECORDS) -> None:
    """Write up to `max_rows` arbitrary rows, without a header."""
    df.limit(max_rows).write.options(**WRITE_OPTIONS).csv(path)
