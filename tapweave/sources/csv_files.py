"""Read CSV extracts as raw strings, without trimming or type inference."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapweave.schemas import STRING, layout

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so Spark cannot split a file across tasks. A file with a
# mismatched header fails the read instead of producing misaligned columns.
READ_OPTIONS = {**DIALECT, "multiLine": True, "enforceSchema": False}


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    record_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row. All columns are strings; empty values become null.

    `record_end` is the line separator. If omitted, Spark detects it per file but also normalizes
    it to LF inside values, so set it explicitly for CRLF files.
    """
    df = _configure_reader(spark.read, record_end).csv(path)
    if missing_columns := [name for name in required if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns: {', '.join(missing_columns)}")
    return df


def read_headerless_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read headerless CSV files with LF line endings, such as preview output."""
    schema = layout(**dict.fromkeys(columns, STRING))
    return spark.read.schema(schema).options(**READ_OPTIONS, lineSep="\n").csv(path)


def read_csv_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    record_end: str | None = None,
    **options,
) -> DataFrame:
    """Stream CSV files from a directory. `options` are passed to Spark's file source."""
    schema = layout(**dict.fromkeys(columns, STRING))
    return (
        _configure_reader(spark.readStream, record_end)
        .schema(schema)
        .options(**options)
        .csv(path)
    )


def _configure_reader(reader: Reader, record_end: str | None) -> Reader:
    reader = reader.options(**READ_OPTIONS, header=True)
    return reader.option("lineSep", record_end) if record_end else reader
