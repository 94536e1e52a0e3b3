"""Helpers for comparing Spark results with DuckDB reference queries or expected rows."""

import os
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

import tapweave
from tapweave.schemas import TABLE_SCHEMAS
from tapweave.session import session_options

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views.

    Some queries enumerate all pairs of rides. The resource limits make them fail on oversized
    tables instead of exhausting the machine's memory and disk.
    """
    connection = duckdb.connect(
        config={"memory_limit": "4GB", "max_temp_directory_size": "1GB"}
    )
    for alias in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{alias}.parquet").create_view(alias)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` against the tables in `data_dir` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(map(tuple, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (extra or missing), (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the result of `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(actual, expected.fetchall())


def read_reference_sql(package: str, name: str) -> str:
    """Read the reference SQL for the query `name` in a tapweave subpackage."""
    return (Path(tapweave.__file__).parent / package / "sql" / f"{name}.sql").read_text(
        "utf-8"
    )


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under `folder`, to verify that none changed."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its file scans. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute `df` with AQE disabled and return its total uncompressed shuffle size in bytes."""
    with session_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes
