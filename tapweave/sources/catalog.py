"""Read catalog tables and expose Parquet directories as temporary views."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapweave.folders import Folder
from tapweave.schemas import TABLE_SCHEMAS


def read_tables(
    spark: SparkSession, table_names: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read the tables in an alias-to-name mapping, reporting all missing tables in one error."""
    missing_tables = [
        f"{name} (for {alias})"
        for alias, name in table_names.items()
        if not spark.catalog.tableExists(name)
    ]
    if missing_tables:
        raise LookupError(f"missing source tables: {', '.join(missing_tables)}")
    return {alias: spark.table(name) for alias, name in table_names.items()}


def read_parquet_table(spark: SparkSession, data_dir: str, alias: str) -> DataFrame:
    """Read `<data_dir>/<alias>.parquet` with its declared schema to skip schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[alias]).parquet(
        f"{data_dir}/{alias}.parquet"
    )


@contextmanager
def folder_as_catalog(
    spark: SparkSession, data_dir: str, aliases: Iterable[str]
) -> Iterator[dict[str, str]]:
    """Register a directory's Parquet tables as temporary views and yield the view names by alias.

    Missing tables get no view, so only the jobs that need them fail.
    """
    suffix = uuid.uuid4().hex
    view_names = {alias: f"{alias}_{suffix}" for alias in aliases}
    try:
        for alias, name in view_names.items():
            if Folder(spark, f"{data_dir}/{alias}.parquet").exists():
                read_parquet_table(spark, data_dir, alias).createTempView(name)
        yield view_names
    finally:
        for name in view_names.values():
            spark.catalog.dropTempView(name)
