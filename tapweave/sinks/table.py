"""Idempotent writes to an ORC or Parquet table partitioned by a single column."""

from __future__ import annotations

import hashlib
import json
import secrets
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapweave.folders import Folder
from tapweave.operators.joins import join_null_safe
from tapweave.session import session_options
from tapweave.sinks.journal import Journal
from tapweave.workspace import materialize

# A partition is identified by its value as a string. None represents both null and the empty
# string, which Spark stores in the same partition.
Partition = str | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Without dynamic mode, an overwrite also deletes the partitions it does not write to.
DYNAMIC_OVERWRITE_CONF = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}

# File creation dominates a small write to many partitions, so it should still use all cores.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# Schema of Spark's `binaryFile` data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Staged data with this column is written as one file per value, regardless of row count.
FILE_NO_COLUMN = "_file_no"
UNLIMITED_FILE_RECORDS_CONF = {"spark.sql.files.maxRecordsPerFile": "0"}

# Hadoop commits all completed tasks under an attempt ID, including those left by a killed write.
# The ID defaults to 0 unless this option is set.
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def collect_partitions(df: DataFrame, column: str) -> list[Partition]:
    """Collect the distinct partition values in `df`."""
    values_df = df.select(column).distinct().select(F.col(column).cast("string"))
    return [value or None for (value,) in values_df.collect()]


def filter_partitions(
    df: DataFrame, column: str, partitions: Iterable[Partition]
) -> DataFrame:
    """Filter to the given partitions with a predicate that allows partition pruning."""
    partitions = list(partitions)
    data_type = df.schema[column].dataType.simpleString()
    predicate = F.col(column).isin(
        [F.lit(value).cast(data_type) for value in partitions if value]
    )
    return df.where(
        predicate | F.col(column).isNull() if None in partitions else predicate
    )


class PartitionedTable:
    """A partitioned catalog table that supports one writer at a time.

    Writes resolve columns by name, not by position. Existing rows remain readable until their
    replacements have been fully computed.
    """

    def __init__(self, spark: SparkSession, name: str, partition_by: str):
        self.spark = spark
        self.name = name
        self.partition_by = partition_by
        metadata = json.loads(
            self._sql("DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON").first()[0]
        )
        if metadata.get("partition_columns") != [partition_by]:
            raise ValueError(
                f"the table {name} must be partitioned by {partition_by} alone"
            )
        self.location = metadata["location"]
        self.schema = spark.table(name).schema
        self._journal = Journal(spark, f"{self.location}/_rewrites")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        target: str,
        schema: StructType,
        partition_by: str = "day",
        file_format: str = "ORC",
    ) -> PartitionedTable:
        """Open a table, creating it if needed and recovering any interrupted rewrite.

        `target` is a table name or, if it contains a slash, a directory. A directory is registered
        as an external table with a name derived from its path. Spark's ORC files shift dates from
        1582-10-05 through 1582-10-14 to 1582-10-15, so use Parquet for manually entered dates.
        """
        name, folder = target, None
        if "/" in target:
            folder = Folder(spark, target)
            name = (
                f"tapweave_{hashlib.sha256(folder.location.encode()).hexdigest()[:20]}"
            )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING {file_format} "
            f"PARTITIONED BY ({partition_by}) {'LOCATION :folder' if folder else ''}",
            args={"name": name, "folder": folder and folder.location},
        )
        table = cls(spark, name, partition_by)
        if folder and folder.exists():
            spark.catalog.recoverPartitions(name)
        table._journal.finish_interrupted(table._write_staged)
        return table

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        specs = self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        values = [unquote(spec.partition("=")[2]) for (spec,) in specs]
        return {None if value == NULL_PARTITION else value for value in values}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else filter_partitions(df, self.partition_by, partitions)
        )

    def file_counts(self) -> DataFrame:
        """Return the number of data `files` and `bytes` per partition, without opening files."""
        listing_schema = StructType(
            [*StructType.fromDDL(BINARY_FILE_SCHEMA), self.schema[self.partition_by]]
        )
        if self.partitions():
            files_df = (
                self.spark.read.format("binaryFile")
                .schema(listing_schema)
                .load(self.location)
            )
        else:
            files_df = self.spark.createDataFrame([], listing_schema)
        agg_exprs = (F.count("*").alias("files"), F.sum("length").alias("bytes"))
        return files_df.groupBy(self.partition_by).agg(*agg_exprs)

    def append(self, df: DataFrame, sorted_by: Sequence[str] = ()) -> None:
        """Append rows, sorting files by the `sorted_by` columns to enable data skipping."""
        self.append_clustered(self._rebalanced(df), sorted_by)

    def append_clustered(self, df: DataFrame, sorted_by: Sequence[str] = ()) -> None:
        """Append without a shuffle. Use when each task holds only a few table partitions."""
        sorted_df = df.sortWithinPartitions(self.partition_by, *sorted_by)
        attempt_conf = {ATTEMPT_OPTION: str(secrets.randbits(31))}
        with session_options(df.sparkSession, PARALLEL_WRITE_CONF | attempt_conf):
            self._in_table_order(sorted_df).write.insertInto(self.name)

    def replace_partition(self, partition: str, df: DataFrame) -> None:
        """Overwrite a single partition with `df`, even if `df` is empty.

        Each task writes its own rows, so the write adds no shuffle.
        """
        value = F.lit(partition).cast(self.schema[self.partition_by].dataType)
        self._replace(
            df.withColumn(self.partition_by, value), [partition], rebalance=False
        )

    def replace_partitions(
        self, df: DataFrame, covering: Iterable[Partition] = ()
    ) -> None:
        """Overwrite only the partitions present in `df`, in a single write.

        Partitions listed in `covering` are dropped if `df` has no rows for them.
        """
        self._replace(df, covering, rebalance=True)

    def rewrite_partitions(
        self, df: DataFrame, covering: Iterable[Partition] = ()
    ) -> None:
        """Like `replace_partitions`, but for a DataFrame derived from this table.

        The rewrite is crash-safe: the next `open` either finds the original table or
        completes the rewrite.
        """
        self._journal.run(self._in_table_order(df), list(covering), self._write_staged)

    def rewrite_files(self, df: DataFrame, file_no: Column) -> None:
        """Like `rewrite_partitions`, with at most one file per partition and `file_no` value."""
        numbered_df = df.select(*self.schema.names, file_no.alias(FILE_NO_COLUMN))
        self._journal.run(numbered_df, [], self._write_staged)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[Partition]:
        """Upsert `df` on `keys` and return the affected partitions.

        A key must always map to the same partition.
        """
        affected_partitions = collect_partitions(df, self.partition_by)
        if existing_partitions := self._existing(affected_partitions):
            unchanged_df = join_null_safe(
                self.read(existing_partitions), df.select(*keys), keys, "left_anti"
            )
            self.rewrite_partitions(unchanged_df.unionByName(df))
        elif affected_partitions:
            self.replace_partitions(df)
        return affected_partitions

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not yet in the table, making the write idempotent.

        A key must always map to the same partition; only affected partitions are scanned.
        """
        affected_partitions = collect_partitions(df, self.partition_by)
        if existing_partitions := self._existing(affected_partitions):
            df = join_null_safe(
                df, self.read(existing_partitions).select(*keys), keys, "left_anti"
            )
        if affected_partitions:
            self.append(df)

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions from the table.

        Each is truncated first. An external table would otherwise keep the data files, and the
        next partition recovery would restore them.
        """
        spec = f"PARTITION ({self.partition_by} = :value)"
        nulls = ", ".join(["NULL"] * (len(self.schema) - 1))
        for value in self._existing(partitions):
            self._sql(
                f"INSERT OVERWRITE IDENTIFIER(:name) {spec} SELECT {nulls} LIMIT 0",
                value,
            )
            self._sql(f"ALTER TABLE IDENTIFIER(:name) DROP {spec}", value)

    def _existing(self, partitions: Iterable[Partition]) -> set[Partition]:
        requested = set(partitions)
        return requested and requested & self.partitions()

    def _replace(
        self, df: DataFrame, covering: Iterable[Partition], rebalance: bool
    ) -> None:
        # An `Observation` could count rows during the write, but in Spark 4.1 it leaves the
        # session unserializable, which breaks all subsequent model fitting.
        existing_partitions = self._existing(covering)
        if existing_partitions:
            df = materialize(df, "replacement")
        self._overwrite(self._rebalanced(df) if rebalance else df)
        self._drop_vacated(df, existing_partitions)

    def _write_staged(self, df: DataFrame, covering: list[Partition]) -> None:
        if FILE_NO_COLUMN in df.columns:
            with session_options(self.spark, UNLIMITED_FILE_RECORDS_CONF):
                self._overwrite(
                    df.repartition(self.partition_by, FILE_NO_COLUMN).drop(
                        FILE_NO_COLUMN
                    )
                )
        else:
            self._overwrite(self._rebalanced(df))
        self._drop_vacated(df, set(covering))

    def _drop_vacated(self, written_df: DataFrame, covering: set[Partition]) -> None:
        if covering:
            self.drop_partitions(
                covering.difference(collect_partitions(written_df, self.partition_by))
            )

    def _overwrite(self, df: DataFrame) -> None:
        with session_options(
            df.sparkSession, DYNAMIC_OVERWRITE_CONF | PARALLEL_WRITE_CONF
        ):
            self._in_table_order(df).write.insertInto(self.name, overwrite=True)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column. Unlike `repartition`, this splits large partitions."""
        return df.hint("rebalance", self.partition_by)

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        if sorted(df.columns) != sorted(self.schema.names):
            raise ValueError(
                f"{self.name} has the columns {self.schema.names}, got {df.columns}"
            )
        return df.select(*self.schema.names)

    def _sql(self, statement: str, value: Partition = None) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name, "value": value})
