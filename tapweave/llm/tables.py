"""Helpers for reading corpus tables, building row keys and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapweave.operators.joins import is_broadcastable
from tapweave.operators.partitioning import STORED_BYTES_PER_TASK
from tapweave.session import session_options
from tapweave.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(*content: Column | str) -> Column:
    """Build a join key from `doc_id` and a `content` hash that disambiguates null and reused ids."""
    return F.struct("doc_id", F.xxhash64(*content).alias("content"))


def join_decisions(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Join decisions to `docs` on `key`, adding the full row as a `document` struct.

    `docs` is deduplicated by key, keeping an arbitrary row. The texts are shuffled once.
    """
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("document"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed_docs.withColumn("place", row_number)
        .where("place = 1")
        .drop("place")
        .join(decisions, "key")
    )


def materialize_and_free_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared directory, clean up its shuffle files and read it back."""
    options = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_options(df.sparkSession, options):
        return materialize(df, label)


def hint_hash_join_if_small(
    lookup: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Hint a shuffle hash join on `lookup` so the other side is streamed, not sorted in memory.

    `lookup` must be materialized, or be an aggregate of the materialized `source`. A hash table
    cannot spill, so the hint is skipped if the size per task is large. It is also skipped if Spark
    can broadcast the whole table.
    """
    materialized = lookup if source is None else source
    fits_tasks = is_broadcastable(
        materialized, STORED_BYTES_PER_TASK * shuffle_partitions(materialized)
    )
    fits_broadcast = is_broadcastable(
        materialized, materialized.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return lookup.hint("shuffle_hash") if fits_tasks and not fits_broadcast else lookup


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample about `size` rows by hashing `key`. A top-k would send that many from every task."""
    return df.where(F.pmod(F.xxhash64(key), max(df.count(), 1)) < size)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
