"""Joins for small dimensions, nullable keys and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

ROWS_PER_SALT_BUCKET = 10_000
MAX_SALT_BUCKETS = 65_536
MAX_SALTED_KEYS = 10_000


def is_broadcastable(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether Spark's size estimate for `rows`, based on file sizes, is within the limit.

    This does not trigger a job. A DataFrame of unknown size is not broadcastable.
    """
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= limit_bytes


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if `rows` is small. Larger inputs use a regular shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows, limit_bytes) else rows


def as_lookup(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Deduplicate a lookup table. Small tables are coalesced and broadcast to avoid a shuffle."""
    if is_broadcastable(rows, limit_bytes):
        return F.broadcast(rows.coalesce(1).distinct())
    return rows.distinct()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins.

    Spark reshuffles both sides of a null-safe join, even a side that was just grouped by the same
    keys. Adaptive query execution needs those shuffles to split a hot key, so also use this to
    join skewed data to an aggregate.
    """
    renames = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def join_valid_versions(
    rows: DataFrame, versions: DataFrame, key: str, value: str
) -> DataFrame:
    """Add `value` from every version of `key` valid on the row's `day` (a point-in-time join)."""
    lookup = versions.select(key, value, "valid_from", F.col("day").alias("valid_to"))
    return (
        rows.join(as_lookup(lookup), key)
        .where(F.col("day").between(F.col("valid_from"), F.col("valid_to")))
        .drop("valid_from", "valid_to")
    )


def join_summary_salted(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    row_count: str,
    rows_per_shard: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join each row to its key's summary, salting hot keys to distribute them across tasks.

    `summary` has one row per key, with the key's number of rows in the column `row_count`. It is
    replicated to one salt bucket per `rows_per_shard` rows. Only rows of the `MAX_SALTED_KEYS`
    hottest keys are salted, which bounds the broadcast size. All other rows use bucket 0, which
    every key has, so salting affects only load balancing and never the result.

    The salt is a hash of the row's values and input partition ID, so exact duplicates are also
    distributed and task retries assign the same buckets.
    """
    num_buckets = F.least(
        F.ceil(F.col(row_count) / rows_per_shard), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys = (
        summary.where(F.col(row_count) > rows_per_shard)
        .orderBy(F.desc(row_count))
        .limit(MAX_SALTED_KEYS)
        .select(*keys, num_buckets.alias("shards"))
    )
    salted_rows = (
        rows.withColumn("shard", F.xxhash64(*rows.columns, F.spark_partition_id()))
        .transform(join_null_safe, F.broadcast(hot_keys), keys, "left")
        .withColumn("shard", F.pmod("shard", F.coalesce("shards", F.lit(1))))
        .drop("shards")
    )
    salted_summary = summary.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_null_safe(salted_rows, salted_summary, [*keys, "shard"]).drop("shard")
