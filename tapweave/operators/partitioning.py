"""Repartitioning helpers that scale the partition count with input size.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's
initial partition count. Ride data compresses well, and each sort or aggregation in a stage holds
another uncompressed copy. Stages with several such operators repartition with these helpers, so
that more input produces more tasks instead of larger ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

STORED_BYTES_PER_TASK = 8 * 1024 * 1024

# The size Spark reports for a source without statistics.
UNKNOWN_SIZE = 2**63 - 1


def spread_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash partition by `keys`. Downstream windows and aggregations on them reuse the shuffle."""
    return rows.repartition(*_partition_count(rows), *keys)


def repartition_by_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `spread_by`, but range partition to colocate adjacent keys. Reads the input twice."""
    return rows.repartitionByRange(*_partition_count(rows), *keys)


def distinct_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows in a shuffle that a window over `keys` can reuse. Groups must be small."""
    return spread_by(rows, keys).distinct()


def _partition_count(rows: DataFrame) -> list[int]:
    """One partition per `STORED_BYTES_PER_TASK` of the sources of `rows`, in whole waves of tasks.

    The list is empty, which leaves the number to Spark, if the sources of known size are too small
    to fill the session's partitions or cores. The sizes are those of the sources because Spark
    estimates a join as the product of its sides. Finding them runs no job.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    num_tasks = -(
        -sum(size for size in sizes if size < UNKNOWN_SIZE) // STORED_BYTES_PER_TASK
    )
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return []
    return [-(-num_tasks // num_cores) * num_cores]
