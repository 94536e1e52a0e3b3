"""Per-key timestamp statistics: the minimum, maximum and exact distinct count of `moment`.

Null timestamps are ignored, so a key with only nulls gets null, null and 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tapweave.operators.joins import join_summary_salted
from tapweave.workspace import materialize

TIMESTAMP_STAT_COLUMNS = ["first_moment", "last_moment", "moment_cnt"]


def timestamp_stat_exprs(distinct_count: Column) -> list[Column]:
    """Return the min, max and count aggregates over `moment`, counting with `distinct_count`."""
    return [
        F.min("moment").alias("first_moment"),
        F.max("moment").alias("last_moment"),
        distinct_count.alias("moment_cnt"),
    ]


def aggregate_timestamp_stats(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with its timestamp statistics and any `extra_aggs`.

    Spark shuffles by key and timestamp before counting, so a hot key is distributed across all
    tasks and its timestamps are never collected into one set.
    """
    return rows.groupBy(*keys).agg(
        *timestamp_stat_exprs(F.count_distinct("moment")), *extra_aggs
    )


def group_by_timestamp_or_label(
    rows: DataFrame, keys: Sequence[str], label: str
) -> GroupedData:
    """Group each key's rows by `moment` and, separately, by `label`, in a single pass.

    Each grouping set has null in the other set's column.
    """
    return rows.groupingSets(
        [[*keys, "moment"], [*keys, label]], *keys, "moment", label
    )


def labelled_figures(rows: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return one row per key and non-null `label`, each with the key-level timestamp statistics.

    A timestamp can occur under several labels, so per-label statistics are not additive. A key's
    labels are collected into a list, so they must come from a dimension to bound their cardinality.
    """
    return (
        group_by_timestamp_or_label(rows, keys, label)
        .count()
        .groupBy(*keys)
        .agg(
            *timestamp_stat_exprs(F.count("moment")), F.collect_list(label).alias(label)
        )
        .withColumn(label, F.explode(label))
    )


def merge_timestamp_stats(
    partial_stats: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial statistics computed over disjoint sets of timestamps."""
    return partial_stats.groupBy(*keys).agg(
        F.min("first_moment").alias("first_moment"),
        F.max("last_moment").alias("last_moment"),
        F.sum("moment_cnt").alias("moment_cnt"),
        *extra_aggs,
    )


def merge_labelled_stats(
    partial_stats: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Like `labelled_figures`, but merge rows that hold either a label or partial statistics."""
    merged = merge_timestamp_stats(
        partial_stats, keys, F.collect_set(label).alias(label)
    )
    return merged.withColumn(label, F.explode(label))


def with_timestamp_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add per-key timestamp statistics to every row, using null-safe key matching.

    Equivalent to an unordered window over `keys`, but avoids sorting and buffering all rows of a
    key in a single task. The statistics are materialized, so `rows` is read only twice.
    """
    stats = aggregate_timestamp_stats(rows, keys, F.count("*").alias("key_rows"))
    joined = join_summary_salted(
        rows, materialize(stats, "figures"), keys, "key_rows"
    ).drop("key_rows")
    return joined.withColumn("moment_cnt", F.col("moment_cnt").cast("int"))
