"""Lag/lead lookups and prefix sums over a global ordering, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tapweave.llm.expressions import one_based_range
from tapweave.llm.tables import hash_sample, shuffle_partitions

SAMPLED_KEYS_PER_RANGE = 64
MIN_KEYS_PER_RANGE = 32


def range_partition_by_key(
    df: DataFrame, key_columns: Sequence[str], ring: bool = False
) -> DataFrame:
    """Sort `df` by `key_columns` into balanced range partitions that overlap at the boundaries.

    Each partition holds one `key_range`, plus copies of the rows immediately before and after it,
    so lag and lead work across boundaries. These copies have `borrowed` set to -1 and 1
    respectively; the range's own rows have 0. If `ring` is true, the ordering wraps around so the
    first and last rows are adjacent. Nulls sort first, and ties are broken by a hash of the row.

    The rows are shuffled once. Only three keys per range are collected to the driver.
    """
    sort_key = F.struct(*key_columns)
    keys = df.select(sort_key.alias("key"))
    sampled_keys = hash_sample(
        keys, "key", SAMPLED_KEYS_PER_RANGE * shuffle_partitions(df)
    )
    boundaries, num_ranges = _sorted_literal(
        sampled_keys.distinct(), shuffle_partitions(df), MIN_KEYS_PER_RANGE
    )
    num_ranges = max(num_ranges, 1)
    range_stats = keys.groupBy(
        _find_range_index(F.col("key"), boundaries, num_ranges).alias("key_range")
    ).agg(F.array(F.min("key"), F.max("key")).alias("key"))
    min_max_keys, _ = _sorted_literal(range_stats, num_ranges)

    range_id = F.col("key_range")
    range_offset = F.col("borrowed")
    replica_offsets = F.array(
        F.lit(0),
        F.when(sort_key == F.get(min_max_keys, range_id)[0], 1),
        F.when(sort_key == F.get(min_max_keys, range_id)[1], -1),
    )
    return (
        df.withColumn("key_range", _find_range_index(sort_key, boundaries, num_ranges))
        .withColumn("borrowed", F.explode(F.array_compact(replica_offsets)))
        .withColumn(
            "key_range",
            (
                F.pmod(range_id - range_offset, num_ranges)
                if ring
                else range_id - range_offset
            ),
        )
        .where(range_id.between(0, num_ranges - 1))
        .withColumn(
            "place",
            F.struct(
                range_offset, *key_columns, F.xxhash64(*df.columns).alias("content")
            ),
        )
        .repartitionById(num_ranges, range_id)
        .sortWithinPartitions("key_range", "place")
    )


def key_range_window() -> WindowSpec:
    """Return the window matching the partitioning and sort order of `range_partition_by_key`."""
    return Window.partitionBy("key_range").orderBy("place")


def previous_row_value(value: Column) -> Column:
    """Return `value` from the previous row in the output of `range_partition_by_key`."""
    return F.lag(value).over(key_range_window())


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_key: str,
    band: Column,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, the sum of `value` over all preceding rows with the same `group_key`.

    Rows are ordered by `band`, then by `order_by`. Each band is summed independently, so a large
    group can use as many tasks as it has bands. Neither `group_key` nor `band` may be null.
    """
    banded = df.withColumn("band", band)
    preceding_frame = (Window.unboundedPreceding, -1)
    band_window = (
        Window.partitionBy(group_key).orderBy("band").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(group_key, "band")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    band_offsets = (
        banded.groupBy(group_key, "band")
        .agg(F.sum(value).alias(output_column))
        .withColumn(output_column, F.zeroifnull(F.sum(output_column).over(band_window)))
    )
    sum_within_band = F.coalesce(F.sum(value).over(row_window), F.lit(0))
    prefix_sums = banded.join(band_offsets, [group_key, "band"]).withColumn(
        output_column, F.col(output_column) + sum_within_band
    )
    return prefix_sums.drop("band")


def _sorted_literal(
    keys: DataFrame, max_size: int, min_step: int = 1
) -> tuple[Column, int]:
    """Return a sorted array literal of up to `max_size` evenly spaced keys, and its size."""
    num_keys = F.size("keys").cast("long")
    num_selected = F.least(F.ceil(num_keys / min_step), F.lit(max_size)).cast("int")
    indices = F.transform(
        one_based_range(num_selected),
        lambda n: ((n - 1) * num_keys / num_selected).cast("int"),
    )
    selected_keys = F.transform(indices, lambda index: F.get("keys", index))
    sorted_keys = keys.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    keys_json, size = sorted_keys.select(F.to_json(selected_keys), num_selected).first()
    return F.from_json(F.lit(keys_json), ArrayType(keys.schema["key"].dataType)), size


def _find_range_index(key: Column, boundaries: Column, num_ranges: int) -> Column:
    """Binary search for the index of the last boundary <= `key`, or 0 if there is none."""
    steps = [1 << power for power in reversed(range(num_ranges.bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda low, step: F.when(
            F.get(boundaries, low + step) <= key, low + step
        ).otherwise(low),
    )
