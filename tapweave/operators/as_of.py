"""As-of joins that match each probe row to the closest event in time.

A range join would pair each probe with every nearby event. These operators instead union probes
with events and find the adjacent event with a window function. They add an `event` struct with the
matched event's timestamp and other non-key columns. Among events with the same timestamp, the one
whose other columns sort first is chosen.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.dates import MICROSECOND, elapsed_units
from tapweave.operators.partitioning import spread_by
from tapweave.operators.slices import (
    SLICE_LENGTH,
    with_slice,
    with_hot_key_slice,
    with_slices_reached,
)

SortDirection = Callable[[str], Column]


def join_latest_before(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Inner join each probe to its key's latest event at or before it, within `tolerance`.

    No per-slice summaries are needed, so all keys are sliced. Both inputs should be deduplicated.
    """
    value_cols = [name for name in events.columns if name not in (*keys, "moment")]
    event_structs = events.select(
        *keys, "moment", F.struct("moment", *value_cols).alias("event")
    )
    replicated_events = with_slices_reached(event_structs, tolerance, slice_length)
    return (
        with_slice(probes, slice_length)
        .unionByName(replicated_events, allowMissingColumns=True)
        .transform(spread_by, [*keys, "slice"])
        .withColumn("latest", _last_event_in_slice(keys, F.asc))
        .where(
            _is_probe() & (F.col("moment") - F.col("latest.moment") <= F.lit(tolerance))
        )
        .select(*probes.columns, F.col("latest").alias("event"))
    )


def join_nearest_value(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    is_hot_key: Column,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """For each key and timestamp where `column` is null, find the nearest event where it is not.

    There is no distance limit, and ties go to the earlier event. `event` is null if none exists.
    """
    matched = with_nearest_value(df, keys, column, is_hot_key, slice_length)
    probes = matched.where(F.col(column).isNull()).select(
        *keys, "slice", "moment", "event"
    )
    return probes.distinct().drop("slice")


def with_nearest_value(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    is_hot_key: Column,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Add `slice` and the nearest `event` with a non-null `column` to every row."""
    event = F.when(F.col(column).isNotNull(), F.struct("moment", column))
    sliced = with_hot_key_slice(df.withColumn("event", event), is_hot_key, slice_length)
    prev_event = _last_event_in_slice(keys, F.asc)
    next_event = _last_event_in_slice(keys, F.desc)
    next_is_nearer = (
        next_event["moment"] - F.col("moment") < F.col("moment") - prev_event["moment"]
    )
    nearest = F.when(prev_event.isNull() | next_is_nearer, next_event).otherwise(
        prev_event
    )
    boundary_events = _slice_boundary_events(sliced.where(is_hot_key), keys).withColumn(
        "carried", F.lit(True)
    )
    return (
        sliced.unionByName(boundary_events, allowMissingColumns=True)
        .transform(spread_by, [*keys, "slice"])
        .withColumn("event", nearest)
        .where(F.col("carried").isNull())
        .drop("carried")
    )


def _is_probe() -> Column:
    return F.col("event").isNull()


def _last_event_in_slice(keys: Sequence[str], direction: SortDirection) -> Column:
    """Forward-fill `event` within a slice in `direction` order. Events precede probes on ties."""
    slice_window = Window.partitionBy(*keys, "slice")
    ordered_window = slice_window.orderBy(
        direction("moment"), F.desc_nulls_last("event")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.last("event", ignorenulls=True).over(running_window)


def _slice_boundary_events(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key and slice, return the last event before the slice and the first after it."""

    def last_from_preceding_slices(event_col: str, direction: SortDirection) -> Column:
        key_window = Window.partitionBy(*keys).orderBy(direction("slice"))
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(event_col, ignorenulls=True).over(preceding_window)

    latest_first = F.struct(-elapsed_units(F.col("moment"), MICROSECOND), "event")
    return (
        sliced.groupBy("slice", *keys)
        .agg(
            F.min("event").alias("first"),
            F.min(F.when(~_is_probe(), latest_first))["event"].alias("last"),
        )
        .withColumn(
            "around",
            F.array(
                last_from_preceding_slices("last", F.asc),
                last_from_preceding_slices("first", F.desc),
            ),
        )
        .select(*keys, "slice", F.explode(F.array_compact("around")).alias("event"))
        .withColumn("moment", F.col("event.moment"))
    )
