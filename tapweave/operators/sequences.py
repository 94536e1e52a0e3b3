"""Numbering and sessionizing each key's events in time order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.operators.partitioning import distinct_by_key, spread_by
from tapweave.operators.slices import SLICE_LENGTH, with_slice, with_hot_key_slice


def number_events(
    events: DataFrame,
    keys: Sequence[str],
    busy: Column,
    having: Column | None = None,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Number each key's distinct events from 1, ordered by `moment` and then the other columns.

    Adds `event_no` and `previous`, a struct of the preceding event's non-key columns. Keys with no
    row matching `having` are dropped. Rows with a null timestamp are used only for that check.

    Duplicates are adjacent after the window sort and are dropped there. Each task therefore
    buffers its rows once, whereas `distinct` would also hold them in two hash tables.
    """
    sort_cols = [
        "moment",
        *(name for name in events.columns if name not in (*keys, "moment")),
    ]
    event = F.when(F.col("moment").isNotNull(), F.struct(*sort_cols))
    slice_key = [*keys, "slice"]
    sliced = with_hot_key_slice(events, busy, slice_length)
    has_match = F.bool_or(F.lit(True) if having is None else having)

    key_window = Window.partitionBy(*keys).orderBy("slice")
    hot_key_slices = distinct_by_key(sliced.where(busy), slice_key).groupBy(
        "slice", *keys
    )
    slice_summaries = hot_key_slices.agg(
        (F.sum(F.count("moment")).over(key_window) - F.count("moment")).alias(
            "events_before"
        ),
        F.lag(F.max(event)).over(key_window).alias("last_before"),
        F.bool_or(has_match).over(Window.partitionBy(*keys)).alias("key_qualifies"),
    )

    slice_window = Window.partitionBy(*slice_key).orderBy(
        F.asc_nulls_last("moment"), *sort_cols[1:]
    )
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    passes_having = (
        F.lit(True)
        if having is None
        else F.coalesce("key_qualifies", "slice_qualifies")
    )
    is_summary_only = busy.eqNullSafe(True) & F.col("moment").isNull()
    return (
        spread_by(sliced.where(~is_summary_only), slice_key)
        .withColumns(
            {
                "position": F.dense_rank().over(slice_window),
                "previous": F.lag(event).over(slice_window),
                "slice_qualifies": has_match.over(full_slice_window),
            }
        )
        .where(~event.eqNullSafe(F.col("previous")))
        .join(slice_summaries, slice_key, "left")
        .where(F.col("moment").isNotNull() & passes_having)
        .select(
            *events.columns,
            (F.zeroifnull("events_before") + F.col("position")).alias("event_no"),
            F.coalesce("previous", "last_before").alias("previous"),
        )
    )


def assign_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Assign the same `session` to consecutive intervals separated by at most `gap`.

    Intervals run from `started_at` to `ended_at` and may overlap. `opens_session` flags the first
    in each session. All intervals of a key are sorted together, so for a hot key either `keys` must
    include the slice, or the intervals must already be merged into per-slice sessions.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at", *then_by)
    prev_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("started_at") - prev_max_end > F.lit(gap), F.lit(True)
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = intervals.withColumn("opens_session", is_session_start)
    return flagged.withColumn(
        "session", F.count_if("opens_session").over(running_window)
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    totals: Sequence[str],
    busy: Column,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Merge each key's intervals into sessions and sum their `totals` columns.

    A hot key's intervals are first merged within the slice in which they start.
    """

    def merge(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        sessions = assign_sessions(df, partition_cols, gap).groupBy(
            *partition_cols, "session"
        )
        return sessions.agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in totals),
        ).drop("slice", "session")

    sliced = with_slice(intervals.where(busy), slice_length, "started_at")
    return merge(
        intervals.where(~busy).unionByName(merge(sliced, ["slice", *keys])), keys
    )
