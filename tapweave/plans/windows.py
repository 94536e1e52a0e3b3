"""Link tickets for several overlapping date windows at nearly the cost of one.

Each feed row gets a bitmask of the windows containing its date. The masks are carried through the
two large aggregations and exploded into windows only after aggregating to ticket level.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.functions.dates import date_literal
from tapweave.operators.figures import (
    merge_timestamp_stats,
    merge_labelled_stats,
    timestamp_stat_exprs,
    group_by_timestamp_or_label,
)
from tapweave.plans.link import (
    join_ticket_aggregates,
    filter_linkable_passages,
    with_subway_names,
)
from tapweave.schemas import LINK_METRICS, LINK_KEY, SUBWAY_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

# The number of bits in a bigint mask, excluding the sign bit.
MAX_WINDOWS = 63

COMPARISON_WINDOW_DAYS = (7, 30, 90, 180, 365)


def link_by_window(data: TicketData, windows: Sequence[DateWindow]) -> DataFrame:
    """Return the links for each window, with its index as `window_no` and its period columns."""
    if not 1 <= len(windows) <= MAX_WINDOWS:
        raise ValueError(
            f"one pass links 1 to {MAX_WINDOWS} windows, got {len(windows)}"
        )
    data = data.within(
        DateWindow(min(w.first for w in windows), max(w.last for w in windows))
    )
    label_col = "public_ticket_type_nm"
    grouped_passages = filter_linkable_passages(data).groupBy(
        *SUBWAY_TICKET_KEY, "moment"
    )
    grouped_passes = group_by_timestamp_or_label(
        data.typed_surface, NUMBER_TYPE_KEY, label_col
    )
    subway = _compute_partial_aggregates(grouped_passages, SUBWAY_TICKET_KEY, windows)
    surface = _compute_partial_aggregates(
        grouped_passes, [*NUMBER_TYPE_KEY, label_col], windows
    )
    links = join_ticket_aggregates(
        merge_timestamp_stats(subway, [*SUBWAY_TICKET_KEY, "window_no"]),
        merge_labelled_stats(surface, [*NUMBER_TYPE_KEY, "window_no"], label_col),
        also_on=["window_no"],
    )
    start_dates = F.array(*(date_literal(window.first) for window in windows))
    end_dates = F.array(*(date_literal(window.last) for window in windows))
    return with_subway_names(links, data).select(
        *LINK_KEY,
        *LINK_METRICS,
        F.get(start_dates, "window_no").alias("period_from_dt"),
        F.get(end_dates, "window_no").alias("period_to_dt"),
        "window_no",
    )


def link_by_partition(data: TicketData, windows: Mapping[str, DateWindow]) -> DataFrame:
    """Return links for one or more named windows, with period columns and the name as `partition`."""

    def link_batch(names: list[str]) -> DataFrame:
        links = link_by_window(data, [windows[name] for name in names])
        return links.withColumn("partition", F.get(F.lit(names), "window_no")).drop(
            "window_no"
        )

    sorted_names = sorted(windows, key=lambda name: windows[name].last)
    batches = [
        sorted_names[start : start + MAX_WINDOWS]
        for start in range(0, len(sorted_names), MAX_WINDOWS)
    ]
    return reduce(DataFrame.union, map(link_batch, batches))


def link_changes(
    data: TicketData, old_window: DateWindow, new_window: DateWindow
) -> DataFrame:
    """Return the links added, removed or changed between two windows, with old and new metrics."""

    def get_window_value(window_no: int, value: Column) -> Column:
        return F.max(F.when(F.col("window_no") == window_no, value))

    metric_exprs = {
        f"{prefix}_{name}": get_window_value(window_no, F.col(name))
        for window_no, prefix in enumerate(["old", "new"])
        for name in LINK_METRICS
    }
    pivoted = (
        link_by_window(data, [old_window, new_window])
        .groupBy(*LINK_KEY)
        .agg(*(expr.alias(name) for name, expr in metric_exprs.items()))
    )
    old_metrics = F.struct(*(F.col(f"old_{name}").alias(name) for name in LINK_METRICS))
    new_metrics = F.struct(*(F.col(f"new_{name}").alias(name) for name in LINK_METRICS))
    change_kind = (
        F.when(F.col("old_relation_cnt").isNull(), "added")
        .when(F.col("new_relation_cnt").isNull(), "removed")
        .when(old_metrics != new_metrics, "changed")
    )
    changes = pivoted.select(*LINK_KEY, change_kind.alias("change_kind"), *metric_exprs)
    return changes.where(F.col("change_kind").isNotNull())


def compare_window_lengths(
    data: TicketData, end_date: date, lengths: Sequence[int] = COMPARISON_WINDOW_DAYS
) -> DataFrame:
    """Count the links and tickets for each lookback window length ending on `end_date`.

    A longer window costs more and never finds fewer links. `link_share` is a window's link count
    relative to that of the longest window, which shows how short the nightly window could be.
    """
    lengths = sorted(set(lengths))
    links = link_by_window(
        data, [DateWindow.ending(end_date, days) for days in lengths]
    )
    links_per_ticket = links.groupBy("window_no", *SUBWAY_TICKET_KEY).agg(
        F.count("*").alias("links")
    )
    all_windows = links.sparkSession.range(len(lengths)).select(
        F.col("id").alias("window_no")
    )
    counts = materialize(
        links_per_ticket.unionByName(all_windows, allowMissingColumns=True)
        .groupBy(
            F.get(F.lit(lengths), F.col("window_no").cast("int")).alias("window_days")
        )
        .agg(F.sum("links").alias("links"), F.count("links").alias("tickets"))
        .fillna(0),
        "window-lengths",
    )
    max_links = counts.agg(F.max("links")).scalar()
    return counts.withColumn("link_share", F.try_divide("links", max_links))


def _compute_partial_aggregates(
    grouped_events: GroupedData, keys: Sequence[str], windows: Sequence[DateWindow]
) -> DataFrame:
    """Aggregate timestamp statistics by key and window bitmask, then explode each mask into `window_no`."""
    window_bits = (
        window.contains("day").cast("bigint") * 2**i for i, window in enumerate(windows)
    )
    return (
        grouped_events.agg(F.bit_or(sum(window_bits)).alias("mask"))
        .groupBy(*keys, "mask")
        .agg(*timestamp_stat_exprs(F.count("moment")))
        .withColumn("window_no", F.explode(F.lit(list(range(len(windows))))))
        .where(F.bit_get("mask", "window_no") == 1)
    )
