"""Throttle events by dropping those within a minimum interval of the last retained event.

An event that follows a large enough gap is always retained, which covers nearly all events. Within
a burst, each retained event points to the next, forming a sequential chain. Chains are traversed
per time slice: each slice computes the exit pointer for every possible entry, and those pointers
form a shorter chain that is traversed recursively with longer slices.

Timestamps are stored as ticks (microseconds). A task's arrays hold one key's timestamps for a
single short slice, or those near the starts of `SLICES_PER_LEVEL` slices.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.arrays import count_below
from tapweave.functions.dates import MICROSECOND, timestamp_from_micros, elapsed_units
from tapweave.workspace import materialize

SHORT_SLICE_LENGTH = timedelta(minutes=15)
SLICES_PER_LEVEL = 16


def throttle_events(
    events: DataFrame,
    keys: Sequence[str],
    wait: timedelta,
    slice_length: timedelta = SHORT_SLICE_LENGTH,
) -> DataFrame:
    """Retain each key's first timestamp and every timestamp at least `wait` after the last retained.

    Returns the keys, the retained `moment` and `dropped`, the number of distinct timestamps it suppressed.
    """
    if not timedelta(0) < wait <= slice_length:
        raise ValueError(
            f"the wait must be positive and at most {slice_length}, got {wait}"
        )
    nodes = materialize(with_next_pointers(events, keys, wait, slice_length), "hops")
    is_burst_start = F.col("opens")
    burst_nodes = nodes.where(~is_burst_start | F.col("next").isNotNull())
    wait_micros = wait // MICROSECOND
    slice_micros = slice_length // MICROSECOND
    visited = _traverse_chains(
        burst_nodes, keys, wait_micros, slice_micros, steps=slice_micros // wait_micros
    )
    retained = nodes.where(is_burst_start).unionByName(visited.where(~is_burst_start))
    return retained.select(
        *keys, timestamp_from_micros(F.col("tick")).alias("moment"), "dropped"
    )


def with_next_pointers(
    events: DataFrame,
    keys: Sequence[str],
    wait: timedelta,
    slice_length: timedelta = SHORT_SLICE_LENGTH,
) -> DataFrame:
    """Return one row per key and distinct `tick`, with `opens` flagging the start of a burst.

    Assuming the tick is retained, `dropped` counts the ticks it suppresses and `next` points to the
    next retained tick in the burst, or is null if the burst ends first.
    """
    wait_micros = wait // MICROSECOND
    slice_micros = slice_length // MICROSECOND
    tick = F.col("tick")
    target_slices = F.sequence(
        _slice_index(tick - 2 * wait_micros, slice_micros),
        _slice_index(tick + wait_micros, slice_micros),
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy("tick")
    throttle_window = slice_window.rangeBetween(
        Window.unboundedPreceding, wait_micros - 1
    )
    prev_tick = F.lag(tick).over(slice_window)
    next_tick = F.lead(tick).over(slice_window)
    return (
        events.select(*keys, elapsed_units(F.col("moment"), MICROSECOND).alias("tick"))
        .distinct()
        .withColumn("slice", F.explode(target_slices))
        .withColumn("later_in_run", F.when(next_tick - tick < wait_micros, next_tick))
        .withColumns(
            {
                "opens": F.coalesce(tick - prev_tick >= wait_micros, F.lit(True)),
                "next": F.last("later_in_run").over(throttle_window),
                "dropped": F.count("*").over(throttle_window)
                - F.row_number().over(slice_window),
            }
        )
        .where(F.col("slice") == _slice_index(tick, slice_micros))
        .drop("slice", "later_in_run")
    )


def _traverse_chains(
    nodes: DataFrame,
    keys: Sequence[str],
    wait_micros: int,
    slice_micros: int,
    steps: int,
) -> DataFrame:
    """Return the nodes reachable from a burst start, following at most `steps` pointers per slice."""
    if nodes.where(F.col("opens") & F.col("next").isNotNull()).isEmpty():
        return nodes.where("opens")
    slices = materialize(_slices(nodes, keys, slice_micros, steps), "hops")

    def with_exit_pointer(node: Column, index: Column) -> Column:
        # Within a burst, a chain enters a slice less than 2 * wait_micros after the slice starts.
        is_entry_candidate = node["opens"] | (
            node["tick"] < F.col("slice") * slice_micros + 2 * wait_micros
        )
        exit_tick = F.get("hops", F.element_at(_chain_positions(index), -1))["next"]
        exits_slice = _slice_index(exit_tick, slice_micros) > F.col("slice")
        return node.withField(
            "next", F.when(is_entry_candidate & exits_slice, exit_tick)
        )

    def traverse_from_entry(node: Column, index: Column) -> Column:
        is_entry = node["opens"] | node["tick"].eqNullSafe(F.col("entered_at"))
        return F.when(is_entry, _chain_positions(index)).otherwise(F.array())

    cross_slice_nodes = slices.select(
        *keys, F.inline(F.transform("hops", with_exit_pointer))
    )
    cross_slice_nodes = materialize(
        cross_slice_nodes.where(F.col("next").isNotNull()), "hops"
    )
    entries = _traverse_chains(
        cross_slice_nodes,
        keys,
        wait_micros,
        slice_micros * SLICES_PER_LEVEL,
        SLICES_PER_LEVEL,
    ).select(
        *keys,
        _slice_index(F.col("next"), slice_micros).alias("slice"),
        F.col("next").alias("entered_at"),
    )
    visited = F.transform(
        F.flatten(F.transform("hops", traverse_from_entry)), lambda i: F.get("hops", i)
    )
    return slices.join(entries, [*keys, "slice"], "left").select(
        *keys, F.inline(visited)
    )


def _slices(
    nodes: DataFrame, keys: Sequence[str], slice_micros: int, max_steps: int
) -> DataFrame:
    """Collect each slice's sorted nodes into `hops` and their next-node indexes, if any, into `successors`."""

    def find_successor_index(node: Column, index: Column) -> Column:
        def index_if_successor(candidate_index: Column) -> Column:
            return F.when(
                node["next"] == F.get("hops", candidate_index)["tick"], candidate_index
            )

        # If the slice contains every tick of the burst, the successor directly follows the dropped ticks.
        expected_index = (index + node["dropped"] + 1).cast("int")
        searched_index = count_below(
            F.col("hops"), node["next"], key=lambda candidate: candidate["tick"]
        )
        return F.coalesce(
            index_if_successor(expected_index), index_if_successor(searched_index)
        )

    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("tick", "opens", "next", "dropped"))
    )
    return (
        nodes.groupBy(*keys, _slice_index(F.col("tick"), slice_micros).alias("slice"))
        .agg(sorted_nodes.alias("hops"))
        .withColumn("successors", F.transform("hops", find_successor_index))
        .withColumn(
            "steps", F.sequence(F.lit(1), F.least(F.size("hops"), F.lit(max_steps)))
        )
    )


def _chain_positions(start_index: Column) -> Column:
    """Return the indexes visited within a slice by following successors from `start_index`."""

    def append_successor(path: Column, _: Column) -> Column:
        next_index = F.get("successors", F.element_at(path, -1))
        return F.when(next_index.isNull(), path).otherwise(
            F.concat(path, F.array(next_index))
        )

    return F.aggregate("steps", F.array(start_index), append_successor)


def _slice_index(tick: Column, slice_micros: int) -> Column:
    return F.call_function("div", tick, F.lit(slice_micros))
