"""Tests that time-sliced operators match a single pass over all events of each key.

Slices are kept short so that throttle intervals, gaps and tolerances cross many slice boundaries.
Results must not depend on which keys are treated as hot keys.
"""

import random
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import MICROSECOND, timestamp_literal
from tapweave.operators.as_of import join_latest_before, join_nearest_value
from tapweave.operators.sequences import merge_intervals, number_events
from tapweave.operators.slices import HOT_KEY_ROW_THRESHOLD, find_hot_keys
from tapweave.operators.thinning import throttle_events
from tests.comparison import assert_rows_equal

START = datetime(2025, 3, 9, 1, 50)
MINUTE = timedelta(minutes=1)
parametrize_slice_length = pytest.mark.parametrize("slice_length", [MINUTE, 7 * MINUTE])
parametrize_hot_keys = pytest.mark.parametrize(
    "busy", ["true", "key IN (1, 3)", "false"]
)


def generate_events(seed: int) -> list[tuple]:
    """Generate distinct events for four keys: near-continuous, dense, sparse and single-event."""
    rng = random.Random(seed)
    counts_by_key = {1: 900, 2: 120, 3: 12, 10 + seed: 1}
    events = {
        (key, START + timedelta(seconds=5 * rng.randrange(720)), rng.choice("ab"))
        for key, count in counts_by_key.items()
        for _ in range(count)
    }
    return sorted(events)


def create_events_df(spark, events: list[tuple]) -> DataFrame:
    return spark.createDataFrame(events, "key int, moment timestamp_ntz, label string")


def group_by_key(events: list[tuple]) -> dict[int, list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in sorted(events):
        groups[key].append(tuple(rest))
    return groups


def thinned(events: Iterable[tuple], min_interval: timedelta) -> list[list]:
    retained_events = []
    for key, ts in events:
        if (
            retained_events
            and retained_events[-1][0] == key
            and ts - retained_events[-1][1] < min_interval
        ):
            retained_events[-1][2] += 1
        else:
            retained_events.append([key, ts, 0])
    return retained_events


def test_find_hot_keys_matches_only_high_frequency_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN NULL ELSE id DIV 100 END AS key"
    skewed_df = spark.range(9 * HOT_KEY_ROW_THRESHOLD).selectExpr(key_expr)
    assert_rows_equal(
        skewed_df.where(find_hot_keys(skewed_df, "key")).distinct(), [(-7,)]
    )
    uniform_df = skewed_df.where("key >= 0")
    assert (
        uniform_df.where(~find_hot_keys(uniform_df, "key")).count()
        == 3 * HOT_KEY_ROW_THRESHOLD
    )


@parametrize_slice_length
def test_as_of_join_matches_latest_event_within_tolerance(spark, slice_length):
    probes = generate_events(1)
    events = generate_events(2)
    tolerance = 3 * MINUTE
    expected = []
    for key, ts, label in probes:
        candidates = [
            e
            for e in group_by_key(events)[key]
            if timedelta(0) <= ts - e[0] <= tolerance
        ]
        if candidates:
            expected.append(
                (key, ts, label, min(candidates, key=lambda e: (ts - e[0], e[1])))
            )
    joined_df = join_latest_before(
        create_events_df(spark, probes),
        create_events_df(spark, events * 2),
        ["key"],
        tolerance,
        slice_length,
    )
    assert_rows_equal(joined_df, expected)


@parametrize_slice_length
@parametrize_hot_keys
def test_as_of_join_matches_nearest_event(spark, slice_length, busy):
    probes = generate_events(3)
    events = generate_events(4)
    candidates = group_by_key(events)
    expected = {
        (key, ts, min(candidates[key], key=lambda e: (abs(e[0] - ts), e), default=None))
        for key, ts, _ in probes
    }
    events_df = create_events_df(
        spark, ([(key, ts, None) for key, ts, _ in probes] + events) * 2
    )
    assert_rows_equal(
        join_nearest_value(events_df, ["key"], "label", F.expr(busy), slice_length),
        expected,
    )


@parametrize_slice_length
@parametrize_hot_keys
def test_events_are_numbered_across_slices(spark, slice_length, busy):
    events = generate_events(5)
    expected = [
        (key, *event, n + 1, history[n - 1] if n else None)
        for key, history in group_by_key(events).items()
        for n, event in enumerate(history)
    ]
    args = (create_events_df(spark, events * 2), ["key"], F.expr(busy))
    assert_rows_equal(number_events(*args, slice_length=slice_length), expected)
    marked_df = create_events_df(
        spark, events + [(key, None, "mark") for key in (1, 2, 99)]
    )
    numbered_df = number_events(
        marked_df, *args[1:], F.col("label") == "mark", slice_length
    )
    assert_rows_equal(numbered_df, [row for row in expected if row[0] <= 2])


@parametrize_slice_length
@parametrize_hot_keys
def test_intervals_merge_across_slices(spark, slice_length, busy):
    events = generate_events(6)
    max_gap = MINUTE
    durations = {"a": timedelta(0), "b": 2 * MINUTE}
    expected = []
    for key, ts, label in events:
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= max_gap:
            _, start, end, ride_count = expected.pop()
            expected.append(
                (key, start, max(end, ts + durations[label]), ride_count + 1)
            )
        else:
            expected.append((key, ts, ts + durations[label], 1))
    intervals_df = spark.createDataFrame(
        [(key, ts, ts + durations[label]) for key, ts, label in events],
        "key int, started_at timestamp_ntz, ended_at timestamp_ntz",
    ).withColumn("rides", F.lit(1))
    assert_rows_equal(
        merge_intervals(
            intervals_df, ["key"], max_gap, ["rides"], F.expr(busy), slice_length
        ),
        expected,
    )


@parametrize_slice_length
@pytest.mark.parametrize("wait", [timedelta(seconds=25), MINUTE])
def test_throttling_across_slices_matches_single_pass(spark, slice_length, wait):
    events = generate_events(7)
    expected = thinned(sorted({event[:2] for event in events}), wait)
    assert_rows_equal(
        throttle_events(create_events_df(spark, events), ["key"], wait, slice_length),
        expected,
    )


def test_throttling_handles_million_events_for_one_key_in_six_hours(spark):
    offset_micros = F.col("id") * 21_600 + F.col("id") * F.col("id") % 21_599
    event_time = timestamp_literal(START) + F.lit(MICROSECOND) * offset_micros
    events_df = spark.range(10**6).select(
        F.lit(1).alias("key"), event_time.alias("moment")
    )
    events = (
        (1, START + MICROSECOND * (n * 21_600 + n * n % 21_599)) for n in range(10**6)
    )
    assert_rows_equal(
        throttle_events(events_df, ["key"], MINUTE), thinned(events, MINUTE)
    )


def test_throttling_rejects_interval_longer_than_slice(spark):
    with pytest.raises(ValueError, match="the wait must be"):
        throttle_events(create_events_df(spark, []), ["key"], 2 * MINUTE, MINUTE)
