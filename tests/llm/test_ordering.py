"""Tests for distributed lag/lead and prefix sums against a locally sorted reference."""

import random

import pytest
from pyspark.sql import functions as F

from tapweave.llm.ordering import (
    range_partition_by_key,
    key_range_window,
    previous_row_value,
    with_exclusive_prefix_sum,
)
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("count", [1, 2, 700])
@pytest.mark.parametrize("ring", [False, True])
def test_lag_and_lead_match_global_sort_order(spark, count, ring):
    rng = random.Random(count)
    keys = [None, *sorted(rng.randrange(-(2**63), 2**63) for _ in range(count - 1))]
    df = spark.createDataFrame(
        [(key, str(key)) for key in keys], "key long, name string"
    )
    actual = range_partition_by_key(df, ["key"], ring).select(
        "borrowed",
        previous_row_value(F.col("name")),
        "name",
        F.lead("name").over(key_range_window()),
    )
    names = [str(key) for key in keys]
    padded = [names[-1], *names, names[0]] if ring else [None, *names, None]
    assert_rows_equal(
        actual.where("borrowed = 0").drop("borrowed"), zip(padded, names, padded[2:])
    )


def test_skewed_key_is_spread_across_range_partitions(spark):
    df = spark.range(20_000).withColumn("host", F.when(F.col("id") % 10 > 0, "large"))
    range_counts = (
        range_partition_by_key(df, ["host", "id"]).groupBy("key_range").count()
    )
    sizes = [row["count"] for row in range_counts.collect()]
    assert len(sizes) == 4 and max(sizes) < 8000


def test_prefix_sum_accumulates_across_buckets(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 3)
    sums = with_exclusive_prefix_sum(
        df, "group", F.floor(F.col("id") / 7), ["id"], F.col("id"), "sum"
    )
    assert_rows_equal(
        sums.select("id", "sum"), [(n, sum(range(n % 3, n, 3))) for n in range(100)]
    )
