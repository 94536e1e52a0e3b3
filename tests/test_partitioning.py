"""Tests that stages sorting or grouping all rides scale task count, not task size, with input."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave import TicketData
from tapweave.identity.chips import link_with_recovered_chips
from tapweave.models.anomalies import _linked_tickets
from tapweave.operators.partitioning import spread_by
from tapweave.operators.sequences import number_events
from tapweave.rides.activity import weekday_hour_profile
from tapweave.rides.destinations import station_pair_trips
from tapweave.rides.journeys import group_journeys, ride_timeline
from tapweave.rides.ridership import daily_ridership
from tapweave.rides.transfers import stop_flows
from tapweave.session import session_options
from tests.rows import make_ticket_data

ROWS_PER_CORE = 11_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr("tapweave.operators.partitioning.STORED_BYTES_PER_TASK", 80_000)


def generate_synthetic_feeds(spark: SparkSession, scale: int) -> TicketData:
    rides_df = spark.range(
        scale * ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    ts = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01')"
    number = "if(id % 10 = 0, 0, id % 99991)"
    chip = "nullif(string(id % 3), '0')"
    subway_exprs = [
        f"{number} crd_no",
        "1L gd_id",
        f"{chip} hash_ticket_uid",
        "id % 7 station_id",
    ]
    surface_exprs = [
        f"{number} ticket_code",
        "'Day' ticket_type",
        "string(id % 5) route_no",
    ]
    passages_df = rides_df.selectExpr(
        *subway_exprs, f"{ts} psg_date", f"date({ts}) `day`"
    )
    passes_df = rides_df.selectExpr(
        *surface_exprs, f"{ts} pass_datetime", f"date({ts}) `day`"
    )
    return make_ticket_data(spark).replacing(
        {"subway_passages": passages_df, "surface_passes": passes_df}
    )


def assert_tasks_scale_with_input(
    spark: SparkSession, job: Callable[[TicketData], DataFrame], *trailing_keys: str
) -> None:
    """Assert that 3x the input at least doubles the partitions of a shuffle ending in each key."""
    small_plan, large_plan = (
        job(generate_synthetic_feeds(spark, scale))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        for scale in (1, 3)
    )
    for key in trailing_keys:
        shuffle_re = re.compile(rf"Exchange hashpartitioning\(.*\b{key}#\w+, (\d+)\)")
        small_count, large_count = (
            max(map(int, shuffle_re.findall(plan))) for plan in (small_plan, large_plan)
        )
        assert large_count >= 2 * small_count


def measure_last_stage_memory(df: DataFrame) -> int:
    """Execute the plan and sum the peak memory of the operators after its main input's shuffle."""
    with session_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df._jdf.queryExecution().toRdd().count()
    total = 0
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        if node.metrics().contains("peakMemory"):
            total += node.metrics().apply("peakMemory").value()
        node = node.children().head()
    return total


def test_group_journeys_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, group_journeys, "ticket_type_id")


def test_stop_flows_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, stop_flows, "slice")


def test_ride_timeline_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, ride_timeline, "slice")


def test_number_events_peak_memory_is_close_to_single_sort(spark):
    events_df = generate_synthetic_feeds(spark, 1).feeds.select(
        "ticket_num", "moment", "feed"
    )
    numbered_df = number_events(events_df, ["ticket_num"], F.col("ticket_num") == 0)
    sorted_df = spread_by(events_df, ["ticket_num"]).sortWithinPartitions("moment")
    assert measure_last_stage_memory(numbered_df) < 1.5 * measure_last_stage_memory(
        sorted_df
    )


def test_station_pair_trips_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, station_pair_trips, "slice", "ticket_num")


def test_chip_recovery_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, link_with_recovered_chips, "slice")


def test_anomaly_day_count_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, _linked_tickets, "day")


def test_weekday_hour_profile_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, weekday_hour_profile, "ticket_num")


def test_daily_ridership_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, daily_ridership, "day", "slice")
