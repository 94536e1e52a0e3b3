"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave import DateWindow, TicketData, link_tickets
from tapweave.identity.chips import link_with_recovered_chips, recover_missing_chips
from tapweave.plans.evidence import count_pairs
from tapweave.plans.passages import passages_with_figures
from tapweave.plans.windows import link_by_window
from tapweave.reports import REPORTS_WITHIN_WINDOW
from tapweave.rides.destinations import station_pair_trips
from tapweave.rides.journeys import group_journeys, ride_timeline
from tapweave.rides.taps import drop_second_taps
from tapweave.rides.transfers import transfers_to_surface
from tapweave.schemas import SURFACE_PASSES_SCHEMA
from tapweave.session import session_options
from tapweave.sinks.table import PartitionedTable
from tests.comparison import sample_dir
from tests.rows import make_ticket_data

YEAR = DateWindow.year(2025)
HOT_KEY_ROWS = 200_000
NUM_TASKS = 8

# These reports materialize intermediate results, so their final plan is not representative.
MULTI_STEP_REPORTS = {"identity-groups", "pattern-links", "segments", "stop-ranks"}


def get_physical_plan(df: DataFrame) -> str:
    with session_options(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def find_feed_scans(df: DataFrame) -> list[str]:
    return re.findall(
        r"FileScan.*(?:subway_passages|surface_passes).*", get_physical_plan(df)
    )


@pytest.fixture(scope="module")
def one_busy_ticket(spark) -> TicketData:
    """Hot-key data: one paper ticket used on both networks every two minutes for most of a year."""
    ts = F.lit("2025-01-01").cast("timestamp_ntz") + F.lit(
        timedelta(minutes=2)
    ) * F.col("id")
    rides_df = spark.range(HOT_KEY_ROWS).withColumns({"at": ts, "day": ts.cast("date")})
    ticket_exprs = ["string(NULL) AS hash_ticket_uid", "1L AS crd_no", "1L AS gd_id"]
    passages_df = rides_df.selectExpr(
        "id AS psg_id", *ticket_exprs, "at AS psg_date", "1L station_id", "day"
    )
    passes_df = rides_df.selectExpr(
        "1L ticket_code", "'Day' ticket_type", "at pass_datetime", "day"
    )
    return make_ticket_data(spark).replacing(
        {"subway_passages": passages_df, "surface_passes": passes_df}
    )


def test_link_scans_each_feed_once_with_column_pruning_and_predicate_pushdown(odd_data):
    for links_df in (
        link_tickets(odd_data.within(YEAR)),
        link_by_window(odd_data, [YEAR, YEAR]),
    ):
        subway_scan, surface_scan = find_feed_scans(links_df)
        expected_fields = "hash_ticket_uid:string,crd_no:bigint,gd_id:bigint,psg_date"
        assert f"ReadSchema: struct<{expected_fields}" in subway_scan
        assert "gate_note" not in subway_scan and "route_no" not in surface_scan
        for scan in (subway_scan, surface_scan):
            assert (
                "GreaterThanOrEqual(day,2025-01-01), LessThanOrEqual(day,2025-12-31)"
                in scan
            )
        assert "Window" not in get_physical_plan(links_df)


@pytest.mark.parametrize(
    "job",
    [
        group_journeys,
        link_with_recovered_chips,
        recover_missing_chips,
        ride_timeline,
        station_pair_trips,
    ],
)
def test_hot_key_handling_adds_at_most_one_scan_per_feed(spark, job):
    scans = find_feed_scans(job(TicketData.from_folder(spark, sample_dir("sf0.1"))))
    assert sum("subway_passages" in scan for scan in scans) == 2
    assert sum("surface_passes" in scan for scan in scans) <= 2


def test_link_metrics_are_materialized_before_join(odd_data):
    enriched_df = passages_with_figures(odd_data)
    assert len(
        find_feed_scans(enriched_df)
    ) == 1 and "Aggregate" not in get_physical_plan(enriched_df)


def test_date_window_prunes_day_partitions(spark, odd_data, tmp_path):
    feed = PartitionedTable.open(spark, str(tmp_path / "feed"), SURFACE_PASSES_SCHEMA)
    data = odd_data.replacing({"surface_passes": feed.read()})
    assert re.search(
        r"PartitionFilters: \[.*day#\d+ >= 2025",
        get_physical_plan(data.within(YEAR).surface),
    )


@pytest.mark.parametrize(
    "name", sorted(REPORTS_WITHIN_WINDOW.keys() - MULTI_STEP_REPORTS)
)
def test_reports_avoid_cross_joins_and_python_udfs(odd_data, name):
    plan = get_physical_plan(REPORTS_WITHIN_WINDOW[name](odd_data))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)


def test_hot_key_is_counted_without_join_explosion(one_busy_ticket):
    assert link_tickets(one_busy_ticket).first().relation_cnt == 2 * HOT_KEY_ROWS
    assert count_pairs(one_busy_ticket).first().pairs == HOT_KEY_ROWS**2


@pytest.mark.parametrize(
    "job",
    [
        drop_second_taps,
        passages_with_figures,
        recover_missing_chips,
        ride_timeline,
        transfers_to_surface,
    ],
)
def test_hot_key_does_not_skew_partitions(spark, one_busy_ticket, job):
    shuffle_only_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
    }
    with session_options(spark, shuffle_only_conf):
        partition_counts_df = (
            job(one_busy_ticket).groupBy(F.spark_partition_id()).count()
        )
        sizes = [row["count"] for row in partition_counts_df.collect()]
    assert max(sizes) <= 2.5 * sum(sizes) / NUM_TASKS
