"""Test sketch estimates and sampling against exact counts."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tapweave import DateWindow, TicketData
from tapweave.sharing.copies import write_ticket_sample
from tapweave.sharing.queries import consistent_ticket_sample
from tapweave.sketches import queries
from tapweave.sketches.distinct_numbers import (
    estimate_active_tickets,
    store_daily_sketches,
)
from tests.comparison import assert_rows_equal, sample_dir, fetch_sql_rows

FEEDS_SUBQUERY = """(
    SELECT 'subway' AS feed, crd_no AS number, psg_date AS moment, load_dttm, day
    FROM subway_passages
    UNION ALL SELECT 'surface', ticket_code, pass_datetime, load_dttm, day FROM surface_passes)"""


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else sample_dir(request.param)


def read_rows_with_ticket_number(data_dir: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir,
        f"SELECT feed, day, number FROM {FEEDS_SUBQUERY} WHERE number IS NOT NULL",
    )


def monthly_counts(data_dir: str) -> dict[tuple, Counter]:
    counts = defaultdict(Counter)
    for feed, day, ticket_num in read_rows_with_ticket_number(data_dir):
        if day:
            counts[feed, day.replace(day=1)][ticket_num] += 1
    return counts


def test_active_ticket_estimates_are_within_tolerance(spark, folder):
    tickets_by_period = defaultdict(set)
    for feed, day, ticket_num in {
        row for row in read_rows_with_ticket_number(folder) if row[1]
    }:
        monday = day - timedelta(day.weekday())
        period_starts = {
            "week": monday,
            "month": day.replace(day=1),
            "year": date(day.year, 1, 1),
        }
        for period in period_starts.items():
            tickets_by_period[feed, *period].add(ticket_num)
            tickets_by_period["either", *period].add(ticket_num)
    rows = queries.approx_active_tickets(spark, folder).collect()
    estimates = {row[:3]: row.cards for row in rows}
    exact = {period: len(tickets) for period, tickets in tickets_by_period.items()}
    assert estimates == pytest.approx(exact, rel=0.05, abs=3)


def test_incremental_sketches_match_full_computation(
    spark, odd_data, odd_dir, tmp_path
):
    for window in (
        DateWindow.ending(date(2025, 1, 5)),
        DateWindow(date(2025, 1, 2), date.max),
    ):
        sketches_df = store_daily_sketches(
            odd_data.within(window), str(tmp_path / "sketches")
        )
    expected = queries.approx_active_tickets(spark, odd_dir).collect()
    assert_rows_equal(estimate_active_tickets(sketches_df), expected)


def test_feed_overlap_is_within_tolerance_for_all_month_pairs(spark, folder):
    exact_counts = monthly_counts(folder)
    overlaps = queries.approx_feed_overlap(spark, folder).collect()
    assert len(overlaps) == math.prod(
        Counter(feed for feed, _ in exact_counts).values()
    )
    for row in overlaps:
        subway = exact_counts["subway", row.subway_month].keys()
        surface = exact_counts["surface", row.surface_month].keys()
        assert row[2:4] == pytest.approx((len(subway), len(surface)), rel=0.05, abs=3)
        assert abs(row.shared_cards - len(subway & surface)) <= max(
            3, 0.05 * len(subway | surface)
        )


def test_finds_all_heavy_hitters(spark, folder):
    exact_counts = monthly_counts(folder)
    heavy_hitters = {
        row[:3]: row for row in queries.approx_heavy_tickets(spark, folder).collect()
    }
    for month, counts in exact_counts.items():
        total = counts.total()
        assert all(
            (*month, ticket_num) in heavy_hitters
            for ticket_num, n in counts.items()
            if n >= total / 200
        )
    for (feed, month, ticket_num), row in heavy_hitters.items():
        exact_count = exact_counts[feed, month][ticket_num]
        assert row.group_rows == exact_counts[feed, month].total()
        assert exact_count >= 0.004 * row.group_rows
        assert abs(row.estimated_rows - exact_count) <= 0.001 * row.group_rows


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark, tmp_path):
    """Each feed has 270,000 rare tickets (half shared) and ten heavy hitters at 1% of rows each."""
    feeds = {
        "subway_passages": ("crd_no", 0),
        "surface_passes": ("ticket_code", 150_000),
    }
    for alias, (column, start) in feeds.items():
        ticket_expr = f"if(id % 100 < 10, -1 - id % 100, id) AS {column}"
        df = spark.range(start, start + 300_000).selectExpr(
            ticket_expr, "DATE '2025-03-05' AS day"
        )
        df.write.parquet(str(tmp_path / f"{alias}.parquet"))
    (overlap,) = queries.approx_feed_overlap(spark, str(tmp_path)).collect()
    assert overlap[2:5] == pytest.approx((270_010, 270_010, 135_010), rel=0.05)
    assert overlap[2] != 270_010
    heavy_hitters = queries.approx_heavy_tickets(spark, str(tmp_path)).collect()
    assert sorted(row[2] for row in heavy_hitters) == sorted([*range(-10, 0)] * 2)
    assert all(abs(row.estimated_rows - 3000) <= 300 for row in heavy_hitters)
    for row in queries.approx_active_tickets(spark, str(tmp_path)).collect():
        assert row.cards == pytest.approx(
            405_010 if row.feed == "either" else 270_010, rel=0.05
        )


def test_delay_quantiles_have_small_rank_error(spark, folder):
    query = f"""
        SELECT feed, date_trunc('month', day)::DATE, list(date_diff('second',
            date_trunc('second', moment), date_trunc('second', load_dttm)))
        FROM {FEEDS_SUBQUERY} WHERE moment IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
    delays = {row[:2]: row[2] for row in fetch_sql_rows(folder, query)}
    quantiles = queries.approx_load_delay_quantiles(spark, folder).collect()
    assert {row[:2]: row.row_cnt for row in quantiles} == {
        k: len(v) for k, v in delays.items()
    }
    for row in quantiles:
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert (
                sum(delay < value for delay in delays[row[:2]]) / row.row_cnt
                <= quantile + 0.002
            )
            assert (
                sum(delay <= value for delay in delays[row[:2]]) / row.row_cnt
                >= quantile - 0.002
            )


def test_sample_keeps_all_rows_for_sampled_tickets(spark, folder):
    row_counts = Counter(
        (ticket_num, feed)
        for feed, _, ticket_num in read_rows_with_ticket_number(folder)
    )
    ticket_count = len({ticket_num for ticket_num, _ in row_counts})
    sample = consistent_ticket_sample(spark, folder).collect()
    assert abs(len(sample) - ticket_count / 10) <= 1.5 * math.sqrt(ticket_count) + 1
    for ticket_num, subway_rows, surface_rows in sample:
        assert (subway_rows, surface_rows) == (
            row_counts[ticket_num, "subway"],
            row_counts[ticket_num, "surface"],
        )


def test_sampling_depends_only_on_ticket_number_and_seed(odd_data, tmp_path):
    def sample_tickets(data: TicketData, seed: int, dir_name: str) -> set[int]:
        sample = write_ticket_sample(data, 0.5, seed, str(tmp_path / dir_name))
        assert (
            sample.table("subway_passages").schema
            == data.table("subway_passages").schema
        )
        return {
            ticket_num for (ticket_num,) in sample.feeds.select("ticket_num").collect()
        }

    baseline = sample_tickets(odd_data, 1, "all")
    assert (
        sample_tickets(odd_data.where(F.col("day") > "2025-12-01"), 1, "recent")
        <= baseline
    )
    assert sample_tickets(odd_data, 2, "other") != baseline
