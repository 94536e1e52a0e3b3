"""Tests that evaluate models on held-out data and check for data leakage."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapweave import DateWindow, TicketData
from tapweave.identity.patterns import candidate_pairs, link_by_travel_pattern
from tapweave.models import queries
from tapweave.models.anomalies import score_unusual_tickets
from tapweave.models.forecast import forecast_station_entries
from tapweave.models.lapse import lapse_probabilities
from tapweave.models.link_probability import link_probabilities
from tapweave.models.segments import SHARES, usage_segments
from tests.comparison import sample_dir, fetch_sql_rows
from tests.rows import (
    goods,
    make_type_mapping,
    make_subway_passage,
    make_surface_pass,
    make_ticket_data,
)

NEW_YEARS_EVE = date(2025, 12, 31)
MARCH_FIRST = date(2026, 3, 1)
JANUARY = DateWindow(date(2026, 1, 1), date(2026, 1, 28))


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_dir("sf0.1")


def area_under_roc(scores: list[float], labels: list[int]) -> float:
    ranks = pd.Series(scores).rank()
    is_positive = np.array(labels, dtype=bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def collect_as_dict(df) -> dict:
    return {row[:-1]: row[-1] for row in df.collect()}


def test_link_probabilities_predict_held_out_review_labels(spark, folder):
    probs = collect_as_dict(queries.link_probability_model(spark, folder))
    candidates_sql = """
        SELECT DISTINCT crd_no, gd_id FROM (SELECT DISTINCT crd_no, gd_id FROM subway_passages)
        JOIN ticket_type_map m ON subway_ticket_type_id = gd_id AND m.day = DATE '9999-12-31'
        JOIN surface_passes ON ticket_code = crd_no AND ticket_type = public_ticket_type_nm"""
    assert probs.keys() == set(fetch_sql_rows(folder, candidates_sql))
    holdout_sql = """SELECT ticket_num, ticket_type_id, same_ticket FROM link_reviews
               WHERE reviewed_dt >= DATE '2026-03-01' AND same_ticket IN (0, 1)"""
    examples = [
        (probs[row[:2]], row[2])
        for row in fetch_sql_rows(folder, holdout_sql)
        if row[:2] in probs
    ]
    scores, labels = zip(*examples, strict=True)
    assert area_under_roc(scores, labels) >= 0.9
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_lapse_probabilities_predict_january_lapses(spark, folder):
    probs = collect_as_dict(queries.ticket_lapse_model(spark, folder))
    outcomes = fetch_sql_rows(
        folder,
        """SELECT number, NOT bool_or(day BETWEEN DATE '2026-01-01' AND DATE '2026-01-30')
           FROM (SELECT crd_no AS number, day FROM subway_passages
                 UNION SELECT ticket_code, day FROM surface_passes)
           WHERE number IS NOT NULL GROUP BY number
           HAVING bool_or(day BETWEEN DATE '2025-12-02' AND DATE '2025-12-31')""",
    )
    assert len(probs) == len(outcomes)
    scores, labels = zip(
        *((probs[(number,)], lapsed) for number, lapsed in outcomes), strict=True
    )
    assert area_under_roc(scores, labels) >= 0.78
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    counts_sql = "SELECT station_id, day, count(DISTINCT psg_id) FROM subway_passages GROUP BY ALL"
    entries = Counter({row[:2]: row[2] for row in fetch_sql_rows(folder, counts_sql)})
    forecast = collect_as_dict(queries.station_load_forecast(spark, folder))
    stations = {
        s for s, day in entries if s is not None and day and day <= NEW_YEARS_EVE
    }
    assert forecast.keys() == {
        (station, day) for station in stations for day in JANUARY.days()
    }
    model_error = baseline_error = 0
    for (station, day), predicted in forecast.items():
        same_weekday = NEW_YEARS_EVE - timedelta((NEW_YEARS_EVE - day).days % 7)
        model_error += (predicted - entries[station, day]) ** 2
        baseline_error += (entries[station, same_weekday] - entries[station, day]) ** 2
    assert model_error <= 0.8 * baseline_error


def test_segments_have_low_within_cluster_variance(spark, folder):
    pdf = queries.ticket_usage_segments(spark, folder).toPandas()
    points = pdf[SHARES].to_numpy()
    centroids = pdf.groupby("segment")[SHARES].mean().to_numpy()
    sq_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert sorted(set(pdf.segment)) == [0, 1, 2, 3] and pdf.rides.min() >= 10
    assert (sq_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_time_of_day_and_weekend_shares_match_sql(spark, odd_data, odd_dir):
    hour_ranges = (
        "BETWEEN 5 AND 9",
        "BETWEEN 10 AND 15",
        "BETWEEN 16 AND 19",
        "NOT BETWEEN 5 AND 19",
    )
    conditions = [
        *(f"hour(moment) {span}" for span in hour_ranges),
        "isodow(moment) > 5",
    ]
    sql = f"""
        SELECT number, count(*), {", ".join(f"avg(({cond})::INTEGER)" for cond in conditions)}
        FROM (SELECT 1, crd_no AS number, psg_date AS moment FROM subway_passages
              UNION SELECT 2, ticket_code, pass_datetime FROM surface_passes)
        WHERE number IS NOT NULL AND moment IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1"""
    actual = usage_segments(odd_data).drop("segment").orderBy("ticket_num").collect()
    assert actual and np.array(actual) == pytest.approx(
        np.array(fetch_sql_rows(odd_dir, sql))
    )


def test_held_out_rows_do_not_leak_into_predictions(odd_data):
    train_data = odd_data.where(F.col("day") <= NEW_YEARS_EVE)
    train_reviews_df = odd_data.table("link_reviews").where(
        F.col("reviewed_dt") < MARCH_FIRST
    )
    models = [
        (lambda data: lapse_probabilities(data, NEW_YEARS_EVE), train_data),
        (lambda data: forecast_station_entries(data, JANUARY), train_data),
        (
            lambda data: link_probabilities(data, MARCH_FIRST),
            odd_data.replacing({"link_reviews": train_reviews_df}),
        ),
    ]
    for model, data_without_holdout in models:
        predictions = collect_as_dict(model(odd_data))
        assert predictions and all(
            0 <= value < float("inf") for value in predictions.values()
        )
        assert collect_as_dict(model(data_without_holdout)) == pytest.approx(
            predictions, abs=1e-6
        )


def test_models_handle_insufficient_training_data(spark):
    timestamps = [f"2025-12-{day} 08:00" for day in range(10, 20)]
    data = make_ticket_data(
        spark,
        subway_passages=[
            make_subway_passage(number, ts) for number in (1, 2) for ts in timestamps
        ],
        surface_passes=[make_surface_pass(1, None)],
    )
    assert collect_as_dict(link_probabilities(data, MARCH_FIRST)) == {(1, 1): 0.5}
    assert collect_as_dict(lapse_probabilities(data, NEW_YEARS_EVE)) == {
        (1,): 0.5,
        (2,): 0.5,
    }
    assert [row.segment for row in usage_segments(data).collect()] == [0, 0]
    assert usage_segments(make_ticket_data(spark)).isEmpty()


def test_ticket_used_every_hour_has_highest_anomaly_score(spark):
    days = [datetime(2025, 3, day) for day in range(1, 11)]
    hours = {number: [8, 18][: 1 + number % 2] for number in range(30)} | {
        99: range(24)
    }
    rides = [
        (n, str(day + timedelta(hours=h)))
        for n in hours
        for day in days
        for h in hours[n]
    ]
    data = make_ticket_data(
        spark,
        subway_passages=[make_subway_passage(*ride) for ride in rides],
        surface_passes=[make_surface_pass(*ride) for ride in rides],
    )
    first, second, *_ = score_unusual_tickets(data).orderBy(F.desc("score")).collect()
    assert (first.ticket_num, first.reason) == (99, "high_rides_per_day")
    assert first.score > 3 * second.score


def test_anomaly_scores_vary_smoothly_with_peer_group_size(spark):
    group_sizes = {1: 400, 18: 18, 19: 19, 20: 20, 21: 21}
    rides = [
        (1000 * type_id + n, f"2025-03-01 {hour:02}:00", type_id)
        for type_id, size in group_sizes.items()
        for n in range(size)
        for hour in range(8, 9 if type_id == 1 else 14)
    ]
    data = make_ticket_data(
        spark,
        subway_passages=[
            make_subway_passage(number, ts, gd_id=type_id)
            for number, ts, type_id in rides
        ],
        surface_passes=[make_surface_pass(number, ts) for number, ts, _ in rides],
        ticket_goods=[goods(type_id, "Basic") for type_id in group_sizes],
        ticket_type_map=[make_type_mapping(type_id, "Day") for type_id in group_sizes],
    )
    scores = dict(score_unusual_tickets(data).select("peers", "score").collect())
    assert all(0.95 < scores[peers + 1] / scores[peers] < 1 for peers in (18, 19, 20))


@pytest.mark.parametrize("calendar_days", [20, 300])
def test_pattern_linking_distinguishes_riders_in_same_rush_hour(spark, calendar_days):
    rng, passages, passes = random.Random(1), [], []
    for rider in range(210):
        code = rider + 1000 * (rider < 200)
        for day in rng.sample(range(calendar_days), 20):
            boarded_at = datetime(2025, 1, 1, 8) + timedelta(day, rng.randrange(3600))
            passes.append(make_surface_pass(code, str(boarded_at)))
            passages.append(
                make_subway_passage(
                    rider, str(boarded_at + timedelta(0, rng.randint(300, 1200)))
                )
            )
    data = make_ticket_data(spark, subway_passages=passages, surface_passes=passes)
    links = link_by_travel_pattern(data).collect()
    is_correct = [row.ticket_code == row.ticket_num + 1000 for row in links]
    assert sum(is_correct) >= 160 and np.mean(is_correct) >= 0.9

    extra_cols = {"station_id": F.lit(1), "days_used": F.lit(20)}
    entries_df = data.subway.withColumns(extra_cols)
    boardings_df = data.typed_surface.withColumns(extra_cols)
    assert candidate_pairs(entries_df, boardings_df).count() <= 2 * 210


def test_pattern_linking_matches_brute_force_when_riders_skip_the_bus(spark):
    rng = np.random.default_rng(1)
    n_riders = 300
    n_days = 20
    boarding_times = np.arange(n_days) * 5 * 1440 + rng.integers(
        60, size=(n_riders, n_days)
    )
    entry_times = boarding_times + rng.integers(3, 31, size=boarding_times.shape)
    took_bus = rng.random(boarding_times.shape) < 0.7

    def to_timestamp(minute: int) -> str:
        return str(datetime(2025, 1, 1, 8) + timedelta(minutes=int(minute)))

    passages = [
        make_subway_passage(n, to_timestamp(minute))
        for n in range(n_riders)
        for minute in entry_times[n]
    ]
    passes = [
        make_surface_pass(n + 1000, to_timestamp(m))
        for n in range(n_riders)
        for m in boarding_times[n, took_bus[n]]
    ]
    data = make_ticket_data(
        spark,
        subway_passages=[
            *passages,
            *passages[:50],
            make_subway_passage(5000, to_timestamp(10)),
        ],
        surface_passes=[
            *passes,
            *passes[:50],
            make_surface_pass(5000, to_timestamp(0)),
        ],
    )
    gap_minutes = entry_times[:, None] - boarding_times
    transfers = ((gap_minutes >= 3) & (gap_minutes <= 30) & took_bus).sum(axis=2)
    scores = transfers / np.sqrt(n_days + took_bus.sum(axis=1))
    expected = [
        (ticket, code + 1000, transfers[ticket, code])
        for ticket, code in enumerate(scores.argmax(axis=1))
        if scores[:, code].argmax() == ticket and took_bus[code].mean() >= 0.3
    ]
    links_df = link_by_travel_pattern(data).select(
        "ticket_num", "ticket_code", "transfer_days"
    )
    assert sorted(links_df.collect()) == expected
    assert sum(code == ticket + 1000 for ticket, code, _ in expected) == 263


def test_pattern_linking_recovers_tickets_with_masked_codes(spark, folder):
    data = TicketData.from_folder(spark, folder)
    offset = 10**12
    code = F.col("ticket_code")
    masked_code = F.when(F.xxhash64(code) % 5 == 0, code + offset).otherwise(code)
    passes_df = data.table("surface_passes").withColumn("ticket_code", masked_code)
    links = link_by_travel_pattern(
        data.replacing({"surface_passes": passes_df})
    ).collect()
    is_correct = [
        row.ticket_code - offset == row.ticket_num
        for row in links
        if row.ticket_code > offset
    ]
    assert sum(is_correct) >= 100 and np.mean(is_correct) >= 0.9
