"""Test joins and graph algorithms against brute-force reference results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tapweave.operators.graphs import find_connected_components, page_rank
from tapweave.operators.joins import (
    as_lookup,
    broadcast_if_small,
    join_summary_salted,
    join_null_safe,
)
from tapweave.rides.transfers import rank_stops
from tests.comparison import assert_rows_equal, fetch_sql_rows


def has_broadcast_hint(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def reference_page_rank(
    weights: dict[tuple, int], iterations: int, damping: float
) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        next_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for (source, target), weight in weights.items():
            next_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = next_scores
    return scores


@pytest.mark.parametrize("prepare", [broadcast_if_small, as_lookup])
def test_broadcasts_only_when_size_is_known_and_within_limit(spark, odd_data, prepare):
    goods_df = odd_data.table("ticket_goods")
    assert has_broadcast_hint(prepare(goods_df))
    assert not has_broadcast_hint(prepare(goods_df, limit_bytes=100))
    assert not has_broadcast_hint(
        prepare(spark.createDataFrame([(1,)], "unknown_size int"))
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [(None, "a"), (1, "b"), (2, "c")], "key int, left string"
    )
    right_df = spark.createDataFrame([(None, "x"), (1, "y")], "key int, right string")
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["key"]), [(None, "a", "x"), (1, "b", "y")]
    )
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["key"], "left_anti"), [(2, "c")]
    )


def test_salted_join_matches_each_row_to_its_summary_once(spark):
    rows = [(None, 0)] * 50 + [(1, n) for n in range(95)] + [(2, 0), (3, 0), (3, 1)]
    df = spark.createDataFrame(rows, "key int, value int")
    counts = Counter(key for key, _ in rows)
    joined_df = join_summary_salted(
        df, df.groupBy("key").count(), ["key"], "count", rows_per_shard=10
    )
    assert_rows_equal(joined_df, [(key, value, counts[key]) for key, value in rows])


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = list(range(100, 400))
    random.Random(1).shuffle(chain)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    edges = [*pairwise(chain), *star_edges, *star_edges, (7, 7), (-3, 4), (4, -3)]
    expected = [(node, 100) for node in range(101, 400)] + [(4, -3)]
    expected += [(node, 500) for node in [*range(501, 600), 999]]
    edges_df = spark.createDataFrame(edges, "node bigint, neighbour bigint")
    assert_rows_equal(find_connected_components(edges_df), expected)


def test_page_rank_redistributes_dangling_node_scores(spark):
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "c"): 2,
        ("d", "a"): 1,
        ("b", "a"): 5,
    }
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    scores = dict(page_rank(edges_df, iterations=6, damping=0.7).collect())
    assert scores == pytest.approx(reference_page_rank(weights, 6, 0.7), rel=1e-12)
    assert page_rank(edges_df.where(F.lit(False)), iterations=1, damping=0.7).isEmpty()


def test_rank_stops_matches_page_rank_of_transition_graph(odd_data, odd_dir):
    taps = fetch_sql_rows(
        odd_dir,
        """SELECT crd_no, psg_date, 'station:' || station_id FROM subway_passages
           UNION SELECT ticket_code, pass_datetime, 'route:' || route_no FROM surface_passes""",
    )
    itineraries = defaultdict(list)
    for ticket_num, event_time, node in sorted(tap for tap in taps if None not in tap):
        itineraries[ticket_num, event_time.date()].append(node)
    transitions = (pair for nodes in itineraries.values() for pair in pairwise(nodes))
    weights = Counter(
        (source, target) for source, target in transitions if source != target
    )
    ranked = rank_stops(odd_data).collect()
    scores = {row.node: row.score for row in ranked}
    assert scores == pytest.approx(reference_page_rank(weights, 20, 0.85))
    for row in ranked:
        assert row.inflow == sum(
            weight for edge, weight in weights.items() if edge[1] == row.node
        )
