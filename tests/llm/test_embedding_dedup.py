"""Tests for embedding near-duplicate detection against a brute-force all-pairs reference."""

import numpy as np
import pytest

from tapweave.llm.embedding_dedup import EmbeddingDedup
from tapweave.llm.proximity_graph import ProximityGraph
from tapweave.llm.queries import embedding_duplicates
from tests.comparison import assert_rows_equal, sample_dir
from tests.llm.corpus import (
    brute_force_components,
    read_sample_rows,
    with_clashing_columns,
)

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return with_clashing_columns(df.repartition(3))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_test_vectors(num_bases: int, cluster_size: int) -> np.ndarray:
    """Generate random vectors, pairs straddling the threshold, a chain and a dense cluster."""
    rng = np.random.default_rng(1)
    bases = l2_normalize(rng.normal(size=(num_bases, 64)))
    chain = [bases[0]]
    for _ in range(20):
        chain.append(l2_normalize(chain[-1] + 0.035 * rng.normal(size=64)))
    neighbors = bases[2::3] + 0.045 * rng.normal(size=bases[2::3].shape)
    near_duplicates = bases[1] + 0.02 * rng.normal(size=(cluster_size, 64))
    return rng.permutation(
        l2_normalize(np.vstack([bases, chain, neighbors, near_duplicates]))
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows, strict=True)
    vectors = l2_normalize(np.array(vectors))
    labels = np.array(labels)
    adjacency = ((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)).tolist()
    components = brute_force_components(ids, lambda i, j: adjacency[i][j])
    return [
        (i, links, root, i == root)
        for i, (links, root) in zip(ids, components, strict=True)
    ]


def test_finds_injected_duplicates_within_each_label(spark):
    rows = [
        (n, vector.tolist(), n % 3 // 2)
        for n, vector in enumerate(make_test_vectors(600, 200))
    ]
    actual = EmbeddingDedup().components(embeddings(spark, rows))
    assert_rows_equal(actual.select(*RESULT_COLUMNS), brute_force(rows))


def test_small_cells_do_not_double_count_links_and_audit_reports_recall(spark):
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate(make_test_vectors(600, 300))
    ]
    rows.append((-1, rows[0][1], 1))
    actual = EmbeddingDedup(cell_size=200, audit_size=2000).components(
        embeddings(spark, rows)
    )
    actual = {row.vec_id: row for row in actual.collect()}
    expected = {i: links for i, links, _, _ in brute_force(rows)}
    assert all(actual[i].n_links <= links for i, links in expected.items())
    recall = np.mean(
        [actual[i].n_links / links for i, links in expected.items() if links]
    )
    assert recall >= 0.95
    assert actual[0].audited_recall == pytest.approx(recall, abs=0.001)


def test_search_is_widened_when_recall_is_too_low(spark, caplog):
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate(make_test_vectors(900, 0))
    ]
    dedup = EmbeddingDedup(cell_size=100, overlap=1, min_recall=1.0)
    actual = dedup.components(embeddings(spark, rows))
    assert "recall is 0.9" in caplog.text
    assert_rows_equal(actual.select(*RESULT_COLUMNS), brute_force(rows))


def test_dense_clusters_do_not_mask_missed_pairs_and_final_search_is_exact(spark):
    rng = np.random.default_rng(3)
    bases, orthogonal = l2_normalize(rng.normal(size=(2, 500, 64)))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    )
    neighbors = 0.931 * bases + np.sqrt(1 - 0.931**2) * orthogonal
    cluster = l2_normalize(rng.normal(size=64)) + 1e-4 * rng.normal(size=(40, 64))
    rows = [
        (100 * n, vector.tolist(), 0)
        for n, vector in enumerate(np.vstack([bases, neighbors]))
    ]
    dense = [
        (100 * (1000 + n), cluster[n % 40].tolist(), n // 40) for n in range(12_000)
    ]

    class NoOverlapDedup(EmbeddingDedup):
        def _split_cells(self, assignments):
            return EmbeddingDedup(cell_size=self.cell_size, overlap=1)._split_cells(
                assignments
            )

    actual = NoOverlapDedup(cell_size=200, audit_size=0).components(
        embeddings(spark, rows + dense)
    )
    assert_rows_equal(
        actual.where("vec_id < 100000").select(*RESULT_COLUMNS), brute_force(rows)
    )
    assert actual.first().audited_recall == 1


def test_recall_is_null_when_no_probe_has_links(spark):
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(np.eye(4))]
    assert (
        EmbeddingDedup().components(embeddings(spark, rows)).first().audited_recall
        is None
    )


def test_invalid_vectors_are_singletons_and_duplicates_are_linked(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [(31, [1e300, 2e300], 1), (None, [2.0, 4.0], 1)]
    linked = [(30, 3, 30, True)] * 2 + [(31, 3, 30, False), (None, 3, 30, False)]
    actual = EmbeddingDedup().components(embeddings(spark, rows))
    assert_rows_equal(actual.select(*RESULT_COLUMNS), singletons + linked)


def test_empty_input_returns_no_rows(spark):
    assert EmbeddingDedup().components(embeddings(spark, [])).count() == 0


def test_sample_data_matches_brute_force(spark):
    rows = [tuple(row.values()) for row in read_sample_rows("sf0.01", "embeddings")]
    actual = embedding_duplicates(spark, sample_dir("sf0.01"))
    assert_rows_equal(actual.select(*RESULT_COLUMNS), brute_force(rows))


def graph_recall(vectors: np.ndarray) -> float:
    retrieved = np.eye(len(vectors), dtype=bool)
    for node, neighbors in ProximityGraph(vectors, degree=16).within_range(
        0.9, beam=12
    ):
        retrieved[node, neighbors] = True
    return retrieved[vectors @ vectors.T >= 0.93].mean()


def test_range_search_has_high_recall_in_full_cell():
    assert graph_recall(make_test_vectors(2400, 800)) > 0.9999


@pytest.mark.parametrize("spread", [1e-8, 0.003])
def test_range_search_finds_pairs_across_dense_clusters(spread):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(
        l2_normalize(rng.normal(size=64)) + 0.025 * rng.normal(size=(5, 64))
    )
    clusters = np.repeat(centroids, [10, 25, 60, 150, 400], axis=0)
    clusters += spread * rng.normal(size=clusters.shape)
    vectors = rng.permutation(
        l2_normalize(np.vstack([clusters, rng.normal(size=(1500, 64))]))
    )
    assert graph_recall(vectors) == 1
