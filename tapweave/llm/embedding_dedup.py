"""Find near-duplicate embeddings within each label using range search on proximity graphs.

Spark partitions each label into overlapping k-means cells until they fit in a task. Each task
builds a `ProximityGraph` on its cell, queries it with every vector, and verifies the candidates in
double precision. A recall audit then checks probe vectors against brute-force ground truth. Labels
with low recall are retried with more overlap and a wider beam, and finally with an exact search.

Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, nor
are rows without a label or vectors of different dimensions. Each input row produces one output row;
duplicate rows and rows without an id are linked like any other copy. Other columns are ignored.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.llm.batches import to_list_array, extend_hashes, map_groups
from tapweave.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    collapse_exact_duplicates,
    with_components,
)
from tapweave.llm.proximity_graph import ProximityGraph, k_means, nearest_centroids
from tapweave.llm.tables import hash_sample, materialize_and_free_shuffles
from tapweave.operators.joins import join_null_safe

log = logging.getLogger(__name__)

# Maximum number of centroids per cell split, and training vectors sampled per centroid.
MAX_CENTROIDS = 1024
SAMPLE_PER_CENTROID = 64
# The graph search also traverses vectors up to this far below the cosine threshold.
SEARCH_SLACK = 0.03
MAX_SEARCHES = 3
AUDIT_ID_STEP = 100
MATMUL_BATCH_ROWS = 256

CENTROIDS_SCHEMA = "cell long, size long, centroids binary"
GROUND_TRUTH_SCHEMA = "cell long, node long, partners long, exact long"
POINT_COLUMNS = ("node", "copies", "draw", "vector")


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors that share a label and have a cosine similarity of at least `cosine`.

    `cell_size` is the approximate limit on vectors per task, and each split assigns a vector to
    `overlap` cells. `degree` is the graph degree and `beam` the search beam width. The audit probes
    all vectors whose id is divisible by 100, plus a hash sample of about `audit_size`. Probes are
    bucketed by label and neighbour count, and each bucket's mean recall must reach `min_recall`.
    """

    cosine: float = 0.93
    cell_size: int = 4096
    overlap: int = 2
    degree: int = 16
    beam: int = 12
    audit_size: int = 1000
    min_recall: float = 0.95

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return each vector's `n_links` and `component_id`, its connected component's minimum id.

        `kept` flags the vector with that id. `audited_recall` is the mean recall of the probes, or
        null if no probe has a link.
        """
        members = _prepare_embeddings(embeddings)
        duplicate_groups = collapse_exact_duplicates(
            members, "cell", "vector", "audited"
        )
        points = duplicate_groups.select(
            "node", "copies", "digest.draw", "vector", "cell", "audited"
        )
        ground_truth = self._true_links(points)
        searcher = self
        link_counts = self._tallies(points)
        recall, low_recall_cells = self._audit(ground_truth, link_counts)
        for attempt in range(1, MAX_SEARCHES + 1):
            if low_recall_cells.isEmpty():
                break
            log.warning(
                "recall is %.3f with %s, and too low for some probes", recall, searcher
            )
            searcher = replace(
                searcher, overlap=searcher.overlap + 1, beam=2 * searcher.beam
            )
            retry_points = points.join(low_recall_cells, "cell", "left_semi")
            retry_counts = searcher._tallies(
                retry_points, exact=attempt == MAX_SEARCHES
            )
            accepted_counts = link_counts.join(retry_points, "node", "left_anti")
            link_counts = materialize_and_free_shuffles(
                accepted_counts.unionByName(retry_counts), "embeddings"
            )
            recall, low_recall_cells = self._audit(ground_truth, link_counts)
        return with_components(members, duplicate_groups, link_counts).select(
            F.col("id").alias("vec_id"),
            "n_links",
            "component_id",
            "kept",
            F.lit(recall).cast("double").alias("audited_recall"),
        )

    def _tallies(self, points: DataFrame, exact: bool = False) -> DataFrame:
        """Count the links in every cell. With `exact`, skip cell splitting and compare all pairs.

        A pair of vectors can appear in several tasks. To avoid double counting, `earlier` lists a
        row's preceding cell assignments, and a pair that shares one is skipped in the current cell.
        """
        assignments = points.withColumn("earlier", F.array().cast("array<long>"))
        estimated_size = _cell_sizes(points).agg(F.max("size")).first()[0] or 0
        while estimated_size > self.cell_size and not exact:
            assignments = materialize_and_free_shuffles(
                self._split_cells(assignments), "embeddings"
            )
            estimated_size = estimated_size * self.overlap // MAX_CENTROIDS
        blocks = self._in_blocks(assignments)
        task_keys = ["cell", "low", "high"]
        link_counts = map_groups(
            blocks,
            task_keys,
            lambda group: self._search(group, exact),
            LINK_COUNTS_SCHEMA,
        )
        return materialize_and_free_shuffles(link_counts, "embeddings")

    def _split_cells(self, assignments: DataFrame) -> DataFrame:
        """Split each oversized cell into cells of about half of `cell_size`."""
        size = F.col("size")
        num_centroids = F.least(
            F.ceil(size * 2 * self.overlap / self.cell_size), F.lit(MAX_CENTROIDS)
        )
        with_sizes = join_null_safe(
            assignments, _cell_sizes(assignments), ["cell"]
        ).withColumn("parts", num_centroids)
        is_sampled = (
            F.pmod(F.xxhash64("draw", "cell"), size)
            < F.col("parts") * SAMPLE_PER_CENTROID
        )
        sample = with_sizes.where((size > self.cell_size) & is_sampled)
        centroids = map_groups(sample, ["cell"], _fit_centroids, CENTROIDS_SCHEMA)

        num_salts = F.ceil(size / self.cell_size)
        salt = F.pmod("draw", num_salts).alias("salt")
        salted_points = with_sizes.select(*POINT_COLUMNS, "cell", "earlier", salt)
        salted_centroids = centroids.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        reassigned = (
            salted_points.groupBy("cell", "salt")
            .cogroup(salted_centroids.groupBy("cell", "salt"))
            .applyInArrow(
                lambda points, centroid_table: self._assign(points, centroid_table),
                f"{salted_points.schema.toDDL()}, cells array<long>",
            )
        )
        return reassigned.select(
            "*", F.posexplode("cells").alias("turn", "part")
        ).select(
            *POINT_COLUMNS,
            F.col("part").alias("cell"),
            F.concat("earlier", F.slice("cells", 1, F.col("turn"))).alias("earlier"),
        )

    def _assign(self, points: pa.Table, centroid_table: pa.Table) -> pa.Table:
        cells = points["cell"].to_numpy().view(np.uint64)[:, None]
        if len(centroid_table) and len(points):
            vectors = _unit_vectors(points["vector"])
            centroids = np.frombuffer(centroid_table["centroids"][0].as_py()).reshape(
                -1, vectors.shape[1]
            )
            centroid_ids = nearest_centroids(vectors, centroids, self.overlap)
            cells = extend_hashes(cells, centroid_ids.astype(np.uint64))
        offsets = np.arange(len(points) + 1) * cells.shape[1]
        return points.append_column(
            "cells", to_list_array(cells.ravel().view(np.int64), offsets)
        )

    def _in_blocks(self, assignments: DataFrame) -> DataFrame:
        """Replicate each row to every block pair (`low`, `high`) that includes its block.

        A cell within the size limit has two blocks and one task. A dense cluster of near duplicates
        that k-means cannot split gets as many blocks as needed, with one task per pair of blocks.
        """
        num_blocks = F.greatest(F.ceil(2 * F.col("size") / self.cell_size), F.lit(2))
        block = F.pmod("draw", num_blocks)
        other_block = (block + F.col("step")) % num_blocks
        seen_block_key = F.when(F.col("step") > 1, F.xxhash64("cell", block))
        return (
            join_null_safe(assignments, _cell_sizes(assignments), ["cell"])
            .withColumn("step", F.explode(F.sequence(F.lit(1), num_blocks - 1)))
            .select(
                *POINT_COLUMNS,
                "cell",
                F.least(block, other_block).alias("low"),
                F.greatest(block, other_block).alias("high"),
                F.array_compact(F.array_append("earlier", seen_block_key)).alias(
                    "earlier"
                ),
            )
        )

    def _graph_links(self, vectors: np.ndarray) -> np.ndarray:
        graph = ProximityGraph(vectors, self.degree)
        adjacency = np.zeros((len(vectors), len(vectors)), bool)
        for i, candidates in graph.within_range(self.cosine - SEARCH_SLACK, self.beam):
            adjacency[
                i, candidates[vectors[candidates] @ vectors[i] >= self.cosine]
            ] = True
        return adjacency

    def _all_links(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        batches = np.array_split(queries, len(queries) // MATMUL_BATCH_ROWS + 1)
        return np.vstack([batch @ candidates.T >= self.cosine for batch in batches])

    def _search(self, group: pa.Table, exact: bool) -> pa.Table:
        group = group.sort_by("draw")
        vectors = _unit_vectors(group["vector"])
        adjacency = (
            self._all_links(vectors, vectors) if exact else self._graph_links(vectors)
        )
        adjacency = np.triu(adjacency | adjacency.T, 1)

        earlier_cells = group["earlier"].combine_chunks()
        cells, cell_indices = np.unique(
            earlier_cells.flatten().to_numpy(), return_inverse=True
        )
        membership = np.zeros((len(cells), len(group)), bool)
        membership[cell_indices, pc.list_parent_indices(earlier_cells).to_numpy()] = (
            True
        )
        counter = LinkCounter(group)
        for i in np.flatnonzero(adjacency.any(axis=1)):
            counter.link(
                i,
                np.flatnonzero(
                    adjacency[i] & ~membership[membership[:, i]].any(axis=0)
                ),
            )
        return counter.as_table()

    def _true_links(self, points: DataFrame) -> DataFrame:
        """Compute brute-force ground truth for each probe that has a link.

        `partners` counts distinct neighbours, and `exact` counts links including their duplicates.
        Within a label, every block of probes is compared with every block of vectors.
        """
        sampled = hash_sample(points, "draw", self.audit_size).where(
            F.col("audited").isNull()
        )
        probes = points.where("audited").unionByName(sampled)

        def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
            num_blocks = F.ceil(2 * F.col("size") / self.cell_size)
            return _cell_sizes(df).select("cell", num_blocks.alias(output_col))

        def assign_block_pairs(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            return (
                join_null_safe(df, block_counts, ["cell"])
                .withColumn(
                    other_block_col,
                    F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1)),
                )
                .withColumns(
                    {
                        block_col: F.pmod("draw", block_col),
                        "is_probe": F.lit(block_col == "probe_block"),
                    }
                )
            )

        block_counts = count_blocks(probes, "probe_block").join(
            count_blocks(points, "block"), "cell"
        )
        block_counts = materialize_and_free_shuffles(block_counts, "audit")
        block_pairs = assign_block_pairs(probes, "probe_block", "block").unionByName(
            assign_block_pairs(points, "block", "probe_block")
        )
        links = map_groups(
            block_pairs,
            ["cell", "probe_block", "block"],
            self._count_links,
            GROUND_TRUTH_SCHEMA,
        )
        totals = (F.sum(name).alias(name) for name in ("partners", "exact"))
        return materialize_and_free_shuffles(
            links.groupBy("cell", "node").agg(*totals), "audit"
        )

    def _count_links(self, group: pa.Table) -> pa.Table:
        is_probe = group["is_probe"].to_numpy()
        vectors = _unit_vectors(group["vector"])
        probes = group.filter(is_probe)
        candidates = group.filter(~is_probe)
        is_match = self._all_links(vectors[is_probe], vectors[~is_probe])
        is_match &= probes["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
        return (
            probes.select(["cell", "node"])
            .append_column("partners", pa.array(is_match.sum(axis=1)))
            .append_column(
                "exact", pa.array(is_match @ candidates["copies"].to_numpy())
            )
            .filter(is_match.any(axis=1))
        )

    def _audit(
        self, ground_truth: DataFrame, link_counts: DataFrame
    ) -> tuple[float | None, DataFrame]:
        """Return the mean probe recall and the initial cells of labels below `min_recall`.

        Recall is checked per neighbour-count bucket (1, 2-3, 4-7, ...), because dense clusters of
        near duplicates are easy to find and would mask missed isolated pairs.
        """
        links = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
        probes = ground_truth.join(links, "node", "left")
        recall = F.avg(F.zeroifnull("links") / F.col("exact")).alias("recall")
        bucket_recall = probes.groupBy("cell", F.floor(F.log2("partners"))).agg(recall)
        low_recall_cells = bucket_recall.where(
            F.col("recall") < self.min_recall
        ).select("cell")
        return probes.agg(recall).first()[0], low_recall_cells


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Select each row's `id`, `vector`, initial `cell` and `digest` (null if it cannot link)."""
    vector = F.col("embedding")
    # Spark orders NaN above infinity, and `forall` returns null for a null component.
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    can_link = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(
        F.xxhash64("label", vector).alias("draw"),
        F.xxhash64(vector, "label").alias("check"),
    )
    return embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        F.xxhash64("label", F.size(vector)).alias("cell"),
        F.when(can_link, digest).alias("digest"),
        F.when(F.col("vec_id").cast("long") % AUDIT_ID_STEP == 0, True).alias(
            "audited"
        ),
    )


def _cell_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("cell").agg(F.count("*").alias("size"))


def _fit_centroids(sample: pa.Table) -> pa.Table:
    vectors = _unit_vectors(sample.sort_by("draw")["vector"])
    centroids = k_means(vectors, sample["parts"][0].as_py())
    cell = sample.select(["cell", "size"]).slice(0, 1)
    return cell.append_column("centroids", pa.array([centroids.tobytes()]))


def _unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """L2-normalize same-dimension vectors as float64, rescaling first to avoid overflow."""
    vectors = (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
