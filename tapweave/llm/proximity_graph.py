"""A flat, robust-pruned proximity graph for range search over one task's unit vectors.

The graph is built on overlapping cluster shards whose adjacency lists are then merged (Subramanya
et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single Node", 2019).
"""

from collections.abc import Iterator

import numpy as np

SHARD_SIZE = 512
SHARDS_PER_VECTOR = 2
K_MEANS_ITERATIONS = 5
# An edge is pruned if an already selected neighbour is closer to its target by this factor.
ALPHA = 1.2
ROWS_PER_STEP = 512


class ProximityGraph:
    """A graph that links each vector to at most `degree` neighbours in each of its shards."""

    def __init__(self, vectors: np.ndarray, degree: int):
        count = len(vectors)
        # Adjacency lists are padded with the index of a sentinel vector, always marked as visited.
        self._vectors = np.pad(vectors.astype(np.float32), ((0, 1), (0, 0)))
        self._neighbours = np.full((count + 1, SHARDS_PER_VECTOR, degree), count)
        self._medoids = np.full((count, SHARDS_PER_VECTOR), count)
        centroids = k_means(
            self._vectors[:-1], -(-SHARDS_PER_VECTOR * count // SHARD_SIZE)
        )
        shards = nearest_centroids(self._vectors[:-1], centroids, SHARDS_PER_VECTOR)
        for shard in np.unique(shards):
            members, slots = np.nonzero(shards == shard)
            shard_vectors = self._vectors[members]
            self._neighbours[members, slots] = np.append(members, count)[
                _shard_edges(shard_vectors, degree)
            ]
            self._medoids[members, slots] = members[
                np.argmax(shard_vectors @ shard_vectors.sum(axis=0))
            ]
        self._neighbours = _deduplicate_neighbours(
            self._neighbours.reshape(count + 1, -1), count
        )
        adjacency = np.zeros((count + 1, count + 1), bool)
        np.put_along_axis(adjacency, self._neighbours, True, axis=1)
        self._either_way = np.packbits((adjacency | adjacency.T)[:-1, :-1], axis=1)

    def within_range(
        self, threshold: float, beam: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (index, matches) for each vector with matches found at similarity >= `threshold`.

        A greedy search finds the initial matches. The search then expands through all neighbours
        of each match, so the number of results is unbounded.
        """
        all_nodes = np.arange(len(self._medoids))
        for queries in np.split(all_nodes, all_nodes[ROWS_PER_STEP::ROWS_PER_STEP]):
            visited, in_range = self._greedy_search(queries, threshold, beam)
            in_range[np.arange(len(queries)), queries] = False
            for row in np.flatnonzero(in_range.any(axis=1)):
                yield queries[row], self._expand(
                    queries[row], visited[row], in_range[row], threshold
                )

    def _greedy_search(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search for each query and return masks of the visited and in-range vectors.

        All queries advance in lockstep, starting from their shards' medoids and their own nodes.
        """
        sentinel = len(self._medoids)
        visited = np.zeros((len(queries), sentinel + 1), bool)
        in_range = np.zeros_like(visited)
        visited[:, sentinel] = True
        rows = np.arange(len(queries))[:, None]
        nodes = np.full((len(queries), beam), sentinel)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        is_open = np.zeros(nodes.shape, bool)
        candidates = _deduplicate_neighbours(
            np.column_stack([self._medoids[queries], queries]), sentinel
        )
        while len(rows):
            is_new = ~visited[rows, candidates]
            candidate_scores = (
                self._vectors[candidates] @ self._vectors[queries[rows[:, 0]], :, None]
            )[..., 0]
            candidate_scores[~is_new] = -np.inf
            visited[rows, candidates] = True
            in_range[rows, candidates] |= candidate_scores >= threshold

            top_k = np.argsort(-np.hstack([scores, candidate_scores]), axis=1)[:, :beam]
            nodes, scores, is_open = (
                np.take_along_axis(np.hstack(pair), top_k, axis=1)
                for pair in (
                    (nodes, candidates),
                    (scores, candidate_scores),
                    (is_open, is_new),
                )
            )
            active = is_open.any(axis=1)
            rows, nodes, scores, is_open = (
                arr[active] for arr in (rows, nodes, scores, is_open)
            )
            next_idx = (np.arange(len(rows)), is_open.argmax(axis=1))
            is_open[next_idx] = False
            candidates = self._neighbours[nodes[next_idx]]
        return visited[:, :-1], in_range[:, :-1]

    def _expand(
        self, query: int, visited: np.ndarray, in_range: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Traverse edges breadth-first in both directions until no new vectors are in range."""
        frontier = np.append(np.flatnonzero(in_range), query)
        while len(frontier):
            neighbour_bits = np.bitwise_or.reduce(self._either_way[frontier])
            candidates = np.flatnonzero(
                np.unpackbits(neighbour_bits, count=len(visited)).view(bool) & ~visited
            )
            visited[candidates] = True
            frontier = candidates[
                self._vectors[candidates] @ self._vectors[query] >= threshold
            ]
            in_range[frontier] = True
        return np.flatnonzero(in_range)


def k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` unit centroids. The first vectors are the seeds, so shuffle the input."""
    centroids = vectors[:k]
    for _ in range(K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_centroids(vectors, centroids, 1)[:, 0], vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's `k` most similar centroids, sorted by index."""
    k = min(k, len(centroids))
    batches = np.split(vectors, range(ROWS_PER_STEP, len(vectors), ROWS_PER_STEP))
    partitioned = (
        np.argpartition(-batch @ centroids.T, k - 1, axis=1) for batch in batches
    )
    return np.concatenate([np.sort(indices[:, :k], axis=1) for indices in partitioned])


def _shard_edges(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Select each vector's neighbours by robust pruning, padding the lists with `len(vectors)`.

    Candidates are the nearest vectors, plus a sample at evenly spaced ranks for long-range edges.
    """
    count = len(vectors)
    squared_distances = np.maximum(2 - 2 * vectors @ vectors.T, 0)
    ranks = np.union1d(
        np.arange(min(3 * degree, count)), np.arange(0, count, count // degree + 1)
    )
    edges = np.full((count, degree), count)
    for start in range(0, count, ROWS_PER_STEP):
        nodes = np.arange(start, min(start + ROWS_PER_STEP, count))
        candidates = np.argsort(squared_distances[nodes], axis=1)[:, ranks]
        candidate_sq_distances = squared_distances[nodes[:, None], candidates]
        is_eligible = candidates != nodes[:, None]
        for slot in range(degree):
            selected = np.take_along_axis(
                candidates, is_eligible.argmax(axis=1)[:, None], axis=1
            )
            edges[nodes, slot] = np.where(
                is_eligible.any(axis=1), selected[:, 0], count
            )
            is_eligible &= (
                ALPHA**2 * squared_distances[selected, candidates]
                > candidate_sq_distances
            )
            is_eligible &= candidates != selected
    return edges


def _deduplicate_neighbours(neighbours: np.ndarray, sentinel: int) -> np.ndarray:
    neighbours = np.sort(neighbours, axis=1)
    neighbours[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = sentinel
    return neighbours
