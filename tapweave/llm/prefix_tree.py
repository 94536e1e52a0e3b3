"""A trie of sorted sets, traversed by a batch of probes for set similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass(slots=True)
class _Node:
    """A trie node whose `edge` is a run of tokens shared by all sets in its subtree.

    `longest` is the maximum stored token count of those sets, and `smallest` their minimum size.
    """

    edge: np.ndarray
    longest: int
    smallest: int
    children: dict[int, _Node] = field(default_factory=dict)
    ends: list[int] = field(default_factory=list)


class PrefixTree:
    """A compressed trie of sets, each stored as its tokens in ascending order.

    A set's size may exceed its stored token count, as tokens unique to one set can be omitted.
    Every set must have at least one token.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._vocabulary = np.unique_counts(np.concatenate(sets)).values
        self._sizes = sizes
        self._roots: dict[int, _Node] = {}
        for set_idx, (tokens, size) in enumerate(
            zip(sets, sizes.tolist(), strict=True)
        ):
            self._insert(np.searchsorted(self._vocabulary, tokens), size).ends.append(
                set_idx
            )

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices with the probes whose Jaccard similarity meets `threshold_pct`.

        The overlap with an edge is computed once for its whole subtree. A probe is pruned from a
        subtree as soon as too few tokens remain on either side to reach the threshold.
        """

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return 100 * overlap >= threshold_pct * (sizes[active] + size - overlap)

        bits = self._as_bit_columns(probes)
        counts = np.bitwise_count(bits)
        suffix_counts = np.cumsum(counts[::-1], axis=0, dtype=np.int32)[::-1] - counts
        stack = [(node, 0, np.arange(len(probes)), 0) for node in self._roots.values()]
        while stack:
            node, depth, active, overlap = stack.pop()
            words, masks = _to_bitmasks(node.edge)
            probe_bits = bits[words[:, None], active]
            overlap = overlap + np.bitwise_count(probe_bits & masks[:, None]).sum(
                axis=0, dtype=np.int64
            )
            depth += len(node.edge)
            remaining_in_word = np.bitwise_count(
                probe_bits[-1] >> np.uint64(node.edge[-1] % 64) >> 1
            )
            remaining = suffix_counts[words[-1], active] + remaining_in_word
            max_overlap = overlap + np.minimum(remaining, node.longest - depth)
            is_candidate = meets_threshold(max_overlap, active, node.smallest)
            if is_candidate.any():
                active, overlap = active[is_candidate], overlap[is_candidate]
                for set_idx in node.ends:
                    yield set_idx, active[
                        meets_threshold(overlap, active, self._sizes[set_idx])
                    ]
                stack.extend(
                    (child, depth, active, overlap) for child in node.children.values()
                )

    def _insert(self, tokens: np.ndarray, size: int) -> _Node:
        """Insert `tokens`, splitting an edge where they diverge, and return their terminal node."""
        siblings, suffix = self._roots, tokens
        while True:
            node = siblings.setdefault(int(suffix[0]), _Node(suffix, len(tokens), size))
            prefix_len = min(len(suffix), len(node.edge))
            prefix_len = np.flatnonzero(
                suffix[:prefix_len] != node.edge[:prefix_len]
            ).min(initial=prefix_len)
            if prefix_len < len(node.edge):
                tail = node.edge[prefix_len:]
                child = _Node(
                    tail, node.longest, node.smallest, node.children, node.ends
                )
                node.edge, node.children, node.ends = (
                    node.edge[:prefix_len],
                    {int(tail[0]): child},
                    [],
                )
            node.longest, node.smallest = max(node.longest, len(tokens)), min(
                node.smallest, size
            )
            siblings = node.children
            suffix = suffix[prefix_len:]
            if not len(suffix):
                return node

    def _as_bit_columns(self, probes: Sequence[np.ndarray]) -> np.ndarray:
        """Encode each probe as a column of 64-bit words, with one bit per vocabulary token."""
        bits = np.zeros((len(self._vocabulary) // 64 + 1, len(probes)), np.uint64)
        for column, tokens in enumerate(probes):
            positions = np.searchsorted(self._vocabulary[:-1], tokens)
            words, masks = _to_bitmasks(
                positions[self._vocabulary[positions] == tokens]
            )
            bits[words, column] = masks
        return bits


def _to_bitmasks(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending bit positions to 64-bit word indices and a bitmask for each word."""
    words = positions >> 6
    is_first = np.ones(len(words), bool)
    is_first[1:] = words[1:] != words[:-1]
    single_bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
    return words[is_first], np.bitwise_or.reduceat(
        single_bit_masks, np.flatnonzero(is_first)
    )
