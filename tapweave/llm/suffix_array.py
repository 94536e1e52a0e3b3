"""Suffix array construction by two-stage sorting, and longest common prefix (LCP) arrays.

Only S-type suffixes (those smaller than their successors) are sorted by comparison. The order of
the remaining L-type suffixes is induced in one scan of the buckets (Itoh and Tanaka, "An Efficient
Method for in Memory Construction of Suffix Arrays", 1999).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8
# Memory budget for the sort keys of a single pass.
KEY_BYTES = 16 * 1024 * 1024


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, sorted by their first `depth` bytes.

    The last byte must not be zero.
    """
    is_s_type = _is_s_type(text)
    s_suffixes = _sort_s_type_suffixes(text, np.flatnonzero(is_s_type), depth)
    s_bucket_offsets = np.searchsorted(text[s_suffixes], np.arange(257)).tolist()
    follows_l_type = np.concatenate([[False], ~is_s_type[:-1]])
    induced = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    order = []

    def emit_and_induce(suffixes: np.ndarray) -> None:
        """Append `suffixes` to the output and queue each L-type predecessor in its own bucket."""
        order.append(suffixes)
        predecessors = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = text[predecessors]
        predecessors = predecessors[np.argsort(first_bytes, kind="stable")]
        counts, start = np.bincount(first_bytes), 0
        for byte, count in zip(
            np.flatnonzero(counts).tolist(), counts[counts > 0].tolist()
        ):
            induced[byte].append(predecessors[start : start + count])
            start += count

    for bucket in np.flatnonzero(np.bincount(text)).tolist():
        while induced[bucket]:
            pending, induced[bucket] = induced[bucket], []
            emit_and_induce(np.concatenate(pending))
        emit_and_induce(
            s_suffixes[s_bucket_offsets[bucket] : s_bucket_offsets[bucket + 1]]
        )
    return np.concatenate(order)


def common_prefix_lengths(
    text: np.ndarray, order: np.ndarray, separator: int
) -> np.ndarray:
    """Return the LCP of each suffix in `order` with the previous one, up to the next separator.

    The text must end in `separator`. If two adjacent suffixes remain adjacent after advancing one
    byte, their LCP decreases by one, so only the other (irreducible) pairs are compared.
    """
    positions = np.arange(len(text))
    previous = np.empty_like(order)
    previous[order] = np.append(len(text) - 1, order[:-1])
    is_irreducible = np.ones(len(text), bool)
    has_zero_lcp = (text != text[previous]) | (text == separator)
    is_irreducible[1:] = (np.diff(previous) != 1) | has_zero_lcp[:-1]
    irreducible = np.flatnonzero(is_irreducible)
    limits = distances_to_separator(text, separator)[irreducible]
    lcp = np.minimum(
        _pairwise_lcp(text, irreducible, previous[irreducible], limits), limits
    )
    match_ends = np.repeat(irreducible + lcp, np.diff(irreducible, append=len(text)))
    return (match_ends - positions)[order]


def distances_to_separator(text: np.ndarray, separator: int) -> np.ndarray:
    """Return each position's distance in bytes to the next `separator`, which must end the text."""
    separator_positions = np.flatnonzero(text == separator)
    return np.repeat(
        separator_positions, np.diff(separator_positions, prepend=-1)
    ) - np.arange(len(text))


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. In a run of equal bytes, the byte after the run determines the type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _words(padded: np.ndarray, byte_order: str) -> np.ndarray:
    """View the eight bytes starting at each position as a uint64."""
    return np.ndarray(
        len(padded) - WORD_BYTES + 1, f"{byte_order}u8", padded, strides=(1,)
    )


class _Ranking:
    """Sort order and 1-based item ranks. Ties share their lowest rank; the end sentinel has rank 0."""

    def __init__(self, count: int):
        self.order = np.arange(count)
        self.ranks = np.append(np.ones(count, np.uint64), np.uint64(0))

    def refine(self, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Break ties at `positions` using rank-prefixed keys. Return the positions still tied."""
        key_order = np.argsort(keys)
        items = self.order[positions[key_order]]
        keys = keys[key_order]
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        self.order[positions] = items
        self.ranks[items] = np.maximum.accumulate((positions + 1) * is_group_start[:-1])
        return positions[~(is_group_start[:-1] & is_group_start[1:])]


def _sort_s_type_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Sort S-type suffixes by their bytes up to the next one, then by the ranks of later ones.

    The compared bytes must extend past the run in which the next one starts, since that determines
    its type. Each rank pass then multiplies the sorted depth, so long repeats are cheap.
    """
    padded = np.pad(text, (0, depth + WORD_BYTES))
    ranking = _Ranking(len(starts))
    tied = ranking.refine(
        np.arange(len(starts)), _words(padded, ">")[starts].astype(np.uint64)
    )

    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    next_starts = np.append(starts[1:], len(text) - 1)[: len(starts)]
    required_depth = (
        np.repeat(run_ends, np.diff(run_ends, prepend=-1))[next_starts] + 2 - starts
    )
    positions, sorted_depth = tied, WORD_BYTES
    while sorted_depth < depth and len(
        positions := positions[required_depth[ranking.order[positions]] > sorted_depth]
    ):
        items = ranking.order[positions]
        width = min(
            depth - sorted_depth,
            3 * sorted_depth,
            max(KEY_BYTES // len(items), WORD_BYTES),
        )
        ranks = ranking.ranks[items].astype(">u4").view(np.uint8).reshape(-1, 4)
        next_bytes = sliding_window_view(padded, width)[starts[items] + sorted_depth]
        positions = ranking.refine(
            positions, np.hstack([ranks, next_bytes]).view(f"S{4 + width}").ravel()
        )
        sorted_depth += width

    rank_bits, stride = len(starts).bit_length(), 1
    while stride < depth and len(tied):
        items, keys = ranking.order[tied], np.uint64(0)
        for step in range(64 // rank_bits):
            keys = keys << np.uint64(rank_bits) | ranking.ranks.take(
                items + step * stride, mode="clip"
            )
        tied = ranking.refine(tied, keys)
        stride = stride * (64 // rank_bits)
    return starts[ranking.order]


def _pairwise_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compute each suffix pair's LCP word by word, stopping once the pair's limit is reached."""
    words = _words(np.pad(text, (0, 2 * WORD_BYTES)), "<")
    lcp = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    depth = 0
    while len(active):
        difference = words[left[active] + depth] ^ words[right[active] + depth]
        lcp[active] += np.bitwise_count((difference - np.uint64(1)) & ~difference) >> 3
        depth += WORD_BYTES
        active = active[(difference == 0) & (limits[active] > depth)]
    return lcp
