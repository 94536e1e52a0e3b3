"""Bin packing on a length histogram, at a cost independent of the number of pieces."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

Lengths = tuple[int, ...]


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout: the count of `pieces` per length, and how many `sequences` use it."""

    pieces: Mapping[int, int]
    sequences: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every piece in the histogram exactly once.

    Each sequence starts with the longest remaining piece. If up to three pieces fill the remaining
    capacity exactly, they complete the sequence. Otherwise, the best-fit piece is added and the
    search repeats. The resulting pattern is applied as many times as the counts allow.
    """
    inventory = _PieceInventory(histogram)
    patterns = []
    while inventory.lengths:
        pieces, remaining = Counter(), capacity
        selected = inventory.best_fit(remaining, pieces)
        while selected:
            pieces.update(selected)
            remaining -= sum(selected)
            selected = inventory.complement(remaining, pieces) or inventory.best_fit(
                remaining, pieces
            )
        patterns.append(PackingPattern(pieces, inventory.consume(pieces)))
    return patterns


class _PieceInventory:
    """Counts of the pieces not yet packed, with combinations of lengths indexed by their sum.

    In every method, `reserved` counts the pieces already in the current sequence. Lengths are only
    ever removed, so each index entry is built lazily on first lookup and then only shrinks.
    """

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)
        self._longer_of_pairs: dict[int, list[int]] = {}
        self._longest_of_triples: dict[int, list[int]] = {}

    def best_fit(self, remaining: int, reserved: Counter) -> Lengths:
        """Return the longest available piece that fits, or an empty tuple if there is none."""
        for i in reversed(range(bisect_right(self.lengths, remaining))):
            if self._is_free(choice := (self.lengths[i],), reserved):
                return choice
        return ()

    def complement(self, remaining: int, reserved: Counter) -> Lengths:
        """Return the fewest available pieces, at most three, whose lengths sum to `remaining`.

        Pieces of similar length are preferred. This conserves short pieces, which are the only
        ones that can fill small gaps.
        """
        if self._is_free((remaining,), reserved):
            return (remaining,)
        return self._with_pair((), remaining, reserved) or self._triple(
            remaining, reserved
        )

    def consume(self, pieces: Counter) -> int:
        """Remove as many copies of `pieces` as possible and return the number of copies."""
        repeats = min(self.counts[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                del self.counts[length]
                self.lengths.remove(length)
        return repeats

    def _with_pair(self, selected: Lengths, total: int, reserved: Counter) -> Lengths:
        if total not in self._longer_of_pairs:
            self._longer_of_pairs[total] = self._longest_of(2, total)
        candidates = self._longer_of_pairs[total]
        for i in reversed(range(len(candidates))):
            longer = candidates[i]
            shorter = total - candidates[i]
            if longer not in self.counts or shorter not in self.counts:
                del candidates[i]
            elif self._is_free(choice := (*selected, longer, shorter), reserved):
                return choice
        return ()

    def _triple(self, total: int, reserved: Counter) -> Lengths:
        if total not in self._longest_of_triples:
            self._longest_of_triples[total] = self._longest_of(3, total)
        candidates = self._longest_of_triples[total]
        for i in reversed(range(len(candidates))):
            longest = candidates[i]
            pair_sum = total - candidates[i]
            if longest in self.counts and (
                choice := self._with_pair((longest,), pair_sum, reserved)
            ):
                return choice
            if longest not in self.counts or not self._longer_of_pairs[pair_sum]:
                del candidates[i]
        return ()

    def _longest_of(self, num_pieces: int, total: int) -> list[int]:
        """Return candidates for the longest of `num_pieces` lengths summing to `total`, descending."""
        low, high = (
            bisect_right(self.lengths, (total - 1) // n) for n in (num_pieces, 1)
        )
        return self.lengths[low:high][::-1]

    def _is_free(self, choice: Lengths, reserved: Counter) -> bool:
        return all(
            reserved[length] + choice.count(length) <= self.counts[length]
            for length in choice
        )
