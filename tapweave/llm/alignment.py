"""Compute the longest common subsequence (LCS) of two sequences in linear memory."""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, using Hirschberg's algorithm."""
    right_items = set(right)
    shared_indices = [index for index, item in enumerate(left) if item in right_items]
    item_codes = {left[index]: index for index in shared_indices}
    encoded_left = np.array(
        [item_codes[left[index]] for index in shared_indices], np.int32
    )
    encoded_right = np.array(
        [item_codes[item] for item in right if item in item_codes], np.int32
    )
    return [shared_indices[index] for index in _align(encoded_left, encoded_right, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    if np.array_equal(left, right) or (len(left) == 1 and left[0] in right):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        middle = len(left) // 2
        forward = _lcs_lengths(left[:middle], right)
        backward = _lcs_lengths(left[middle:][::-1], right[::-1])
        split = np.argmax(forward + backward[::-1])
        yield from _align(left[:middle], right[:split], offset)
        yield from _align(left[middle:], right[split:], offset + middle)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths
