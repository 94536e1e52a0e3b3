"""Word n-gram (shingle) sets for comparing texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapweave.llm.batches import (
    lengths_to_offsets,
    extend_hashes,
    split_words,
    string_hashes,
)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    has a single shingle of all its words, and a text with no words has none.
    """
    vocabulary, codes, text_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Pad each text with zeros so that its shingles cannot extend into the next text.
    offsets = lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(offsets[-1] + width, np.uint64)
    word_hashes[np.arange(len(codes)) + text_indices * width] = string_hashes(
        vocabulary
    )[codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = extend_hashes(hashes, word_hashes[shift : shift + len(hashes)])
    for start, end in pairwise(offsets.tolist()):
        count = end - start - width
        shingles = np.sort(
            hashes[start : start + max(count - width + 1, min(count, 1))].view(np.int64)
        )
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
