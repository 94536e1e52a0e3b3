"""Token counts per section or field, computed by tokenizing each whole document once.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum
to what a model sees. Instead, each token's character span is matched to the sections.

Null text and null section arrays are treated as empty. Every input row is counted independently,
including duplicates and rows without an id. Other columns are ignored, and nothing is shuffled.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.llm.batches import lengths_to_offsets, map_each_batch
from tapweave.llm.encoding import TextEncoder, utf8_bytes
from tapweave.llm.expressions import let, running_sums
from tapweave.llm.tables import sanitize_text

AllocationRule = Literal["majority", "first", "last"]

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)
# Matches through the next terminal punctuation or line break, including trailing whitespace.
SENTENCE_PATTERN = r"(?!\z)[^.!?\n]*[.!?]*\s*"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    encoder: TextEncoder,
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Return token counts with one row per section of each document.

    `sections` is an array of `name`, `start` and `end`, in code points of `text`, end exclusive.
    Sections are clipped to the text, and overlaps belong to the section that starts first. `rule`
    assigns a token that spans several sections to the `first`, the `last`, or the one with the
    `majority` of its characters (the first on a tie).

    `section` is the array index, and `n_crossing` is how many of its `n_tokens` cross its
    boundaries. Tokens outside all sections are counted in a row with a null `section`, which is
    also emitted for documents without sections, so a document's rows always sum to `doc_tokens`.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"unknown rule: {rule}")
    typed_sections = sections.cast(
        "array<struct<name: string, start: long, end: long>>"
    )
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        typed_sections.alias("sections"),
    )
    return map_each_batch(
        input_df, lambda batch: _count_batch(batch, encoder, rule), TOKEN_COUNTS_SCHEMA
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    encoder: TextEncoder,
    separator: str = "\n",
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Run `count_tokens` on text columns concatenated with `separator`, treating null as empty."""
    texts = [sanitize_text(field) for field in fields]
    sections = []
    start = F.lit(0)
    for field, text in zip(fields, texts, strict=True):
        sections.append(_section(field, start, start + F.length(text)))
        start = start + F.length(text) + len(separator)
    concatenated = records.select(
        "doc_id",
        F.concat_ws(separator, *texts).alias("text"),
        F.array(*sections).alias("fields"),
    )
    return count_tokens(concatenated, F.col("fields"), encoder, rule)


def sentence_sections(text: Column) -> Column:
    """Split a text into one section per sentence, including trailing whitespace."""

    def lengths_to_sections(lengths: Column) -> Column:
        return F.zip_with(
            lengths,
            running_sums(lengths),
            lambda size, end: _section("sentence", end - size, end),
        )

    sentences = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    return let(
        F.transform(sentences, lambda sentence: F.length(sentence)), lengths_to_sections
    )


def _section(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, rule: AllocationRule
) -> pa.RecordBatch:
    """Count tokens per section, using code point offsets into the batch's concatenated texts."""
    token_ids, token_offsets = encoder.encode(batch["text"])
    token_starts, token_ends = _token_spans(
        batch["text"], encoder.token_bytes[token_ids]
    )
    text_offsets = lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
    sections = batch["sections"].flatten()
    doc_indices = pc.list_parent_indices(batch["sections"]).to_numpy()
    starts, ends = _disjoint_spans(
        sections, text_offsets[doc_indices], text_offsets[doc_indices + 1]
    )

    token_indices, section_indices = _allocate_tokens(
        token_starts, token_ends, starts, ends, rule
    )
    is_crossing = (token_starts[token_indices] < starts[section_indices]) | (
        token_ends[token_indices] > ends[section_indices]
    )
    doc_tokens = np.diff(token_offsets).astype(np.int64)
    section_counts = pa.table(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section": (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            ).astype(np.int32),
            "name": pc.struct_field(sections, "name"),
            "start": starts - text_offsets[doc_indices],
            "end": ends - text_offsets[doc_indices],
            "n_tokens": np.bincount(section_indices, minlength=len(doc_indices)),
            "n_crossing": np.bincount(
                section_indices[is_crossing], minlength=len(doc_indices)
            ),
            "doc_tokens": doc_tokens[doc_indices],
        }
    )
    num_unassigned = doc_tokens - np.bincount(
        doc_indices[section_indices], minlength=len(batch)
    )
    remainder_indices = np.flatnonzero(
        (num_unassigned > 0) | (np.bincount(doc_indices, minlength=len(batch)) == 0)
    )
    remainder_counts = pa.table(
        {
            "doc_id": batch["doc_id"].take(remainder_indices),
            "n_tokens": num_unassigned[remainder_indices],
            "n_crossing": np.zeros_like(remainder_indices),
            "doc_tokens": doc_tokens[remainder_indices],
        }
    )
    all_counts = pa.concat_tables(
        [section_counts, remainder_counts], promote_options="default"
    )
    return all_counts.combine_chunks().to_batches()[0]


def _token_spans(
    texts: pa.Array, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span, including partially covered multibyte characters."""
    data, _ = utf8_bytes(texts)
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    offsets = lengths_to_offsets(token_bytes)
    return cumulative_chars[offsets[:-1]] - 1, cumulative_chars[offsets[1:] - 1]


def _disjoint_spans(
    sections: pa.StructArray, text_starts: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip section spans to their texts and trim overlaps with earlier ones. Null bounds are 0."""
    starts, ends = (
        text_starts
        + pc.struct_field(sections, name)
        .fill_null(0)
        .to_numpy()
        .clip(0, text_ends - text_starts)
        for name in ("start", "end")
    )
    order = np.argsort(starts, kind="stable")
    starts[order[1:]] = np.maximum(
        starts[order[1:]], np.maximum.accumulate(ends[order])[:-1]
    )
    starts = np.minimum(starts, text_ends)
    return starts, np.maximum(starts, ends)


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens that overlap a section, and the section assigned to each."""
    non_empty = np.flatnonzero(starts < ends)
    non_empty = non_empty[np.argsort(starts[non_empty], kind="stable")]
    starts, ends = starts[non_empty], ends[non_empty]
    first = np.searchsorted(ends, token_starts, side="right")
    last = np.searchsorted(starts, token_ends) - 1
    assignments = last if rule == "last" else first.copy()
    if rule == "majority":
        crossing_tokens = np.flatnonzero(first < last)
        offsets = lengths_to_offsets(last[crossing_tokens] - first[crossing_tokens] + 1)
        token = np.repeat(crossing_tokens, np.diff(offsets))
        section = (
            first[token]
            + np.arange(len(token))
            - np.repeat(offsets[:-1], np.diff(offsets))
        )
        overlap = np.minimum(token_ends[token], ends[section])
        overlap -= np.maximum(token_starts[token], starts[section])
        assignments[crossing_tokens] = section[
            np.lexsort((-overlap, token))[offsets[:-1]]
        ]
    token_indices = np.flatnonzero(first <= last)
    return token_indices, non_empty[assignments[token_indices]]
