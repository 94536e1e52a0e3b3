"""Exact substring deduplication of a corpus using suffix arrays.

A window is any substring of `window` bytes. Its anchor is the substring starting at its minimizer
(the word with the smallest hash), so equal windows have equal anchors regardless of position.
Consecutive windows with the same anchor form a segment. The distinct segments of all repeated
anchors are partitioned by anchor, and each task sorts the suffixes in its partition. Equal windows
are adjacent in that order, so the result matches that of a single suffix array over the corpus.

Null text is treated as empty. Each input row produces one output row, and repeated rows count as
duplicates of each other, with or without an id. Other columns are ignored. Segments are identified
by 128 bits of hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tapweave.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    lengths_to_offsets,
    limit_scan_batches,
    map_batches,
    map_each_batch,
)
from tapweave.llm.suffix_array import (
    WORD_BYTES,
    common_prefix_lengths,
    distances_to_separator,
    sort_suffixes,
)
from tapweave.llm.tables import (
    hint_hash_join_if_small,
    materialize_and_free_shuffles,
    sanitize_text,
)
from tapweave.operators.joins import join_null_safe

# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
WINDOWS_PER_STEP = 1 << 16
# Anchors are batched into one suffix array until it reaches this size, which still fits in cache.
MIN_SUFFIX_ARRAY_BYTES = 128 * 1024

OWNER_KEYS = ["owner", "owner_hash"]
SEGMENT_KEYS = ["anchor", "digest"]
OCCURRENCE_COLUMNS = (*SEGMENT_KEYS, "start", "length", "stretch", "copies")
OCCURRENCES_SCHEMA = ", ".join(
    f"{name} long" for name in (*OWNER_KEYS, *OCCURRENCE_COLUMNS)
)
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
RESULTS_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every byte covered by a substring of `window` bytes that occurs more than once.

    An anchor whose distinct segments exceed `anchor_bytes` is split using longer anchors, up to
    the full window. This bounds per-task memory without changing the result.
    """

    window: int = 400
    anchor_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.window < 2 * WORD_BYTES:
            raise ValueError(f"the window must have at least {2 * WORD_BYTES} bytes")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each document's UTF-8 size `n_bytes`, merged `removed` spans and `kept` bytes.

        All occurrences of a duplicate are removed. A span boundary may split a multibyte character.
        """
        limit_scan_batches(docs.sparkSession)
        content = sanitize_text().cast("binary")
        texts = docs.select(
            F.col("doc_id").cast("long"), content.alias("bytes")
        ).withColumns(
            {"owner": F.zeroifnull("doc_id"), "owner_hash": F.xxhash64("bytes")}
        )
        anchor_lengths = [
            max(self.window // 4, WORD_BYTES),
            self.window - self.window // 8,
            self.window,
        ]
        spans = self._repeats(texts.withColumn("copies", F.lit(1)), anchor_lengths)
        spans_by_text = spans.groupBy(OWNER_KEYS).agg(
            F.collect_set(F.array("start", "end")).alias("spans")
        )
        with_spans = texts.join(
            hint_hash_join_if_small(
                materialize_and_free_shuffles(spans_by_text, "repeats")
            ),
            OWNER_KEYS,
            "left",
        )
        return map_each_batch(
            with_spans.drop(*OWNER_KEYS), _remove_spans, RESULTS_SCHEMA
        )

    def _repeats(self, texts: DataFrame, anchor_lengths: list[int]) -> DataFrame:
        """Return (`start`, `end`) spans that together cover each owner's duplicate windows."""
        occurrences = self._candidates(texts, anchor_lengths[0])
        segments = self._distinct_segments(texts, occurrences)
        is_skewed = F.col("crowded")
        partitioned = (
            segments.where(~is_skewed)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        spans = map_batches(
            partitioned, self._search, "anchor long, digest long, start long, end long"
        )
        if len(anchor_lengths) > 1 and not segments.where(is_skewed).isEmpty():
            skewed_texts = segments.where(is_skewed).withColumnsRenamed(
                dict(zip(SEGMENT_KEYS, OWNER_KEYS))
            )
            spans = spans.union(self._repeats(skewed_texts, anchor_lengths[1:]))
        return (
            occurrences.withColumnRenamed("start", "origin")
            .join(
                hint_hash_join_if_small(
                    materialize_and_free_shuffles(spans, "repeats")
                ),
                SEGMENT_KEYS,
            )
            .select(
                *OWNER_KEYS,
                (F.col("origin") + F.col("start")).alias("start"),
                (F.col("origin") + F.col("end") + F.col("stretch")).alias("end"),
            )
        )

    def _candidates(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the occurrences of segments whose anchor appears more than once."""

        def segment_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            occurrences_by_text = [
                self._occurrences(text, anchor_length)
                for text in batch["bytes"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [len(entries) for entries in occurrences_by_text]
            )
            values = np.array(
                list(chain.from_iterable(occurrences_by_text)), np.uint64
            ).view(np.int64)
            columns = dict(
                zip(OCCURRENCE_COLUMNS, values.reshape(-1, len(OCCURRENCE_COLUMNS)).T)
            )
            columns["copies"] = (
                columns["copies"] * batch["copies"].to_numpy()[row_indices]
            )
            return pa.record_batch(
                {name: batch[name].take(row_indices) for name in OWNER_KEYS} | columns
            )

        occurrences = materialize_and_free_shuffles(
            map_each_batch(texts, segment_batch, OCCURRENCES_SCHEMA), "repeats"
        )
        anchors = (
            occurrences.groupBy("anchor")
            .agg(F.sum("copies").alias("uses"))
            .where("uses > 1")
        )
        anchors = hint_hash_join_if_small(anchors, occurrences)
        return materialize_and_free_shuffles(
            join_null_safe(occurrences, anchors, ["anchor"], "semi"), "repeats"
        )

    def _occurrences(self, text: bytes, anchor_length: int) -> list[list[int]]:
        """Return a text's segments as rows of `OCCURRENCE_COLUMNS`.

        Consecutive identical segments, as in periodic text, are run-length encoded as one row:
        `copies` is the run length and `stretch` is the offset from the first start to the last.
        """
        occurrences = []
        for start, end, anchor_start in self._segments(text, anchor_length):
            digest = xxh3_64_intdigest(text[start:end])
            if occurrences and occurrences[-1][1] == digest:
                occurrences[-1][4:] = start - occurrences[-1][2], occurrences[-1][5] + 1
            else:
                anchor = xxh3_64_intdigest(
                    text[anchor_start : anchor_start + anchor_length], 1
                )
                occurrences.append([anchor, digest, start, end - start, 0, 1])
        return occurrences

    def _segments(
        self, text: bytes, anchor_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and anchor start offsets of each segment."""
        num_windows = len(text) - self.window + 1
        num_candidates = self.window - anchor_length + 1
        for chunk_start in range(0, num_windows, WINDOWS_PER_STEP):
            chunk_end = min(chunk_start + WINDOWS_PER_STEP, num_windows)
            positions = np.arange(
                chunk_start, chunk_end + num_candidates - 1, dtype=np.uint64
            )
            words = np.ndarray(len(positions), "<u8", text, chunk_start, (1,))
            # Pack the position into the low 32 bits so the minimum hash also carries its offset.
            minimizers = _sliding_minima(
                (words * HASH_MULTIPLIER) >> 32 << 32 | positions, num_candidates
            )
            changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            bounds = [chunk_start, *(changes + chunk_start).tolist(), chunk_end]
            segment_minimizers = [int(minimizers[0]), *minimizers[changes].tolist()]
            for start, stop, minimizer in zip(bounds, bounds[1:], segment_minimizers):
                yield start, stop + self.window - 1, minimizer & 0xFFFFFFFF

    def _distinct_segments(self, texts: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Return distinct segments with `bytes`, `copies` and a `crowded` flag for skewed anchors."""
        representatives = occurrences.groupBy(SEGMENT_KEYS).agg(
            F.sum("copies").alias("copies"),
            *(F.first(name).alias(name) for name in (*OWNER_KEYS, "start", "length")),
        )
        # `first` is nondeterministic, so materialize to stop a retried task picking another row.
        representatives = materialize_and_free_shuffles(representatives, "repeats")
        is_skewed = (F.sum("length") > self.anchor_bytes) & (F.count("*") > 1)
        anchors = representatives.groupBy("anchor").agg(is_skewed.alias("crowded"))
        segment_list = F.collect_list(
            F.struct(*SEGMENT_KEYS, "copies", "crowded", "start", "length")
        )
        flagged = join_null_safe(
            representatives,
            hint_hash_join_if_small(anchors, representatives),
            ["anchor"],
        )
        segments_by_text = flagged.groupBy(OWNER_KEYS).agg(segment_list.alias("all"))
        content = F.substring(
            "bytes", F.col("start").cast("int") + 1, F.col("length").cast("int")
        )
        segments = (
            texts.join(
                hint_hash_join_if_small(segments_by_text, representatives), OWNER_KEYS
            )
            .select("bytes", F.inline("all"))
            .select(*SEGMENT_KEYS, "copies", "crowded", content.alias("bytes"))
        )
        return materialize_and_free_shuffles(segments, "repeats")

    def _search(self, batches: Batches) -> Batches:
        """Yield the duplicate spans of the input segments, which must be sorted by anchor."""
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        buffer, buffer_bytes = [], 0
        for _, anchor_rows in groupby(rows, itemgetter("anchor")):
            distinct = {row["digest"]: row for row in anchor_rows}.values()
            buffer += distinct
            buffer_bytes += sum(len(row["bytes"]) for row in distinct)
            if buffer_bytes >= MIN_SUFFIX_ARRAY_BYTES:
                yield self._repeated_spans(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield self._repeated_spans(buffer)

    def _repeated_spans(self, segments: list[dict]) -> pa.RecordBatch:
        """Return the spans of duplicate windows in `segments`.

        A window is a duplicate if the suffixes that start with it total at least two copies.
        """
        text = np.frombuffer(
            b"".join(row["bytes"] + SEPARATOR for row in segments), np.uint8
        )
        offsets = lengths_to_offsets([len(row["bytes"]) + 1 for row in segments])
        copies = np.repeat([float(row["copies"]) for row in segments], np.diff(offsets))
        order = sort_suffixes(text, self.window)
        run_ids = np.cumsum(
            common_prefix_lengths(text, order, SEPARATOR[0]) < self.window
        )
        is_duplicate = np.empty(len(text), bool)
        is_duplicate[order] = (np.bincount(run_ids, copies[order]) > 1)[run_ids]
        is_duplicate &= distances_to_separator(text, SEPARATOR[0]) >= self.window

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        keys = {
            name: np.array([row[name] for row in segments])[segment_indices]
            for name in SEGMENT_KEYS
        }
        starts = run_starts - offsets[segment_indices]
        ends = run_ends - offsets[segment_indices] + self.window - 1
        return pa.record_batch(keys | {"start": starts, "end": ends})


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["bytes"].to_pylist()
    removed_spans = []
    deduped_texts = []
    for text, spans in zip(texts, batch["spans"].to_pylist(), strict=True):
        bounds = []
        for start, end in sorted(spans or []):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        removed_spans.append(list(zip(bounds[::2], bounds[1::2], strict=True)))
        gaps = zip([0, *bounds[1::2]], [*bounds[::2], len(text)], strict=True)
        deduped_texts.append(b"".join(text[start:end] for start, end in gaps))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "removed": pa.array(removed_spans, pa.list_(SPAN_TYPE)),
            "kept": pa.array(deduped_texts, pa.binary()),
        }
    )
