"""Fingerprint documents with closed syncmers, using only Spark SQL functions.

A k-mer (k consecutive code points) is a closed syncmer if its smallest s-mer is its first or its
last (Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in
biological sequences", 2021). Selection depends only on the k-mer itself, so a passage has the
same anchors wherever it occurs, and any k - s consecutive k-mers include at least one.

Null text is treated as empty and has no anchors. A text with no syncmer is hashed whole as a single
anchor, and long texts are processed in chunks. Duplicate rows and rows without an id get no special
handling. Other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.llm.expressions import let, find_match_spans
from tapweave.llm.ordering import key_range_window, previous_row_value
from tapweave.llm.tables import row_key, sanitize_text

BYTES_PER_CODE_POINT = 4
K_MERS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Syncmers:
    """Selects closed syncmers by k-mer and s-mer length, at a density of about 2 / (k - s + 1)."""

    k: int = 32
    s: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 1 and k - 1")

    @property
    def sure_length(self) -> int:
        """The text length, in code points, that guarantees at least one syncmer."""
        return 2 * self.k - self.s - 1

    def occur_in(self, text: Column) -> Column:
        """Check whether the text contains a syncmer. Only texts under `sure_length` are scanned."""

        def has_syncmer(hashes: Column) -> Column:
            matches = F.filter(
                hashes,
                lambda smer_hash, i: self._smallest_at_edge(hashes, i, smer_hash),
            )
            return F.size(matches) > 0

        length = F.length(text)
        hashes = let(
            F.encode(text, "UTF-32"), lambda utf32: self._ranks(utf32, F.lit(False))
        )
        needs_scan = length.between(self.k, self.sure_length - 1)
        return F.when(needs_scan, let(hashes, has_syncmer)).otherwise(length >= self.k)

    def anchors(self, df: DataFrame) -> DataFrame:
        """Explode `text` into one row per anchor, with its zero-based `position` and `hash`.

        An empty text produces one row with a null hash.
        """
        other_cols = [name for name in df.columns if name != "text"]
        chunk = F.col("stretch")
        offset = F.col("place")
        use_whole_text = F.col("whole")
        content = F.when(use_whole_text, chunk).otherwise(
            _slice_code_points(chunk, offset, self.k)
        )
        has_no_syncmer = (~self.occur_in(F.col("text"))).alias("whole")
        return (
            df.select(*other_cols, has_no_syncmer, "text")
            .select(
                *other_cols,
                use_whole_text,
                F.inline_outer(self._stretches(F.col("text"))),
            )
            .withColumn(
                "ranks", let(chunk, lambda utf32: self._ranks(utf32, use_whole_text))
            )
            .select("*", F.posexplode_outer("ranks").alias("place", "rank"))
            .where(
                use_whole_text
                | self._smallest_at_edge(F.col("ranks"), offset, F.col("rank"))
            )
            .select(
                *other_cols,
                (F.col("first") + offset).alias("position"),
                F.when(F.length(content) > 0, F.xxhash64(content)).alias("hash"),
            )
        )

    def _stretches(self, text: Column) -> Column:
        """Split the text into overlapping chunks, each with its start offset in `first`.

        Chunks are UTF-32 encoded, since a fixed width allows slicing without scanning the text.
        """
        max_start = F.greatest(F.length(text) - self.k, F.lit(0))
        starts = F.sequence(F.lit(0), max_start, F.lit(K_MERS_PER_CHUNK))

        def make_chunk(utf32: Column, start: Column) -> Column:
            chunk = _slice_code_points(utf32, start, K_MERS_PER_CHUNK + self.k - 1)
            return F.struct(start.alias("first"), chunk.alias("stretch"))

        encoded = F.encode(text, "UTF-32")
        return let(
            encoded,
            lambda utf32: F.transform(starts, lambda start: make_chunk(utf32, start)),
        )

    def _ranks(self, utf32: Column, use_whole_text: Column) -> Column:
        """Return the hashes that order a chunk's s-mers. A whole-text anchor needs only one."""
        width = self.s * BYTES_PER_CODE_POINT
        max_start = F.when(use_whole_text, 1).otherwise(F.length(utf32) - width + 1)
        starts = F.sequence(F.lit(1), max_start, F.lit(BYTES_PER_CODE_POINT))
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(utf32, start, width))
        )

    def _smallest_at_edge(
        self, hashes: Column, offset: Column, first_hash: Column
    ) -> Column:
        """Check whether the k-mer at `offset`, given its first s-mer's hash, is a closed syncmer.

        The comparisons are unrolled for Spark codegen, in groups of increasing size because most
        k-mers fail early. With much more generated code, the JVM would not JIT-compile the loop.
        """
        *inner_hashes, last_hash = (
            F.get(hashes, offset + n) for n in range(1, self.k - self.s + 1)
        )
        edge_min = F.least(first_hash, last_hash)
        groups = [
            group
            for group in (inner_hashes[:3], inner_hashes[3:9], inner_hashes[9:])
            if group
        ]
        is_syncmer = last_hash.isNotNull()
        for group in groups:
            is_syncmer &= edge_min <= F.least(first_hash, *group)
        return is_syncmer


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint`, deduplicating rows by id and text."""
    anchors = syncmers.anchors(
        docs.select(row_key("text").alias("key"), sanitize_text().alias("text"))
    )
    fingerprints = anchors.groupBy("key").agg(
        _fingerprint(F.col("hash")).alias("fingerprint")
    )
    return fingerprints.select("key.doc_id", "fingerprint")


def document_anchors(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Build a positional index with one (`doc_id`, `position`, `hash`) row per anchor."""
    return syncmers.anchors(
        docs.select("doc_id", sanitize_text().alias("text"))
    ).dropna(subset="hash")


def locate_passage(
    docs: DataFrame, passage: str, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Find full or partial matches of `passage` in the documents.

    Anchors are joined on hash and grouped by relative offset. Each match has the `doc_id`, the
    offset `shift` at which the whole passage would start, the `start` and `end` of the matched span
    and its number of `anchors`. Every common substring that contains a syncmer is found. A passage
    with no syncmer falls back to a literal search, where each occurrence counts as one anchor.
    """
    passage_df = docs.sparkSession.range(1).select(F.lit(passage).alias("text"))
    if passage and passage_df.where(syncmers.occur_in(F.col("text"))).isEmpty():
        return _occurrences(docs, passage)
    passage_anchors = syncmers.anchors(passage_df)
    return (
        document_anchors(docs, syncmers)
        .join(passage_anchors.withColumnRenamed("position", "in_passage"), "hash")
        .groupBy("doc_id", (F.col("position") - F.col("in_passage")).alias("shift"))
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + syncmers.k).alias("end"),
            F.count_distinct("position").alias("anchors"),
        )
    )


def compare_edits(
    partitioned_docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Compute the similarity of each `text` to its `edited_text` and to a neighbouring document.

    `partitioned_docs` must come from `range_partition_by_key` on `doc_id` with wraparound, and is
    not shuffled again. `near_next` uses the document with the next smaller id as a baseline for
    unrelated text. Each row produces one output row, with fingerprints as hex strings.
    """
    metadata = F.struct(
        "doc_id",
        "borrowed",
        F.length(sanitize_text()).cast("long").alias("n_chars"),
        F.sha2(sanitize_text("edited_text"), 256).alias("edited_sha256"),
    )

    def make_entry(
        text: Column, is_edited: bool, doc_metadata: Column | None = None
    ) -> Column:
        fields = {"text": text, "edited": is_edited, "facts": doc_metadata}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    # Attach the metadata to a separate empty text to avoid copying it onto every anchor row.
    entries = F.array(
        make_entry(sanitize_text(), False),
        make_entry(sanitize_text("edited_text"), True),
        make_entry(F.lit(""), False, metadata),
    )
    numbered_docs = partitioned_docs.withColumn(
        "row", F.row_number().over(key_range_window())
    )
    original, edited = F.col("own"), F.col("edited")
    return (
        syncmers.anchors(numbered_docs.select("row", "key_range", F.inline(entries)))
        .groupBy(F.col("row").alias("place"), "key_range")
        .agg(
            F.first("facts", ignorenulls=True).alias("facts"),
            _fingerprint(F.when(~edited, F.col("hash"))).alias("own"),
            _fingerprint(F.when(edited, F.col("hash"))).alias("edited"),
        )
        .withColumn("next", previous_row_value(original))
        .where(F.col("facts.borrowed") == 0)
        .select(
            "facts.doc_id",
            "facts.n_chars",
            "facts.edited_sha256",
            _to_hex_string(original).alias("fingerprint"),
            _to_hex_string(edited).alias("edited_fingerprint"),
            jaccard_similarity(original, edited).alias("near_edited"),
            jaccard_similarity(original, F.col("next")).alias("near_next"),
        )
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""

    def divide_by_union(num_common: Column) -> Column:
        return F.coalesce(
            F.try_divide(num_common, F.size(left) + F.size(right) - num_common),
            F.lit(1.0),
        )

    return let(F.size(F.array_intersect(left, right)), divide_by_union)


def _occurrences(docs: DataFrame, passage: str) -> DataFrame:
    """Find literal matches of `passage`, using a lookahead so that they can overlap."""
    first, *rest = (rf"\x{{{ord(char):x}}}" for char in passage)
    starts = find_match_spans(sanitize_text(), f"{first}(?={''.join(rest)})")["start"]
    return docs.select("doc_id", F.explode(starts).alias("shift")).withColumns(
        {
            "start": F.col("shift"),
            "end": F.col("shift") + len(passage),
            "anchors": F.lit(1).cast("long"),
        }
    )


def _fingerprint(hashes: Column) -> Column:
    """Aggregate the upper 32 bits of each anchor hash into a sorted, deduplicated array."""
    return F.sort_array(
        F.array_distinct(F.collect_list(F.shiftrightunsigned(hashes, 32)))
    )


def _to_hex_string(fingerprint: Column) -> Column:
    return F.array_join(
        F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 8, "0")), ""
    )


def _slice_code_points(utf32: Column, start: Column, length: int) -> Column:
    return F.substring(
        utf32, start * BYTES_PER_CODE_POINT + 1, length * BYTES_PER_CODE_POINT
    )
