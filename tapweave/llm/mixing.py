"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch and split into blocks with a fixed word count.
Slots in the mix are assigned to sources by mapping the van der Corput sequence through the
cumulative targets, and a source's n-th slot holds its n-th block. As a result, both the whole mix
and every contiguous range of it match the target proportions to within a few blocks.

A null source is treated as a separate source. Null and empty texts have no words and are never
sampled. A long text spans multiple blocks. Rows with the same id, source and text are deduplicated,
even if the id is null. Other columns are ignored, and the result is independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.llm.expressions import one_based_range
from tapweave.llm.ordering import with_exclusive_prefix_sum
from tapweave.llm.tables import (
    join_decisions,
    row_key,
    materialize_and_free_shuffles,
    sanitize_text,
)
from tapweave.operators.joins import broadcast_if_small, join_null_safe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate rows per band when computing prefix sums over a source's documents and slots.
BAND_ROWS = 256
MAX_BANDS = 65_536


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    `documents` holds each document's `key`, `source` and `size` in words. `sources` holds each
    source's `source_size` and `target`. `schedule` defines the mix: ordered by `slot` and `offset`,
    each row selects `words` words of document `key`, starting at zero-based index `first_word`.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return every document with the number of words sampled from it, including repeats."""
        sampled_counts = self.schedule.groupBy("key").agg(F.sum("words").alias("taken"))
        return (
            join_null_safe(self.documents, broadcast_if_small(self.sources), ["source"])
            .join(sampled_counts, "key", "left")
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                F.zeroifnull("taken").alias("taken"),
                "source",
                "key",
            )
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once for every time it is sampled.

        The document truncated by a source's target counts if at least half of it is sampled.
        """
        repeat_count = F.round(F.try_divide("taken", "size")).cast("int").alias("times")
        docs_with_counts = join_decisions(
            docs, _document_key(), self.taken().select("key", repeat_count)
        )
        repeated = docs_with_counts.withColumn(
            "time", F.explode(one_based_range(F.col("times")))
        )
        return repeated.select("document.*")


def repeating_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` cyclically to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(weights))[source_index % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_share` times the total word count, using at most `max_epochs` epochs.

    `weight` is evaluated on one row per `source` and may reference `source_size`. Sources with a
    null or non-positive weight are excluded. A source's shortfall is redistributed to the others.
    Each source contributes its target, rounded to whole words; only its last block may be partial.
    """
    word_count = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    documents = materialize_and_free_shuffles(
        docs.select(_document_key().alias("key"), "source", word_count).distinct(),
        "mix",
    )
    targets = _allocate_targets(documents, weight, budget_share, max_epochs)
    sources = materialize_and_free_shuffles(
        _with_block_ranges(targets, block_words), "mix"
    )
    active_sources = broadcast_if_small(sources.where(F.col("blocks") > 0))
    num_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    schedule = (
        _split_into_blocks(documents, active_sources, block_words, seed)
        .join(_assign_slots(active_sources, num_blocks), "block")
        .select(
            "slot",
            "offset",
            "source",
            "key.doc_id",
            "epoch",
            "first_word",
            "words",
            "key",
        )
    )
    return MixPlan(documents, sources, schedule)


def _document_key() -> Column:
    return row_key(F.to_json(F.array("source")), "text")


def _allocate_targets(
    documents: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its `target` word count, allocated by water-filling.

    Sources are exhausted in order of capacity per unit weight. Assuming exactly the first n are
    exhausted gives a candidate level (words per unit weight) for the rest. The true level is the
    maximum of these candidates.
    """
    sources = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_documents")
    )
    capacity = F.col("source_size") * max_epochs
    source_weight = F.col("weight")
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(
        F.try_divide(capacity, source_weight).asc_nulls_last(), "source"
    )
    exhausted_capacity = F.sum(capacity).over(exhaustion_window) - capacity
    remaining_weight = (
        F.sum(source_weight).over(global_window)
        - F.sum(source_weight).over(exhaustion_window)
        + source_weight
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * budget_share - exhausted_capacity
    )
    return (
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "level",
            F.when(source_weight > 0, remaining_budget / remaining_weight).otherwise(
                0.0
            ),
        )
        .withColumn(
            "target",
            F.least(capacity, F.max("level").over(global_window) * source_weight),
        )
        .drop("level")
    )


def _with_block_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word `quota`, number of `blocks` and `first_block` index."""
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / block_words))
        .withColumn(
            "first_block",
            F.sum("blocks").over(Window.orderBy("source")) - F.col("blocks"),
        )
    )


def _band_count(num_rows: Column) -> Column:
    return F.least(F.ceil(num_rows / BAND_ROWS), F.lit(MAX_BANDS))


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents at `block` boundaries, returning one row per segment."""
    num_epochs = F.ceil(F.col("quota") / F.col("source_size")).cast("int")
    doc_epochs = (
        join_null_safe(documents.where(F.col("size") > 0), sources, ["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    )
    band = F.col("epoch") * MAX_BANDS + F.pmod(
        "draw", _band_count(F.col("source_documents"))
    )
    doc_offsets = with_exclusive_prefix_sum(
        doc_epochs, "first_block", band, ["draw", "key"], F.col("size"), "at"
    )

    start = F.col("at")
    end = F.least(F.col("at") + F.col("size"), "quota")
    spanned_blocks = F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words)
    )
    block_start = F.col("rank") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        doc_offsets.where(start < end)
        .withColumn("rank", F.explode(spanned_blocks))
        .select(
            "key",
            "source",
            "epoch",
            (F.col("first_block") + F.col("rank")).alias("block"),
            (segment_start - block_start).alias("offset"),
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("words"),
        )
    )


def _assign_slots(sources: DataFrame, num_blocks: int) -> DataFrame:
    """Assign a `slot` to every `block`.

    A slot's `point` is its bit-reversed index. The first 2^m points are a permutation of the
    integers in [0, 2^m), so each source's range is hit exactly once per block. Slots whose point
    falls outside all ranges stay empty.
    """
    num_bits = max(num_blocks - 1, 1).bit_length()
    point = F.shiftrightunsigned(_reversed_bits(F.col("slot")), 64 - num_bits)
    points = (
        sources.sparkSession.range(1 << num_bits)
        .toDF("slot")
        .withColumn("point", point)
    )

    # Bin the ranges to turn the range join into an equi-join.
    bin_bits = num_bits // 2
    first_block = F.col("first_block")
    last_block = F.col("first_block") + F.col("blocks") - 1
    bins = F.sequence(
        F.shiftright(first_block, bin_bits), F.shiftright(last_block, bin_bits)
    )
    matched_slots = (
        points.withColumn("cell", F.shiftright("point", bin_bits))
        .join(
            sources.select("first_block", "blocks", F.explode(bins).alias("cell")),
            "cell",
        )
        .where(F.col("point").between(first_block, last_block))
    )
    band = F.floor(F.col("slot") / (1 << num_bits) * _band_count(F.col("blocks")))
    ranked_slots = with_exclusive_prefix_sum(
        matched_slots, "first_block", band, ["slot"], F.lit(1), "rank"
    )
    return ranked_slots.select("slot", (first_block + F.col("rank")).alias("block"))


def _reversed_bits(number: Column) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(number), 64, "0")), 2, -10).cast("long")
