"""Pack documents into fixed-capacity training sequences without unnecessary splits.

Only the histogram of piece lengths is collected to the driver, where `plan_packing` fills each
sequence's remaining capacity with exact complements. Pieces are then ranked within each length,
and each rank maps to a slot in the plan.

Pieces that fill a whole sequence are never shuffled. Until the sequences are assembled, token ids
use the narrowest integer type that fits the vocabulary.

A null or empty text is encoded as just the end token. Duplicate rows and rows with a null id are
packed like any other. Other columns are ignored, and empty input produces no sequences.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.llm.batches import lengths_to_offsets, map_each_batch
from tapweave.llm.encoding import TextEncoder, utf8_bytes
from tapweave.llm.ordering import with_exclusive_prefix_sum
from tapweave.llm.packing_plan import PackingPattern, plan_packing
from tapweave.llm.tables import (
    shuffle_partitions,
    materialize_and_free_shuffles,
    sanitize_text,
)
from tapweave.operators.joins import broadcast_if_small

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SEQUENCES_SCHEMA = (
    "sequence_id long, ids binary, "
    "pieces array<struct<offset: long, doc_id: long, start: long, length: long>>"
)
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)
ID_TYPE = np.dtype("<u4")


def pack_sequences(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per packed sequence, with its `sequence_id`, token `ids` and `pieces`.

    `ids` are little-endian unsigned 32-bit integers. Each piece has its `offset` in the sequence,
    for attention masks, and the `doc_id`, `start` and `length` that locate it in its document.
    """
    narrow_dtype = np.min_scalar_type(
        max(len(encoder.token_bytes) - 1, end_id)
    ).newbyteorder("<")
    full_df, short_df = _assign_full_and_short_pieces(
        split_into_pieces(docs, encoder, capacity, end_id, narrow_dtype), capacity
    )
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped_df = short_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    sequences = grouped_df.union(full_df.select("sequence_id", F.array(piece))).select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )

    def widen_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_bytes(batch["ids"])
        ids = _as_binary(
            data.view(narrow_dtype).astype(ID_TYPE), offsets // narrow_dtype.itemsize
        )
        return batch.set_column(1, "ids", ids)

    return map_each_batch(sequences, widen_ids, SEQUENCES_SCHEMA)


def packing_layout(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per packed piece, with its position, `ids` and `ids_crc32` checksum."""
    id_bytes = ID_TYPE.itemsize
    ids = F.substring("ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes)
    return (
        pack_sequences(docs, encoder, capacity, end_id)
        .select("sequence_id", "ids", F.inline("pieces"))
        .select(
            "doc_id",
            F.ceil(F.col("start") / capacity).cast("int").alias("piece"),
            "start",
            "length",
            F.crc32(ids).alias("ids_crc32"),
            "sequence_id",
            "offset",
            ids.alias("ids"),
        )
    )


def split_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int,
    end_id: int,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Encode each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Only a document's first piece may be shorter than `capacity`. `start` is the piece's token
    offset in the document. `id_type` must be wide enough for every token id.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(id_type)
        doc_lengths = np.diff(offsets).astype(np.int64) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": _as_binary(ids, lengths_to_offsets(end - start)),
            }
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_each_batch(texts, split_batch, PIECES_SCHEMA)


def assign_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` based on its `length` (1 to `capacity`).

    All other columns are passed through, so drop any that are not needed first.
    """
    full_df, short_df = _assign_full_and_short_pieces(pieces, capacity)
    return full_df.union(short_df)


def _assign_full_and_short_pieces(
    pieces: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Assign pieces to sequences, returning full-capacity and shorter pieces separately."""
    payload_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    is_short = F.col("length") < capacity
    materialized_df = materialize_and_free_shuffles(
        pieces.select("length", F.struct(*payload_cols).alias("piece"))
        .sortWithinPartitions(is_short)
        .withColumns(
            {"task": F.spark_partition_id(), "row_id": F.monotonically_increasing_id()}
        ),
        "packing",
    )
    histogram = dict(materialized_df.groupBy("length").count().collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length of 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram, capacity))
    )
    return _assign_full_pieces(materialized_df.where(~is_short)), _assign_short_pieces(
        materialized_df.where(is_short), slots
    )


def _assign_full_pieces(pieces: DataFrame) -> DataFrame:
    """Assign full pieces to the plan's first sequences. Assumes consecutive `row_id`s per `task`."""
    min_id, max_id = F.min("row_id"), F.max("row_id")
    running_count = F.sum(max_id - min_id + 1).over(Window.orderBy("task"))
    shifts = materialize_and_free_shuffles(
        pieces.groupBy("task").agg((running_count - 1 - max_id).alias("shift")),
        "packing",
    )
    return pieces.join(broadcast_if_small(shifts), "task").select(
        "piece.*",
        (F.col("row_id") + F.col("shift")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def _assign_short_pieces(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("piece"), shuffle_partitions(pieces))
    ranked_df = with_exclusive_prefix_sum(
        pieces, "length", bucket, ["piece"], F.lit(1), "rank"
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return (
        ranked_df.join(broadcast_if_small(slots), "length")
        .where((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "piece.*",
            (
                F.col("first_sequence") + F.floor(rank_in_slot / F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("offset") + rank_in_slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array of the slices of `ids` delimited by `offsets`."""
    byte_offsets = (offsets * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map ranges of piece ranks to sequences and offsets, with one row per pattern and length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            end_rank = next_rank[length] + count * pattern.sequences
            rows.append(
                (length, next_rank[length], end_rank, count, first_sequence, offset)
            )
            next_rank[length] = end_rank
            offset += length * count
        first_sequence += pattern.sequences
    columns = np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return pa.table(dict(zip(SLOT_COLUMNS, columns, strict=True)))
