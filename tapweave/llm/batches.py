"""Helpers for running NumPy code over size-limited Arrow batches, and shared array utilities."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from tapweave.llm.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 * 1024 * 1024
SCAN_BATCH_ROWS = 64
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_scan_batches(spark: SparkSession) -> None:
    """Cap the Parquet reader's batch size at `SCAN_BATCH_ROWS` rows.

    Spark's default of 4,096 rows suits narrow tables. With full documents, each task would buffer
    that many texts in one array that grows by doubling. The setting is not restored, because Spark
    reads it at execution time.
    """
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(config_key, min(int(spark.conf.get(config_key)), SCAN_BATCH_ROWS))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` to batches of about `BATCH_BYTES`.

    Intermediate arrays are many times larger than the input text, so Spark's default batches would
    not fit in memory alongside the executor heap. The setting is not restored, because Spark reads
    it at execution time.
    """
    ship_library(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_each_batch(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a stateless function to each batch using `map_batches`."""

    def process_batches(batches: Batches) -> Batches:
        return map(func, batches)

    return map_batches(df, process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group with `applyInArrow`. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return the vocabulary and each word's code and text index."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return (
        encoded.dictionary,
        codes[is_word],
        pc.list_parent_indices(token_lists).to_numpy()[is_word],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one symbol to each sequence."""
    mixed = (hashes ^ symbols) * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
