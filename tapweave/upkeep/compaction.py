"""Compaction of the small files that repeated and late loads leave in a day-partitioned feed."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import date_literal
from tapweave.operators.joins import broadcast_if_small, join_null_safe
from tapweave.sinks.table import PartitionedTable, collect_partitions
from tapweave.workspace import materialize

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact_days(
    feed: PartitionedTable, cutoff: date, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each day partition up to `cutoff` that has more files than its size requires.

    A compacted partition has at most one file per `target_file_bytes` of its original size, and is
    written by up to that many tasks. Row contents are unchanged, and all other partitions,
    including the null partition, keep their files. The job is safe to rerun or restart.

    Returns:
        The full feed after compaction, with each partition's file count in `day_files`.
    """
    if target_file_bytes < 1:
        raise ValueError(
            f"the target file size must be positive, got {target_file_bytes}"
        )
    fragmented_days = (
        feed.file_counts()
        .withColumn("allowance", F.ceil(F.col("bytes") / target_file_bytes))
        .where(
            (F.col("day") <= date_literal(cutoff))
            & (F.col("files") > F.col("allowance"))
        )
    )
    file_limits = materialize(fragmented_days.select("day", "allowance"), "allowances")
    if days := collect_partitions(file_limits, "day"):
        df = feed.read(days).join(broadcast_if_small(file_limits), "day")
        feed.rewrite_files(
            df, F.pmod(F.xxhash64(F.monotonically_increasing_id()), "allowance")
        )
    log.info("compacted %d days of %s", len(days), feed.location)

    counts = feed.file_counts().select("day", F.col("files").alias("day_files"))
    return join_null_safe(
        feed.read(), broadcast_if_small(materialize(counts, "files")), ["day"]
    )
