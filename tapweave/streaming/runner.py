"""Shared sources, storage layout and startup logic for streaming jobs.

Each job stores its tables and checkpoints in one folder so that they stay in sync. Spark replays
an interrupted batch on restart, and every job's writes are idempotent.
"""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapweave.functions.dates import as_utc_instant
from tapweave.schemas import TABLE_SCHEMAS
from tapweave.session import session_options
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Keep state on executor disks rather than on the heap, and checkpoint it as small changelogs.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# No job's output waits for a watermark, so a batch without new rows would write nothing.
SKIP_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

DROPPED_ROWS_WARNING = (
    "batch %d ignored %d rows because their files came out of load order"
)

# A query captures the session config when it starts, so jobs must not start concurrently.
_start_lock = threading.Lock()


def stream_feeds(
    spark: SparkSession, data: TicketData, landing_dir: str, **options
) -> TicketData:
    """Return `data` with each feed streamed from the Parquet files in `<landing_dir>/<alias>`.

    Each feed's files must arrive in `load_dttm` order, but one feed may lag behind the other.
    `options` are passed to Spark's file source, for example `maxFilesPerTrigger`.
    """

    def read_stream(alias: str) -> DataFrame:
        reader = spark.readStream.schema(TABLE_SCHEMAS[alias]).options(**options)
        return reader.parquet(f"{landing_dir}/{alias}")

    return data.with_feeds(read_stream)


def with_event_time(rows: DataFrame, moment: Column, lateness: timedelta) -> DataFrame:
    """Add `event_time` with a watermark that allows delays up to and including `lateness`."""
    delay = f"{int(lateness.total_seconds()) + 1} seconds"
    return rows.withColumn("event_time", as_utc_instant(moment)).withWatermark(
        "event_time", delay
    )


def with_batch_timestamp(rows: DataFrame) -> DataFrame:
    """Add a `batch` column that identifies each row's micro-batch by its start time."""
    return rows.withColumn("batch", F.current_timestamp())


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. The aggregation emits every row updated by the current batch, and a row
    is new if it has appeared in no other batch.
    """
    grouped = with_batch_timestamp(rows).groupBy(*rows.columns)
    is_new = F.min("batch") == F.max("batch")
    return grouped.agg(is_new.alias("is_new")).where("is_new").drop("is_new")


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Pass each batch's new and updated rows to `write_batch`, applying `prepare` first if given.

    Every action on a batch would rerun its stateful operators, so the rows are first materialized
    in scratch space. `write_batch` reads them in the job's own session, because Spark disables
    adaptive query execution in a stateful query's session.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            rows = materialize(
                prepare(batch_df) if prepare else batch_df, "batch", reader=spark
            )
            if not rows.isEmpty():
                write_batch(rows, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def is_batch_stored(stored: DataFrame, batch_id: int) -> bool:
    """Return whether the batch was already written. Merging a replay would double-count it."""
    return not stored.where(F.col("batch_id") == batch_id).isEmpty()


@dataclass(frozen=True)
class Pace:
    """Runtime configuration for a streaming job.

    Attributes:
        interval: The trigger interval, such as "5 minutes". If unset, the job processes all
            available files and stops.
        state_partitions: The number of state partitions, fixed when the job first starts.
            Defaults to the session's number of shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


class StreamJob(ABC):
    """A streaming job backed by a folder. Initialization completes any interrupted write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, config: Pace | None = None) -> list[StreamingQuery]:
        """Start the job's streaming queries, resuming from their checkpoints."""
        config = config or Pace()
        trigger = (
            {"processingTime": config.interval}
            if config.interval
            else {"availableNow": True}
        )
        options = ROCKSDB_STATE_CONF | SKIP_EMPTY_BATCHES_CONF
        if config.state_partitions:
            options["spark.sql.shuffle.partitions"] = str(config.state_partitions)
        with _start_lock, session_options(self.spark, options):
            checkpoint_dir = f"{self.folder}/checkpoints"
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def run(self, config: Pace | None = None) -> DataFrame:
        """Run until all queries terminate or one fails, and return the stored result."""
        queries, last_batch_ids = self.start(config), {}
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                _warn_of_dropped_rows(queries, last_batch_ids)
        finally:
            for query in queries:
                query.stop()
            _warn_of_dropped_rows(queries, last_batch_ids)
        return self.result()


def _warn_of_dropped_rows(
    queries: list[StreamingQuery], last_batch_ids: dict[str, int]
) -> None:
    """Log dropped rows once per batch. `last_batch_ids` tracks each query's last checked batch."""
    for query in queries:
        last_batch_id = last_batch_ids.get(query.id, -1)
        last_progress = query.lastProgress
        if not last_progress or last_progress.batchId <= last_batch_id:
            continue
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_ids[query.id] = progress.batchId
                if dropped := sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                ):
                    log.warning(DROPPED_ROWS_WARNING, progress.batchId, dropped)
