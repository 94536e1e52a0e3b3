"""Streaming jobs for hourly counts, transfers and sessions.

These jobs process only rows loaded within an allowed lateness of their event time. Because files
arrive in load order, a watermark with that delay drops none of them and keeps the state bounded.
Results are written immediately and updated by late rows, so no output waits for the watermark.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from tapweave.functions.dates import date_literal, hour_start, month_start
from tapweave.functions.feeds import arrived_within, on_subway, on_surface
from tapweave.operators.as_of import join_latest_before
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import as_lookup, broadcast_if_small
from tapweave.operators.sequences import merge_intervals
from tapweave.operators.slices import find_hot_keys, slice_start, with_slice
from tapweave.rides.journeys import MAX_TRANSFER_GAP
from tapweave.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    TIMESTAMP_NTZ,
    SURFACE_TICKET_KEY,
    STRING,
    layout,
)
from tapweave.sinks.table import PartitionedTable, collect_partitions
from tapweave.sources.ticket_data import TicketData, to_surface_column_names
from tapweave.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    for_each_batch,
    is_batch_stored,
    with_event_time,
)
from tapweave.workspace import materialize

COUNT_ALLOWED_LATENESS = timedelta(hours=24)
RIDE_ALLOWED_LATENESS = timedelta(hours=72)
TRANSFER_SLICE_LENGTH = timedelta(minutes=20)
TICKET_SHARD_COUNT = 16

HOURLY_LOAD_SCHEMA = layout(
    hour_start=TIMESTAMP_NTZ,
    ticket_type_id=BIGINT,
    entries=BIGINT,
    current_type=BOOLEAN,
    batch_id=BIGINT,
    month=DATE,
)
TRANSFERS_SCHEMA = layout(
    ticket_code=BIGINT,
    ticket_type=STRING,
    pass_datetime=TIMESTAMP_NTZ,
    psg_date=TIMESTAMP_NTZ,
    day=DATE,
)
RIDE_SCHEMA = layout(
    ticket_num=BIGINT, public_ticket_type_nm=STRING, moment=TIMESTAMP_NTZ
)
SLICE_KEY = ["slice", "shard"]
SLICES_SCHEMA = layout(
    slice=BIGINT,
    shard=BIGINT,
    feed=STRING,
    entries=ArrayType(RIDE_SCHEMA),
    boardings=ArrayType(RIDE_SCHEMA),
    day=DATE,
)
SESSION_KEY = ["ticket_num", "started_at"]
SESSIONS_SCHEMA = layout(
    ticket_num=BIGINT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    subway_rides=BIGINT,
    surface_rides=BIGINT,
    batch_id=BIGINT,
    end_day=DATE,
)


class HourlyTypeLoad(StreamJob):
    """Count distinct subway entries per hour and ticket type in `<folder>/counts`.

    Rows outside the allowed lateness are written to `<folder>/set_aside` instead.
    """

    def __init__(self, spark: SparkSession, data: TicketData, folder: str):
        super().__init__(spark, folder)
        self._data = data
        self._counts = PartitionedTable.open(
            spark, f"{folder}/counts", HOURLY_LOAD_SCHEMA, "month"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        passages = self._data.subway
        is_on_time = arrived_within(COUNT_ALLOWED_LATENESS)
        entries = (
            passages.where(is_on_time)
            .select(
                hour_start("moment").alias("hour_start"), "ticket_type_id", "psg_id"
            )
            .transform(
                with_event_time,
                F.col("hour_start"),
                COUNT_ALLOWED_LATENESS + timedelta(hours=1),
            )
        )
        late_writer = passages.where(~is_on_time).writeStream.format("parquet")
        return {
            "counts": for_each_batch(
                deduplicate_stream(entries), self._store, prepare=_count_hourly
            ),
            "set_aside": late_writer.option("path", f"{self.folder}/set_aside"),
        }

    def result(self) -> DataFrame:
        return self._counts.read().drop("batch_id", "month")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        stored = self._counts.read(collect_partitions(batch_df, "month"))
        if is_batch_stored(stored, batch_id):
            return
        current_types = self._data.current_types.withColumn("current_type", F.lit(True))
        self._counts.rewrite_partitions(
            batch_df.union(stored.select(*batch_df.columns))
            .groupBy("month", "hour_start", "ticket_type_id")
            .agg(F.sum("entries").alias("entries"), F.lit(batch_id).alias("batch_id"))
            .join(current_types, "ticket_type_id", "left")
            .fillna(False, ["current_type"])
        )


class LiveTransfers(StreamJob):
    """Write each boarding with the latest subway entry shortly before it to `<folder>/transfers`.

    A stream-stream join would emit every entry-boarding pair and concentrate a hot ticket's state
    in one task. Instead, each state row holds the distinct rides for one ticket number shard, feed
    and short time slice. Each ride belongs to one row, and the number of state rows scales with
    the time range rather than with traffic.

    Slices updated by a batch are upserted into `<folder>/slices` and read back with their
    neighbours. Potentially affected boardings are matched again, and only day partitions with new
    or changed transfers are rewritten.
    """

    def __init__(self, spark: SparkSession, data: TicketData, folder: str):
        super().__init__(spark, folder)
        self._data = data
        self._slices = PartitionedTable.open(
            spark, f"{folder}/slices", SLICES_SCHEMA, "day", "PARQUET"
        )
        self._transfers = PartitionedTable.open(
            spark, f"{folder}/transfers", TRANSFERS_SCHEMA
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        def assign_slices(feed: DataFrame) -> DataFrame:
            on_time = feed.where(
                arrived_within(RIDE_ALLOWED_LATENESS)
                & all_not_null(*SURFACE_TICKET_KEY)
            )
            rides = with_slice(
                on_time.select(*RIDE_SCHEMA.names, "feed"), TRANSFER_SLICE_LENGTH
            )
            lateness = RIDE_ALLOWED_LATENESS + MAX_TRANSFER_GAP + TRANSFER_SLICE_LENGTH
            return with_event_time(rides, slice_start(TRANSFER_SLICE_LENGTH), lateness)

        ride = F.struct(*RIDE_SCHEMA.names)
        shard = F.pmod(F.xxhash64("ticket_num"), TICKET_SHARD_COUNT)
        slices = (
            assign_slices(self._data.named_subway)
            .union(assign_slices(self._data.surface))
            .groupBy("event_time", "slice", shard.alias("shard"), "feed")
            .agg(
                F.collect_set(F.when(on_subway(), ride)).alias("entries"),
                F.collect_set(F.when(on_surface(), ride)).alias("boardings"),
            )
            .drop("event_time")
        )
        return {"transfers": for_each_batch(_with_slice_day(slices), self._store)}

    def result(self) -> DataFrame:
        return self._transfers.read().drop("day")

    def _store(self, slices: DataFrame, _batch_id: int) -> None:
        self._slices.upsert(slices, [*SLICE_KEY, "feed"])
        neighbours = materialize(_get_neighbouring_slices(slices), "near-slices")
        stored_slices = self._slices.read(collect_partitions(neighbours, "day"))
        candidates = stored_slices.join(
            broadcast_if_small(neighbours.drop("day")), SLICE_KEY
        )
        transfers = materialize(_match_affected_transfers(candidates), "transfers")
        stored = self._transfers.read(collect_partitions(transfers, "day"))
        changed = materialize(
            transfers.join(stored, TRANSFERS_SCHEMA.names, "left_anti"), "transfers"
        )
        self._transfers.upsert(changed, ["ticket_code", "ticket_type", "pass_datetime"])


class LiveSessions(StreamJob):
    """Maintain travel sessions per ticket number, including open ones, in `<folder>/sessions`.

    The state is used only to deduplicate rides. New rides are merged into the stored sessions,
    combining any two that they bridge. Only the batch's ticket numbers are merged, and only the
    `end_day` partitions with new or superseded sessions are rewritten.
    """

    def __init__(self, spark: SparkSession, data: TicketData, folder: str):
        super().__init__(spark, folder)
        self._data = data
        self._sessions = PartitionedTable.open(
            spark, f"{folder}/sessions", SESSIONS_SCHEMA, "end_day"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        def filter_on_time(feed: DataFrame) -> DataFrame:
            on_time = feed.where(
                arrived_within(RIDE_ALLOWED_LATENESS) & all_not_null("ticket_num")
            )
            rides = on_time.select("feed", "ticket_num", "moment")
            return with_event_time(rides, F.col("moment"), RIDE_ALLOWED_LATENESS)

        rides = filter_on_time(self._data.subway).union(
            filter_on_time(self._data.surface)
        )
        return {"sessions": for_each_batch(deduplicate_stream(rides), self._store)}

    def result(self) -> DataFrame:
        return self._sessions.read().drop("batch_id", "end_day")

    def _store(self, rides: DataFrame, batch_id: int) -> None:
        first_day = (
            rides.agg(F.min("moment") - F.lit(MAX_TRANSFER_GAP)).first()[0].date()
        )
        recent = self._sessions.read().where(
            F.col("end_day") >= date_literal(first_day)
        )
        if is_batch_stored(recent, batch_id):
            return
        candidates = recent.join(
            as_lookup(rides.select("ticket_num")), "ticket_num", "left_semi"
        )
        merged = materialize(_merge_into_sessions(candidates, rides), "sessions")
        has_new_ride = F.col("new_rides") > 0
        metadata_cols = {
            "batch_id": F.lit(batch_id),
            "end_day": F.col("ended_at").cast("date"),
        }
        changed = (
            merged.where(has_new_ride).drop("new_rides").withColumns(metadata_cols)
        )
        superseded = candidates.join(
            merged.where(~has_new_ride), SESSION_KEY, "left_anti"
        )
        superseded = materialize(superseded, "sessions")
        days = collect_partitions(changed.unionByName(superseded), "end_day")
        unchanged = self._sessions.read(days).join(superseded, SESSION_KEY, "left_anti")
        self._sessions.rewrite_partitions(unchanged.unionByName(changed), covering=days)


def _merge_into_sessions(sessions: DataFrame, rides: DataFrame) -> DataFrame:
    """Merge `rides` into `sessions`, counting the rides added to each session in `new_rides`."""
    intervals = rides.select(
        "ticket_num",
        F.col("moment").alias("started_at"),
        F.col("moment").alias("ended_at"),
        on_subway().cast("bigint").alias("subway_rides"),
        on_surface().cast("bigint").alias("surface_rides"),
        F.lit(1).alias("new_rides"),
    )
    return merge_intervals(
        sessions.withColumn("new_rides", F.lit(0))
        .select(*intervals.columns)
        .union(intervals),
        keys=["ticket_num"],
        gap=MAX_TRANSFER_GAP,
        totals=["subway_rides", "surface_rides", "new_rides"],
        busy=find_hot_keys(rides, "ticket_num"),
    )


def _count_hourly(entries: DataFrame) -> DataFrame:
    counts = entries.groupBy("hour_start", "ticket_type_id").agg(
        F.count("*").alias("entries")
    )
    return counts.withColumn("month", month_start("hour_start"))


def _get_neighbouring_slices(changed: DataFrame) -> DataFrame:
    """Return slices within the transfer gap of `changed`, flagged if boardings are affected."""
    max_offset = -(-MAX_TRANSFER_GAP // TRANSFER_SLICE_LENGTH)
    return (
        changed.withColumn(
            "step", F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
        )
        .groupBy((F.col("slice") + F.col("step")).alias("slice"), "shard")
        .agg((F.max("step") >= 0).alias("is_affected"))
        .transform(_with_slice_day)
    )


def _with_slice_day(slices: DataFrame) -> DataFrame:
    return slices.withColumn("day", slice_start(TRANSFER_SLICE_LENGTH).cast("date"))


def _match_affected_transfers(slices: DataFrame) -> DataFrame:
    """Find transfers with an as-of join of affected `boardings` to all `entries` in `slices`."""
    boardings = slices.where("is_affected").select(F.inline("boardings"))
    entries = slices.select(F.inline("entries"))
    return to_surface_column_names(
        join_latest_before(boardings, entries, SURFACE_TICKET_KEY, MAX_TRANSFER_GAP)
        .select(*RIDE_SCHEMA.names, F.col("event.moment").alias("psg_date"))
        .withColumn("day", F.col("moment").cast("date"))
    )
