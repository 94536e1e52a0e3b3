"""Streaming jobs that incrementally update ticket links from both feeds.

These jobs accept arbitrarily late rows, so they use no watermark. State is stored on disk, and hot
ticket keys are partially aggregated in each task before being shuffled to their state partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapweave.date_window import DateWindow
from tapweave.folders import Folder
from tapweave.functions.dates import month_start
from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.figures import merge_timestamp_stats, timestamp_stat_exprs
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import as_lookup
from tapweave.plans.link import (
    SUMMARY_SCHEMA,
    SUMMARY_KEY,
    link_from_summaries,
    filter_linkable_passages,
)
from tapweave.relations.known_links import TICKET_BUCKET_COUNT, ticket_bucket
from tapweave.schemas import (
    BIGINT,
    INT,
    LINK_KEY,
    SUBWAY,
    SUBWAY_TICKET_KEY,
    SURFACE,
    NUMBER_TYPE_KEY,
    layout,
    build_link_schema,
    get_column_types,
)
from tapweave.sinks.table import PartitionedTable, collect_partitions
from tapweave.sources.ticket_data import TicketData
from tapweave.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    for_each_batch,
    is_batch_stored,
    with_batch_timestamp,
)
from tapweave.workspace import materialize

LIVE_SUMMARY_SCHEMA = layout(
    **get_column_types(SUMMARY_SCHEMA), batch_id=BIGINT, bucket=INT
)
LIVE_LINKS_SCHEMA = build_link_schema(bucket=INT)
NOTIFICATION_KEY = [*NUMBER_TYPE_KEY, "public_ticket_type_nm"]


class LiveLink(StreamJob):
    """Maintain `<folder>/links` to match a batch link run over the rows received for `window`.

    The state holds the window's distinct timestamps, which are needed for exact counts. Each batch
    merges the statistics of its new timestamps into `<folder>/summaries` and upserts the affected
    tickets' links. Both tables have one row per key and are partitioned by ticket number into
    `buckets` buckets. The bucket count is fixed on first start, and each batch reads and rewrites
    only the buckets that contain its ticket numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: TicketData,
        folder: str,
        window: DateWindow,
        buckets: int = TICKET_BUCKET_COUNT,
    ):
        super().__init__(spark, folder)
        self._data = data.within(window)
        self._summaries = PartitionedTable.open(
            spark, f"{folder}/summaries", LIVE_SUMMARY_SCHEMA, "bucket"
        )
        self._links = PartitionedTable.open(
            spark, f"{folder}/links", LIVE_LINKS_SCHEMA, "bucket"
        )
        metadata = Folder(spark, folder)
        if "layout" not in metadata.names():
            metadata.write("layout", {"buckets": buckets})
        self._bucket = ticket_bucket(metadata.read("layout")["buckets"])

    def writers(self) -> dict[str, DataStreamWriter]:
        new_rows = deduplicate_stream(_extract_timestamps_and_names(self._data))
        return {"links": for_each_batch(new_rows, self._store, prepare=_summarize)}

    def result(self) -> DataFrame:
        return self._links.read().drop("bucket")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = collect_partitions(
            batch_df.withColumn("bucket", self._bucket), "bucket"
        )
        stored = self._summaries.read(buckets)
        if not is_batch_stored(stored, batch_id):
            totals = merge_timestamp_stats(
                batch_df.union(stored.select(batch_df.columns)), SUMMARY_KEY
            )
            metadata_cols = {"batch_id": F.lit(batch_id), "bucket": self._bucket}
            self._summaries.rewrite_partitions(totals.withColumns(metadata_cols))
        batch_keys = as_lookup(batch_df.select(*NUMBER_TYPE_KEY))
        summaries = self._summaries.read(buckets).join(
            batch_keys, NUMBER_TYPE_KEY, "left_semi"
        )
        links = link_from_summaries(summaries, self._data).withColumn(
            "bucket", self._bucket
        )
        self._links.upsert(materialize(links, "links"), LINK_KEY)


class FirstLinkNotices(StreamJob):
    """Append one notification to `<folder>/notices` once a ticket has appeared in both feeds.

    The state holds each feed's first occurrence per ticket number, type and type name. A batch
    emits only the links it completed, so a replay is deduplicated within their month partition.
    """

    def __init__(self, spark: SparkSession, data: TicketData, folder: str):
        super().__init__(spark, folder)
        self._linked = _find_new_links(data)
        self._notices = PartitionedTable.open(
            spark, f"{folder}/notices", self._linked.schema, "month"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"notices": for_each_batch(self._linked, self._store)}

    def result(self) -> DataFrame:
        return self._notices.read().drop("month")

    def _store(self, new_links: DataFrame, _batch_id: int) -> None:
        self._notices.append_missing(new_links, NOTIFICATION_KEY)


def _extract_timestamps_and_names(data: TicketData) -> DataFrame:
    """Select the link inputs. Each surface pass yields a timestamp row and a type name row."""
    passages = filter_linkable_passages(data).select(
        "feed", *SUBWAY_TICKET_KEY, "moment"
    )
    passes = data.typed_surface.withColumn(
        "for_name", F.explode(F.lit([False, True]))
    ).select(
        "feed",
        *NUMBER_TYPE_KEY,
        F.when(~F.col("for_name"), F.col("moment")).alias("moment"),
        F.when(F.col("for_name"), F.col("public_ticket_type_nm")).alias(
            "public_ticket_type_nm"
        ),
    )
    return passages.unionByName(passes, allowMissingColumns=True)


def _summarize(new_rows: DataFrame) -> DataFrame:
    return new_rows.groupBy(*SUMMARY_KEY).agg(*timestamp_stat_exprs(F.count("moment")))


def _find_new_links(data: TicketData) -> DataFrame:
    """Return links whose ticket first appeared in its second feed during the current batch."""
    batch_ts = F.current_timestamp()
    subway_at = F.col("subway_at")
    surface_at = F.col("surface_at")
    completed_by = F.when(subway_at > surface_at, SUBWAY).when(
        surface_at > subway_at, SURFACE
    )
    return (
        with_batch_timestamp(data.paired_feeds)
        .groupBy(*NOTIFICATION_KEY)
        .agg(
            F.min(F.when(on_subway(), F.col("load_dttm"))).alias("subway_at"),
            F.min(F.when(on_surface(), F.col("load_dttm"))).alias("surface_at"),
            F.min(F.when(on_subway(), F.col("batch"))).alias("subway_batch"),
            F.min(F.when(on_surface(), F.col("batch"))).alias("surface_batch"),
        )
        .where(all_not_null("subway_at", "surface_at"))
        .where(batch_ts.isin(F.col("subway_batch"), F.col("surface_batch")))
        .select(
            *NOTIFICATION_KEY,
            F.least(subway_at, surface_at).alias("first_seen_at"),
            F.greatest(subway_at, surface_at).alias("linked_at"),
            completed_by.otherwise("both").alias("completed_by"),
        )
        .withColumn("month", month_start("linked_at"))
    )
