"""Streaming ingestion jobs that keep no state other than their output."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapweave.jobs.csv_preview import filter_unstarted_periods
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import as_lookup
from tapweave.operators.partitioning import repartition_by_range
from tapweave.schemas import PERIOD_EXTRACT_SCHEMA, SUBWAY_PASSAGES_SCHEMA
from tapweave.settings import FAR_FUTURE
from tapweave.sinks.table import PartitionedTable, filter_partitions
from tapweave.sources.csv_files import read_csv_stream
from tapweave.sources.ticket_data import TicketData
from tapweave.streaming.runner import StreamJob, for_each_batch
from tapweave.workspace import materialize

FILE_SORT_COLUMNS = ["day", "psg_id"]

# Rows that match on all of these columns are duplicates of the same passage.
PASSAGE_DEDUP_KEY = FILE_SORT_COLUMNS + [
    name
    for name in SUBWAY_PASSAGES_SCHEMA.names
    if name not in (*FILE_SORT_COLUMNS, "load_dttm")
]

MAX_SCANS = 64


class CsvFilterJob(StreamJob):
    """Append unstarted periods from CSV files in a landing directory to `<folder>/records`."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        far_future: date = FAR_FUTURE,
        record_end: str | None = None,
        **source_options,
    ):
        super().__init__(spark, folder)
        df = read_csv_stream(
            spark,
            landing_dir,
            PERIOD_EXTRACT_SCHEMA.names,
            record_end,
            **source_options,
        )
        self._matches = filter_unstarted_periods(df, far_future)
        self._path = f"{folder}/records"

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "records": self._matches.writeStream.format("parquet").option(
                "path", self._path
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._matches.schema).parquet(self._path)


class PassageIngest(StreamJob):
    """Deduplicate subway passages and append them to a table partitioned by day.

    Each batch is checked against the target table, so duplicates are detected no matter how late
    they arrive. Rows with a null `day` are written to `<folder>/quarantine`.
    """

    def __init__(self, spark: SparkSession, data: TicketData, folder: str):
        super().__init__(spark, folder)
        self._deliveries = data.table("subway_passages")
        self._passages = PartitionedTable.open(
            spark, f"{folder}/passages", SUBWAY_PASSAGES_SCHEMA
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        valid_df = self._deliveries.where(all_not_null("day"))
        quarantine_writer = self._deliveries.where(
            ~all_not_null("day")
        ).writeStream.format("parquet")
        return {
            "passages": for_each_batch(valid_df, self._store),
            "quarantine": quarantine_writer.option("path", f"{self.folder}/quarantine"),
        }

    def result(self) -> DataFrame:
        return self._passages.read()

    def stored_near(self, passages_df: DataFrame) -> DataFrame:
        """Read the stored rows that fall within each day's `psg_id` range in `passages_df`.

        Late data makes every batch span weeks of partitions. Each day is scanned separately with
        its ID range pushed down, which enables data skipping because files are sorted by ID. If a
        batch has more than `MAX_SCANS` days, several days are grouped into each scan.
        """
        id_ranges = sorted(
            passages_df.groupBy("day").agg(F.min("psg_id"), F.max("psg_id")).collect()
        )
        stored_df = self._passages.read()
        days_per_scan = -(-len(id_ranges) // MAX_SCANS)
        scans = []
        for start in range(0, len(id_ranges), days_per_scan):
            days, min_ids, max_ids = zip(
                *id_ranges[start : start + days_per_scan], strict=True
            )
            pruned_df = filter_partitions(stored_df, "day", map(str, days))
            scans.append(
                pruned_df.where(F.col("psg_id").between(min(min_ids), max(max_ids)))
            )
        return reduce(lambda acc, df: acc.union(df), scans)

    def _store(self, batch_df: DataFrame, _batch_id: int) -> None:
        flagged_df = batch_df.withColumn("is_stored", F.lit(False))
        overlap_df = filter_partitions(batch_df, "day", self._passages.partitions())
        if not overlap_df.isEmpty():
            ids_df = as_lookup(materialize(overlap_df.select("psg_id"), "passage-ids"))
            existing_df = self.stored_near(overlap_df).join(
                ids_df, "psg_id", "left_semi"
            )
            existing_df = materialize(existing_df, "known-passages")
            flagged_df = flagged_df.unionByName(
                existing_df.withColumn("is_stored", F.lit(True))
            )
        self._passages.append_clustered(
            _deduplicate_new_passages(flagged_df), sorted_by=["psg_id"]
        )


def _deduplicate_new_passages(df: DataFrame) -> DataFrame:
    """Return one row per passage that has no `is_stored` row, keeping the earliest `load_dttm`.

    A single shuffle both co-locates duplicates and clusters the rows for the output files.
    """
    return (
        repartition_by_range(df, PASSAGE_DEDUP_KEY)
        .groupBy(*PASSAGE_DEDUP_KEY)
        .agg(
            F.min("load_dttm").alias("load_dttm"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        .where(~F.col("is_stored"))
        .drop("is_stored")
    )
