"""Version history, drift and latest link state derived from the relation table's snapshots.

A snapshot is a distinct `period_to_dt`, so the number of calendar days bounds both the snapshot
list and the rows per link in a window partition.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.dates import date_literal
from tapweave.operators.filters import all_not_null
from tapweave.schemas import DATE, LINK_METRICS, LINK_KEY, build_link_schema
from tapweave.settings import FAR_FUTURE
from tapweave.sinks.csv_files import write_csv
from tapweave.sinks.table import PartitionedTable
from tapweave.workspace import materialize

LINK_VERSIONS_SCHEMA = build_link_schema(valid_from=DATE, day=DATE)


def link_versions(
    relations: DataFrame, current_version: date = FAR_FUTURE
) -> DataFrame:
    """Return one row per link and run of consecutive snapshots with unchanged metrics.

    As in an SCD Type 2 dimension, a version is valid from `valid_from` to `day`, and the current
    version has the far-future end date.
    """
    state_window = Window.partitionBy(*LINK_KEY, *LINK_METRICS).orderBy("period_to_dt")
    is_new_version = (
        ~F.lag("next_snapshot").over(state_window).eqNullSafe(F.col("period_to_dt"))
    )
    valid_to = F.coalesce(F.date_sub("next_snapshot", 1), date_literal(current_version))
    return (
        _aggregate_link_snapshots(relations)
        .withColumn("resumes", is_new_version)
        .withColumn("run", F.count_if("resumes").over(state_window))
        .groupBy(*LINK_KEY, *LINK_METRICS, "run")
        .agg(F.min("period_to_dt").alias("valid_from"), F.max(valid_to).alias("day"))
        .drop("run")
    )


def publish_link_versions(
    relations: DataFrame, target: str, current_version: date = FAR_FUTURE
) -> DataFrame:
    """Rebuild the versioned table and return it. Current versions form one partition."""
    table = PartitionedTable.open(relations.sparkSession, target, LINK_VERSIONS_SCHEMA)
    table.replace_partitions(
        link_versions(relations, current_version), table.partitions()
    )
    return table.read()


def snapshot_drift(relations: DataFrame) -> DataFrame:
    """Count each snapshot's links and those added, changed or removed since the previous one.

    Date windows advance slowly, so a spike in these counts suggests an incomplete or faulty run.
    """
    link_window = Window.partitionBy(*LINK_KEY).orderBy("period_to_dt")
    metrics = F.struct(*LINK_METRICS)
    in_previous_snapshot = (
        F.lag("next_snapshot").over(link_window).eqNullSafe(F.col("period_to_dt"))
    )
    in_next_snapshot = (
        F.lead("period_to_dt").over(link_window).eqNullSafe(F.col("next_snapshot"))
    )
    change_type = (
        F.when(~in_previous_snapshot, "appeared")
        .when(F.lag(metrics).over(link_window) != metrics, "changed")
        .otherwise("same")
    )
    events = F.array(
        F.struct("period_to_dt", change_type.alias("event")),
        F.struct(
            F.when(~in_next_snapshot, F.col("next_snapshot")).alias("period_to_dt"),
            F.lit("vanished").alias("event"),
        ),
    )
    event_types = ["appeared", "changed", "vanished"]
    return (
        _aggregate_link_snapshots(relations)
        .select(events.alias("events"))
        .select(F.inline("events"))
        .where(all_not_null("period_to_dt"))
        .groupBy("period_to_dt")
        .agg(
            F.count_if(F.col("event") != "vanished").alias("links"),
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in event_types
            ),
        )
    )


def latest_links(relations: DataFrame) -> DataFrame:
    """Return each link's most recently written row and the number of partitions it appears in.

    Ties are broken by the greatest count, last date and first date, in that order, with nulls last.
    """
    sort_key = F.struct("process_dttm", "relation_cnt", "max_dt", "min_dt")
    return (
        relations.groupBy(*LINK_KEY)
        .agg(
            F.max(sort_key).alias("latest"),
            F.count_distinct("day").alias("partition_cnt"),
        )
        .select("*", "latest.*")
        .select(*LINK_KEY, *LINK_METRICS, "process_dttm", "partition_cnt")
    )


def export_latest_links(relations: DataFrame, path: str) -> DataFrame:
    """Write `latest_links` to a new CSV directory with headers, and return the rows."""
    latest = materialize(latest_links(relations), "latest-links")
    write_csv(latest, path)
    return latest


def _aggregate_link_snapshots(relations: DataFrame) -> DataFrame:
    """Return each link's widest date range and maximum count per snapshot, with `next_snapshot`."""
    snapshots = (
        relations.agg(F.sort_array(F.collect_set("period_to_dt")).alias("dates"))
        .select("dates", F.posexplode("dates").alias("position", "period_to_dt"))
        .select(
            "period_to_dt", F.get("dates", F.col("position") + 1).alias("next_snapshot")
        )
    )
    link_metrics = relations.groupBy(*LINK_KEY, "period_to_dt").agg(
        F.min("min_dt").alias("min_dt"),
        F.max("max_dt").alias("max_dt"),
        F.max("relation_cnt").alias("relation_cnt"),
    )
    return link_metrics.join(snapshots, "period_to_dt")
