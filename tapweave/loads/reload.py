"""Incremental refresh of a day-partitioned copy of a feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import timestamp_literal
from tapweave.sinks.table import PartitionedTable, filter_partitions, collect_partitions


def reload_changed_days(
    feed: DataFrame, target: str, loaded_since: datetime
) -> DataFrame:
    """Overwrite all day partitions that have new rows in one write, dropping exact duplicates.

    A day has changed if any of its rows was loaded at or after `loaded_since`; a null day is its
    own partition. Files in all other partitions are left untouched.

    Returns:
        The full table after the reload.
    """
    table = PartitionedTable.open(feed.sparkSession, target, feed.schema)
    changed_days = collect_partitions(
        feed.where(F.col("load_dttm") >= timestamp_literal(loaded_since)), "day"
    )
    table.replace_partitions(filter_partitions(feed, "day", changed_days).distinct())
    return table.read()
