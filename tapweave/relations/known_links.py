"""A cumulative table of all links ever seen, maintained by upserting new runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.schemas import INT, LINK_METRICS, LINK_KEY, STRING, build_link_schema
from tapweave.sinks.table import PartitionedTable

KNOWN_LINKS_SCHEMA = build_link_schema(outcome=STRING, bucket=INT)

# Part of the storage layout. It does not limit parallelism, because a bucket has many files.
TICKET_BUCKET_COUNT = 16


def ticket_bucket(num_buckets: int = TICKET_BUCKET_COUNT) -> Column:
    """Return the hash bucket of `ticket_num`, used as the link's partition value."""
    return F.pmod(F.xxhash64("ticket_num"), F.lit(num_buckets)).cast("int")


def merge_links(existing_links: DataFrame, incoming_links: DataFrame) -> DataFrame:
    """Merge both inputs into one row per link key, with the widest date range across them.

    The incoming count takes precedence, falling back to the largest existing count. `outcome` is
    `inserted`, `updated` or `kept`. Grouping the union matches null keys and deduplicates existing
    rows in one shuffle.
    """
    columns = [*LINK_KEY, *LINK_METRICS]
    is_incoming = F.col("is_fresh")
    combined_links = existing_links.select(
        *columns, F.lit(False).alias("is_fresh")
    ).union(incoming_links.select(*columns, F.lit(True)))
    relation_count = F.coalesce(
        F.max(F.when(is_incoming, F.col("relation_cnt"))), F.max("relation_cnt")
    )
    outcome = F.when(F.bool_and(is_incoming), "inserted").when(
        F.bool_or(is_incoming), "updated"
    )
    return combined_links.groupBy(*LINK_KEY).agg(
        F.min("min_dt").alias("min_dt"),
        F.max("max_dt").alias("max_dt"),
        relation_count.alias("relation_cnt"),
        outcome.otherwise("kept").alias("outcome"),
    )


def open_known_links(spark: SparkSession, target: str) -> PartitionedTable:
    """Open the known links table, creating it if needed."""
    return PartitionedTable.open(
        spark, target, KNOWN_LINKS_SCHEMA, partition_by="bucket"
    )


def upsert_known_links(incoming_links: DataFrame, target: str) -> DataFrame:
    """Upsert a link run into the known links table and return the full table.

    The upsert is idempotent for keys and metrics, and an interruption loses no existing links.
    """
    table = open_known_links(incoming_links.sparkSession, target)
    table.rewrite_partitions(
        merge_links(table.read(), incoming_links).withColumn("bucket", ticket_bucket())
    )
    return table.read().drop("bucket")
