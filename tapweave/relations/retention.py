"""Partition retention and deduplication for the relation table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.functions.dates import date_literal, parse_date
from tapweave.operators.filters import all_not_null
from tapweave.relations.table import open_relations, read_relations

log = logging.getLogger(__name__)

RETAINED_DATE_COUNT = 4


def apply_retention(
    spark: SparkSession, target: str, keep: int = RETAINED_DATE_COUNT
) -> DataFrame:
    """Retain the latest `keep` dates, zero-pad their partition values and deduplicate rows.

    Partitions that parse to the same date are merged. Those that do not parse never expire.
    The job is idempotent and safe to restart after an interruption.

    Returns:
        The full updated table.
    """
    if keep < 1:
        raise ValueError(f"at least one date must be kept, got {keep}")
    table = open_relations(spark, target)
    relations = table.read().withColumn("dated", parse_date(F.col("day")))
    dates = (
        relations.select("day")
        .distinct()
        .select(parse_date(F.col("day")).alias("dated"))
        .distinct()
    )
    cutoff_date = (
        dates.orderBy(F.desc("dated")).limit(keep).agg(F.min("dated")).first()[0]
    )
    if cutoff_date:
        relations = relations.where(
            ~all_not_null("dated") | (F.col("dated") >= date_literal(cutoff_date))
        )
    normalized = relations.withColumn(
        "day", F.coalesce(F.col("dated").cast("string"), "day")
    )
    table.rewrite_partitions(
        normalized.drop("dated").distinct(), covering=table.partitions()
    )
    log.info("kept the partitions of %s from %s on", table.location, cutoff_date)
    return read_relations(table)
