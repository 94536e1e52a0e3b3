"""Remove links that reviewers marked as false matches from the relation table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.operators.joins import broadcast_if_small
from tapweave.quality.precision import get_latest_verdicts
from tapweave.relations.table import open_relations, read_relations
from tapweave.schemas import (
    BIGINT,
    TICKET_RELATIONS_SCHEMA,
    NUMBER_TYPE_KEY,
    layout,
    get_column_types,
)
from tapweave.sinks.table import PartitionedTable
from tapweave.workspace import materialize

log = logging.getLogger(__name__)

REJECTED_LINKS_SCHEMA = layout(
    **get_column_types(TICKET_RELATIONS_SCHEMA), rejected_by=BIGINT
)


def remove_rejected_links(
    reviews: DataFrame, target: str, quarantine_target: str
) -> DataFrame:
    """Move all rows of tickets whose latest verdict is a false match to a quarantine table.

    Only affected partitions are rewritten. Rows are upserted into the quarantine first, replacing
    any left by an interrupted run, so a restart neither loses nor duplicates rows.

    Returns:
        The union of the updated relation and quarantine tables. `rejected_by` is the ID of the
        review that rejected a row.
    """
    spark = reviews.sparkSession
    table = open_relations(spark, target)
    quarantine = PartitionedTable.open(spark, quarantine_target, REJECTED_LINKS_SCHEMA)
    rejections = get_latest_verdicts(reviews).where(F.col("verdict") == 0)
    rejections = rejections.select(
        *NUMBER_TYPE_KEY, F.col("review_id").alias("rejected_by")
    )
    rejections = broadcast_if_small(materialize(rejections, "rejections"))

    rejected_links = materialize(
        table.read().join(rejections, NUMBER_TYPE_KEY), "rejected-links"
    )
    if partitions := quarantine.upsert(rejected_links, TICKET_RELATIONS_SCHEMA.names):
        table.rewrite_partitions(
            table.read(partitions).join(rejections, NUMBER_TYPE_KEY, "left_anti"),
            partitions,
        )
    log.info(
        "removed rejected links from %d partitions of %s",
        len(partitions),
        table.location,
    )
    return read_relations(table).unionByName(
        read_relations(quarantine), allowMissingColumns=True
    )
