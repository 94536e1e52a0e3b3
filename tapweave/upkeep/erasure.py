"""Erasure of identifiers for long-inactive tickets."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.functions.dates import date_literal
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import broadcast_if_small
from tapweave.relations.table import open_relations, read_relations
from tapweave.schemas import SUBWAY_PASSAGES_SCHEMA, SURFACE_PASSES_SCHEMA
from tapweave.sinks.table import PartitionedTable, filter_partitions, collect_partitions
from tapweave.workspace import materialize

log = logging.getLogger(__name__)

# The columns that identify a ticket in each feed. The ticket number must come first.
SUBWAY_IDENTIFIER_COLUMNS = ["crd_no", "crd_serial", "hash_ticket_uid"]
SURFACE_IDENTIFIER_COLUMNS = ["ticket_code"]


def erase_inactive_tickets(
    spark: SparkSession,
    subway_path: str,
    surface_path: str,
    relations_path: str,
    cutoff: date,
) -> DataFrame:
    """Nullify the number and chip identifiers on inactive tickets' rides and delete their links.

    A ticket number is active if it appears in either feed on or after `cutoff`. All other numbers,
    including null, are inactive. Rides are retained so that they can still be counted. Only
    affected partitions are rewritten, and erased values are never written, even to scratch space.
    Recent rows never change, so a rerun or restart erases the same tickets.

    Returns:
        The remaining ticket identifiers on each row of the three tables, for auditing.
    """
    passages = PartitionedTable.open(spark, subway_path, SUBWAY_PASSAGES_SCHEMA)
    passes = PartitionedTable.open(spark, surface_path, SURFACE_PASSES_SCHEMA)
    links = open_relations(spark, relations_path)
    is_recent = F.col("day") >= date_literal(cutoff)
    recent = (
        passages.read().where(is_recent).select(F.col("crd_no").alias("active_num"))
    )
    recent = recent.union(passes.read().where(is_recent).select("ticket_code"))
    active = broadcast_if_small(
        materialize(recent.dropna().distinct(), "active-numbers")
    )

    is_old = ~is_recent | ~all_not_null("day")
    _nullify_identifiers(passages, SUBWAY_IDENTIFIER_COLUMNS, is_old, active)
    _nullify_identifiers(passes, SURFACE_IDENTIFIER_COLUMNS, is_old, active)
    is_active = F.col("ticket_num") == F.col("active_num")
    if days := collect_partitions(
        links.read().join(active, is_active, "left_anti"), "day"
    ):
        links.rewrite_partitions(
            links.read(days).join(active, is_active, "left_semi"), days
        )
    return _union_identifiers(passages.read(), passes.read(), read_relations(links))


def _nullify_identifiers(
    feed: PartitionedTable, id_cols: list[str], is_old: Column, active: DataFrame
) -> None:
    old = (
        feed.read()
        .where(is_old)
        .join(active, F.col(id_cols[0]) == F.col("active_num"), "left")
    )
    has_identifier = F.coalesce(
        *(F.col(name).cast("string") for name in id_cols)
    ).isNotNull()
    if days := collect_partitions(
        old.where(~all_not_null("active_num") & has_identifier), "day"
    ):
        masked_cols = {
            name: F.when(all_not_null("active_num"), F.col(name)) for name in id_cols
        }
        masked_df = filter_partitions(old, "day", days).withColumns(masked_cols)
        feed.rewrite_partitions(masked_df.drop("active_num"))
    log.info("erased idle tickets from %d days of %s", len(days), feed.location)


def _union_identifiers(
    passages: DataFrame, passes: DataFrame, links: DataFrame
) -> DataFrame:
    def select_audit_columns(
        df: DataFrame, table_name: str, **columns: str
    ) -> DataFrame:
        renamed = (F.col(source).alias(target) for target, source in columns.items())
        day = F.col("day").cast("string")
        return df.select(F.lit(table_name).alias("table_name"), *renamed, day)

    passages_audit = select_audit_columns(
        passages,
        "subway_passages",
        record_id="psg_id",
        ticket_num="crd_no",
        hash_ticket_uid="hash_ticket_uid",
        crd_serial="crd_serial",
        moment="psg_date",
    )
    passes_audit = select_audit_columns(
        passes,
        "surface_passes",
        record_id="pass_id",
        ticket_num="ticket_code",
        moment="pass_datetime",
    )
    links_audit = select_audit_columns(
        links,
        "ticket_relations",
        ticket_num="ticket_num",
        hash_ticket_uid="hash_ticket_uid",
    )
    return passages_audit.unionByName(passes_audit, True).unionByName(links_audit, True)
