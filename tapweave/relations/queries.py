"""Predefined queries on the relation table in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tapweave.relations import checks, history, reconciliation
from tapweave.sources.catalog import read_parquet_table
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import scratch_path


def relation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each link run invariant per partition."""
    return checks.audit_relations(
        read_parquet_table(spark, data_dir, "ticket_relations")
    )


def stale_relation_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag partitions that need a rerun because of late-arriving feed rows."""
    return checks.stale_partitions(TicketData.from_folder(spark, data_dir))


def relation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each partition with links recomputed over its date window."""
    return reconciliation.reconcile_relations(TicketData.from_folder(spark, data_dir))


def relation_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned table from the snapshots, write it to scratch space and return it."""
    relations = read_parquet_table(spark, data_dir, "ticket_relations")
    return history.publish_link_versions(
        relations, scratch_path(spark, "link-versions")
    )


def relation_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links added, changed and removed between consecutive snapshots."""
    return history.snapshot_drift(
        read_parquet_table(spark, data_dir, "ticket_relations")
    )


def relation_latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest state of every link as CSV to scratch space and return the rows."""
    relations = read_parquet_table(spark, data_dir, "ticket_relations")
    return history.export_latest_links(relations, scratch_path(spark, "latest-links"))
