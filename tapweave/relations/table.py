"""The relation table: one ORC partition per link run, keyed by the run's last day as a string."""

from pyspark.sql import DataFrame, SparkSession

from tapweave.schemas import TICKET_RELATIONS_SCHEMA
from tapweave.sinks.table import PartitionedTable


def open_relations(spark: SparkSession, target: str) -> PartitionedTable:
    """Open the relation table by catalog name or path, creating it if needed."""
    return PartitionedTable.open(spark, target, TICKET_RELATIONS_SCHEMA)


def read_relations(table: PartitionedTable) -> DataFrame:
    """Read all rows, restoring the empty `day` values that Spark reads as null.

    `day` is never written as null, so any null was originally an empty string.
    """
    return table.read().fillna("", ["day"])
