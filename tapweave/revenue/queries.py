"""Predefined revenue reports over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tapweave.revenue import payments
from tapweave.sources.ticket_data import TicketData


def operator_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each month's transactions to the two operators in proportion to rides covered."""
    return payments.compute_operator_settlement(TicketData.from_folder(spark, data_dir))


def payment_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold periods that are unpaid, over-refunded, or paid although invalid or unknown."""
    return payments.find_payment_anomalies(TicketData.from_folder(spark, data_dir))
