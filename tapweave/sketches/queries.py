"""Predefined approximate queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tapweave.sketches import distinct_numbers, distributions
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import scratch_path


def approx_active_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticket numbers by week, month and year from temporary daily sketches."""
    data = TicketData.from_folder(spark, data_dir)
    sketches_df = distinct_numbers.store_daily_sketches(
        data, scratch_path(spark, "daily-sketches")
    )
    return distinct_numbers.estimate_active_tickets(sketches_df)


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ticket numbers each subway month shares with each surface month."""
    return distinct_numbers.estimate_feed_overlap(
        TicketData.from_folder(spark, data_dir)
    )


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load delay quantiles per feed and month."""
    return distributions.load_delay_quantiles(TicketData.from_folder(spark, data_dir))


def approx_heavy_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket numbers that account for at least 0.5% of a feed's rows in a month."""
    return distributions.heavy_numbers(TicketData.from_folder(spark, data_dir))
