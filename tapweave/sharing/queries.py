"""Predefined feed exports from a folder of Parquet tables, written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.functions.feeds import on_subway, on_surface
from tapweave.sharing import copies
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import scratch_path

# For demonstration only: a production salt must be kept secret.
DEMO_SALT = "demo-salt"


def pseudonymized_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feeds with ticket numbers replaced by salted hashes."""
    data = TicketData.from_folder(spark, data_dir)
    return copies.publish_pseudonymized(
        data, DEMO_SALT, scratch_path(spark, "pseudonymized")
    )


def consistent_ticket_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 10% of ticket numbers and return each one's row count per feed."""
    data = TicketData.from_folder(spark, data_dir)
    sample = copies.write_ticket_sample(
        data, 0.1, seed=1, folder=scratch_path(spark, "sample")
    )
    return sample.feeds.groupBy("ticket_num").agg(
        F.count_if(on_subway()).alias("subway_rows"),
        F.count_if(on_surface()).alias("surface_rows"),
    )
