"""Approximate distinct counts of ticket numbers per period, and overlaps between periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import month_start
from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.filters import all_not_null
from tapweave.schemas import BINARY, DATE, INT, SUBWAY, SURFACE, STRING, layout
from tapweave.sinks.table import PartitionedTable
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

# 2^14 entries give both HyperLogLog and theta sketches a standard error of about 0.8%.
LOG_NOMINAL_ENTRIES = 14

GRAINS = ["week", "month", "year"]
DAILY_SKETCHES_SCHEMA = layout(feed=STRING, day=DATE, numbers=BINARY, year=INT)


def store_daily_sketches(data: TicketData, target: str) -> DataFrame:
    """Upsert one HyperLogLog sketch (at most 16 KB) per feed and day, and return the full table.

    Sketches for days absent from `data` are retained, so a nightly run only needs recent days.
    """
    sketches_df = (
        data.feeds.where(all_not_null("ticket_num", "day"))
        .groupBy("feed", "day")
        .agg(F.hll_sketch_agg("ticket_num", LOG_NOMINAL_ENTRIES).alias("numbers"))
        .withColumn("year", F.year("day"))
    )
    table = PartitionedTable.open(
        sketches_df.sparkSession, target, DAILY_SKETCHES_SCHEMA, "year"
    )
    table.upsert(materialize(sketches_df, "daily-sketches"), ["feed", "day"])
    return table.read()


def estimate_active_tickets(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ticket numbers by week, month and year, per feed and overall (`either`)."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("day", grain).alias("period_start")
        )
        for grain in GRAINS
    )
    return (
        daily_sketches_df.withColumn(
            "feed", F.explode(F.array("feed", F.lit("either")))
        )
        .select("feed", "numbers", F.inline(F.array(*periods)))
        .groupBy("feed", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("numbers")).alias("cards"))
    )


def estimate_feed_overlap(data: TicketData) -> DataFrame:
    """Estimate how many ticket numbers each subway month shares with each surface month.

    Each feed is aggregated to monthly theta sketches, which support intersection. The result has
    one row per month pair, so its size depends only on the date range.
    """
    monthly_df = (
        data.feeds.where(all_not_null("ticket_num", "day"))
        .groupBy("feed", month_start("day").alias("month"))
        .agg(F.theta_sketch_agg("ticket_num", LOG_NOMINAL_ENTRIES).alias("numbers"))
    )
    sketches_df = materialize(monthly_df, "monthly-sketches")

    def select_feed_sketches(feed: str) -> DataFrame:
        feed_df = sketches_df.where(F.col("feed") == feed)
        return feed_df.select(
            F.col("month").alias(f"{feed}_month"), F.col("numbers").alias(feed)
        )

    month_pairs_df = (
        sketches_df.agg(
            F.collect_list(F.when(on_subway(), F.col("month"))).alias("subway_months"),
            F.collect_list(F.when(on_surface(), F.col("month"))).alias(
                "surface_months"
            ),
        )
        .select(F.explode("subway_months").alias("subway_month"), "surface_months")
        .select("subway_month", F.explode("surface_months").alias("surface_month"))
    )
    return (
        month_pairs_df.join(select_feed_sketches(SUBWAY), "subway_month")
        .join(select_feed_sketches(SURFACE), "surface_month")
        .select(
            "subway_month",
            "surface_month",
            F.theta_sketch_estimate(SUBWAY).alias("subway_cards"),
            F.theta_sketch_estimate(SURFACE).alias("surface_cards"),
            F.theta_sketch_estimate(F.theta_intersection(SUBWAY, SURFACE)).alias(
                "shared_cards"
            ),
        )
    )
