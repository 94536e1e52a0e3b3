"""Per-ticket subway and surface usage aggregates, used as input to the link models."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.feeds import on_subway, on_surface
from tapweave.schemas import NUMBER_TYPE_KEY


def aggregate_daily_usage(typed_feeds: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each feed's row count and active-hour bitmask per ticket number, type and day."""
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("moment"))
    return typed_feeds.groupBy(*NUMBER_TYPE_KEY, "day").agg(
        F.count_if(on_subway()).alias("subway_rows"),
        F.count_if(on_surface()).alias("surface_rows"),
        F.bit_or(F.when(on_subway(), hour_bit)).alias("subway_hours"),
        F.bit_or(F.when(on_surface(), hour_bit)).alias("surface_hours"),
        *extra_aggs,
    )


def linked_use(daily_usage: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up `aggregate_daily_usage` for each ticket number and type present in both feeds."""
    used_subway = F.col("subway_rows") > 0
    used_surface = F.col("surface_rows") > 0
    hours_overlap = F.col("subway_hours").bitwiseAND(F.col("surface_hours")) != 0

    def days_between_feeds(agg_func: Callable[[Column], Column]) -> Column:
        feed_dates = (
            agg_func(F.when(used, F.col("day"))) for used in (used_subway, used_surface)
        )
        return F.abs(F.date_diff(*feed_dates))

    return (
        daily_usage.groupBy(*NUMBER_TYPE_KEY)
        .agg(
            F.count("*").alias("days"),
            F.count_if(used_subway).alias("subway_days"),
            F.count_if(used_surface).alias("surface_days"),
            F.count_if(used_subway & used_surface).alias("shared_days"),
            F.count_if(hours_overlap).alias("transfer_days"),
            days_between_feeds(F.min).alias("first_uses_apart"),
            days_between_feeds(F.max).alias("last_uses_apart"),
            *extra_aggs,
        )
        .where((F.col("subway_days") > 0) & (F.col("surface_days") > 0))
    )
