"""Usage statistics for each ticket in the subway and surface feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.filters import all_not_null
from tapweave.schemas import SUBWAY, SURFACE, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData


def count_pairs(data: TicketData) -> DataFrame:
    """Count the total and same-day matching (passage, pass) pairs for each link.

    Exact duplicate rows count once. Pair counts are computed by multiplying row counts, so the
    pairs are never materialized. A pair count that overflows bigint is null.
    """
    link_key = [*NUMBER_TYPE_KEY, "public_ticket_type_nm"]
    daily_counts = (
        data.without_copies()
        .paired_feeds.groupBy(*link_key, "day")
        .agg(
            F.count_if(on_subway()).alias("passages"),
            F.count_if(on_surface()).alias("passes"),
        )
    )
    return (
        daily_counts.groupBy(*link_key)
        .agg(
            F.sum("passages").alias("passages"),
            F.sum("passes").alias("passes"),
            F.try_multiply(F.sum("passages"), F.sum("passes")).alias("pairs"),
            F.sum(_to_decimal("passages") * F.col("passes"))
            .try_cast("bigint")
            .alias("same_day_pairs"),
        )
        .where((F.col("passages") > 0) & (F.col("passes") > 0))
    )


def number_spans(data: TicketData) -> DataFrame:
    """Return the first and last usage date per ticket number, including numbers in only one feed."""
    events = data.feeds.where(all_not_null("ticket_num")).select(
        "ticket_num", "feed", "moment"
    )
    seen_in = (
        F.when(F.bool_and(on_subway()), SUBWAY)
        .when(F.bool_and(on_surface()), SURFACE)
        .otherwise("both")
    )
    return (
        events.distinct()
        .groupBy("ticket_num")
        .agg(
            seen_in.alias("seen_in"),
            F.min("moment").cast("date").alias("min_dt"),
            F.max("moment").cast("date").alias("max_dt"),
            F.count_if(on_subway() & all_not_null("moment"))
            .cast("int")
            .alias("subway_cnt"),
            F.count_if(on_surface() & all_not_null("moment"))
            .cast("int")
            .alias("surface_cnt"),
        )
    )


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(18,0)")
