"""Approximate load delay quantiles and heavy-hitter ticket numbers per feed and month."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import elapsed_units, month_start
from tapweave.operators.filters import all_not_null
from tapweave.sources.ticket_data import TicketData

SECOND = timedelta(seconds=1)

PERCENTILES = [50, 90, 99]
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HEAVY_HITTER_THRESHOLD = 0.005
HEAVY_HITTER_TOLERANCE = 0.001


def load_delay_quantiles(data: TicketData) -> DataFrame:
    """Estimate quantiles of the seconds between event time and load time, per feed and month."""
    delay = elapsed_units(F.col("load_dttm"), SECOND) - elapsed_units(
        F.col("moment"), SECOND
    )
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        data.feeds.where(all_not_null("moment", "day"))
        .groupBy("feed", month_start("day").alias("month_start"))
        .agg(
            F.count("*").alias("row_cnt"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)),
        )
    )


def heavy_numbers(
    data: TicketData,
    share: float = HEAVY_HITTER_THRESHOLD,
    tolerance: float = HEAVY_HITTER_TOLERANCE,
) -> DataFrame:
    """Find every ticket number with at least `share` of the rows, per feed and month.

    Numbers below `share - tolerance` are never reported. Tasks shuffle frequent-items sketches
    instead of per-number counts. With m counters, the error is at most 3.5 / m of the row count;
    m is chosen to keep that below half the tolerance, and the cutoff is `share - tolerance / 2`.
    """
    if not 0 < tolerance < share:
        raise ValueError(
            f"the tolerance must lie between 0 and the share, got {tolerance}"
        )
    k = int(1 / (share - tolerance)) + 1
    max_items_tracked = int(8 / tolerance)
    top_k = F.call_function(
        "approx_top_k", F.col("ticket_num"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        data.feeds.where(all_not_null("ticket_num", "day"))
        .groupBy("feed", month_start("day").alias("month_start"))
        .agg(top_k.alias("frequent"), F.count("*").alias("group_rows"))
        .select(
            "feed",
            "month_start",
            F.inline("frequent").alias("ticket_num", "estimated_rows"),
            "group_rows",
        )
        .where(F.col("estimated_rows") >= (share - tolerance / 2) * F.col("group_rows"))
    )
