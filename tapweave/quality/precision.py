"""Link precision estimated from manual review verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.feeds import on_subway, on_surface
from tapweave.schemas import NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData

# Critical value for a two-sided 95% confidence interval.
Z_SCORE = 1.96
DECIMALS = 4


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the `verdict` and `review_id` of the latest decided review per ticket number and type."""
    latest = F.max(
        F.struct("reviewed_dt", "review_id", F.col("same_ticket").alias("verdict"))
    )
    decided_reviews = reviews.where(F.col("same_ticket").isin(0, 1))
    latest_reviews = decided_reviews.groupBy(*NUMBER_TYPE_KEY).agg(
        latest.alias("latest")
    )
    return latest_reviews.select(*NUMBER_TYPE_KEY, "latest.verdict", "latest.review_id")


def link_precision(data: TicketData) -> DataFrame:
    """Return each type's count of linked ticket numbers and the share of reviewed ones confirmed.

    Uses each number's latest decided verdict. The bounds are the 95% Wilson score interval, which
    remains reliable for small samples. The share and both bounds are null for types with no reviews.
    """
    verdicts = get_latest_verdicts(data.table("link_reviews"))
    linked_numbers = (
        data.typed_feeds.join(data.current_types, "ticket_type_id", "left_semi")
        .groupBy(*NUMBER_TYPE_KEY)
        .agg((F.bool_or(on_subway()) & F.bool_or(on_surface())).alias("linked"))
        .where("linked")
    )
    counts_by_type = (
        linked_numbers.join(verdicts, NUMBER_TYPE_KEY, "left")
        .groupBy("ticket_type_id")
        .agg(
            F.count("*").alias("linked_numbers"),
            F.count("verdict").alias("reviewed"),
            F.count_if(F.col("verdict") == 1).alias("confirmed"),
        )
    )
    precision_exprs = _wilson_interval_columns(
        F.col("confirmed"), F.nullif("reviewed", F.lit(0))
    )
    return counts_by_type.withColumns(
        {name: F.round(expr, DECIMALS) for name, expr in precision_exprs.items()}
    )


def _wilson_interval_columns(successes: Column, trials: Column) -> dict[str, Column]:
    proportion = successes / trials
    centre = successes + Z_SCORE * Z_SCORE / 2
    margin = Z_SCORE * F.sqrt(successes * (1 - proportion) + Z_SCORE * Z_SCORE / 4)
    return {
        "confirmed_share": proportion,
        "lower_bound": (centre - margin) / (trials + Z_SCORE * Z_SCORE),
        "upper_bound": (centre + margin) / (trials + Z_SCORE * Z_SCORE),
    }
