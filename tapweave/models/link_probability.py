"""Estimate the probability that a link is one physical ticket rather than two sharing a number."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import date_literal
from tapweave.models.classifier import with_probability
from tapweave.models.usage import aggregate_daily_usage, linked_use
from tapweave.schemas import NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize


def link_probabilities(data: TicketData, reviewed_before: date) -> DataFrame:
    """Predict a match `probability` for each ticket number and type present in both feeds.

    Labels come from conclusive manual reviews dated before `reviewed_before`. They are
    deduplicated per ticket so that a repeatedly reviewed ticket cannot dominate the model.
    """
    tickets = materialize(
        linked_use(aggregate_daily_usage(data.typed_feeds)), "linked-use"
    )
    labels = (
        data.table("link_reviews")
        .where(F.col("reviewed_dt") < date_literal(reviewed_before))
        .where(F.col("same_ticket").isin(0, 1))
        .select(*NUMBER_TYPE_KEY, F.col("same_ticket").alias("label"))
        .distinct()
    )
    examples = labels.join(tickets, NUMBER_TYPE_KEY)
    scored = with_probability(tickets, examples, _features(), "probability")
    return scored.select(*NUMBER_TYPE_KEY, "probability")


def _features() -> dict[str, Column]:
    """Build features for subway and surface usage overlap, which indicates a single ticket."""
    min_active_days = F.least("subway_days", "surface_days")
    return {
        "subway_days": F.log("subway_days"),
        "surface_days": F.log("surface_days"),
        "shared_days": F.log1p("shared_days"),
        "shared_of_all_days": F.col("shared_days") / F.col("days"),
        "shared_of_fewer_days": F.col("shared_days") / min_active_days,
        "transfers_per_day": F.col("transfer_days") / min_active_days,
        "ever_transferred": F.col("transfer_days") > 0,
        "first_uses_apart": F.log1p("first_uses_apart"),
        "last_uses_apart": F.log1p("last_uses_apart"),
    }
