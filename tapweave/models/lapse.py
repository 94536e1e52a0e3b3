"""Predict lapse (churn) for recently active ticket numbers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import date_literal
from tapweave.functions.feeds import on_subway
from tapweave.models.classifier import with_probability
from tapweave.operators.filters import all_not_null
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

HORIZON_DAYS = 30
TRAINING_CUTOFFS = 4
RECENT_DAYS = 7

# Common ticket validity periods, in days.
STANDARD_VALIDITY_DAYS = (3, 30, 60, 90, 365)


def lapse_probabilities(
    data: TicketData,
    last_day: date,
    horizon_days: int = HORIZON_DAYS,
    num_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict the probability that each active ticket number goes unused for `horizon_days`.

    A ticket number is active if it was used in the `horizon_days` ending on `last_day`. Training
    labels come from `num_cutoffs` earlier cutoffs, one horizon apart, whose outcomes are known by
    `last_day`, so each ticket number contributes at most that many examples. Features cover the
    full history up to each cutoff, and rows after `last_day` are never read.
    """
    histories = materialize(
        _build_usage_histories(data, last_day, horizon_days, num_cutoffs), "lapse"
    )
    scored = with_probability(
        rows=histories.where(F.col("cutoff") == 0),
        examples=histories.where(F.col("cutoff") > 0),
        features=_features(),
        name="lapse_probability",
    )
    return scored.select("ticket_num", "lapse_probability")


def _build_usage_histories(
    data: TicketData, last_day: date, horizon_days: int, num_cutoffs: int
) -> DataFrame:
    """Compute prior usage and the lapse label for each ticket number active at each cutoff."""
    daily_usage = (
        data.feeds.where(
            all_not_null("ticket_num") & (F.col("day") <= date_literal(last_day))
        )
        .groupBy("ticket_num", "day")
        .agg(F.count("*").alias("rows"), F.bool_or(on_subway()).alias("on_subway"))
        .withColumn("cutoff", F.explode(F.lit(list(range(num_cutoffs + 1)))))
    )
    days_ago = (
        F.date_diff(date_literal(last_day), "day") - F.col("cutoff") * horizon_days
    )
    in_history = days_ago >= 0
    return (
        daily_usage.groupBy("ticket_num", "cutoff")
        .agg(
            F.min(F.when(in_history, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("age"),
            F.count_if(in_history).alias("days_used"),
            F.count_if(in_history & (days_ago < horizon_days)).alias("days_in_horizon"),
            F.count_if(in_history & (days_ago < RECENT_DAYS)).alias("recent_days"),
            F.count_if(in_history & F.col("on_subway")).alias("subway_days"),
            F.sum(F.when(in_history, F.col("rows"))).alias("rows"),
            (F.count_if(days_ago.between(-horizon_days, -1)) == 0)
            .cast("int")
            .alias("label"),
        )
        .where(F.col("idle_days") < horizon_days)
    )


def _features() -> dict[str, Column]:
    lifetime = F.col("age") - F.col("idle_days") + 1
    expiry_flags = {
        f"ran_out_after_{days}_days": (lifetime <= days) & (F.col("age") + 1 >= days)
        for days in STANDARD_VALIDITY_DAYS
    }
    count_cols = [
        "idle_days",
        "age",
        "days_used",
        "days_in_horizon",
        "recent_days",
        "rows",
    ]
    return {
        **{name: F.log1p(name) for name in count_cols},
        "lifetime": F.log(lifetime),
        "uses_missed_while_idle": F.log1p(
            F.col("idle_days") * F.col("days_used") / lifetime
        ),
        "used_once": F.col("days_used") == 1,
        "never_on_subway": F.col("subway_days") == 0,
        **expiry_flags,
    }
