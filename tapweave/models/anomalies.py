"""Anomaly scores that queue linked tickets for manual review when usage is unusual for the type."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.models.usage import aggregate_daily_usage, linked_use
from tapweave.operators.joins import broadcast_if_small
from tapweave.operators.partitioning import distinct_by_key
from tapweave.schemas import NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

# Prior weight, in tickets, used to shrink each type's quartiles towards the global quartiles.
PRIOR_PEER_COUNT = 20

# Ride count at which half of the variance of a ticket's features is attributed to noise.
NOISE_RIDES = 10

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
QUARTILE_ACCURACY = 1_000
NIGHT_HOURS = (0, 4)


class AnomalyFeature(NamedTuple):
    """A usage feature and a lower bound on its spread, for peer groups with little variance."""

    value: Column
    least_spread: float


def score_unusual_tickets(data: TicketData) -> DataFrame:
    """Score each linked (number, type) pair by how far its usage deviates from its type's baseline.

    Each feature gets a robust z-score from the type's median and interquartile range, both of
    which resist outliers. `score` is the L2 norm of the z-scores, damped for tickets with few
    rides. `reason` names the largest contributor, such as `high_rides_per_day`.
    """
    features = _anomaly_features()
    tickets = _linked_tickets(data).select(
        *NUMBER_TYPE_KEY,
        "subway_rides",
        "surface_rides",
        *(
            F.coalesce(feature.value, F.lit(0.0)).alias(name)
            for name, feature in features.items()
        ),
    )
    tickets = materialize(tickets, "ticket-traits")
    baselines = broadcast_if_small(
        materialize(_peer_baselines(tickets, list(features)), "type-norms")
    )

    def z_score(name: str) -> Column:
        q1, median, q3 = (F.col(f"usual_{name}")[i] for i in range(3))
        spread = F.greatest(
            (q3 - q1) / IQR_PER_STDDEV, F.lit(features[name].least_spread)
        )
        return (F.col(name) - median) / spread

    def build_contribution(name: str) -> Column:
        reason = F.when(z_score(name) < 0, f"low_{name}").otherwise(f"high_{name}")
        return F.struct(F.abs(z_score(name)).alias("size"), reason.alias("reason"))

    rides = F.col("subway_rides") + F.col("surface_rides")
    sum_of_squares = sum(z_score(name) ** 2 for name in features)
    return tickets.join(baselines, "ticket_type_id").select(
        *NUMBER_TYPE_KEY,
        "subway_rides",
        "surface_rides",
        "peers",
        F.sqrt(sum_of_squares * rides / (rides + NOISE_RIDES)).alias("score"),
        F.greatest(*map(build_contribution, features))["reason"].alias("reason"),
    )


def _anomaly_features() -> dict[str, AnomalyFeature]:
    rides = F.col("subway_rides") + F.col("surface_rides")
    return {
        "rides_per_day": AnomalyFeature(F.log(rides / F.col("days")), least_spread=0.2),
        "busiest_day": AnomalyFeature(F.log("most_rides"), least_spread=0.3),
        "days_in_use": AnomalyFeature(F.log1p("lifetime"), least_spread=0.5),
        "surface_share": AnomalyFeature(
            F.col("surface_rides") / rides, least_spread=0.1
        ),
        "night_share": AnomalyFeature(F.col("night_rides") / rides, least_spread=0.15),
        "shared_day_share": AnomalyFeature(
            F.col("shared_days") / F.col("days"), least_spread=0.1
        ),
    }


def _linked_tickets(data: TicketData) -> DataFrame:
    current_type_rides = data.typed_feeds.join(
        data.current_types, "ticket_type_id", "left_semi"
    )
    ticket_day_key = [*NUMBER_TYPE_KEY, "day"]
    rides = distinct_by_key(
        current_type_rides.select(*ticket_day_key, "feed", "moment"), ticket_day_key
    )
    is_night = F.hour("moment").between(*NIGHT_HOURS)
    return linked_use(
        aggregate_daily_usage(rides, F.count_if(is_night).alias("night_rides")),
        F.sum("subway_rows").alias("subway_rides"),
        F.sum("surface_rows").alias("surface_rides"),
        F.sum("night_rides").alias("night_rides"),
        F.max(F.col("subway_rows") + F.col("surface_rows")).alias("most_rides"),
        F.date_diff(F.max("day"), F.min("day")).alias("lifetime"),
    )


def _peer_baselines(tickets: DataFrame, feature_names: list[str]) -> DataFrame:
    """Return each type's peer count and feature quartiles, shrunk towards the global quartiles."""
    quartile_columns = [f"usual_{name}" for name in feature_names]
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias(
            f"usual_{name}"
        )
        for name in feature_names
    )
    is_total = F.col("ticket_type_id").isNull()
    type_weight = F.col("peers") / (F.col("peers") + PRIOR_PEER_COUNT)

    def get_global_quartiles(name: str) -> Column:
        return F.max(F.when(is_total, F.col(name))).over(Window.partitionBy())

    def apply_shrinkage(type_value: Column, global_value: Column) -> Column:
        return type_weight * type_value + (1 - type_weight) * global_value

    return (
        tickets.rollup("ticket_type_id")
        .agg(F.count("*").alias("peers"), *quartiles)
        .withColumns(
            {f"overall_{name}": get_global_quartiles(name) for name in quartile_columns}
        )
        .where(~is_total)
        .select(
            "ticket_type_id",
            "peers",
            *(
                F.zip_with(name, f"overall_{name}", apply_shrinkage).alias(name)
                for name in quartile_columns
            ),
        )
    )
