"""Infer subway trip destinations from entry-only gate data.

Riders usually re-enter where they last exited, and end the day where they began it. This is
the trip-chaining method of Barry et al., "Origin and Destination Estimation in New York City with
Automated Fare System Data" (2002).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.operators.filters import all_not_null
from tapweave.operators.partitioning import spread_by
from tapweave.operators.sequences import number_events
from tapweave.operators.slices import find_hot_keys
from tapweave.rides.taps import MIN_TRIP_DURATION, TAP_KEY
from tapweave.sources.ticket_data import TicketData

RIDER_DAY_KEY = ["ticket_num", "day"]
STATION_PAIR_KEY = ["origin_id", "destination_id"]


def station_pair_trips(data: TicketData) -> DataFrame:
    """Count trips per origin-destination pair from each ticket number's entries per service day.

    `chained_trips` end at the station of the next entry. `closing_trips` go from the day's last
    entry back to its first. Pairs with the same origin and destination are excluded.

    A ticket number with any implausibly fast chained trip is treated as shared or cloned, so its
    entries do not represent one rider. All of its trips are counted separately as `shared_trips`.
    """
    entries = data.subway.where(all_not_null(*TAP_KEY, "day")).select(*TAP_KEY, "day")
    sequenced_entries = number_events(
        entries, RIDER_DAY_KEY, find_hot_keys(data.subway, "ticket_num")
    )
    transitions = sequenced_entries.select(
        *RIDER_DAY_KEY,
        F.col("previous.station_id").alias("origin_id"),
        F.col("station_id").alias("destination_id"),
        F.struct("moment", "station_id").alias("entry"),
        (F.col("moment") - F.col("previous.moment")).alias("duration"),
    )
    # Aggregate each ticket number by station pair and by day, so even hot keys yield few rows.
    is_closing = all_not_null("day")
    trip_count = F.col("trips")
    is_shared = F.col("shared")
    is_too_fast = (F.col("origin_id") != F.col("destination_id")) & (
        F.col("least") <= MIN_TRIP_DURATION
    )
    ticket_stats = (
        transitions.groupingSets(
            [["ticket_num", *STATION_PAIR_KEY], RIDER_DAY_KEY],
            *RIDER_DAY_KEY,
            *STATION_PAIR_KEY,
        )
        .agg(
            F.count("*").alias("trips"),
            F.min("duration").alias("least"),
            F.min("entry").alias("first"),
            F.max("entry").alias("last"),
        )
        .transform(spread_by, ["ticket_num"])
        .withColumn(
            "shared", F.count_if(is_too_fast).over(Window.partitionBy("ticket_num")) > 0
        )
    )
    closing_trip_exprs = {
        "origin_id": F.col("last.station_id"),
        "destination_id": F.col("first.station_id"),
        "trips": F.lit(1),
    }
    trip_conditions = {
        "chained": ~is_shared & ~is_closing,
        "closing": ~is_shared & is_closing,
        "shared": is_shared,
    }
    return (
        ticket_stats.withColumns(
            {
                name: F.when(is_closing, expr).otherwise(F.col(name))
                for name, expr in closing_trip_exprs.items()
            }
        )
        .where(F.col("origin_id") != F.col("destination_id"))
        .groupBy(*STATION_PAIR_KEY)
        .agg(
            *(
                F.sum(trip_count * condition.cast("int")).alias(f"{trip_type}_trips")
                for trip_type, condition in trip_conditions.items()
            )
        )
    )
