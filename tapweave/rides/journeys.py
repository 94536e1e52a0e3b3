"""Ride timelines, journeys and ride counts per subway ticket, across both networks.

In this module a ticket is identified by its number and subway ticket type. Its rides are the
distinct timestamps of its subway entries plus those of its matching surface passes.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.filters import all_not_null
from tapweave.operators.partitioning import distinct_by_key
from tapweave.operators.ranking import top_n_per_group
from tapweave.operators.sequences import number_events, assign_sessions
from tapweave.operators.slices import SLICE_LENGTH, with_slice
from tapweave.schemas import SUBWAY, SURFACE, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData

# Maximum gap between consecutive rides in the same journey.
MAX_TRANSFER_GAP = timedelta(minutes=90)


def ride_timeline(data: TicketData) -> DataFrame:
    """Number each ticket's rides chronologically from 1 and attach the previous ride.

    Timestamp ties are broken by feed name, so subway rides sort first.
    """
    rides = number_events(
        _ride_rows(data), NUMBER_TYPE_KEY, data.busy_number, having=on_subway()
    )
    return rides.select(
        *NUMBER_TYPE_KEY,
        F.col("event_no").alias("ride_no"),
        "feed",
        "moment",
        F.col("previous.feed").alias("previous_feed"),
        F.col("previous.moment").alias("previous_moment"),
    )


def group_journeys(
    data: TicketData,
    gap: timedelta = MAX_TRANSFER_GAP,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Return one row per journey: a ticket's consecutive rides at most `gap` apart.

    Each ride starts as a single leg. To limit skew, the legs of hot ticket numbers are first
    merged within time slices.
    """
    rides = _ride_rows(data)
    is_hot_key = data.busy_number
    regular_legs = _to_legs(rides.where(~is_hot_key))
    slice_key = ["slice", *NUMBER_TYPE_KEY]
    hot_legs = _to_legs(
        distinct_by_key(with_slice(rides.where(is_hot_key), slice_length), slice_key)
    )
    merged_hot_legs = _sessionize_legs(hot_legs, slice_key, gap).select(
        *regular_legs.columns
    )
    has_subway_ride = F.bool_or(F.col("subway_rides") > 0).over(
        Window.partitionBy(*NUMBER_TYPE_KEY)
    )
    legs = (
        distinct_by_key(regular_legs.union(merged_hot_legs), NUMBER_TYPE_KEY)
        .withColumn("is_ticket", has_subway_ride)
        .where(F.col("is_ticket") & all_not_null("started_at"))
    )
    return _sessionize_legs(legs, NUMBER_TYPE_KEY, gap).select(
        *NUMBER_TYPE_KEY,
        "started_at",
        "ended_at",
        F.when(F.col("starts_on_surface"), SURFACE)
        .otherwise(SUBWAY)
        .alias("first_feed"),
        "subway_rides",
        "surface_rides",
        "feed_changes",
    )


def top_tickets(data: TicketData, count: int = 10) -> DataFrame:
    """Return the `count` most used tickets per type, among those used on both networks."""
    cross_network_tickets = (
        _ride_rows(data)
        .where(all_not_null("moment"))
        .distinct()
        .groupBy(*NUMBER_TYPE_KEY)
        .agg(
            F.count_if(on_subway()).alias("subway_rides"),
            F.count_if(on_surface()).alias("surface_rides"),
            F.count("*").alias("rides"),
        )
        .where((F.col("subway_rides") > 0) & (F.col("surface_rides") > 0))
    )
    order_by = [F.desc("rides"), "ticket_num"]
    return top_n_per_group(
        cross_network_tickets, ["ticket_type_id"], order_by, count, "ticket_rank"
    ).select(
        "ticket_type_id",
        "ticket_rank",
        "ticket_num",
        "subway_rides",
        "surface_rides",
        "rides",
    )


def _ride_rows(data: TicketData) -> DataFrame:
    """Select rides by number and type, keeping duplicates, null timestamps and surface-only keys."""
    return data.typed_feeds.select(*NUMBER_TYPE_KEY, "feed", "moment")


def _to_legs(rides: DataFrame) -> DataFrame:
    return rides.withColumns(
        {
            "started_at": F.col("moment"),
            "ended_at": F.col("moment"),
            "starts_on_surface": on_surface(),
            "ends_on_surface": on_surface(),
            "subway_rides": on_subway().cast("bigint"),
            "surface_rides": on_surface().cast("bigint"),
            "feed_changes": F.lit(0),
        }
    ).drop("feed", "moment")


def _sessionize_legs(legs: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    leg_window = Window.partitionBy(*keys).orderBy("started_at", "starts_on_surface")
    changes_feed = F.lag("ends_on_surface").over(leg_window) != F.col(
        "starts_on_surface"
    )
    return (
        assign_sessions(legs, keys, gap, then_by=["starts_on_surface"])
        .withColumns(
            {
                "leg_no": F.row_number().over(leg_window),
                "changes_feed": changes_feed & ~F.col("opens_session"),
            }
        )
        .groupBy(*keys, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min_by("starts_on_surface", "leg_no").alias("starts_on_surface"),
            F.max_by("ends_on_surface", "leg_no").alias("ends_on_surface"),
            F.sum("subway_rides").alias("subway_rides"),
            F.sum("surface_rides").alias("surface_rides"),
            (F.sum("feed_changes") + F.count_if("changes_feed")).alias("feed_changes"),
        )
    )
