"""Daily ridership metrics per station and route."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.dates import MICROSECOND, elapsed_units
from tapweave.operators.partitioning import distinct_by_key
from tapweave.operators.slices import SLICE_LENGTH
from tapweave.schemas import BIGINT, DATE, TIMESTAMP_NTZ, STRING, layout
from tapweave.sinks.table import PartitionedTable
from tapweave.sources.ticket_data import TicketData

LOCATION_DAY_KEY = ["feed", "place", "day"]
PEAK_WINDOW = timedelta(minutes=60)

RIDERSHIP_SCHEMA = layout(
    feed=STRING,
    place=STRING,
    day=DATE,
    rides=BIGINT,
    cards=BIGINT,
    both_network_cards=BIGINT,
    peak_rides=BIGINT,
    peak_start=TIMESTAMP_NTZ,
)


def daily_ridership(data: TicketData) -> DataFrame:
    """Aggregate ridership by feed, location and service day.

    Rides in each group are deduplicated by ticket number and timestamp. `both_network_cards`
    counts the `cards` also used on the other network that day. `peak_rides` is the highest ride
    count in any 60-minute window starting at a ride, and `peak_start` is the start of the earliest
    such window. Rows with a null location, day, ticket number or timestamp are ignored.
    """
    location = F.coalesce(F.col("station_id").cast("string"), "route_no").alias("place")
    rides = data.feeds.select("feed", location, "day", "ticket_num", "moment").dropna()
    return _count_cards(rides).join(_compute_peaks(rides), LOCATION_DAY_KEY)


def publish_daily_ridership(data: TicketData, target: str) -> DataFrame:
    """Overwrite the ridership partitions for the days in `data` and return the full table."""
    ridership = daily_ridership(data)
    table = PartitionedTable.open(ridership.sparkSession, target, RIDERSHIP_SCHEMA)
    table.replace_partitions(ridership)
    return table.read().select(*RIDERSHIP_SCHEMA.names)


def _count_cards(rides: DataFrame) -> DataFrame:
    """Count rides, cards and cross-network cards per location and day.

    Pre-aggregation limits each ticket-day window to one row per location, regardless of ride count.
    """
    ticket_day_window = Window.partitionBy("ticket_num", "day")
    return (
        distinct_by_key(rides, ["ticket_num", "day"])
        .groupBy(*LOCATION_DAY_KEY, "ticket_num")
        .count()
        .withColumn(
            "on_both",
            F.min("feed").over(ticket_day_window)
            != F.max("feed").over(ticket_day_window),
        )
        .groupBy(*LOCATION_DAY_KEY)
        .agg(
            F.sum("count").alias("rides"),
            F.count("*").alias("cards"),
            F.count_if("on_both").alias("both_network_cards"),
        )
    )


def _compute_peaks(rides: DataFrame) -> DataFrame:
    """Find the peak window's ride count and start time per location and day.

    Each window's count is a difference of running counts, computed within time slices that
    overlap by `PEAK_WINDOW`.
    """
    ride_slice = elapsed_units(F.col("moment"), SLICE_LENGTH)
    first_slice = elapsed_units(F.col("moment") - F.lit(PEAK_WINDOW), SLICE_LENGTH)
    slice_window = Window.partitionBy(*LOCATION_DAY_KEY, "slice").orderBy("tick")
    lookahead_window = slice_window.rangeBetween(
        Window.unboundedPreceding, PEAK_WINDOW // MICROSECOND - 1
    )
    rides_in_window = (
        F.count("*").over(lookahead_window) - F.rank().over(slice_window) + 1
    )
    peak_start = F.min(F.struct(-F.col("in_span"), "moment"))["moment"]
    return (
        rides.withColumn("tick", elapsed_units(F.col("moment"), MICROSECOND))
        .withColumn("slice", F.explode(F.sequence(first_slice, ride_slice)))
        .transform(distinct_by_key, [*LOCATION_DAY_KEY, "slice"])
        .withColumn("in_span", rides_in_window)
        .where(F.col("slice") == ride_slice)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(F.max("in_span").alias("peak_rides"), peak_start.alias("peak_start"))
    )
