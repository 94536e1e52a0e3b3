"""Detect closely spaced gate taps. A tap is a distinct ticket number, station and timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.operators.filters import all_not_null
from tapweave.operators.slices import SLICE_LENGTH, with_slices_reached
from tapweave.operators.thinning import throttle_events
from tapweave.sources.ticket_data import TicketData

TAP_KEY = ["ticket_num", "station_id", "moment"]

REPEAT_TAP_WINDOW = timedelta(seconds=60)
MIN_TRIP_DURATION = timedelta(minutes=3)


def drop_second_taps(
    data: TicketData, wait: timedelta = REPEAT_TAP_WINDOW
) -> DataFrame:
    """Drop taps less than `wait` after a retained tap with the same ticket number and station."""
    retained_taps = throttle_events(
        data.subway.where(all_not_null(*TAP_KEY)), ["ticket_num", "station_id"], wait
    )
    return retained_taps.withColumnsRenamed(
        {"moment": "psg_date", "dropped": "dropped_taps"}
    )


def shared_number_suspects(
    data: TicketData,
    max_gap: timedelta = MIN_TRIP_DURATION,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Find ticket numbers with impossible travel between stations, a sign of cloning or sharing.

    A tap is suspect if the number was used at another station 0 to `max_gap` earlier. The latest
    such use immediately precedes the current run of same-station taps, so a single pass finds it
    regardless of tap density.
    """
    taps_by_timestamp = (
        data.subway.where(all_not_null(*TAP_KEY))
        .select(*TAP_KEY)
        .distinct()
        .transform(with_slices_reached, max_gap, slice_length)
        .repartition("ticket_num", "slice")
        .groupBy("ticket_num", "slice", "moment", "is_copy")
        .agg(F.count("*").alias("taps"), F.min("station_id").alias("station_id"))
        .withColumn("sole_station", F.when(F.col("taps") == 1, F.col("station_id")))
    )
    slice_window = Window.partitionBy("ticket_num", "slice").orderBy("moment")
    is_same_station = (
        F.lag("sole_station").over(slice_window).eqNullSafe(F.col("sole_station"))
    )
    last_other_station_at = F.max(
        F.when(~is_same_station, F.lag("moment").over(slice_window))
    ).over(slice_window)
    is_suspect = (F.col("taps") > 1) | (
        F.col("moment") - last_other_station_at <= F.lit(max_gap)
    )
    taps_by_suspect_date = (
        taps_by_timestamp.withColumn("suspect_at", F.when(is_suspect, F.col("moment")))
        .where(~F.col("is_copy"))
        .groupBy("ticket_num", F.col("suspect_at").cast("date").alias("suspect_dt"))
        .agg(F.sum("taps").alias("taps"), F.min("suspect_at").alias("suspect_at"))
    )
    return (
        taps_by_suspect_date.groupBy("ticket_num")
        .agg(
            F.sum("taps").alias("taps"),
            F.sum(F.when(all_not_null("suspect_dt"), F.col("taps"))).alias(
                "suspect_taps"
            ),
            F.count("suspect_dt").alias("suspect_days"),
            F.min("suspect_at").alias("first_suspect_at"),
        )
        .where(F.col("suspect_days") > 0)
    )
