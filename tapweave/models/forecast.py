"""Forecast daily entries per station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.functions.dates import date_literal, iso_weekday
from tapweave.operators.filters import all_not_null
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

HALF_LIFE_DAYS = 42

# Days below this fraction of their weekday's median volume are treated as incomplete loads.
COMPLETENESS_THRESHOLD = 0.5

# Entries a station needs on a weekday for its own weekly seasonality to get 50% weight.
PATTERN_SHRINKAGE_ENTRIES = 200


def forecast_station_entries(data: TicketData, horizon: DateWindow) -> DataFrame:
    """Forecast `expected_entries` for every known station on each day of `horizon`.

    The forecast is the network's median volume for the weekday, times the station's
    recency-weighted share, times a station-level weekday factor. The factor is shrunk towards 1
    so that low-volume stations do not overfit noise. Only days before the horizon are read, and
    each station's estimate excludes the days before it opened.
    """
    history = data.subway.where(
        all_not_null("station_id") & (F.col("day") < date_literal(horizon.first))
    )
    daily = history.groupBy("station_id", "day").agg(
        F.count_distinct("psg_id").alias("entries")
    )
    daily = materialize(daily, "station-days")

    age_days = F.date_diff(date_literal(horizon.first), "day")
    weight = F.when(
        F.col("day") >= F.col("opened"), F.pow(0.5, age_days / HALF_LIFE_DAYS)
    )
    weekday_stats = (
        daily.groupBy("station_id")
        .agg(F.min("day").alias("opened"))
        .withColumn("week_day", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .join(_complete_days(daily), "week_day", "left")
        .join(daily, ["station_id", "day"], "left")
        .groupBy("station_id", "week_day")
        .agg(
            F.max("usual").alias("usual"),
            F.sum(weight * F.col("entries")).alias("observed"),
            F.sum(weight * F.col("usual")).alias("exposure"),
        )
        .fillna(0)
    )
    station_window = Window.partitionBy("station_id")
    share = F.try_divide(
        F.sum("observed").over(station_window), F.sum("exposure").over(station_window)
    )
    weekday_factor = (F.col("observed") + PATTERN_SHRINKAGE_ENTRIES) / (
        share * F.col("exposure") + PATTERN_SHRINKAGE_ENTRIES
    )
    expected = F.coalesce(F.col("usual") * share * weekday_factor, F.lit(0.0))
    forecast_days = horizon.calendar(daily.sparkSession).withColumn(
        "week_day", iso_weekday("day")
    )
    return (
        weekday_stats.withColumn("expected_entries", expected)
        .join(forecast_days, "week_day")
        .select("station_id", "day", "expected_entries")
    )


def _complete_days(daily: DataFrame) -> DataFrame:
    """Return the fully loaded days, each with the network's median volume for its weekday."""
    return (
        daily.groupBy("day", iso_weekday("day").alias("week_day"))
        .agg(F.sum("entries").alias("total"))
        .withColumn("usual", F.median("total").over(Window.partitionBy("week_day")))
        .where(F.col("total") >= COMPLETENESS_THRESHOLD * F.col("usual"))
    )
