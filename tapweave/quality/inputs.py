"""Data quality checks to run on the feeds and dimensions before linking."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import broadcast_if_small
from tapweave.schemas import SUBWAY, SURFACE, SURFACE_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

# Each day is compared with the same weekday in the previous three weeks.
BASELINE_LAG_DAYS = (7, 14, 21)
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def feed_day_health(data: TicketData, window: DateWindow) -> DataFrame:
    """Report volume against baseline and duplicate, null-key and late rows per feed and day in `window`."""
    extended_window = window.reaching_back(max(BASELINE_LAG_DAYS))
    data = data.within(extended_window)
    row_profiles = _profile_distinct_rows(data.subway, NUMBER_TYPE_KEY).union(
        _profile_distinct_rows(data.surface, SURFACE_TICKET_KEY)
    )
    calendar = extended_window.calendar(row_profiles.sparkSession)
    date_spine = calendar.withColumn("feed", F.explode(F.lit([SUBWAY, SURFACE])))
    daily_counts = (
        row_profiles.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("feed", "day")
        .agg(
            F.sum("copies").alias("row_cnt"),
            F.sum(F.col("copies") - 1).alias("copied_rows"),
            F.sum(F.when(F.col("null_key"), F.col("copies"))).alias("null_key_rows"),
            F.sum(F.when(F.col("late"), F.col("copies"))).alias("late_rows"),
        )
        .fillna(0)
    )
    feed_window = Window.partitionBy("feed").orderBy("day")
    lagged_counts = F.array(
        *(
            F.lag("row_cnt", lag_days).over(feed_window)
            for lag_days in BASELINE_LAG_DAYS
        )
    )
    status = (
        F.when(F.col("row_cnt") == 0, "missing")
        .when(F.col("row_cnt") < LOW_VOLUME_RATIO * F.col("usual_cnt"), "low")
        .when(F.col("row_cnt") > HIGH_VOLUME_RATIO * F.col("usual_cnt"), "high")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn(
            "usual_cnt", F.sort_array(lagged_counts)[len(BASELINE_LAG_DAYS) // 2]
        )
        .where(window.contains("day"))
        .withColumn("status", status)
    )


def audit_dimension_versions(data: TicketData) -> DataFrame:
    """Count passages per type on days with missing or overlapping goods versions, or no pairing."""
    passages = data.subway.where(all_not_null("ticket_type_id", "day"))
    intervals = broadcast_if_small(_count_versions_by_interval(data))
    join_condition = [
        F.col("ticket_type_id") == F.col("type_id"),
        F.col("day") >= F.col("since"),
        F.col("until").isNull() | (F.col("day") < F.col("until")),
    ]
    problems = F.array(
        F.when(F.col("goods") == 0, "no_goods").when(
            F.col("goods") > 1, "several_goods"
        ),
        F.when(F.col("pairings") == 0, "no_map"),
    )
    return (
        passages.join(intervals, join_condition, "left")
        .fillna(0, ["goods", "pairings"])
        .withColumn("problem", F.explode(problems))
        .where(all_not_null("problem"))
        .groupBy("ticket_type_id", "problem")
        .agg(
            F.count_distinct("psg_id").alias("passages"),
            F.count_distinct("day").alias("day_cnt"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _profile_distinct_rows(feed: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the occurrence count and null-key and late-arrival flags for each distinct feed row."""
    return (
        feed.groupBy(*feed.columns)
        .agg(F.count("*").alias("copies"))
        .select(
            "feed",
            "day",
            "copies",
            (~all_not_null(*key_cols)).alias("null_key"),
            (
                F.col("load_dttm") - F.col("moment") > F.lit(LATE_ARRIVAL_THRESHOLD)
            ).alias("late"),
        )
    )


def _count_versions_by_interval(data: TicketData) -> DataFrame:
    """Split each type's history into intervals with a constant number of valid versions."""

    def to_count_deltas(versions: DataFrame, col_name: str) -> DataFrame:
        deltas = F.create_map("valid_from", F.lit(1), F.date_add("day", 1), F.lit(-1))
        valid_versions = versions.where(F.col("valid_from") <= F.col("day")).distinct()
        type_id = F.col("ticket_type_id").alias("type_id")
        return valid_versions.select(
            type_id, F.explode(deltas).alias("since", col_name)
        )

    def running_total(col_name: str) -> Column:
        return F.sum(F.sum(col_name)).over(type_window).alias(col_name)

    type_window = Window.partitionBy("type_id").orderBy("since")
    return (
        to_count_deltas(data.goods_versions, "goods")
        .unionByName(
            to_count_deltas(data.pairing_versions, "pairings"), allowMissingColumns=True
        )
        .groupBy("type_id", "since")
        .agg(
            F.lead("since").over(type_window).alias("until"),
            running_total("goods"),
            running_total("pairings"),
        )
    )
