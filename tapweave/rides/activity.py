"""Ticket activity metrics by hour, day, month and cohort age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.functions.dates import iso_weekday, month_start
from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.filters import all_not_null
from tapweave.operators.partitioning import distinct_by_key
from tapweave.schemas import NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData


def weekday_hour_profile(data: TicketData) -> DataFrame:
    """Return each feed's rides, ride share and distinct ticket count by ISO weekday and hour."""
    group_cols = ["feed", "week_day", "hour_of_day"]
    hourly_counts = (
        data.feeds.where(all_not_null("ticket_num", "moment"))
        .select("feed", "ticket_num", "moment")
        .withColumns(
            {"week_day": iso_weekday("moment"), "hour_of_day": F.hour("moment")}
        )
        .transform(distinct_by_key, [*group_cols, "ticket_num"])
        .groupBy(*group_cols, "ticket_num")
        .count()
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("rides"), F.count("*").alias("cards"))
    )
    feed_total = F.sum("rides").over(Window.partitionBy("feed"))
    return hourly_counts.withColumn("ride_share", F.col("rides") / feed_total)


def rolling_active_tickets(
    data: TicketData, window: DateWindow, days: int = 30
) -> DataFrame:
    """Return exact distinct ticket counts over the trailing `days` days for each day of `window`.

    A ticket is active if it appears in the subway feed, and linked if it also has a matching pass.
    Each day of use starts an interval that lasts until the next use or the inactivity timeout.
    A ticket's intervals never overlap, so they are aggregated before being exploded into days.
    """
    ticket_window = Window.partitionBy(*NUMBER_TYPE_KEY).orderBy("day")
    last_subway_day = F.max(F.when(F.col("on_subway"), F.col("day"))).over(
        ticket_window
    )
    last_surface_day = F.max(F.when(F.col("on_surface"), F.col("day"))).over(
        ticket_window
    )
    interval_end = F.least(
        F.date_sub(F.lead("day").over(ticket_window), 1), F.date_add("day", days - 1)
    )

    def get_active_until(last_use: Column) -> Column:
        expiry_date = F.date_add(last_use, days - 1)
        return F.when(expiry_date >= F.col("day"), F.least(expiry_date, interval_end))

    intervals = (
        data.within(window.reaching_back(days - 1))
        .typed_feeds.groupBy(*NUMBER_TYPE_KEY, "day")
        .agg(
            F.bool_or(on_subway()).alias("on_subway"),
            F.bool_or(on_surface()).alias("on_surface"),
        )
        .select(
            "day",
            get_active_until(last_subway_day).alias("subway_until"),
            get_active_until(last_surface_day).alias("surface_until"),
        )
        .where(all_not_null("subway_until"))
        .groupBy("day", "subway_until", "surface_until")
        .agg(F.count("*").alias("tickets"))
        .withColumn("window_end", F.explode(F.sequence("day", "subway_until")))
    )
    linked_count = F.when(
        F.col("window_end") <= F.col("surface_until"), F.col("tickets")
    )
    calendar = window.calendar(intervals.sparkSession, "window_end")
    return (
        intervals.where(window.contains("window_end"))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("window_end")
        .agg(
            F.sum("tickets").alias("active_tickets"),
            F.sum(linked_count).alias("linked_tickets"),
        )
        .fillna(0)
    )


def cohort_retention(data: TicketData) -> DataFrame:
    """Compute monthly retention for cohorts of ticket numbers first seen in the same month."""
    active_months = (
        data.feeds.where(all_not_null("ticket_num", "day"))
        .select("ticket_num", month_start("day").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("ticket_num"))
        )
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_cards"))
        .withColumn(
            "cohort_cards",
            F.max("active_cards").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_cards") / F.col("cohort_cards"))
    )
