"""Check rides against sold validity periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.feeds import on_subway, on_surface
from tapweave.loads.periods import PERIOD_KEYS, valid_periods
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import join_summary_salted, join_null_safe
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize


def rides_outside_periods(data: TicketData) -> DataFrame:
    """Find ride dates not covered by any sold period, for ticket numbers that have at least one.

    Rides and period starts are aggregated to one row per ticket number and date, then scanned in
    date order. A date is covered if and only if the running maximum of period end dates is on or
    after it, which avoids a range join between rides and periods.
    """
    period_starts = valid_periods(data.table("period_extract")).select(
        "ticket_num", F.col("period_from_dt").alias("ride_dt"), "period_to_dt"
    )
    running_window = Window.partitionBy("ticket_num").orderBy("ride_dt")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_covered = F.coalesce(F.col("last_period_end") >= F.col("ride_dt"), F.lit(False))
    return (
        _get_ride_dates(data)
        .unionByName(period_starts, allowMissingColumns=True)
        .groupBy("ticket_num", "ride_dt")
        .agg(F.count("feed").alias("rides"), F.max("period_to_dt").alias("period_end"))
        .withColumns(
            {
                "last_period_end": F.max("period_end").over(running_window),
                "periods": F.count("period_end").over(unbounded_window),
            }
        )
        .where((F.col("rides") > 0) & (F.col("periods") > 0) & ~is_covered)
        .select("ticket_num", "ride_dt", "rides", "last_period_end")
    )


def period_usage(data: TicketData) -> DataFrame:
    """Count rides per network and days of use for each sold period.

    `subway_share` determines how the two operators split the period's revenue; it is null for
    unused periods. Each count is the ticket number's running total at the period's end minus the
    total before its start, so a period needs only two lookups regardless of its ride count.
    """
    period_records = valid_periods(data.table("period_extract"))
    periods = period_records.groupBy(*PERIOD_KEYS).agg(F.count("*").alias("records"))
    boundary_signs = F.create_map(
        F.date_sub("period_from_dt", 1), F.lit(-1), "period_to_dt", F.lit(1)
    )
    boundaries = periods.select("*", F.explode(boundary_signs).alias("ride_dt", "sign"))
    count_exprs = {
        "subway_rides": F.count_if(on_subway()),
        "surface_rides": F.count_if(on_surface()),
        "days_used": F.max(all_not_null("feed").cast("int")),
    }
    running_window = Window.partitionBy("ticket_num").orderBy("ride_dt")
    running_totals = (
        _get_ride_dates(data)
        .unionByName(
            boundaries.select("ticket_num", "ride_dt"), allowMissingColumns=True
        )
        .groupBy("ticket_num", "ride_dt")
        .agg(
            F.bool_or(~all_not_null("feed")).alias("is_border"),
            *(
                F.sum(expr).over(running_window).alias(name)
                for name, expr in count_exprs.items()
            ),
        )
        .where("is_border")
    )
    total_rides = F.col("subway_rides") + F.col("surface_rides")
    usage = (
        join_null_safe(boundaries, running_totals, ["ticket_num", "ride_dt"])
        .groupBy(*periods.columns)
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in count_exprs))
        .withColumn("subway_share", F.try_divide("subway_rides", total_rides))
    )
    return join_summary_salted(
        period_records, materialize(usage, "period-usage"), PERIOD_KEYS, "records"
    ).drop("records")


def _get_ride_dates(data: TicketData) -> DataFrame:
    return data.rides.select(
        "ticket_num", F.col("moment").cast("date").alias("ride_dt"), "feed"
    )
