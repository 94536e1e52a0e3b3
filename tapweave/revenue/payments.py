"""Reconcile payments and refunds with sold periods and their rides. Amounts are in cents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import month_start
from tapweave.loads.periods import parse_periods
from tapweave.operators.filters import all_not_null
from tapweave.rides.validity import period_usage
from tapweave.sources.ticket_data import TicketData


def compute_operator_settlement(data: TicketData) -> DataFrame:
    """Compute the amounts due to the subway and surface operators per transaction month.

    Each transaction is prorated by its period's rides on each network. The subway share is rounded
    towards zero and surface gets the remainder, so a refund exactly reverses its payment.
    Transactions are `unused` if their period has no rides, and `unmatched` without a valid period.
    The four components sum to `amount`. Null amounts count as 0; null dates form their own group.
    """
    usage = period_usage(data).select("record_no", "subway_rides", "surface_rides")
    amount = F.col("amount").cast("bigint")
    total_rides = F.col("subway_rides") + F.col("surface_rides")
    subway_amount = F.when(
        total_rides > 0,
        F.call_function("div", amount * F.col("subway_rides"), total_rides),
    )
    amount_exprs = {
        "amount": amount,
        "subway_amount": subway_amount,
        "surface_amount": amount - subway_amount,
        "unused_amount": F.when(total_rides == 0, amount),
        "unmatched_amount": F.when(total_rides.isNull(), amount),
    }
    return (
        data.table("period_payments")
        .join(usage, "record_no", "left")
        .groupBy(month_start("paid_dt").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            *(
                F.zeroifnull(F.sum(expr)).alias(name)
                for name, expr in amount_exprs.items()
            ),
        )
    )


def find_payment_anomalies(data: TicketData) -> DataFrame:
    """Return record numbers whose payments need manual review, with the first applicable `fault`.

    `unknown_record` has transactions but no record in the extract, and `over_refunded` a negative
    `price`. `paid_but_invalid` has a positive price but fails validation, and `unpaid` is a valid
    period without transactions. Transactions with a null record number form one unknown record.
    """
    payment_totals = (
        data.table("period_payments")
        .groupBy("record_no")
        .agg(F.count("*").alias("bookings"), F.sum("amount").alias("price"))
    )
    periods = parse_periods(data.table("period_extract"))
    anomaly_type = (
        F.when(~all_not_null("is_valid"), "unknown_record")
        .when(F.col("price") < 0, "over_refunded")
        .when(~F.col("is_valid") & (F.col("price") > 0), "paid_but_invalid")
        .when(F.col("is_valid") & (F.col("bookings") == 0), "unpaid")
    )
    return (
        periods.select("record_no", (~all_not_null("fault")).alias("is_valid"))
        .join(payment_totals, "record_no", "full")
        .fillna(0, ["bookings", "price"])
        .select("record_no", anomaly_type.alias("fault"), "bookings", "price")
        .where(all_not_null("fault"))
    )
