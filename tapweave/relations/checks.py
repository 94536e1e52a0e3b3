"""Data quality and freshness checks for the relation table's partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.functions.dates import month_start
from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import broadcast_if_small
from tapweave.schemas import LINK_METRICS, LINK_KEY, SUBWAY_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize


def audit_relations(relations: DataFrame) -> DataFrame:
    """Count violations of each link run invariant per partition.

    Counts are rolled up from distinct rows to link keys, tickets and partitions.
    `conflicting_keys` counts keys with more than one distinct row, and `uneven_tickets` counts
    tickets whose rows have inconsistent metrics.
    """
    violation_conditions = _row_violation_conditions()
    count_cols = [
        "row_cnt",
        "copied_rows",
        "conflicting_keys",
        "uneven_tickets",
        *violation_conditions,
    ]
    metrics = F.struct(*LINK_METRICS)

    def roll_up(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy("day", *keys).agg(
            *(F.sum(name).alias(name) for name in count_cols if name in df.columns),
            F.count("*").alias("parts"),
            F.min("least_figures").alias("least_figures"),
            F.max("greatest_figures").alias("greatest_figures"),
        )

    distinct_rows = relations.groupBy(*relations.columns).agg(
        F.count("*").alias("row_cnt"),
        (F.count("*") - 1).alias("copied_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
        metrics.alias("least_figures"),
        metrics.alias("greatest_figures"),
    )
    has_inconsistent_metrics = F.col("least_figures") != F.col("greatest_figures")
    return (
        roll_up(distinct_rows, LINK_KEY)
        .withColumn("conflicting_keys", (F.col("parts") > 1).cast("int"))
        .transform(roll_up, SUBWAY_TICKET_KEY)
        .withColumn("uneven_tickets", has_inconsistent_metrics.cast("int"))
        .transform(roll_up, [])
        .select("day", *count_cols)
    )


def get_partition_windows(data: TicketData) -> DataFrame:
    """Return the overall date window and last write time of each `partition`.

    Partitions without a valid window are excluded.
    """
    return (
        data.table("ticket_relations")
        .groupBy(F.col("day").alias("partition"))
        .agg(
            F.min("period_from_dt").alias("first_day"),
            F.max("period_to_dt").alias("last_day"),
            F.max("process_dttm").alias("written_at"),
        )
        .where(F.col("first_day") <= F.col("last_day"))
    )


def collect_windows(windows: DataFrame) -> dict[str, DateWindow]:
    """Collect `get_partition_windows` into a dict: one entry per partition, regardless of size."""
    return {
        row.partition: DateWindow(row.first_day, row.last_day)
        for row in windows.collect()
    }


def stale_partitions(data: TicketData) -> DataFrame:
    """Count the feed rows in each partition's window that arrived after it was written.

    A stale partition needs a rerun. `tickets_affected` counts its ticket numbers with late rows.
    """
    relations = data.table("ticket_relations").withColumnRenamed("day", "partition")
    ticket_stats = (
        relations.select("partition", "ticket_num", "process_dttm")
        .unionByName(find_late_arriving_rows(data), allowMissingColumns=True)
        .groupBy("partition", "ticket_num")
        .agg(
            F.max("process_dttm").alias("written_at"),
            F.count_if(on_subway()).alias("subway_missed"),
            F.count_if(on_surface()).alias("surface_missed"),
            F.bool_or(~all_not_null("feed")).alias("stored"),
            F.bool_or(all_not_null("feed")).alias("missed"),
        )
    )
    is_affected = all_not_null("ticket_num") & F.col("stored") & F.col("missed")
    return ticket_stats.groupBy(F.col("partition").alias("day")).agg(
        F.max("written_at").alias("written_at"),
        F.sum("subway_missed").alias("subway_missed"),
        F.sum("surface_missed").alias("surface_missed"),
        F.count_if(is_affected).alias("tickets_affected"),
        F.bool_or("missed").alias("stale"),
    )


def find_late_arriving_rows(data: TicketData) -> DataFrame:
    """Return each feed row once per `partition` that covers its day but predates its load time.

    A year of nightly partitions covers each day 365 times. To limit join fan-out, rows are first
    filtered on the earliest write time for their day, and only the few late rows are fully joined.
    """
    months = F.sequence(
        month_start("first_day"), "last_day", F.make_ym_interval(months=F.lit(1))
    )
    covered_days = materialize(
        data.feeds.select("day", month_start("day").alias("month"))
        .distinct()
        .join(
            get_partition_windows(data).withColumn("month", F.explode(months)), "month"
        )
        .where(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .select("day", "partition", "written_at"),
        "covered-days",
    )
    earliest_writes = covered_days.groupBy("day").agg(
        F.min("written_at").alias("first_written_at")
    )
    return (
        data.feeds.join(broadcast_if_small(earliest_writes), "day")
        .where(F.col("load_dttm") > F.col("first_written_at"))
        .join(broadcast_if_small(covered_days), "day")
        .where(F.col("load_dttm") > F.col("written_at"))
        .select("partition", "ticket_num", "feed")
    )


def _row_violation_conditions() -> dict[str, Column]:
    has_one_null_bound = F.col("min_dt").isNull() != F.col("max_dt").isNull()
    return {
        "null_keys": ~all_not_null(*NUMBER_TYPE_KEY, "public_ticket_type_nm"),
        "bad_spans": has_one_null_bound | (F.col("min_dt") > F.col("max_dt")),
        "bad_counts": ~all_not_null("relation_cnt") | (F.col("relation_cnt") < 0),
        "bad_probabilities": ~all_not_null("probability")
        | ~F.col("probability").between(0, 1),
        "misfiled_rows": ~F.col("period_to_dt").cast("string").eqNullSafe(F.col("day")),
    }
