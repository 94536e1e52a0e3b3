"""Detect and repair gate and validator errors that affect ticket linking.

A misspelt type name drops a link or some of its rides. A clock reset moves a ticket's first date
of use back by decades.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.feeds import stop_name
from tapweave.functions.text import normalize_name
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import as_lookup, broadcast_if_small
from tapweave.plans.link import link_tickets
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

# Late-arriving rows can be partitioned by their load date, but real delays are never this long.
MAX_DELAY_DAYS = 90

MAX_EDIT_DISTANCE = 1


def classify_clock_error(timestamp_col: str) -> Column:
    """Label a timestamp `ahead` if after its load time, `reset` if long before `day`, else null."""
    exceeds_max_delay = (
        F.date_diff("day", F.col(timestamp_col).cast("date")) > MAX_DELAY_DAYS
    )
    return F.when(F.col(timestamp_col) > F.col("load_dttm"), "ahead").when(
        exceeds_max_delay, "reset"
    )


def clock_faults(data: TicketData) -> DataFrame:
    """Return the count and share of each station's or route's rows by type of clock error."""
    rows_per_stop = F.sum("faulty_rows").over(Window.partitionBy("feed", "stop"))
    return (
        data.feeds.groupBy(
            "feed",
            stop_name().alias("stop"),
            classify_clock_error("moment").alias("fault"),
        )
        .agg(
            F.count("*").alias("faulty_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn("row_share", F.col("faulty_rows") / rows_per_stop)
        .where(all_not_null("fault"))
    )


def name_repairs(data: TicketData) -> DataFrame:
    """Fuzzy-match each `ticket_type` missing from all type mapping versions to a current name.

    Normalized names may differ by one edit. Their digits must match, because `30 days` and
    `90 days` are different tickets. A spelling with a tie for the closest name is skipped.
    Blocking on digits and approximate length limits the candidate pairs that are compared.
    """
    name_col = "public_ticket_type_nm"
    unmapped_names = (
        data.surface.where(all_not_null(name_col))
        .groupBy(name_col)
        .agg(F.count("*").alias("passes"))
        .join(as_lookup(data.pairing_versions.select(name_col)), name_col, "left_anti")
        .withColumnRenamed(name_col, "ticket_type")
        .transform(_with_blocking_keys, "ticket_type", "folded_spelling", slack=0)
    )
    current_names = _with_blocking_keys(
        data.pairings.select(name_col), name_col, "folded_name", slack=MAX_EDIT_DISTANCE
    )
    cumulative_match_count = F.count("*").over(
        Window.partitionBy("ticket_type").orderBy("edits")
    )
    return (
        unmapped_names.join(as_lookup(current_names), ["digits", "length"])
        .withColumn(
            "edits", F.levenshtein("folded_spelling", "folded_name", MAX_EDIT_DISTANCE)
        )
        .where(F.col("edits") >= 0)
        .withColumn("as_near", cumulative_match_count)
        .where(F.col("as_near") == 1)
        .select("ticket_type", name_col, "edits", "passes")
    )


def apply_repairs(data: TicketData) -> TicketData:
    """Apply `name_repairs` and set invalid timestamps to null, without dropping any rows."""
    corrected_name = F.col("public_ticket_type_nm").alias("meant")
    repairs = materialize(
        name_repairs(data).select("ticket_type", corrected_name), "name-repairs"
    )
    passes = (
        _nullify_invalid_timestamps(data.table("surface_passes"), "pass_datetime")
        .join(broadcast_if_small(repairs), "ticket_type", "left")
        .withColumn("ticket_type", F.coalesce("meant", "ticket_type"))
        .select(*data.table("surface_passes").columns)
    )
    passages = _nullify_invalid_timestamps(data.table("subway_passages"), "psg_date")
    return data.replacing({"subway_passages": passages, "surface_passes": passes})


def link_repaired(data: TicketData) -> DataFrame:
    """Link tickets using the repaired feeds."""
    return link_tickets(apply_repairs(data))


def _with_blocking_keys(
    rows: DataFrame, name: str, folded: str, slack: int
) -> DataFrame:
    """Add the normalized name and its digits, with one row per length within `slack` of its own."""
    lengths = F.sequence(F.length(folded) - slack, F.length(folded) + slack)
    return (
        rows.withColumn(folded, normalize_name(F.col(name)))
        .withColumn("digits", F.regexp_replace(folded, "[^0-9]", ""))
        .withColumn("length", F.explode(lengths))
    )


def _nullify_invalid_timestamps(feed: DataFrame, timestamp_col: str) -> DataFrame:
    return feed.withColumn(
        timestamp_col,
        F.when(classify_clock_error(timestamp_col).isNull(), F.col(timestamp_col)),
    )
