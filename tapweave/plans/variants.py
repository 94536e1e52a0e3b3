"""Ticket linking variants with alternative matching, counting or enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import MICROSECOND, elapsed_units
from tapweave.functions.text import normalize_name
from tapweave.operators.figures import (
    TIMESTAMP_STAT_COLUMNS,
    timestamp_stat_exprs,
    labelled_figures,
)
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import broadcast_if_small, join_valid_versions
from tapweave.plans.link import (
    join_ticket_aggregates,
    link_tickets,
    filter_linkable_passages,
    aggregate_subway_tickets,
    aggregate_surface_tickets,
    with_subway_names,
)
from tapweave.schemas import LINK_METRICS, LINK_KEY, SUBWAY_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

# A validity period outside this range (one day to a century) is treated as a data entry error.
PLAUSIBLE_VALID_DAYS = (1, 36_500)

# 2^13 registers give a standard error near 1.2% in at most 8 KB per ticket.
SKETCH_LOG_REGISTERS = 13


def link_point_in_time(data: TicketData) -> DataFrame:
    """Link tickets using the dimension versions valid on each ride's date.

    Types that were later renamed or retired keep their links. A passage requires a goods row
    valid on its date, and a pass requires a type map row valid on its date.
    """
    passages = join_valid_versions(
        data.subway.where(all_not_null("ticket_num")),
        data.goods_versions,
        key="ticket_type_id",
        value="subway_ticket_type_nm",
    )
    passes = join_valid_versions(
        data.surface.where(all_not_null("ticket_num")),
        data.pairing_versions,
        key="public_ticket_type_nm",
        value="ticket_type_id",
    )
    labelled_passages = passages.withColumn("goods", F.struct("subway_ticket_type_nm"))
    subway = labelled_figures(labelled_passages, SUBWAY_TICKET_KEY, "goods").select(
        "*", "goods.*"
    )
    return join_ticket_aggregates(subway, aggregate_surface_tickets(passes)).select(
        *LINK_KEY, *LINK_METRICS
    )


def link_loose_names(data: TicketData) -> DataFrame:
    """Link tickets, ignoring case, whitespace and Unicode form in the validators' type names.

    Output names use the type map's spelling. `recovered` flags rows that exact matching misses
    because no pass uses that spelling.
    """
    spellings = data.surface.select(
        F.col("public_ticket_type_nm").alias("spelling")
    ).distinct()
    pairings = data.pairings.withColumn(
        "folded", normalize_name(F.col("public_ticket_type_nm"))
    )
    # Materialize first, or Spark would push normalization below the distinct and run it on every row.
    normalized = materialize(spellings, "spellings").withColumn(
        "folded", normalize_name(F.col("spelling"))
    )
    spelling_lookup = materialize(
        normalized.join(pairings, "folded").drop("folded"), "spellings"
    )
    passes = (
        data.surface.where(all_not_null("ticket_num"))
        .withColumnRenamed("public_ticket_type_nm", "spelling")
        .join(broadcast_if_small(spelling_lookup), "spelling")
    )
    is_misspelt = (F.col("spelling") != F.col("public_ticket_type_nm")).alias(
        "misspelt"
    )
    surface = (
        passes.withColumn("use", F.struct("public_ticket_type_nm", is_misspelt))
        .transform(labelled_figures, NUMBER_TYPE_KEY, "use")
        .groupBy(*NUMBER_TYPE_KEY, *TIMESTAMP_STAT_COLUMNS, "use.public_ticket_type_nm")
        .agg(F.bool_and("use.misspelt").alias("recovered"))
    )
    links = with_subway_names(
        join_ticket_aggregates(aggregate_subway_tickets(data), surface), data
    )
    return links.select(*LINK_KEY, *LINK_METRICS, "recovered")


def link_with_expiry(data: TicketData) -> DataFrame:
    """Link tickets and derive each expiry date from first use and the type's longest validity period."""
    validity = (
        data.current_goods.where(F.col("valid_days").between(*PLAUSIBLE_VALID_DAYS))
        .groupBy("ticket_type_id")
        .agg(F.max("valid_days").alias("valid_days"))
    )
    expire_dt = F.date_add("min_dt", F.col("valid_days") - 1)
    return (
        link_tickets(data)
        .join(broadcast_if_small(validity), "ticket_type_id", "left")
        .select(
            *LINK_KEY,
            "min_dt",
            "max_dt",
            expire_dt.alias("expire_dt"),
            F.coalesce(F.col("max_dt") > expire_dt, F.lit(False)).alias(
                "used_after_expiry"
            ),
        )
    )


def link_with_estimated_counts(data: TicketData) -> DataFrame:
    """Link tickets with exact rows and dates, estimating distinct timestamp counts with HyperLogLog.

    Each feed is read and shuffled once, and a task emits one small partial aggregate per ticket
    regardless of its event count. The set of names is bounded by the type map.
    """
    sketch = F.hll_sketch_agg(
        elapsed_units(F.col("moment"), MICROSECOND), SKETCH_LOG_REGISTERS
    )
    stat_exprs = timestamp_stat_exprs(F.hll_sketch_estimate(sketch))
    subway = filter_linkable_passages(data).groupBy(*SUBWAY_TICKET_KEY).agg(*stat_exprs)
    surface = (
        data.typed_surface.groupBy(*NUMBER_TYPE_KEY)
        .agg(*stat_exprs, F.collect_set("public_ticket_type_nm").alias("names"))
        .withColumn("public_ticket_type_nm", F.explode("names"))
    )
    return with_subway_names(join_ticket_aggregates(subway, surface), data).select(
        *LINK_KEY, *LINK_METRICS
    )
