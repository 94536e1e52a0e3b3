"""Reports on subway ticket link coverage and on unused or missing type map rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import month_start
from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.filters import all_not_null
from tapweave.schemas import SURFACE_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData, to_surface_column_names

TYPE_MAP_KEY = ["ticket_type_id", "public_ticket_type_nm"]

MIN_SHARED_CARDS = 2
MIN_CONFIDENCE = 0.5


def link_coverage(data: TicketData) -> DataFrame:
    """Compute the share of subway tickets with a matching pass in the same month, at four grains.

    A ticket has one type but can be active in many months. It is expanded to one row per active
    month plus one all-months row, so every subtotal is a plain row count.
    """
    passes = data.typed_surface.join(data.current_types, "ticket_type_id", "left_semi")
    ticket_months = (
        data.subway.unionByName(passes, allowMissingColumns=True)
        .where(all_not_null(*NUMBER_TYPE_KEY, "day"))
        .groupBy(*NUMBER_TYPE_KEY, month_start("day").alias("month"))
        .agg(
            F.bool_or(on_subway()).alias("active"),
            F.bool_or(on_surface()).alias("linked"),
        )
        .where("active")
    )
    counts_by_type = (
        ticket_months.withColumn(
            "month_start", F.explode(F.array("month", F.lit(None)))
        )
        .groupBy(*NUMBER_TYPE_KEY, "month_start")
        .agg(F.bool_or("linked").alias("linked"))
        .groupBy("month_start", "ticket_type_id")
        .agg(
            F.count("*").alias("tickets"), F.count_if("linked").alias("linked_tickets")
        )
    )
    grain = (
        F.when(all_not_null("month_start", "ticket_type_id"), "month_type")
        .when(all_not_null("month_start"), "month")
        .when(all_not_null("ticket_type_id"), "type")
        .otherwise("total")
    )
    return (
        counts_by_type.withColumn(
            "ticket_type_id", F.explode(F.array("ticket_type_id", F.lit(None)))
        )
        .groupBy(grain.alias("grain"), "month_start", "ticket_type_id")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("linked_tickets").alias("linked_tickets"),
        )
        .withColumn("linked_share", F.col("linked_tickets") / F.col("tickets"))
    )


def pairing_usage(data: TicketData) -> DataFrame:
    """Count each current pairing's ticket numbers in each feed, in both, and in both on the same day.

    A pairing with no surface cards is obsolete. If its linked cards rarely use both networks on
    the same day, it is matching unrelated tickets whose numbers collide.
    """
    in_both_feeds = F.col("subway_cards") & F.col("surface_cards")
    count_cols = ["subway_cards", "surface_cards", "linked_cards", "same_day_cards"]
    return (
        data.paired_feeds.groupBy(*TYPE_MAP_KEY, "ticket_num", "day")
        .agg(
            F.bool_or(on_subway()).alias("subway"),
            F.bool_or(on_surface()).alias("surface"),
        )
        .groupBy(*TYPE_MAP_KEY, "ticket_num")
        .agg(
            F.bool_or("subway").alias("subway_cards"),
            F.bool_or("surface").alias("surface_cards"),
            F.bool_or(F.col("subway") & F.col("surface") & all_not_null("day")).alias(
                "same_day_cards"
            ),
        )
        .withColumn("linked_cards", in_both_feeds)
        .unionByName(data.pairings, allowMissingColumns=True)
        .groupBy(*TYPE_MAP_KEY)
        .agg(*(F.count_if(name).alias(name) for name in count_cols))
    )


def suggest_pairings(
    data: TicketData,
    min_cards: int = MIN_SHARED_CARDS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest (subway type, surface name) pairings that co-occur but are missing from the current map.

    `confidence` is the share of the surface name's ticket numbers that were used under both that
    name and the subway type on the same day. Each side is first deduplicated by number, day and
    type, so join fan-out depends on the number of distinct types rather than on rides per ticket.
    """
    subway_cols = [*NUMBER_TYPE_KEY, "day"]
    surface_cols = [*SURFACE_TICKET_KEY, "day"]
    subway = (
        data.subway.where(all_not_null(*subway_cols)).select(*subway_cols).distinct()
    )
    passes = data.surface.where(all_not_null(*surface_cols)).select(*surface_cols)
    candidates = (
        subway.join(passes.distinct(), ["ticket_num", "day"])
        .join(data.pairings, TYPE_MAP_KEY, "left_anti")
        .groupBy(*TYPE_MAP_KEY)
        .agg(F.count_distinct("ticket_num").alias("shared_cards"))
    )
    counts_by_name = passes.groupBy("public_ticket_type_nm").agg(
        F.count_distinct("ticket_num").alias("type_cards")
    )
    return to_surface_column_names(
        candidates.join(counts_by_name, "public_ticket_type_nm")
        .select(*TYPE_MAP_KEY, "shared_cards", "type_cards")
        .withColumn("confidence", F.col("shared_cards") / F.col("type_cards"))
        .where(
            (F.col("shared_cards") >= min_cards)
            & (F.col("confidence") >= min_confidence)
        )
    )
