"""Detect and resolve ambiguous links, where multiple subway tickets match one surface ticket."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import join_null_safe
from tapweave.operators.ranking import top_n_per_group
from tapweave.plans.link import filter_linkable_passages
from tapweave.schemas import SUBWAY_TICKET_KEY, SURFACE_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData, to_surface_column_names
from tapweave.workspace import materialize


def ambiguous_links(data: TicketData) -> DataFrame:
    """Find surface tickets that match two or more subway tickets with a chip hash.

    Each candidate is active from its first to its last day of use. `peak_claimants` is the maximum
    active on any one day: 1 indicates a card replacement, and more indicates concurrent use.
    """
    usage_intervals_df = (
        filter_linkable_passages(data)
        .where(all_not_null("hash_ticket_uid", "day"))
        .groupBy(*SUBWAY_TICKET_KEY)
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    candidates_df = materialize(usage_intervals_df, "claim-spans").join(
        data.pairings, "ticket_type_id"
    )
    ambiguous_df = (
        candidates_df.groupBy(*SURFACE_TICKET_KEY)
        .agg(
            F.count("*").alias("claimants"),
            F.count_distinct("hash_ticket_uid").alias("uid_cnt"),
            F.count_distinct("ticket_type_id").alias("type_cnt"),
        )
        .where(F.col("claimants") > 1)
    )
    count_deltas = F.create_map(
        "first_day", F.lit(1), F.date_add("last_day", 1), F.lit(-1)
    )
    ticket_window = Window.partitionBy(*SURFACE_TICKET_KEY).orderBy("day")
    peak_concurrency_df = (
        candidates_df.select(
            *SURFACE_TICKET_KEY, F.explode(count_deltas).alias("day", "step")
        )
        .groupBy(*SURFACE_TICKET_KEY, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("open_claims", F.sum("step").over(ticket_window))
        .groupBy(*SURFACE_TICKET_KEY)
        .agg(F.max("open_claims").alias("peak_claimants"))
    )
    surface_tickets_df = data.surface.select(*SURFACE_TICKET_KEY).distinct()
    return to_surface_column_names(
        ambiguous_df.join(surface_tickets_df, SURFACE_TICKET_KEY).join(
            peak_concurrency_df, SURFACE_TICKET_KEY
        )
    )


def one_to_one_links(data: TicketData) -> DataFrame:
    """Compute a greedy one-to-one matching between subway and surface tickets.

    Pairs are accepted in descending order of the number of days on which both tickets were used.
    Ties are broken by type, hash and name, in ascending order.

    Pairs conflict only within a ticket number, but the chip count per number is unbounded. If a
    type maps to at most k surface names, the other names can match at most k - 1 of its chips, so
    each name needs only its top k chips of that type. Pruning the rest does not change the
    result, and bounds each number's candidate list by the type mapping.
    """
    max_names_per_type = (
        data.pairings.groupBy("ticket_type_id").count().agg(F.max("count")).first()[0]
    )
    candidates_df = top_n_per_group(
        _count_shared_days(data),
        group=[*NUMBER_TYPE_KEY, "public_ticket_type_nm"],
        order=[F.desc("shared_days"), "hash_ticket_uid"],
        count=max_names_per_type or 1,
        rank="choice",
    )
    pair = F.struct(
        (-F.col("shared_days")).alias("weakness"),
        "ticket_type_id",
        "hash_ticket_uid",
        "public_ticket_type_nm",
        "shared_days",
    )
    empty_pairs = F.slice("pairs", 1, 0)
    return (
        candidates_df.groupBy("ticket_num")
        .agg(F.sort_array(F.collect_list(pair)).alias("pairs"))
        .select(
            "ticket_num",
            F.inline(F.aggregate("pairs", empty_pairs, _accept_if_no_conflict)),
        )
        .select(*SUBWAY_TICKET_KEY, "public_ticket_type_nm", "shared_days")
    )


def _count_shared_days(data: TicketData) -> DataFrame:
    """Count the days on which both tickets were used, for each matching subway/surface pair."""
    subway_day_key = [*SUBWAY_TICKET_KEY, "day"]
    surface_day_key = [*SURFACE_TICKET_KEY, "day"]
    subway_df = (
        data.subway.where(all_not_null(*subway_day_key))
        .select(*subway_day_key)
        .distinct()
    )
    surface_df = (
        data.surface.where(all_not_null(*surface_day_key))
        .select(*surface_day_key)
        .distinct()
    )
    return (
        join_null_safe(
            subway_df.join(data.pairings, "ticket_type_id"), surface_df, surface_day_key
        )
        .groupBy(*SUBWAY_TICKET_KEY, "public_ticket_type_nm")
        .agg(F.count("*").alias("shared_days"))
    )


def _accept_if_no_conflict(accepted: Column, pair: Column) -> Column:
    def conflicts_with(other: Column) -> Column:
        same_chip = other["hash_ticket_uid"] == pair["hash_ticket_uid"]
        same_type = other["ticket_type_id"] == pair["ticket_type_id"]
        same_name = other["public_ticket_type_nm"] == pair["public_ticket_type_nm"]
        return (same_chip & same_type) | same_name

    return F.when(F.exists(accepted, conflicts_with), accepted).otherwise(
        F.array_append(accepted, pair)
    )
