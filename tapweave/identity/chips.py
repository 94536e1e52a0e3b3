"""Ticket identity resolution based on chip hashes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import EPOCH, timestamp_literal
from tapweave.functions.feeds import on_subway
from tapweave.operators.as_of import join_nearest_value, with_nearest_value
from tapweave.operators.filters import all_not_null
from tapweave.operators.graphs import find_connected_components
from tapweave.operators.joins import join_summary_salted
from tapweave.operators.slices import find_hot_keys
from tapweave.plans.link import link_tickets
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize


def recover_missing_chips(data: TicketData) -> DataFrame:
    """Impute each missing chip hash from the nearest tap in time with the same ticket number.

    Otherwise, taps without a hash are linked as a separate ticket. Ties are broken by earliest
    tap, then smallest hash. The result is null if the ticket number's chip was never read.
    """
    taps_df = data.subway.where(all_not_null("ticket_num", "moment"))
    hot_keys = find_hot_keys(data.subway, "ticket_num")
    return join_nearest_value(
        taps_df, ["ticket_num"], "hash_ticket_uid", hot_keys
    ).select(
        "ticket_num",
        F.col("moment").alias("psg_date"),
        F.col("event.hash_ticket_uid").alias("recovered_uid"),
        F.col("event.moment").alias("donor_moment"),
    )


def link_with_recovered_chips(data: TicketData) -> DataFrame:
    """Link tickets after imputing missing chip hashes, so that failed reads do not split a ticket.

    For the nearest-tap lookup, a missing timestamp defaults to noon on the tap's service day.
    """
    chip_column = "hash_ticket_uid"
    noon = F.col("day").cast("timestamp_ntz") + F.lit(timedelta(hours=12))
    passages_df = data.table("subway_passages").where(all_not_null("crd_no"))
    taps_df = passages_df.withColumn(
        "moment", F.coalesce("psg_date", noon, timestamp_literal(EPOCH))
    )
    nearest_df = with_nearest_value(
        taps_df, ["crd_no"], chip_column, find_hot_keys(passages_df, "crd_no")
    )
    imputed_df = nearest_df.withColumn(
        chip_column, F.coalesce(chip_column, f"event.{chip_column}")
    ).select(passages_df.columns)
    return link_tickets(data.replacing({"subway_passages": imputed_df}))


def identity_groups(data: TicketData) -> DataFrame:
    """Group subway ticket numbers into connected components based on shared chips.

    Each number is returned with its group's smallest number, number and chip counts, and first
    and last usage dates across both networks. Edges connect a chip's numbers to its smallest
    number rather than pairwise, so the graph has just one edge per number of each shared chip.
    """
    pair_columns = ["hash_ticket_uid", "ticket_num"]
    pairs_df = materialize(
        data.subway.where(all_not_null(*pair_columns)).select(*pair_columns).distinct(),
        "chip-numbers",
    )
    chips_df = pairs_df.groupBy("hash_ticket_uid").agg(
        F.min("ticket_num").alias("anchor"), F.count("*").alias("numbers")
    )
    shared_chips_df = chips_df.where(F.col("numbers") > 1)
    edges_df = join_summary_salted(
        pairs_df, shared_chips_df, ["hash_ticket_uid"], "numbers"
    ).select("ticket_num", "anchor")
    components_df = find_connected_components(edges_df.toDF("node", "neighbour")).toDF(
        "ticket_num", "root"
    )

    combined_df = (
        data.feeds.where(all_not_null("ticket_num"))
        .select("ticket_num", "feed", "moment")
        .unionByName(
            chips_df.select(F.col("anchor").alias("ticket_num"), "anchor"), True
        )
        .unionByName(components_df, allowMissingColumns=True)
    )
    ticket_stats_df = combined_df.groupBy("ticket_num").agg(
        F.coalesce(F.min("root"), "ticket_num").alias("group_num"),
        F.count("anchor").alias("chips_anchored"),
        F.min("moment").alias("first_moment"),
        F.max("moment").alias("last_moment"),
        F.bool_or(on_subway()).alias("on_subway"),
    )
    ticket_stats_df = materialize(ticket_stats_df.where("on_subway"), "grouped-numbers")
    group_stats_df = ticket_stats_df.groupBy("group_num").agg(
        F.count("*").alias("group_numbers"),
        F.sum("chips_anchored").alias("group_uids"),
        F.min("first_moment").cast("date").alias("min_dt"),
        F.max("last_moment").cast("date").alias("max_dt"),
    )
    members_df = ticket_stats_df.select("ticket_num", "group_num")
    return join_summary_salted(
        members_df, group_stats_df, ["group_num"], row_count="group_numbers"
    )
