"""Transfers between the subway and surface transport, and the passenger flow graph."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.feeds import stop_name
from tapweave.operators.as_of import join_latest_before
from tapweave.operators.filters import all_not_null
from tapweave.operators.graphs import page_rank
from tapweave.operators.ranking import top_n_per_group
from tapweave.operators.sequences import number_events
from tapweave.rides.journeys import MAX_TRANSFER_GAP
from tapweave.schemas import SURFACE_TICKET_KEY, NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData, to_surface_column_names
from tapweave.workspace import materialize


def transfers_to_surface(
    data: TicketData, max_gap: timedelta = MAX_TRANSFER_GAP
) -> DataFrame:
    """Join each surface boarding to its ticket's latest subway entry up to `max_gap` earlier.

    Ties between simultaneous entries are broken by the lowest non-null station ID.
    """
    event_key = [*SURFACE_TICKET_KEY, "moment"]
    boardings = (
        data.surface.where(all_not_null(*event_key)).select(*event_key).distinct()
    )
    entries = (
        data.named_subway.where(all_not_null("moment"))
        .groupBy(*event_key)
        .agg(F.min("station_id").alias("station_id"))
    )
    transfers = join_latest_before(boardings, entries, SURFACE_TICKET_KEY, max_gap)
    return to_surface_column_names(
        transfers.select(
            *event_key, F.col("event.moment").alias("psg_date"), "event.station_id"
        )
    )


def match_entries_to_feeder_routes(
    data: TicketData, max_gap: timedelta = MAX_TRANSFER_GAP
) -> DataFrame:
    """Join each subway entry to the route its ticket last boarded up to `max_gap` earlier.

    Ties between simultaneous boardings are broken by the lowest `route_no`.
    """
    entry_cols = [*NUMBER_TYPE_KEY, "moment", "station_id"]
    boarding_cols = [*NUMBER_TYPE_KEY, "moment", "route_no"]
    entries = (
        data.subway.where(all_not_null(*entry_cols)).select(*entry_cols).distinct()
    )
    boardings = (
        data.typed_surface.where(all_not_null(*boarding_cols))
        .select(*boarding_cols)
        .distinct()
    )
    transfers = join_latest_before(entries, boardings, NUMBER_TYPE_KEY, max_gap)
    return transfers.select(
        *entry_cols, "event.route_no", F.col("event.moment").alias("boarded_at")
    )


def top_feeder_routes(data: TicketData, count: int = 3) -> DataFrame:
    """Return each station's top `count` feeder routes, with their share of its transfers."""
    station_total = F.sum("transfers").over(Window.partitionBy("station_id"))
    flows = (
        match_entries_to_feeder_routes(data)
        .groupBy("station_id", "route_no")
        .agg(F.count("*").alias("transfers"))
        .withColumn("transfer_share", F.col("transfers") / station_total)
    )
    order_by = [F.desc("transfers"), "route_no"]
    return top_n_per_group(flows, ["station_id"], order_by, count, "route_rank").select(
        "station_id", "route_rank", "route_no", "transfers", "transfer_share"
    )


def stop_flows(data: TicketData) -> DataFrame:
    """Build weighted edges between different stations or routes.

    The weight counts pairs of consecutive taps by the same ticket number on the same date.
    """
    taps = (
        data.feeds.select("ticket_num", "moment", stop_name().alias("node"))
        .where(all_not_null("ticket_num", "moment", "node"))
        .withColumn("tap_dt", F.col("moment").cast("date"))
    )
    return (
        number_events(taps, ["ticket_num", "tap_dt"], data.busy_number)
        .select(F.col("previous.node").alias("source"), F.col("node").alias("target"))
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def rank_stops(
    data: TicketData, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank and total inflow for each station and route in the passenger flow graph."""
    flows = materialize(stop_flows(data), "stop-flows")
    inflows = flows.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("inflow")
    )
    return (
        page_rank(flows, iterations, damping)
        .join(inflows, "node", "left")
        .fillna(0, ["inflow"])
    )
