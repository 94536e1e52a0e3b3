"""Link tickets that the two operators record under unrelated numbers.

These tickets are matched by their transfers: a surface code boards a feeder route, and minutes later
a subway ticket of the matching type enters the station that the route feeds. A single transfer may
be a coincidence. Transfers on several days, between two tickets that are mostly active on the same
days, indicate the same rider.

All transfers are counted, even at busy stations, where one entry matches hundreds of boardings and
the cost is quadratic in the block size. The full set of pairs is never stored or shuffled: each task
scores a shard of the tickets against a shard of the codes and emits only their best matches.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.feeds import on_subway, on_surface
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import broadcast_if_small, join_null_safe
from tapweave.operators.ranking import top_n_per_group
from tapweave.operators.slices import with_slice, with_slices_reached
from tapweave.rides.transfers import match_entries_to_feeder_routes
from tapweave.schemas import NUMBER_TYPE_KEY
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

TYPED_CODE_KEYS = ["ticket_code", "ticket_type_id"]
PAIR_KEYS = [*NUMBER_TYPE_KEY, "ticket_code"]

# Minimum share of a route's transferring tickets that a station needs for the route to be its feeder.
MIN_FEEDER_STATION_SHARE = 0.1

# Minimum and maximum time between boarding a feeder route and entering the station.
MIN_FEEDER_RIDE_DURATION = timedelta(minutes=3)
MAX_FEEDER_RIDE_DURATION = timedelta(minutes=30)

# Rides are compared only within a block. All transfers of a pair fall in the same tile.
BLOCKING_KEYS = ["ticket_type_id", "station_id", "slice"]
BLOCKING_INTERVAL = timedelta(minutes=30)
TILE_KEYS = ["entry_shard", "boarding_shard"]
TILES_PER_TASK = 4

DATES_PER_MASK = 64

MIN_TRANSFER_DAYS = 2
MIN_DAY_OVERLAP = 0.3


def link_by_travel_pattern(data: TicketData) -> DataFrame:
    """Match subway tickets and surface codes that could not be linked by number.

    `transfer_days` counts the dates with a transfer from the code to the ticket. A pair is
    returned if it is a mutual best match and `day_overlap`, the Jaccard similarity of the two
    sides' active days, is at least `MIN_DAY_OVERLAP`.
    """
    rides = materialize(_unlinked_rides(data), "unlinked-rides")
    active_days = (
        rides.where(all_not_null("day"))
        .select(*NUMBER_TYPE_KEY, "feed", "day")
        .distinct()
    )
    ticket_days = active_days.where(on_subway()).drop("feed")
    code_days = (
        active_days.where(on_surface())
        .drop("feed")
        .withColumnRenamed("ticket_num", "ticket_code")
    )
    timed_rides = _with_days_used(
        rides.where(all_not_null("ticket_num", "moment")), active_days
    )
    entries = timed_rides.where(on_subway() & all_not_null("station_id"))
    boardings = (
        timed_rides.where(on_surface())
        .drop("station_id")
        .join(_infer_feeder_routes(data), "route_no")
    )
    pairs = materialize(
        candidate_pairs(entries, boardings).where("mutual"), "pattern-pairs"
    )
    union_day_count = F.col("ticket_days") + F.col("code_days") - F.col("shared_days")
    return (
        pairs.join(ticket_days, NUMBER_TYPE_KEY)
        .join(code_days, [*TYPED_CODE_KEYS, "day"])
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared_days"))
        .withColumn("day_overlap", F.col("shared_days") / union_day_count)
        .where(F.col("day_overlap") >= MIN_DAY_OVERLAP)
        .select(*PAIR_KEYS, "transfer_days", "shared_days", "day_overlap")
    )


def candidate_pairs(entries: DataFrame, boardings: DataFrame) -> DataFrame:
    """Return the best code per ticket and the best ticket per code, flagging `mutual` matches.

    Both inputs must have `days_used`, and each boarding must have the `station_id` that its route
    feeds. All pairs with transfers on several dates are scored. The score is normalized by active
    days, because a heavily used card co-occurs with many others by chance.
    """
    transfer_rate = F.col("transfer_days") / F.sqrt(
        F.col("ticket_days") + F.col("code_days")
    )
    # Rank codes with a null type so that each gets one best match across all its ticket types.
    stacked_keys = F.stack(F.lit(2), *NUMBER_TYPE_KEY, "ticket_code", F.lit(None))
    ranking_keys = ["chooser", "chooser_type"]
    candidates = _find_repeated_transfers(entries, boardings).select(
        "*", stacked_keys.alias(*ranking_keys)
    )
    return (
        top_n_per_group(
            candidates, ranking_keys, [transfer_rate.desc(), *PAIR_KEYS], 1, "choice"
        )
        .groupBy(*PAIR_KEYS, "transfer_days", "ticket_days", "code_days")
        .agg((F.count("*") == 2).alias("mutual"))
    )


def _unlinked_rides(data: TicketData) -> DataFrame:
    linked_numbers = (
        data.typed_feeds.groupBy(*NUMBER_TYPE_KEY)
        .agg((F.bool_or(on_subway()) & F.bool_or(on_surface())).alias("linked"))
        .where("linked")
        .select("ticket_num")
    )
    columns = [*NUMBER_TYPE_KEY, "feed", "moment", "day", "station_id", "route_no"]
    return data.typed_feeds.select(*columns).join(
        linked_numbers, "ticket_num", "left_anti"
    )


def _infer_feeder_routes(data: TicketData) -> DataFrame:
    """Infer which routes feed which stations from the tickets that link by number."""
    route_total = F.sum("tickets").over(Window.partitionBy("route_no"))
    feeder_routes = (
        match_entries_to_feeder_routes(data, MAX_FEEDER_RIDE_DURATION)
        .groupBy("route_no", "station_id")
        .agg(F.count_distinct("ticket_num").alias("tickets"))
        .withColumn("share", F.col("tickets") / route_total)
        .where(F.col("share") >= MIN_FEEDER_STATION_SHARE)
        .select("route_no", "station_id")
    )
    return broadcast_if_small(materialize(feeder_routes, "fed-stations"))


def _with_days_used(rides: DataFrame, active_days: DataFrame) -> DataFrame:
    join_keys = [*NUMBER_TYPE_KEY, "feed"]
    day_counts = active_days.groupBy(*join_keys).agg(F.count("*").alias("days_used"))
    return materialize(
        join_null_safe(rides.drop("day").distinct(), day_counts, join_keys),
        "timed-rides",
    )


def _find_repeated_transfers(entries: DataFrame, boardings: DataFrame) -> DataFrame:
    """Return all pairs with transfers on several dates, regardless of intervening boardings.

    Grouping by the tile keys avoids shuffling the pairs. Distinct dates are counted with bitmasks.
    """
    wait_time = F.col("entry.moment") - F.col("boarding.moment")
    epoch_day = F.unix_date(F.col("entry.moment").cast("date"))
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, DATES_PER_MASK)
    )
    pair_columns = {
        "ticket_num": F.col("entry.ticket_num"),
        "ticket_days": F.col("entry.days_used"),
        "ticket_code": F.col("boarding.ticket_num"),
        "code_days": F.col("boarding.days_used"),
    }
    group_keys = [*TILE_KEYS, "ticket_type_id", *pair_columns]
    return (
        _group_by_block_and_tile(entries, boardings)
        .withColumn("entry", F.explode("entries"))
        .withColumn("boarding", F.explode("boardings"))
        .where(
            wait_time.between(
                F.lit(timedelta(0)),
                F.lit(MAX_FEEDER_RIDE_DURATION - MIN_FEEDER_RIDE_DURATION),
            )
        )
        .withColumns(pair_columns)
        .groupBy(*group_keys, F.floor(epoch_day / DATES_PER_MASK))
        .agg(F.bit_or(day_bit).alias("dates"))
        .groupBy(*group_keys)
        .agg(F.sum(F.bit_count("dates")).alias("transfer_days"))
        .where(F.col("transfer_days") >= MIN_TRANSFER_DAYS)
        .drop(*TILE_KEYS)
    )


def _group_by_block_and_tile(entries: DataFrame, boardings: DataFrame) -> DataFrame:
    """Collect the `entries` and `boardings` for each block and tile, partitioned by tile.

    A tile pairs a ticket shard with a code shard. A ride is replicated only to the tiles where its
    block has rides from the other side. A boarding's `moment` is shifted to the earliest possible
    station entry time.
    """
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_id = F.pmod(
        F.xxhash64("ticket_num"), math.isqrt(TILES_PER_TASK * num_partitions)
    )

    def assign_shards(rides: DataFrame, side: str) -> DataFrame:
        ride = F.struct("ticket_num", "days_used", "moment")
        return rides.select(
            *BLOCKING_KEYS, shard_id.alias(f"{side}_shard"), ride.alias(side)
        )

    arrivals = boardings.withColumn(
        "moment", F.col("moment") + F.lit(MIN_FEEDER_RIDE_DURATION)
    )
    max_wait_time = MAX_FEEDER_RIDE_DURATION - MIN_FEEDER_RIDE_DURATION
    tickets = assign_shards(with_slice(entries, BLOCKING_INTERVAL), "entry")
    codes = assign_shards(
        with_slices_reached(arrivals, max_wait_time, BLOCKING_INTERVAL), "boarding"
    )
    return (
        tickets.join(codes.drop("boarding").distinct(), BLOCKING_KEYS)
        .unionByName(
            codes.join(tickets.drop("entry").distinct(), BLOCKING_KEYS),
            allowMissingColumns=True,
        )
        .repartition(num_partitions, "ticket_type_id", *TILE_KEYS)
        .groupBy(*TILE_KEYS, *BLOCKING_KEYS)
        .agg(
            F.collect_list("entry").alias("entries"),
            F.collect_list("boarding").alias("boardings"),
        )
    )
