"""Detect surface codes that may be single-digit misreads of subway ticket numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapweave.functions.feeds import on_subway
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import broadcast_if_small
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize


def misread_candidates(data: TicketData) -> DataFrame:
    """For each code absent from the subway feed, find the subway numbers that differ by one digit.

    A candidate must have been used with a matching ticket type on the same day as the code.
    `shared_days` counts those days, and `candidates` is the number of candidates for the code.
    """
    candidate_pairs_df = broadcast_if_small(
        materialize(_one_digit_neighbours(data), "neighbour-numbers")
    )

    def get_usage_days(df: DataFrame, join_key: str) -> DataFrame:
        usage_df = df.select(
            F.col("ticket_num").alias(join_key), "ticket_type_id", "day"
        ).distinct()
        return usage_df.join(candidate_pairs_df, join_key, "left_semi")

    return (
        get_usage_days(data.typed_surface, "ticket_code")
        .join(candidate_pairs_df, "ticket_code")
        .join(
            get_usage_days(data.subway, "candidate_num"),
            ["candidate_num", "ticket_type_id", "day"],
        )
        .groupBy("ticket_code", "candidate_num")
        .agg(F.count_distinct("day").alias("shared_days"))
        .withColumn("candidates", F.count("*").over(Window.partitionBy("ticket_code")))
    )


def _one_digit_neighbours(data: TicketData) -> DataFrame:
    """Pair unmatched surface codes with subway ticket numbers at Hamming distance 1.

    Masking the differing position gives both the same blocking key, so no pair is missed. Blocks
    stay small because at most eleven numbers share a key: one per digit, plus the minus sign.
    """
    digits = F.col("ticket_num").cast("string")
    blocking_keys = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda pos: F.overlay(digits, F.lit("?"), pos),
    )
    keyed_df = (
        data.feeds.where(all_not_null("ticket_num"))
        .groupBy("ticket_num")
        .agg(F.bool_or(on_subway()).alias("known"))
        .withColumn("form", F.explode(blocking_keys))
    )
    unmatched_codes_df = keyed_df.where(~F.col("known")).select(
        "form", F.col("ticket_num").alias("ticket_code")
    )
    subway_numbers_df = keyed_df.where("known").select(
        "form", F.col("ticket_num").alias("candidate_num")
    )
    return unmatched_codes_df.join(subway_numbers_df, "form").drop("form")
