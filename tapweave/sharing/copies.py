"""Pseudonymized and sampled feed exports. Neither shuffles, and both need a new output folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.text import pseudonymize
from tapweave.sources.ticket_data import TicketData

NUMBER_COLUMNS = {"subway_passages": "crd_no", "surface_passes": "ticket_code"}
SAMPLE_RESOLUTION = 1_000_000


def publish_pseudonymized(data: TicketData, salt: str, path: str) -> DataFrame:
    """Write both feeds with ticket numbers replaced by salted hashes, and return the written rows.

    The output excludes ticket numbers, serials, chip hashes and the salt. The ticket number space
    is small enough to brute-force, so privacy depends on keeping the salt secret.
    """
    pseudonymized = data.feeds.select(
        "feed",
        pseudonymize(F.col("ticket_num"), salt).alias("card_key"),
        "ticket_type_id",
        F.col("public_ticket_type_nm").alias("ticket_type"),
        "moment",
        "day",
    )
    return _write_and_read_back(pseudonymized, path)


def write_ticket_sample(
    data: TicketData, fraction: float, seed: int, folder: str
) -> TicketData:
    """Write all rows for about `fraction` of ticket numbers and return `data` with those feeds.

    Sampling depends only on the ticket number and seed, so it is consistent across feeds and
    runs, and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, got {fraction}")

    def is_sampled(number_col: str) -> Column:
        bucket = F.pmod(
            F.xxhash64(F.lit(seed).cast("bigint"), number_col), F.lit(SAMPLE_RESOLUTION)
        )
        return F.col(number_col).isNotNull() & (bucket < fraction * SAMPLE_RESOLUTION)

    samples = {
        alias: _write_and_read_back(
            data.table(alias).where(is_sampled(number_col)), f"{folder}/{alias}.parquet"
        )
        for alias, number_col in NUMBER_COLUMNS.items()
    }
    return data.replacing(samples)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
