"""Ingestion of the CSV extract of sold validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.functions.dates import parse_date
from tapweave.functions.text import parse_number
from tapweave.schemas import BIGINT, DATE, INT, STRING, layout
from tapweave.sinks.table import PartitionedTable
from tapweave.sources.csv_files import read_csv
from tapweave.workspace import materialize

DATE_COLUMNS = ["period_from_dt", "period_to_dt"]
PERIOD_KEYS = ["ticket_num", *DATE_COLUMNS]
REQUIRED_COLUMNS = ["record_no", *PERIOD_KEYS]

# ORC shifts ten dates in October 1582, so each date is also stored as days since the Unix epoch.
DAY_NUMBER_COLUMNS = {
    "period_from_dt": "period_from_day_no",
    "period_to_dt": "period_to_day_no",
}
SOLD_PERIODS = layout(
    record_no=BIGINT,
    ticket_num=BIGINT,
    **dict.fromkeys(DAY_NUMBER_COLUMNS, DATE),
    **dict.fromkeys(DAY_NUMBER_COLUMNS.values(), INT),
    load_id=STRING,
)


def parse_periods(records: DataFrame) -> DataFrame:
    """Add `period`, a struct of the typed values, and `fault`, the first failed check or null."""
    period = F.struct(
        parse_number(F.col("ticket_num")).alias("ticket_num"),
        parse_date(F.col("period_from_dt")).alias("period_from_dt"),
        parse_date(F.col("period_to_dt")).alias("period_to_dt"),
    )
    ticket_num, start_date, end_date = (F.col("period")[name] for name in PERIOD_KEYS)
    rejection_reason = (
        F.when(ticket_num.isNull(), "bad_number")
        .when(start_date.isNull(), "bad_from")
        .when(end_date.isNull(), "bad_to")
        .when(start_date > end_date, "reversed")
    )
    return records.withColumn("period", period).withColumn("fault", rejection_reason)


def valid_periods(records: DataFrame) -> DataFrame:
    """Return the typed periods of records that pass validation, including duplicates."""
    return (
        parse_periods(records)
        .where(F.col("fault").isNull())
        .select("record_no", "period.*")
    )


def load_period_extract(
    spark: SparkSession,
    csv_path: str,
    target: str,
    quarantine_target: str,
    load_id: str,
    record_end: str | None = None,
) -> DataFrame:
    """Load an extract's valid periods into a typed table and quarantine all other records.

    Records are deduplicated by period, keeping the lowest `record_no`. The quarantine table holds
    the raw text. Both tables are partitioned by `load_id`, and a rerun overwrites its partition.

    Returns:
        Every record's `status` as stored, with the typed values where it is `ok`.
    """
    raw_df = read_csv(spark, csv_path, REQUIRED_COLUMNS, record_end)
    records = materialize(parse_periods(raw_df), "period-records")
    record_no = F.col("record_no").try_cast("bigint")

    periods = PartitionedTable.open(spark, target, SOLD_PERIODS, "load_id")
    valid_df = records.where(F.col("fault").isNull()).select("record_no", "period.*")
    deduped_df = valid_df.groupBy(*PERIOD_KEYS).agg(F.min(record_no).alias("record_no"))
    epoch_days = {
        day_col: F.unix_date(date_col)
        for date_col, day_col in DAY_NUMBER_COLUMNS.items()
    }
    periods.replace_partition(load_id, deduped_df.withColumns(epoch_days))
    exact_dates = {
        date_col: F.date_from_unix_date(day_col)
        for date_col, day_col in DAY_NUMBER_COLUMNS.items()
    }
    accepted_df = periods.read([load_id]).withColumns(exact_dates)

    quarantine_schema = layout(
        **dict.fromkeys([*raw_df.columns, "status", "load_id"], STRING)
    )
    quarantine = PartitionedTable.open(
        spark, quarantine_target, quarantine_schema, "load_id"
    )
    accepted_ids = accepted_df.select(F.col("record_no").alias("accepted_no"))
    rejected_df = records.join(
        accepted_ids, record_no == F.col("accepted_no"), "left_anti"
    )
    status = F.coalesce("fault", F.lit("duplicate"))
    quarantine.replace_partition(
        load_id, rejected_df.select(*raw_df.columns, status.alias("status"))
    )

    return accepted_df.select(
        "record_no", F.lit("ok").alias("status"), *PERIOD_KEYS
    ).unionByName(
        quarantine.read([load_id]).select(record_no.alias("record_no"), "status"),
        allowMissingColumns=True,
    )
