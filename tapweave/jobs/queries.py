"""Predefined link jobs over a directory of Parquet tables. Output is written to scratch space."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tapweave.date_window import DateWindow
from tapweave.jobs.backfill import run_backfill
from tapweave.jobs.incremental import run_incremental_link
from tapweave.jobs.link_run import run_link
from tapweave.reporting_period import REPORT_YEAR, RUN_DATE
from tapweave.schemas import LINK_METRICS, LINK_KEY, LINK_SOURCES
from tapweave.settings import Settings
from tapweave.sources.catalog import folder_as_catalog
from tapweave.workspace import scratch_path


def ticket_link_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the January 1 nightly job and return its partition without the processing timestamp."""
    with folder_as_catalog(spark, data_dir, LINK_SOURCES) as tables:
        written_df = run_link(
            spark, Settings(tables=tables), scratch_path(spark, "nightly"), RUN_DATE
        )
    return written_df.drop("process_dttm")


def ticket_link_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first week of January and return the written partitions."""
    scratch_dir = scratch_path(spark, "backfill")
    with folder_as_catalog(spark, data_dir, LINK_SOURCES) as tables:
        written_df = run_backfill(
            spark,
            Settings(tables=tables),
            f"{scratch_dir}/relations",
            first_end="2026-01-01",
            last_end="2026-01-07",
            progress_dir=f"{scratch_dir}/progress",
        )
    return written_df.select(
        *LINK_KEY, *LINK_METRICS, "period_from_dt", "period_to_dt", "day"
    )


def ticket_link_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting year's links by incrementally advancing a December 25 run by a week."""
    scratch_dir = scratch_path(spark, "incremental")
    runs = [
        (DateWindow.for_run(date(2025, 12, 25)), datetime(2025, 12, 25)),
        (REPORT_YEAR, datetime.max),
    ]
    with folder_as_catalog(spark, data_dir, LINK_SOURCES) as tables:
        settings = Settings(tables=tables)
        for window, loaded_before in runs:
            written_df = run_incremental_link(
                spark,
                settings,
                f"{scratch_dir}/relations",
                f"{scratch_dir}/state",
                window,
                loaded_before,
            )
    return written_df.select(*LINK_KEY, *LINK_METRICS)
