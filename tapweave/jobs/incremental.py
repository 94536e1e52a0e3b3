"""Advance the link window incrementally, without rescanning the whole year.

The state directory contains:

* `moments`: the processed feed rows, projected to the columns needed for linking;
* `summaries`: monthly aggregates for each ticket;
* `runs`: one checkpoint per completed run, recording which feed rows are covered.

Both tables are partitioned by the month of the event timestamp, not of the service day. An event
that is redelivered under another service day therefore lands in the same partition and is
deduplicated, so monthly counts sum exactly. A run recomputes only the months that gained rows, lost
days or were summarized with a different type mapping, and then merges the summaries. Every step is
idempotent, so a restart needs no special handling. Days whose stored feed rows were corrected are
reloaded and overwrite their existing rows in the state.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.date_window import DateWindow
from tapweave.folders import Folder
from tapweave.functions.dates import date_literal, timestamp_literal, month_start
from tapweave.functions.feeds import on_subway, on_surface
from tapweave.jobs.link_run import publish_links
from tapweave.operators.figures import timestamp_stat_exprs, group_by_timestamp_or_label
from tapweave.operators.filters import all_not_null
from tapweave.operators.joins import join_null_safe
from tapweave.plans.link import SUMMARY_SCHEMA, SUMMARY_KEY_TYPES, link_from_summaries
from tapweave.relations.table import open_relations
from tapweave.schemas import (
    BIGINT,
    DATE,
    INT,
    LINK_SOURCES,
    TIMESTAMP_NTZ,
    SUBWAY_TICKET_KEY,
    layout,
    get_column_types,
)
from tapweave.settings import Settings
from tapweave.sinks.changed_days import ChangedDays
from tapweave.sinks.table import Partition, PartitionedTable, collect_partitions
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

log = logging.getLogger(__name__)

MOMENTS = layout(
    **SUMMARY_KEY_TYPES, moment=TIMESTAMP_NTZ, day=DATE, run=INT, month=DATE
)
MONTHS = layout(
    **get_column_types(SUMMARY_SCHEMA), first_day=DATE, map_digest=BIGINT, month=DATE
)


@dataclass(frozen=True)
class Coverage:
    """A run's date window, load watermark and number of processed change log entries."""

    window: DateWindow
    loaded_before: datetime
    notes: int = 0

    @classmethod
    def from_record(cls, record: dict) -> Coverage:
        """Deserialize a record produced by `to_record`."""
        window = DateWindow(
            date.fromisoformat(record["first"]), date.fromisoformat(record["last"])
        )
        return cls(
            window, datetime.fromisoformat(record["loaded_before"]), record["notes"]
        )

    def to_record(self) -> dict:
        """Serialize the coverage to a JSON-compatible dict."""
        return {
            "first": self.window.first.isoformat(),
            "last": self.window.last.isoformat(),
            "loaded_before": self.loaded_before.isoformat(),
            "notes": self.notes,
        }

    def includes_row(self) -> Column:
        """Return a predicate for feed rows in the window that were loaded before the watermark."""
        is_before_watermark = F.col("load_dttm") < timestamp_literal(self.loaded_before)
        return self.window.contains("day") & is_before_watermark

    def follows(self, previous: Coverage) -> bool:
        """Return whether the window, watermark and change log offset are at or past `previous`."""
        return (
            self.window.first >= previous.window.first
            and self.window.last >= previous.window.last
            and self.loaded_before >= previous.loaded_before
            and self.notes >= previous.notes
        )


def run_incremental_link(
    spark: SparkSession,
    settings: Settings,
    destination: str,
    state_dir: str,
    window: DateWindow,
    loaded_before: datetime,
    change_log: ChangedDays | None = None,
) -> DataFrame:
    """Link tickets over `window`, reading only the feed rows that previous runs did not cover.

    The result matches a full run over the window's rows with `load_dttm` before `loaded_before`.
    All of those rows must have arrived before the run; later rows are picked up by the next run.
    Jobs that modify stored feed rows must record the affected days in `change_log`.

    Returns:
        The destination's partition for the window's last day.
    """
    data = TicketData.from_catalog(spark, settings, required=LINK_SOURCES)
    coverage = Coverage(window, loaded_before, change_log.count() if change_log else 0)
    checkpoints = Folder(spark, f"{state_dir}/runs")
    completed_runs = checkpoints.names()
    previous = (
        Coverage.from_record(checkpoints.read(completed_runs[-1]))
        if completed_runs
        else None
    )
    if previous and not coverage.follows(previous):
        raise ValueError(
            f"the state in {state_dir} has moved past this run: {previous}"
        )

    relations = open_relations(spark, destination)
    if coverage == previous:
        return relations.read([window.last.isoformat()])

    state = LinkState(spark, state_dir, data, run=len(completed_runs))
    state.advance(
        previous,
        coverage,
        change_log.since(previous.notes) if change_log and previous else [],
    )
    written_df = publish_links(state.links(), window, relations, settings.source)
    checkpoints.write(f"{len(completed_runs):08d}", coverage.to_record())
    return written_df


def select_incremental_rows(
    feeds: DataFrame,
    previous: Coverage,
    coverage: Coverage,
    changed_days: Sequence[date] = (),
) -> DataFrame:
    """Return the rows in `coverage` that are new since `previous` or fall on `changed_days`.

    New and changed days are read in full by one scan, which uses partition pruning. Late-arriving
    rows for all other days are read by a second scan, whose `load_dttm` filter lets ORC skip older
    files. Combining the predicates with OR would defeat both optimizations.
    """
    needs_full_read = (F.col("day") > date_literal(previous.window.last)) | _is_day_in(
        changed_days
    )
    is_late = F.col("load_dttm") >= timestamp_literal(previous.loaded_before)
    covered_rows = feeds.where(coverage.includes_row())
    return covered_rows.where(needs_full_read).union(
        covered_rows.where(~needs_full_read & is_late)
    )


class LinkState:
    """Persisted events and their monthly summaries."""

    def __init__(self, spark: SparkSession, state_dir: str, data: TicketData, run: int):
        self.moments = PartitionedTable.open(
            spark, f"{state_dir}/moments", MOMENTS, "month"
        )
        self.summaries = PartitionedTable.open(
            spark, f"{state_dir}/summaries", MONTHS, "month"
        )
        self._data = data
        self._run = run
        digest = data.pairings.agg(
            F.bit_xor(F.xxhash64(*data.pairings.columns))
        ).first()[0]
        self._map_digest = F.lit(digest or 0).cast("bigint")

    def advance(
        self,
        previous: Coverage | None,
        coverage: Coverage,
        changed_days: Sequence[date],
    ) -> None:
        """Ingest the newly covered rows and update the summaries to match `coverage`."""
        feeds = self._data.feeds
        if previous is None:
            initial_events = self._as_moments(feeds.where(coverage.includes_row()))
            self.moments.replace_partitions(
                initial_events, covering=self.moments.partitions()
            )
            stale_months = self.moments.partitions() | self.summaries.partitions()
        else:
            new_events = self._as_moments(
                select_incremental_rows(feeds, previous, coverage, changed_days)
            )
            new_events = materialize(new_events, "new-rows")
            self._take_in(new_events, changed_days)
            stale_summaries = self.summaries.read().where(
                ~coverage.window.contains("first_day")
                | (F.col("map_digest") != self._map_digest)
            )
            stale_months = self.moments.partitions() - self.summaries.partitions()
            changed_months = new_events.select("month").union(
                stale_summaries.select("month")
            )
            stale_months.update(collect_partitions(changed_months, "month"))
        self.summaries.replace_partitions(
            self._summarize(stale_months, coverage.window), covering=stale_months
        )
        self.moments.drop_partitions(
            self.moments.partitions() - self.summaries.partitions()
        )
        log.info("summarized the months %s", ", ".join(sorted(stale_months)))

    def links(self) -> DataFrame:
        """Compute ticket links from all stored summaries."""
        return link_from_summaries(self.summaries.read(), self._data)

    def _as_moments(self, feed_rows: DataFrame) -> DataFrame:
        month = month_start(F.coalesce(F.col("moment").cast("date"), "day"))
        valid_rows = feed_rows.where(all_not_null("ticket_num"))
        return valid_rows.withColumns({"run": F.lit(self._run), "month": month}).select(
            *MOMENTS.names
        )

    def _take_in(self, new_events: DataFrame, changed_days: Sequence[date]) -> None:
        """Delete the stored rows for `changed_days`, then append `new_events` idempotently.

        A month's summaries are dropped before its rows, so an interrupted run cannot leave stale
        summaries behind.
        """
        is_changed = _is_day_in(changed_days)
        affected_months = (
            collect_partitions(self.moments.read().where(is_changed), "month")
            if changed_days
            else []
        )
        if affected_months:
            self.summaries.drop_partitions(affected_months)
            self.moments.rewrite_partitions(
                self.moments.read(affected_months).where(~is_changed), affected_months
            )
        prior_attempt_events = self.moments.read().where(F.col("run") == self._run)
        self.moments.append(
            join_null_safe(new_events, prior_attempt_events, MOMENTS.names, "left_anti")
        )

    def _summarize(self, months: list[Partition], window: DateWindow) -> DataFrame:
        """Aggregate to one row per ticket and month, plus one per surface type name in use.

        Surface passes missing from the type mapping are aggregated with a null type. They never
        link, but they keep their month in the state in case the mapping changes.
        """
        events = self.moments.read(months).where(window.contains("day"))
        passes = events.where(on_surface()).drop("ticket_type_id")
        typed_passes = passes.join(self._data.pairings, "public_ticket_type_nm", "left")
        group_keys = ["month", "feed", *SUBWAY_TICKET_KEY]
        type_name_col = "public_ticket_type_nm"
        return (
            group_by_timestamp_or_label(
                events.where(on_subway()).unionByName(typed_passes),
                group_keys,
                type_name_col,
            )
            .agg(F.min("day").alias("first_day"))
            .groupBy(*group_keys, type_name_col)
            .agg(
                *timestamp_stat_exprs(F.count("moment")),
                F.min("first_day").alias("first_day"),
            )
            .withColumn("map_digest", self._map_digest)
        )


def _is_day_in(days: Sequence[date]) -> Column:
    return F.col("day").isin([date_literal(day) for day in days])
