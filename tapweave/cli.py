"""Command-line interface with one subcommand per job, so that any scheduler can run them."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tapweave.date_window import DateWindow, as_date
from tapweave.jobs.backfill import run_backfill
from tapweave.jobs.csv_preview import run_csv_preview
from tapweave.jobs.incremental import run_incremental_link
from tapweave.jobs.link_run import run_link
from tapweave.jobs.refresh import refresh_stale_partitions
from tapweave.loads.date_checks import validate_dates
from tapweave.loads.periods import DATE_COLUMNS, load_period_extract
from tapweave.loads.reload import reload_changed_days
from tapweave.loads.uploads import merge_uploads, store_uploads
from tapweave.plans.link import link_tickets
from tapweave.relations.history import export_latest_links, publish_link_versions
from tapweave.relations.known_links import TICKET_BUCKET_COUNT, upsert_known_links
from tapweave.relations.rejections import remove_rejected_links
from tapweave.relations.retention import RETAINED_DATE_COUNT, apply_retention
from tapweave.reports import REPORT_NAMES, build_report
from tapweave.rides.ridership import publish_daily_ridership
from tapweave.schemas import FEED_TABLES, TABLE_SCHEMAS
from tapweave.session import start_session
from tapweave.settings import Settings
from tapweave.sharing.copies import publish_pseudonymized, write_ticket_sample
from tapweave.sinks.changed_days import ChangedDays
from tapweave.sinks.csv_files import write_csv
from tapweave.sinks.table import PartitionedTable
from tapweave.sketches.distinct_numbers import (
    estimate_active_tickets,
    store_daily_sketches,
)
from tapweave.sources.catalog import folder_as_catalog
from tapweave.sources.csv_files import read_csv
from tapweave.sources.ticket_data import TicketData
from tapweave.streaming.landing import CsvFilterJob, PassageIngest
from tapweave.streaming.links import FirstLinkNotices, LiveLink
from tapweave.streaming.runner import Pace, stream_feeds
from tapweave.streaming.travel import HourlyTypeLoad, LiveSessions, LiveTransfers
from tapweave.upkeep.compaction import TARGET_FILE_BYTES, compact_days
from tapweave.upkeep.erasure import erase_inactive_tickets
from tapweave.workspace import scratch_scope

log = logging.getLogger(__name__)

FEED_STREAMS = {
    "ingest": PassageIngest,
    "notices": FirstLinkNotices,
    "hourly-load": HourlyTypeLoad,
    "transfers": LiveTransfers,
    "sessions": LiveSessions,
}


class Commands:
    """Subcommand handlers bound to a session and parsed arguments. Docstrings are the help text."""

    def __init__(self, spark: SparkSession, settings: Settings, args: Namespace):
        self.spark = spark
        self.settings = settings
        self.args = args
        self.data = TicketData.from_catalog(spark, settings)

    def link(self) -> None:
        """Link tickets for a date window and write the result to its end-date partition."""
        date_range = {
            "date_from": self.args.window.first,
            "date_to": self.args.window.last,
        }
        links_df = run_link(
            self.spark, self.settings, self.args.destination, **date_range
        )
        log.info("the partition holds %d links", links_df.count())

    def backfill(self) -> None:
        """Backfill missed nightly runs, resuming from saved progress if interrupted."""
        args = self.args
        end_dates = (args.first_end, args.last_end)
        run_backfill(
            self.spark, self.settings, args.destination, *end_dates, args.progress_dir
        )

    def incremental(self) -> None:
        """Advance the link window incrementally, reading only new feed rows."""
        args = self.args
        run_incremental_link(
            self.spark,
            self.settings,
            args.destination,
            args.state_dir,
            args.window,
            args.loaded_before,
            self._changes(),
        )

    def refresh(self) -> None:
        """Recompute relation table partitions made stale by late-arriving feed rows."""
        refresh_stale_partitions(self.spark, self.settings, self.args.destination)

    def preview(self) -> None:
        """Preview a CSV extract by writing two records whose period has not started."""
        csv_settings = (self.settings.current_version, self.settings.csv_record_end)
        run_csv_preview(self.spark, self.args.input, self.args.output, *csv_settings)

    def check_dates(self) -> None:
        """Validate the dates in a CSV extract of sold periods, separating valid from rejected."""
        required_columns = ["record_no", *DATE_COLUMNS]
        records_df = read_csv(
            self.spark, self.args.input, required_columns, self.settings.csv_record_end
        )
        validate_dates(records_df, "record_no", DATE_COLUMNS, self.args.destination)

    def load_periods(self) -> None:
        """Load a CSV extract of sold periods into a typed table, quarantining invalid rows."""
        args = self.args
        locations = (args.input, args.destination, args.quarantine)
        load_period_extract(
            self.spark, *locations, args.load_id, self.settings.csv_record_end
        )

    def load_uploads(self) -> None:
        """Parse late depot uploads into a typed table, quarantining invalid rows."""
        lines_df = self.data.table("surface_upload_lines")
        args = self.args
        store_uploads(lines_df, args.destination, args.quarantine, args.load_id)

    def merge_uploads(self) -> None:
        """Upsert late depot uploads into a day-partitioned surface feed."""
        lines_df = self.data.table("surface_upload_lines")
        args = self.args
        merge_uploads(
            lines_df, args.destination, args.quarantine, args.load_id, self._changes()
        )

    def reload_days(self) -> None:
        """Reload a feed copy's partitions for the days that have new source rows."""
        args = self.args
        reload_changed_days(
            self.data.table(args.feed), args.destination, args.loaded_since
        )

    def compact(self) -> None:
        """Compact small files in a stored feed's day partitions, up to and including the cutoff."""
        feed_table = PartitionedTable.open(
            self.spark, self.args.destination, TABLE_SCHEMAS[self.args.feed]
        )
        compact_days(feed_table, self.args.cutoff, self.args.file_megabytes * 2**20)

    def erase_idle(self) -> None:
        """Delete tickets inactive since the cutoff from the stored feeds and relation table."""
        args = self.args
        erase_inactive_tickets(
            self.spark, args.subway, args.surface, args.destination, args.cutoff
        )

    def remove_rejected(self) -> None:
        """Move links that reviewers marked as false matches from a relation table to quarantine."""
        reviews_df = self.data.table("link_reviews")
        args = self.args
        remove_rejected_links(reviews_df, args.destination, args.quarantine)

    def ridership(self) -> None:
        """Write daily ridership per station and route for a date window."""
        publish_daily_ridership(self._in_window(), self.args.destination)

    def upsert_links(self) -> None:
        """Upsert a date window's links into a persistent table of known links."""
        upsert_known_links(link_tickets(self._in_window()), self.args.destination)

    def versions(self) -> None:
        """Build a versioned history table from the relation table's snapshots."""
        relations_df = self.data.table("ticket_relations")
        publish_link_versions(
            relations_df, self.args.destination, self.settings.current_version
        )

    def retention(self) -> None:
        """Drop expired relation table partitions, repair partition names and remove duplicates."""
        apply_retention(self.spark, self.args.destination, self.args.keep)

    def export(self) -> None:
        """Export the latest state of every link as CSV."""
        export_latest_links(self.data.table("ticket_relations"), self.args.output)

    def pseudonymize(self) -> None:
        """Publish both feeds with salted hashes in place of ticket numbers."""
        salt = Path(self.args.salt_file).read_text(encoding="utf-8").strip()
        publish_pseudonymized(self._in_window(), salt, self.args.output)

    def sample(self) -> None:
        """Sample a fraction of the ticket numbers and write all of their feed rows."""
        write_ticket_sample(
            self.data, self.args.fraction, self.args.seed, self.args.output
        )

    def sketch(self) -> None:
        """Store a window's daily sketches and estimate active tickets from all stored sketches."""
        sketches_df = store_daily_sketches(self._in_window(), self.args.destination)
        estimate_active_tickets(sketches_df).write.parquet(self.args.output)

    def report(self) -> None:
        """Write a report for a date window."""
        report_df = build_report(self.args.name, self.data, self.args.window)
        if self.args.csv:
            write_csv(report_df, self.args.output)
        else:
            report_df.write.parquet(self.args.output)

    def stream(self) -> None:
        """Run a streaming job on the files that arrive in a folder."""
        spark, args = self.spark, self.args
        source_options = {"maxBytesPerTrigger": args.batch_megabytes * 2**20}
        feeds = stream_feeds(spark, self.data, args.input, **source_options)
        if args.name == "csv-filter":
            csv_settings = (self.settings.current_version, self.settings.csv_record_end)
            job = CsvFilterJob(
                spark, args.input, args.folder, *csv_settings, **source_options
            )
        elif args.name == "links":
            job = LiveLink(spark, feeds, args.folder, args.window, args.buckets)
        else:
            job = FEED_STREAMS[args.name](spark, feeds, args.folder)
        job.run(Pace(args.interval, args.state_partitions))

    def _changes(self) -> ChangedDays | None:
        return (
            ChangedDays(self.spark, self.args.changes_dir)
            if self.args.changes_dir
            else None
        )

    def _in_window(self) -> TicketData:
        return self.data.within(self.args.window)


def _date(text: str) -> date:
    try:
        return as_date(text, "it")
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _required_option(description: str, arg_type: Callable[[str], object] = str) -> dict:
    return {"required": True, "type": arg_type, "help": description}


OPTIONS = {
    "run-date": {
        "type": _date,
        "help": "the day that default dates count back from (today)",
    },
    "date-from": {
        "type": _date,
        "help": "first day of the window (365 days before the run)",
    },
    "date-to": {
        "type": _date,
        "help": "last day of the window (the day before the run)",
    },
    "destination": _required_option("catalog name or folder of the table to write"),
    "quarantine": _required_option(
        "catalog name or folder of the table for rejected rows"
    ),
    "input": _required_option("the folder to read"),
    "output": _required_option("a folder to write, which must not exist yet"),
    "first-end": _required_option("last day of the first window", _date),
    "last-end": _required_option("last day of the last window", _date),
    "progress-dir": _required_option("where finished days are recorded"),
    "state-dir": _required_option("where a run keeps what the next one needs"),
    "loaded-before": _required_option(
        "take rows loaded before this time", datetime.fromisoformat
    ),
    "loaded-since": _required_option(
        "rows loaded from this time on are new", datetime.fromisoformat
    ),
    "load-id": _required_option("names this load's partition, which a rerun replaces"),
    "salt-file": _required_option("a local file that holds the secret salt"),
    "fraction": _required_option("the share of ticket numbers to keep", float),
    "folder": _required_option("where the job keeps its tables and checkpoints"),
    "subway": _required_option("catalog name or folder of the stored subway feed"),
    "surface": _required_option("catalog name or folder of the stored surface feed"),
    "cutoff": _required_option("the day that parts old days from recent ones", _date),
    "changes-dir": {
        "help": "where the days are noted on which stored feed rows were altered"
    },
    "file-megabytes": {
        "type": int,
        "default": TARGET_FILE_BYTES // 2**20,
        "help": "target size",
    },
    "buckets": {
        "type": int,
        "default": TICKET_BUCKET_COUNT,
        "help": "partitions of the live link",
    },
    "feed": {"required": True, "choices": FEED_TABLES},
    "keep": {
        "type": int,
        "default": RETAINED_DATE_COUNT,
        "help": "how many dates to keep",
    },
    "seed": {"type": int, "default": 1, "help": "another seed picks other numbers"},
    "csv": {
        "action": "store_true",
        "help": "write CSV with headers instead of Parquet",
    },
    "interval": {
        "help": "time between batches, such as '5 minutes' (work off the files and stop)"
    },
    "batch-megabytes": {
        "type": int,
        "default": 10_240,
        "help": "a longer backlog is split up",
    },
    "state-partitions": {"type": int, "help": "fixed by a job's first start"},
}

WINDOW_OPTIONS = ["run-date", "date-from", "date-to"]
STREAMING_OPTIONS = ["interval", "batch-megabytes", "state-partitions"]
COMMAND_OPTIONS = {
    Commands.link: ["destination", *WINDOW_OPTIONS],
    Commands.backfill: ["destination", "first-end", "last-end", "progress-dir"],
    Commands.incremental: [
        "destination",
        "state-dir",
        "loaded-before",
        "changes-dir",
        *WINDOW_OPTIONS,
    ],
    Commands.refresh: ["destination"],
    Commands.preview: ["input", "output"],
    Commands.check_dates: ["input", "destination"],
    Commands.load_periods: ["input", "destination", "quarantine", "load-id"],
    Commands.load_uploads: ["destination", "quarantine", "load-id"],
    Commands.merge_uploads: ["destination", "quarantine", "load-id", "changes-dir"],
    Commands.reload_days: ["feed", "destination", "loaded-since"],
    Commands.compact: ["feed", "destination", "cutoff", "file-megabytes"],
    Commands.erase_idle: ["subway", "surface", "destination", "cutoff"],
    Commands.remove_rejected: ["destination", "quarantine"],
    Commands.ridership: ["destination", *WINDOW_OPTIONS],
    Commands.upsert_links: ["destination", *WINDOW_OPTIONS],
    Commands.versions: ["destination"],
    Commands.retention: ["destination", "keep"],
    Commands.export: ["output"],
    Commands.pseudonymize: ["salt-file", "output", *WINDOW_OPTIONS],
    Commands.sample: ["fraction", "seed", "output"],
    Commands.sketch: ["destination", "output", *WINDOW_OPTIONS],
    Commands.report: ["output", "csv", *WINDOW_OPTIONS],
    Commands.stream: [
        "input",
        "folder",
        "buckets",
        *STREAMING_OPTIONS,
        *WINDOW_OPTIONS,
    ],
}
COMMAND_NAMES = {
    Commands.report: REPORT_NAMES,
    Commands.stream: ["links", *FEED_STREAMS, "csv-filter"],
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments, rejecting invalid dates and reversed windows before Spark starts."""
    parser = ArgumentParser(
        "tapweave", description="Link subway and surface rides by ticket."
    )
    parser.add_argument(
        "--settings", help="a JSON file with table names and Spark options"
    )
    parser.add_argument(
        "--data-dir", help="read <alias>.parquet from here instead of the catalog"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, options in COMMAND_OPTIONS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if job in COMMAND_NAMES:
            subparser.add_argument("name", choices=COMMAND_NAMES[job])
        for option in options:
            flags = dict.fromkeys([f"--{option}", f"--{option.replace('-', '_')}"])
            subparser.add_argument(*flags, **OPTIONS[option])
    args = parser.parse_args(argv)
    if "run_date" in args:
        try:
            args.window = DateWindow.for_run(
                args.run_date, args.date_from, args.date_to
            )
        except ValueError as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapweave").setLevel(logging.INFO)
    settings = Settings.from_file(args.settings) if args.settings else Settings()
    spark = start_session(f"tapweave {args.command}", settings.spark, args.hive)
    log.info("%s started as %s", args.command, spark.sparkContext.applicationId)
    aliases = TABLE_SCHEMAS if args.data_dir else []
    with scratch_scope(spark), folder_as_catalog(
        spark, args.data_dir, aliases
    ) as views:
        args.job(
            Commands(
                spark, replace(settings, tables={**settings.tables, **views}), args
            )
        )
    log.info("%s finished", args.command)
