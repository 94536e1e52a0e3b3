"""Tests for the output, validation and recovery of nightly, backfill, refresh, incremental jobs."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tapweave import DateWindow, Settings, TicketData, link_tickets
from tapweave.folders import Folder
from tapweave.functions.dates import timestamp_literal
from tapweave.jobs.backfill import run_backfill
from tapweave.jobs.incremental import (
    Coverage,
    run_incremental_link,
    select_incremental_rows,
)
from tapweave.jobs.link_run import run_link
from tapweave.jobs.queries import ticket_link_incremental
from tapweave.jobs.refresh import refresh_stale_partitions
from tapweave.loads.uploads import merge_uploads
from tapweave.relations.table import open_relations
from tapweave.schemas import FEED_TABLES, LINK_METRICS, LINK_KEY, LINK_SOURCES
from tapweave.sinks.changed_days import ChangedDays
from tapweave.sinks.table import PartitionedTable
from tapweave.sources.catalog import folder_as_catalog
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    read_reference_sql,
    count_scanned_rows,
)
from tests.rows import (
    goods,
    make_type_mapping,
    make_subway_passage,
    make_surface_pass,
    table,
)
from tests.stops import stopping_in

LINK_COLUMNS = [*LINK_KEY, *LINK_METRICS]


@pytest.fixture
def settings(spark, odd_dir):
    with folder_as_catalog(spark, odd_dir, LINK_SOURCES) as tables:
        yield Settings(tables=tables)


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "relations")


def test_run_without_links_clears_its_partition(spark, settings, destination):
    relations = open_relations(spark, destination)
    existing_rows = [{"day": "2025-06-30"}, {"day": "2025-6-30"}]
    relations.append(table(spark, "ticket_relations", existing_rows))
    run_link(spark, settings, destination, date_from="2025-6-1", date_to="2025-6-30")
    assert_rows_equal(relations.read().select("day"), [("2025-6-30",)])


def test_invalid_arguments_and_missing_tables_fail_before_writing(
    spark, settings, tmp_path
):
    destination = str(tmp_path / "relations")
    with pytest.raises(ValueError, match="date_from"):
        run_link(spark, settings, destination, date_from="2025-13-01")
    with pytest.raises(ValueError, match="before it starts"):
        run_link(spark, settings, destination, date_from="2025-2-2", date_to="2025-2-1")
    bad_settings = replace(
        settings, tables={**settings.tables, "ticket_goods": "no_such_goods"}
    )
    with pytest.raises(LookupError, match="no_such_goods"):
        run_link(spark, bad_settings, destination)
    assert not list(tmp_path.iterdir())


def test_backfill_resumes_from_unfinished_days(spark, settings, odd_dir, tmp_path):
    destination = str(tmp_path / "relations")
    args = (destination, "2026-01-01", "2026-01-07", str(tmp_path / "progress"))
    with stopping_in(
        PartitionedTable, "replace_partitions", after_calls=1, finished=True
    ):
        run_backfill(spark, settings, *args, days_per_pass=4)
    mtimes = get_file_mtimes(f"{destination}/day=2026-01-04")
    result_df = run_backfill(spark, settings, *args)
    assert mtimes and get_file_mtimes(f"{destination}/day=2026-01-04") == mtimes
    columns = [*LINK_COLUMNS, "period_from_dt", "period_to_dt", "day"]
    assert_matches_sql(
        result_df.select(columns),
        odd_dir,
        read_reference_sql("jobs", "ticket_link_backfill"),
    )


def test_backfill_rejects_checkpoint_of_another_table(
    spark, settings, destination, tmp_path
):
    progress = Folder(spark, str(tmp_path / "progress"))
    progress.write("2026-01-01", {"destination": str(tmp_path / "elsewhere")})
    with pytest.raises(ValueError, match="another table"):
        run_backfill(
            spark, settings, destination, "2026-01-01", "2026-01-02", progress.location
        )


def test_refresh_recomputes_only_stale_partitions(
    spark, settings, odd_data, destination
):
    def make_relation(day: str, window: DateWindow, written_at: datetime) -> dict:
        period = {"period_from_dt": window.first, "period_to_dt": window.last}
        return {"day": day, "process_dttm": written_at, **period}

    march = DateWindow.ending(date(2025, 3, 9), 9)
    december = DateWindow.ending(date(2024, 12, 11))
    rows = [
        make_relation("2025-3-9", march, datetime(2025, 3, 10)),
        make_relation("2024-12-11", december, datetime(2025, 6, 1)),
    ]
    open_relations(spark, destination).append(table(spark, "ticket_relations", rows))
    december_mtimes = get_file_mtimes(f"{destination}/day=2024-12-11")
    with stopping_in(PartitionedTable, "_overwrite"):
        refresh_stale_partitions(spark, settings, destination)
    result_df = refresh_stale_partitions(spark, settings, destination)
    expected = link_tickets(odd_data.within(march)).collect()
    assert_rows_equal(
        result_df.where(F.col("day") == "2025-3-9").select(LINK_COLUMNS), expected
    )
    assert (
        december_mtimes
        and get_file_mtimes(f"{destination}/day=2024-12-11") == december_mtimes
    )

    all_mtimes = get_file_mtimes(destination)
    refresh_stale_partitions(spark, settings, destination)
    assert get_file_mtimes(destination) == all_mtimes


def test_incremental_run_handles_failure_and_type_map_change(
    spark, settings, odd_data, tmp_path
):
    def run_incremental(run_settings: Settings, window: DateWindow, cutoff: datetime):
        paths = (str(tmp_path / "relations"), str(tmp_path / "state"))
        return run_incremental_link(spark, run_settings, *paths, window, cutoff).select(
            LINK_COLUMNS
        )

    def run_full(data, window: DateWindow, cutoff: datetime):
        loaded = data.where(F.col("load_dttm") < timestamp_literal(cutoff))
        return link_tickets(loaded.within(window)).collect()

    first_run = (DateWindow.ending(date(2025, 12, 24)), datetime(2025, 12, 25))
    second_run = (DateWindow.ending(date(2026, 1, 3)), datetime(2026, 1, 10))
    assert_rows_equal(
        run_incremental(settings, *first_run), run_full(odd_data, *first_run)
    )

    new_map_df = table(
        spark,
        "ticket_type_map",
        [make_type_mapping(2, "Ferry"), make_type_mapping(3, "Day")],
    )
    new_map_df.createOrReplaceTempView("changed_map")
    is_covered = first_run[0].contains("day") & (
        F.col("load_dttm") < timestamp_literal(first_run[1])
    )
    for alias in FEED_TABLES:
        odd_data.table(alias).where(~is_covered).createOrReplaceTempView(
            f"uncovered_{alias}"
        )
    views = {alias: f"uncovered_{alias}" for alias in FEED_TABLES}
    new_settings = replace(
        settings, tables={**settings.tables, **views, "ticket_type_map": "changed_map"}
    )
    with stopping_in(Folder, "write"):
        run_incremental(new_settings, *second_run)
    state_row_count = spark.read.orc(str(tmp_path / "state" / "moments")).count()
    expected = run_full(
        odd_data.replacing({"ticket_type_map": new_map_df}), *second_run
    )
    for _ in range(2):
        assert_rows_equal(run_incremental(new_settings, *second_run), expected)
    assert (
        spark.read.orc(str(tmp_path / "state" / "moments")).count() == state_row_count
    )
    with pytest.raises(ValueError, match="moved past"):
        run_incremental(settings, *first_run)


def test_incremental_run_scans_only_new_partitions_and_late_arriving_files(
    spark, tmp_path
):
    late_load = {"load_dttm": datetime(2025, 3, 9)}
    batches = [
        [make_subway_passage(n, f"2025-03-0{1 + n % 5} 08:00") for n in range(500)],
        [
            make_subway_passage(1, "2025-03-02 09:00", **late_load),
            make_subway_passage(2, "2025-03-06 09:00"),
        ],
    ]
    for rows in batches:
        table(spark, "subway_passages", rows).write.orc(
            str(tmp_path), "append", partitionBy="day"
        )
    previous = Coverage(DateWindow.ending(date(2025, 3, 5)), datetime(2025, 3, 6))
    current = Coverage(DateWindow.ending(date(2025, 3, 9)), datetime(2025, 3, 10))
    incremental_df = select_incremental_rows(
        spark.read.orc(str(tmp_path)), previous, current
    )
    assert count_scanned_rows(incremental_df) == incremental_df.count() == 2


def test_incremental_run_reprocesses_corrected_days(spark, tmp_path):
    source_rows = {
        "subway_passages": [
            make_subway_passage(number, "2025-02-01 08:00") for number in (1, 2, 3)
        ],
        "surface_passes": [
            make_surface_pass(n, f"2025-0{n}-02 08:00", pass_id=n) for n in (1, 2, 3)
        ],
        "ticket_goods": [goods(1, "Basic")],
        "ticket_type_map": [make_type_mapping(1, "Day")],
    }
    table_names = {}
    for alias, rows in source_rows.items():
        source = PartitionedTable.open(
            spark, str(tmp_path / alias), table(spark, alias, []).schema
        )
        source.append(table(spark, alias, rows))
        table_names[alias] = source.name
    settings = Settings(tables=table_names)
    change_log = ChangedDays(spark, str(tmp_path / "changes"))
    paths = (str(tmp_path / "relations"), str(tmp_path / "state"))
    args = (spark, settings, *paths, DateWindow.year(2025), datetime.max, change_log)
    assert run_incremental_link(*args).count() == 3

    corrected_line = "1,2,Day,2025-04-05 07:00:00,B1,2025-04-05"
    upload = {
        "line_id": 1,
        "line_text": corrected_line,
        "load_dttm": datetime(2026, 2, 1),
    }
    lines_df = table(spark, "surface_upload_lines", [upload])
    merge_uploads(
        lines_df,
        table_names["surface_passes"],
        str(tmp_path / "bad"),
        "one",
        change_log,
    )
    with stopping_in(PartitionedTable, "rewrite_partitions", finished=True):
        run_incremental_link(*args)
    expected = link_tickets(TicketData.from_catalog(spark, settings)).collect()
    assert len(expected) == 2
    assert_rows_equal(run_incremental_link(*args).select(LINK_COLUMNS), expected)
