"""Tests for CSV I/O, typed loads and corrections. Malformed lines and records are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tapweave.jobs.csv_preview import run_csv_preview
from tapweave.loads.date_checks import validate_dates
from tapweave.loads.periods import load_period_extract
from tapweave.loads.reload import reload_changed_days
from tapweave.loads.uploads import merge_uploads, store_uploads
from tapweave.schemas import SURFACE_PASSES_SCHEMA
from tapweave.sinks.csv_files import write_csv
from tapweave.sinks.table import PartitionedTable
from tapweave.sources.csv_files import read_csv
from tests.comparison import assert_rows_equal, get_file_mtimes
from tests.rows import make_surface_pass, table
from tests.stops import stopping_in


@pytest.fixture(scope="module")
def extract(odd_data, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("csv") / "extract")
    write_csv(odd_data.table("period_extract").repartition(3), path)
    return path


def as_text(record: tuple) -> tuple:
    return tuple(None if value in ("", None) else str(value) for value in record)


def write_feed_table(spark, base_dir, passes: list[dict]) -> PartitionedTable:
    feed = PartitionedTable.open(spark, str(base_dir / "feed"), SURFACE_PASSES_SCHEMA)
    feed.append(table(spark, "surface_passes", passes))
    return feed


def test_csv_round_trip_preserves_all_characters(spark, odd_data, extract):
    records_df = read_csv(spark, extract)
    assert {dtype for _, dtype in records_df.dtypes} == {"string"}
    assert_rows_equal(
        records_df, map(as_text, odd_data.table("period_extract").collect())
    )


def test_read_csv_preserves_embedded_newlines_in_crlf_file(spark, tmp_path):
    (tmp_path / "extract.csv").write_bytes(b'a,b\r\n"x\r\ny","x\ny"\r\n1,2\r\n')
    records_df = read_csv(spark, str(tmp_path), ["b"], record_end="\r\n")
    assert_rows_equal(records_df, [("x\r\ny", "x\ny"), ("1", "2")])


def test_loads_preserve_dates_in_gregorian_cutover_gap(spark, tmp_path):
    day = date(1582, 10, 10)
    extract = tmp_path / "extract.csv"
    extract.write_text(
        f"record_no,ticket_num,period_from_dt,period_to_dt\n1,7,{day},{day}\n"
    )
    periods_df = load_period_extract(
        spark, str(extract), f"{tmp_path}/a", f"{tmp_path}/b", "one"
    )
    assert_rows_equal(periods_df, [(1, "ok", 7, day, day)])
    records_df = read_csv(spark, str(extract))
    validation = validate_dates(
        records_df, "record_no", ["period_to_dt"], f"{tmp_path}/c"
    )
    assert_rows_equal(validation.valid.select("parsed_dt"), [(day,)])
    lines_df = table(
        spark, "surface_upload_lines", [{"line_text": f"1,,,{day} 08:00:00,,{day}"}]
    )
    passes_df = store_uploads(lines_df, f"{tmp_path}/d", f"{tmp_path}/e", "one")
    assert_rows_equal(
        passes_df.select("pass_datetime", "day"), [(datetime(1582, 10, 10, 8), day)]
    )


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_preview_writes_two_unstarted_periods_and_never_overwrites(
    spark, extract, tmp_path
):
    output_path = str(tmp_path / "preview")
    preview_rows = run_csv_preview(spark, extract, output_path).collect()
    unstarted_rows = [
        row for row in read_csv(spark, extract).collect() if row[3] == "9999-12-31"
    ]
    assert len(set(preview_rows)) == 2 and set(preview_rows) <= set(unstarted_rows)
    mtimes = get_file_mtimes(output_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_csv_preview(spark, extract, output_path)
    assert get_file_mtimes(output_path) == mtimes
    assert run_csv_preview(
        spark, extract, f"{output_path}-none", date(2999, 1, 1)
    ).isEmpty()


def test_period_load_casts_or_quarantines_records_and_is_idempotent(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(
        "record_no,ticket_num,period_from_dt,period_to_dt\n"
        "10,7,2025-01-05,9999-12-31\n"
        "9,007,2025-1-5,9999-12-31\n"
        "3, 7,,\n"
        "4,7,2025-02-30,\n"
        "5,7,2025-02-01,soon\n"
        "6,7,2025-02-02,2025-02-01\n"
    )
    paths = [str(tmp_path / name) for name in ("extract.csv", "sold", "quarantine")]
    for _ in range(2):
        loaded_df = load_period_extract(spark, *paths, load_id="monday")
    errors = {
        10: "duplicate",
        3: "bad_number",
        4: "bad_from",
        5: "bad_to",
        6: "reversed",
    }
    rejected = [
        (record_no, status, None, None, None) for record_no, status in errors.items()
    ]
    assert_rows_equal(
        loaded_df, [(9, "ok", 7, date(2025, 1, 5), date(9999, 12, 31)), *rejected]
    )
    assert spark.read.orc(paths[2]).where(F.col("ticket_num") == " 7").count() == 1


def test_period_load_rejects_extract_missing_required_column(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(
        "record_no,ticket_num,period_from_dt\n1,2,2025-01-01\n"
    )
    paths = [str(tmp_path / name) for name in ("extract.csv", "sold", "quarantine")]
    with pytest.raises(ValueError, match="period_to_dt"):
        load_period_extract(spark, *paths, load_id="monday")


def test_merge_moves_corrected_pass_across_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    passes = [
        make_surface_pass(1, f"2025-03-0{n} 08:00", pass_id=n) for n in (1, 2, 3, 3)
    ]
    feed = write_feed_table(spark, tmp_path, passes)
    mtimes = get_file_mtimes(tmp_path / "feed" / "day=2025-03-03")
    lines = [
        "1,5,Day,,B2,2025-3-9",
        "1,6,,,,2025-3-2",
        "8,7,Day,,,2025-03-04",
        "1,x,,,,2025-3-5",
    ]
    uploads = [
        {"line_id": n, "line_text": line, "load_dttm": datetime(2026, 2, 1)}
        for n, line in enumerate(lines)
    ]
    args = (
        table(spark, "surface_upload_lines", uploads),
        feed.location,
        f"{tmp_path}/bad",
    )
    with stopping_in(PartitionedTable, "drop_partitions"):
        merge_uploads(*args, load_id="february")
    merged_df = merge_uploads(*args, load_id="february")
    assert_rows_equal(
        merged_df.select("pass_id", "ticket_code", "route_no", F.dayofmonth("day")),
        [
            (1, 6, None, 2),
            (2, 1, "B1", 2),
            (3, 1, "B1", 3),
            (3, 1, "B1", 3),
            (8, 7, None, 4),
        ],
    )
    assert "2025-03-01" not in feed.partitions()
    assert get_file_mtimes(tmp_path / "feed" / "day=2025-03-03") == mtimes
    assert_rows_equal(
        spark.read.orc(f"{tmp_path}/bad").select("status"), [("bad_ticket_code",)]
    )


def test_reload_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    old_rows = [make_surface_pass(1, "2025-03-01 08:00")] * 2 + [
        make_surface_pass(2, "2025-03-02 08:00")
    ] * 2
    late_load = {"load_dttm": datetime(2025, 4, 1)}
    new_rows = [
        make_surface_pass(3, "2025-03-02 09:00", **late_load),
        make_surface_pass(4, None, day=None, **late_load),
    ]
    feed = write_feed_table(spark, tmp_path, old_rows)
    mtimes = get_file_mtimes(tmp_path / "feed" / "day=2025-03-01")
    source_df = table(spark, "surface_passes", old_rows + new_rows)
    reloaded_df = reload_changed_days(source_df, feed.location, datetime(2025, 4, 1))
    assert_rows_equal(reloaded_df.select("ticket_code"), [(1,), (1,), (2,), (3,), (4,)])
    assert get_file_mtimes(tmp_path / "feed" / "day=2025-03-01") == mtimes
