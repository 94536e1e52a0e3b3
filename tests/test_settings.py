"""Tests for date arguments, date windows, settings and scratch storage."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest

from tapweave import DateWindow, Settings
from tapweave.folders import Folder
from tapweave.session import session_options
from tapweave.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
    shared_folder,
)


def test_default_window_is_365_days_before_run_date():
    assert DateWindow.for_run("2026-01-01") == DateWindow(
        date(2025, 1, 1), date(2025, 12, 31)
    )
    assert DateWindow.for_run().last == date.today() - timedelta(1)


def test_window_accepts_single_bound_without_zero_padding():
    assert DateWindow.for_run("2026-01-15", date_from="2025-2-1") == DateWindow(
        date(2025, 2, 1), date(2026, 1, 14)
    )
    assert DateWindow.for_run("2026-01-15", date_to="2025-3-4") == DateWindow(
        date(2025, 1, 15), date(2025, 3, 4)
    )


@pytest.mark.parametrize(
    "text",
    [
        "2025-02-30",
        "25-01-05",
        "2025-01-05 ",
        "2025-01-05\n",
        "0000-01-01",
        "２025-1-1",
        "",
    ],
)
def test_invalid_date_error_includes_argument_name(text):
    with pytest.raises(ValueError, match="date_to must be a year-month-day date"):
        DateWindow.for_run("2026-01-01", date_to=text)


def test_rejects_reversed_window():
    with pytest.raises(ValueError, match="before it starts"):
        DateWindow.for_run(date_from="2025-3-2", date_to="2025-3-1")


def test_window_bounds_are_inclusive():
    week = DateWindow.ending(date(2024, 3, 3), days=7)
    assert week.days()[0] == date(2024, 2, 26) and len(week.days()) == 7
    assert week.shifted(-1) == DateWindow(date(2024, 2, 25), date(2024, 3, 2))


def test_example_settings_are_valid():
    settings = Settings.from_file(
        Path(__file__).parent.parent / "conf" / "settings.example.json"
    )
    assert settings.current_version == date(9999, 12, 31)
    assert settings.table_name("ticket_goods") == "warehouse.ticket_goods"
    assert settings.table_name("link_reviews") == "link_reviews"


@pytest.mark.parametrize("values", [{"sorce": "X"}, {"tables": {"subway": "t"}}])
def test_rejects_unknown_setting(tmp_path, values):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(values))
    with pytest.raises(ValueError, match="unknown"):
        Settings.from_file(path)


def test_session_options_are_restored_after_failure(spark):
    with pytest.raises(ZeroDivisionError):
        with session_options(
            spark, {"spark.sql.shuffle.partitions": "3", "tapweave.extra": "x"}
        ):
            raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("tapweave.extra", None) is None


def test_session_options_do_not_block_other_threads(spark):
    def set_and_read_option() -> str:
        with session_options(spark, {"tapweave.extra": "other"}):
            return spark.conf.get("tapweave.extra")

    with ThreadPoolExecutor(1) as pool, session_options(spark, {"tapweave.extra": "x"}):
        assert pool.submit(set_and_read_option).result(timeout=30) == "other"
        assert spark.conf.get("tapweave.extra") == "x"
    assert spark.conf.get("tapweave.extra", None) is None


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = shared_folder(spark)
    assert spark.conf.get(SHARED_FOLDER_SETTING, folder) == folder
    assert scratch_path(spark, "a") != scratch_path(spark, "a")
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(folder.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        scoped_path = scratch_path(spark, "numbers")
        spark.range(3).write.parquet(scoped_path)
        assert Folder(spark, scoped_path).exists()
    assert not Folder(spark, scoped_path).exists()
    assert unscoped_df.count() == 3
