"""Tests for jobs that rewrite the relation table or a table derived from it."""

from datetime import date

import pytest

from tapweave.relations.history import export_latest_links
from tapweave.relations.known_links import upsert_known_links
from tapweave.relations.retention import apply_retention
from tapweave.relations.table import open_relations
from tapweave.schemas import LINK_METRICS
from tapweave.sinks.table import PartitionedTable
from tapweave.sources.csv_files import read_csv
from tests.comparison import assert_rows_equal
from tests.rows import table
from tests.stops import stopping_in

MAY = [None, *(date(2025, 5, day) for day in range(1, 32))]


def link(number: int, min_day: int, max_day: int, count: int) -> dict:
    return {
        "ticket_num": number,
        "min_dt": MAY[min_day],
        "max_dt": MAY[max_day],
        "relation_cnt": count,
    }


def test_retention_normalizes_merges_and_drops_partitions_after_failure(
    spark, tmp_path
):
    days = [
        "2025-8-31",
        "2025-9-30",
        "2025-09-30",
        "2025-10-31",
        "2025-10-31",
        "2025-02-30",
    ]
    relations = open_relations(spark, str(tmp_path / "relations"))
    relations.append(table(spark, "ticket_relations", [{"day": day} for day in days]))
    with stopping_in(PartitionedTable, "drop_partitions"):
        apply_retention(spark, relations.location, keep=2)
    retained_df = apply_retention(spark, relations.location, keep=2)
    assert_rows_equal(
        retained_df.select("day"), [("2025-09-30",), ("2025-10-31",), ("2025-02-30",)]
    )
    assert relations.partitions() == {"2025-09-30", "2025-10-31", "2025-02-30"}
    with pytest.raises(ValueError, match="at least one"):
        apply_retention(spark, relations.location, keep=0)


def test_upsert_extends_date_ranges_and_preserves_links_after_failure(spark, tmp_path):
    target = str(tmp_path / "known")
    existing_rows = [link(1, 5, 9, 7), link(2, 1, 2, 3), link(2, 2, 4, 1)]
    upsert_known_links(table(spark, "ticket_relations", existing_rows), target)
    updates_df = table(spark, "ticket_relations", [link(1, 7, 20, 4), link(3, 0, 0, 0)])
    with stopping_in(PartitionedTable, "_overwrite"):
        upsert_known_links(updates_df, target)
    assert_rows_equal(
        upsert_known_links(updates_df, target).select("ticket_num", *LINK_METRICS),
        [(1, MAY[5], MAY[20], 4), (2, MAY[1], MAY[4], 3), (3, None, None, 0)],
    )


def test_exported_csv_matches_returned_rows(spark, odd_data, tmp_path):
    latest_df = export_latest_links(
        odd_data.table("ticket_relations"), f"{tmp_path}/export"
    )
    csv_df = read_csv(spark, f"{tmp_path}/export")
    typed_df = csv_df.select(
        *(csv_df[name].cast(dtype) for name, dtype in latest_df.dtypes)
    )
    assert_rows_equal(typed_df, latest_df.replace("", None).collect())
