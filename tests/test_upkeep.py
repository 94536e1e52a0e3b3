"""Tests for compaction, erasure and rejected link removal: scope, idempotency and recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapweave.relations.rejections import remove_rejected_links
from tapweave.rides.ridership import publish_daily_ridership
from tapweave.schemas import TABLE_SCHEMAS
from tapweave.session import session_options
from tapweave.sinks.table import PartitionedTable
from tapweave.upkeep.compaction import compact_days
from tapweave.upkeep.erasure import erase_inactive_tickets
from tests.comparison import assert_rows_equal, get_file_mtimes
from tests.rows import make_subway_passage, make_surface_pass, table, make_ticket_data
from tests.stops import stopping_in


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that opens a table in a folder named after its alias and appends rows."""

    def open_table(alias: str, *batches: list[dict]) -> PartitionedTable:
        partitioned_table = PartitionedTable.open(
            spark, str(tmp_path / alias), TABLE_SCHEMAS[alias]
        )
        for rows in batches:
            partitioned_table.append(table(spark, alias, rows))
        return partitioned_table

    return open_table


def test_compacts_only_fragmented_partitions_up_to_cutoff(stored, tmp_path):
    batch = [
        make_subway_passage(1, f"2025-03-0{n} 08:00", gate_note="") for n in (2, 3)
    ]
    batch.append(make_subway_passage(None, None, day=None))
    feed = stored(
        "subway_passages",
        batch,
        batch,
        [*batch, make_subway_passage(2, "2025-03-01 08:00")],
    )
    rows_before = feed.read().collect()
    cutoff = date(2025, 3, 2)

    def get_other_partition_mtimes() -> dict:
        file_mtimes = get_file_mtimes(tmp_path).items()
        return {
            path: mtime
            for path, mtime in file_mtimes
            if "day=" in path and "03-02" not in path
        }

    mtimes_before = get_other_partition_mtimes()
    with stopping_in(PartitionedTable, "_overwrite"):
        compact_days(feed, cutoff)
    feed.drop_partitions(["2025-03-02"])
    compacted_df = compact_days(stored("subway_passages"), cutoff)
    assert_rows_equal(
        compacted_df,
        [(*row, 1 if row.day and row.day <= cutoff else 3) for row in rows_before],
    )
    assert get_other_partition_mtimes() == mtimes_before
    mtimes_after_compaction = get_file_mtimes(tmp_path)
    compact_days(feed, cutoff)
    assert get_file_mtimes(tmp_path) == mtimes_after_compaction


def test_compaction_splits_large_partition_by_target_file_size(spark, stored):
    feed = stored(
        "subway_passages", *[[make_subway_passage(1, "2025-03-01 08:00")] * 50] * 6
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        compacted_df = compact_days(
            feed, date.max, feed.file_counts().first().bytes // 4 + 1
        )
    assert compacted_df.count() == 300 and 1 < compacted_df.first().day_files <= 4


def test_compaction_handles_empty_table(stored):
    assert compact_days(stored("subway_passages"), date.max).isEmpty()


def test_inactive_tickets_are_fully_erased_after_interrupted_run(
    spark, stored, tmp_path
):
    old_ts = "2025-07-31 08:00"
    older_ts = "2025-07-01 08:00"
    recent_ts = "2025-08-01 08:00"
    passages = [
        make_subway_passage(1, old_ts),
        make_subway_passage(1, older_ts),
        make_subway_passage(None, recent_ts),
    ]
    passages += [
        make_subway_passage(n, old_ts, hash_ticket_uid="idle", crd_serial="idle")
        for n in (2, None)
    ]
    passes = [make_surface_pass(1, recent_ts), make_surface_pass(2, None, day=None)]
    links = [
        {"ticket_num": n, "day": day} for n, day in [(1, "a"), (2, "a"), (None, "b")]
    ]
    table_paths = [
        stored("subway_passages", passages).location,
        stored("surface_passes", passes).location,
        stored("ticket_relations", links).location,
    ]
    mtimes_before = get_file_mtimes(tmp_path / "subway_passages" / "day=2025-07-01")
    with stopping_in(PartitionedTable, "_overwrite", after_calls=1):
        erase_inactive_tickets(spark, *table_paths, date(2025, 8, 1))
    expected = [("subway_passages", n, "a", None) for n in (1, 1, None)]
    expected += [("subway_passages", None, None, None)] * 2 + [
        ("ticket_relations", 1, None, None)
    ]
    expected += [("surface_passes", n, None, None) for n in (1, None)]
    for _ in range(2):
        remaining_df = erase_inactive_tickets(spark, *table_paths, date(2025, 8, 1))
        assert_rows_equal(remaining_df.drop("record_id", "moment", "day"), expected)
    assert (
        get_file_mtimes(tmp_path / "subway_passages" / "day=2025-07-01")
        == mtimes_before
    )
    for file in Path(tmp_path).rglob("part-*"):
        rows = spark.read.format(file.suffix[1:]).load(str(file)).collect()
        assert not {2, "idle"} & {value for row in rows for value in row}


def test_rejected_links_are_quarantined_exactly_once(spark, stored, tmp_path):
    links = [(1, "a"), (1, "a"), (2, "a"), (1, "b"), (2, "c"), (None, "c")]
    rows = [
        {"ticket_num": ticket_num, "ticket_type_id": 1, "day": day}
        for ticket_num, day in links
    ]
    relations = stored("ticket_relations", rows)
    review_date = date(2026, 3, 1)
    verdicts = [
        (1, 1, review_date),
        (1, 0, review_date),
        (1, 1, None),
        (1, None, review_date),
        (None, 0, review_date),
    ]
    reviews = [
        dict(
            zip(
                TABLE_SCHEMAS["link_reviews"].names,
                (review_id, ticket_num, 1, *verdict),
                strict=True,
            )
        )
        for review_id, (ticket_num, *verdict) in enumerate(
            [*verdicts, (2, 0, None), (2, 1, None)]
        )
    ]
    args = (
        table(spark, "link_reviews", reviews),
        relations.location,
        f"{tmp_path}/rejected",
    )
    mtimes_before = get_file_mtimes(tmp_path / "ticket_relations" / "day=c")
    with stopping_in(PartitionedTable, "rewrite_partitions"):
        remove_rejected_links(*args)
    for _ in range(2):
        all_links_df = remove_rejected_links(*args).select(
            "ticket_num", "day", "rejected_by"
        )
        assert_rows_equal(
            all_links_df,
            [
                (ticket_num, day, 1 if ticket_num == 1 else None)
                for ticket_num, day in links
            ],
        )
    assert relations.partitions() == {"a", "c"}
    assert relations.read().where(F.col("ticket_num") == 1).isEmpty()
    assert get_file_mtimes(tmp_path / "ticket_relations" / "day=c") == mtimes_before


def test_republishing_ridership_overwrites_affected_partitions(spark, tmp_path):
    rides = [
        make_subway_passage(1, f"2025-03-0{day} 08:{minute}")
        for day in (1, 2)
        for minute in (10, 20)
    ]
    for batch in (rides[:3], rides[2:]):
        ridership_df = publish_daily_ridership(
            make_ticket_data(spark, subway_passages=batch), str(tmp_path)
        )
    assert_rows_equal(
        ridership_df.select(F.dayofmonth("day"), "rides"), [(1, 2), (2, 2)]
    )
