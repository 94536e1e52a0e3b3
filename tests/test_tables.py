"""Tests for partitioned table writes: affected partitions and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tapweave.schemas import DATE, INT, STRING, layout
from tapweave.sinks.table import PartitionedTable
from tests.comparison import assert_rows_equal, get_file_mtimes
from tests.stops import stopping_in

SCHEMA = layout(key=INT, value=INT, day=STRING)
STORED_ROWS = [
    (1, 10, "a"),
    (2, 20, "a"),
    (3, 30, "2025-1-5"),
    (4, 40, "x=1/ 5%"),
    (5, 50, None),
]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    partitioned_table = PartitionedTable.open(spark, str(tmp_path / "table"), SCHEMA)
    partitioned_table.append(spark.createDataFrame(STORED_ROWS, SCHEMA))
    return partitioned_table


def test_partition_values_round_trip(table):
    assert table.partitions() == {day for _, _, day in STORED_ROWS}
    assert_rows_equal(table.read(["x=1/ 5%", None]), STORED_ROWS[3:])


def test_overwrite_matches_columns_by_name_and_preserves_other_partitions(
    spark, table, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path / "table" / "day=2025-1-5")
    df = spark.createDataFrame(
        [("a", 70, 7), ("b", 80, 8)], "day string, value int, key int"
    )
    table.replace_partitions(df)
    assert_rows_equal(table.read(), [(7, 70, "a"), (8, 80, "b"), *STORED_ROWS[2:]])
    assert any(name.endswith(".orc") for name in mtimes_before)
    assert get_file_mtimes(tmp_path / "table" / "day=2025-1-5") == mtimes_before


def test_append_rejects_mismatched_columns(spark, table):
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.createDataFrame([(1, "a")], "key int, day string"))


def test_emptied_partition_stays_empty_after_reopening_table(spark, table):
    table.replace_partition("a", spark.createDataFrame([], "key int, value int"))
    table.drop_partitions([None])
    reopened_table = PartitionedTable.open(spark, table.location, SCHEMA)
    assert_rows_equal(reopened_table.read(), STORED_ROWS[2:4])
    assert reopened_table.partitions() == {day for _, _, day in STORED_ROWS[2:4]}


def test_failed_computation_preserves_existing_partition(spark, table):
    failing_df = spark.range(2).select(
        F.lit(1).alias("key"), F.raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partition("a", failing_df.toDF("key", "value"))
    assert_rows_equal(table.read(), STORED_ROWS)


def test_interrupted_rewrite_completes_on_reopen(spark, table):
    moved_df = table.read(["a", None]).withColumn("day", F.lit("b"))
    with stopping_in(PartitionedTable, "_overwrite"):
        table.rewrite_partitions(moved_df, covering=["a", None])
    table.drop_partitions(["a"])
    reopened_table = PartitionedTable.open(spark, table.location, SCHEMA)
    expected = [(1, 10, "b"), (2, 20, "b"), (5, 50, "b"), *STORED_ROWS[2:4]]
    assert_rows_equal(reopened_table.read(), expected)

    reopened_table.append(spark.createDataFrame([(6, 60, "b")], SCHEMA))
    assert (
        PartitionedTable.open(spark, table.location, SCHEMA).read().count()
        == len(expected) + 1
    )


def test_append_does_not_commit_orphaned_task_output(spark, table, tmp_path):
    orphaned_task_dir = (
        tmp_path / "table" / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    table.read(["a"]).drop("day").write.orc(str(orphaned_task_dir / "day=a"))
    table.append(spark.createDataFrame([(6, 60, "a")], SCHEMA))
    assert_rows_equal(table.read(), [*STORED_ROWS, (6, 60, "a")])


def test_upsert_and_append_missing_are_idempotent(spark, table):
    upsert_df = spark.createDataFrame(
        [(2, 21, "a"), (None, 0, "a"), (9, 90, "c")], SCHEMA
    )
    append_df = spark.createDataFrame([(1, 11, "a"), (6, 60, None)], SCHEMA)
    for _ in range(2):
        table.upsert(upsert_df, ["key"])
        table.append_missing(append_df, ["key"])
    assert_rows_equal(
        table.read(),
        [STORED_ROWS[0], *STORED_ROWS[2:], *upsert_df.collect(), (6, 60, None)],
    )


def test_catalog_table_requires_matching_partition_column(spark):
    schema = layout(key=INT, day=DATE)
    table = PartitionedTable.open(spark, "dated_keys", schema)
    table.replace_partition("2025-01-05", spark.createDataFrame([(1,)], "key int"))
    assert_rows_equal(spark.table("dated_keys"), [(1, date(2025, 1, 5))])
    with pytest.raises(ValueError, match="partitioned by key"):
        PartitionedTable.open(spark, "dated_keys", schema, partition_by="key")
