"""Tests that every query with a reference SQL file returns exactly the same rows as that SQL."""

from importlib import import_module
from pathlib import Path

import pytest

import tapweave
from tests.comparison import assert_matches_sql, read_reference_sql, sample_dir

# The corpus operators read other tables and are checked against reference SQL in their own tests.
SQL_FILES = [
    path
    for path in sorted(Path(tapweave.__file__).parent.glob("*/sql/*.sql"))
    if path.parent.parent.name != "llm"
]
parametrize_queries = pytest.mark.parametrize(
    ("package", "name"), [(path.parent.parent.name, path.stem) for path in SQL_FILES]
)

# These queries handle hot ticket numbers separately; the small tables would otherwise have none.
SLICING_QUERIES = [
    ("identity", "missing_uid_recovery"),
    ("identity", "ticket_link_recovered_chips"),
    ("rides", "linked_journeys"),
    ("rides", "linked_ride_timeline"),
    ("rides", "station_pair_trips"),
]


def check(spark, data_dir: str, package: str, name: str) -> None:
    query = getattr(import_module(f"tapweave.{package}.queries"), name)
    assert_matches_sql(
        query(spark, data_dir), data_dir, read_reference_sql(package, name)
    )


@parametrize_queries
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, package, name):
    check(spark, odd_dir, package, name)


@parametrize_queries
def test_query_matches_sql_on_sample_tables(spark, package, name):
    check(spark, sample_dir("sf0.001"), package, name)
