"""Tests for name and timestamp repairs, and for reconciling a run's own output.

The misspellings and invalid timestamps are synthetic.
"""

from datetime import date, datetime

from pyspark.sql import functions as F

from tapweave import DateWindow, link_tickets
from tapweave.functions.text import normalize_name
from tapweave.identity.chips import link_with_recovered_chips
from tapweave.plans.link import to_relation_schema, with_period
from tapweave.quality.repairs import link_repaired, name_repairs
from tapweave.relations.reconciliation import reconcile_relations
from tapweave.rides.destinations import station_pair_trips
from tests.comparison import assert_rows_equal
from tests.rows import (
    make_type_mapping,
    make_subway_passage,
    make_surface_pass,
    make_ticket_data,
)

MARCH = [None, *(date(2025, 3, day) for day in range(1, 32))]


def test_name_repair_requires_unique_closest_match(spark):
    names = ["Café 30 days", "Tram A", "Tram B", "Лазурный"]
    repairable = {
        " CAFÉ  30 days": ("Café 30 days", 0),
        "Caf 30 days": ("Café 30 days", 1),
        "Cafe 30 days": ("Café 30 days", 1),
        "Лазурныйй": ("Лазурный", 1),
        "tram a": ("Tram A", 0),
    }
    unchanged = [
        "Café 90 days",
        "Cfe 30 days",
        "Tram C",
        "Tram A",
        "Café 30 day",
        "",
        None,
    ]
    passes = [
        make_surface_pass(1, None, ticket_type=text)
        for text in [*repairable, *unchanged]
    ]
    data = make_ticket_data(
        spark,
        surface_passes=passes * 2,
        ticket_type_map=[
            *(make_type_mapping(type_id, name) for type_id in (1, 2) for name in names),
            make_type_mapping(1, "Café 30 day", day=MARCH[1]),
        ],
    )
    assert_rows_equal(
        name_repairs(data), [(text, *repair, 2) for text, repair in repairable.items()]
    )


def test_repaired_link_includes_misspelled_passes_and_excludes_invalid_timestamps(
    spark,
):
    load_metadata = {"day": MARCH[5], "load_dttm": datetime(2025, 3, 5, 12)}
    data = make_ticket_data(
        spark,
        subway_passages=[
            make_subway_passage(1, "2025-03-02 08:00"),
            make_subway_passage(1, "2000-01-01 00:00", **load_metadata),
            make_subway_passage(2, "2025-03-06 08:00", **load_metadata),
        ],
        surface_passes=[
            make_surface_pass(1, "2025-03-03 09:00"),
            make_surface_pass(1, "2025-03-04 09:00", ticket_type="DAY "),
            make_surface_pass(2, "2025-03-01 09:00", ticket_type="Dy", **load_metadata),
        ],
    )
    type_fields = (1, "Basic", "Day")
    assert_rows_equal(
        link_tickets(data), [("a", 1, *type_fields, date(2000, 1, 1), MARCH[3], 3)]
    )
    assert_rows_equal(
        link_repaired(data),
        [
            ("a", 1, *type_fields, MARCH[2], MARCH[4], 3),
            ("a", 2, *type_fields, MARCH[1], MARCH[1], 1),
        ],
    )


def test_reconciliation_finds_no_mismatches_in_run_output(odd_data):
    year = DateWindow.year(2025)
    relations_df = to_relation_schema(
        with_period(link_tickets(odd_data.within(year)), year)
    )
    result_df = reconcile_relations(
        odd_data.replacing({"ticket_relations": relations_df})
    )
    assert_rows_equal(result_df, [("2025-12-31", relations_df.count(), 0, 0, 0)])


def test_missing_chip_with_null_timestamp_does_not_split_ticket(spark):
    data = make_ticket_data(
        spark,
        subway_passages=[
            make_subway_passage(1, "2025-03-02 08:00"),
            make_subway_passage(1, None, hash_ticket_uid=None),
            make_subway_passage(2, None),
            make_subway_passage(2, "2025-03-02 08:00", hash_ticket_uid=None),
        ],
        surface_passes=[make_surface_pass(number, None) for number in (1, 2)],
    )
    expected = [
        ("a", number, 1, "Basic", "Day", MARCH[2], MARCH[2], 1) for number in (1, 2)
    ]
    assert_rows_equal(link_with_recovered_chips(data), expected)


def test_normalize_name_is_unaffected_by_turkish_locale(spark):
    locale_cls = spark._jvm.java.util.Locale
    original_locale = locale_cls.getDefault()
    locale_cls.setDefault(locale_cls.forLanguageTag("tr-TR"))
    try:
        names_df = spark.createDataFrame(
            [("CITY CAFÉ",), ("City Café",)], "name string"
        )
        assert_rows_equal(
            names_df.select(normalize_name(F.col("name"))), [("city café",)] * 2
        )
    finally:
        locale_cls.setDefault(original_locale)


def test_trips_for_shared_ticket_number_are_counted_separately(spark):
    entries = [
        (1, "01 08:00", 1),
        (1, "01 17:00", 2),
        (2, "01 08:00", 1),
        (2, "01 17:00", 2),
    ]
    entries += [(2, "02 08:00", 1), (2, "02 08:02", 3)]
    rows = [
        make_subway_passage(number, f"2025-03-{ts}", station_id=station)
        for number, ts, station in entries
    ]
    trips_df = station_pair_trips(make_ticket_data(spark, subway_passages=rows))
    assert_rows_equal(
        trips_df, [(1, 2, 1, 0, 1), (2, 1, 0, 1, 1), (1, 3, 0, 0, 1), (3, 1, 0, 0, 1)]
    )
