"""Test ticket linking rules on small inputs, and the variants that cannot be expressed in SQL."""

import re
import unicodedata
from collections import defaultdict
from datetime import date

import pytest

from tapweave import DateWindow, TicketData, link_tickets
from tapweave.plans.queries import (
    ticket_link,
    ticket_link_approx,
    ticket_link_fuzzy_names,
)
from tapweave.plans.windows import MAX_WINDOWS, link_by_window
from tapweave.schemas import LINK_METRICS, LINK_KEY
from tests.comparison import assert_rows_equal, sample_dir, fetch_sql_rows
from tests.rows import (
    goods,
    make_type_mapping,
    make_subway_passage,
    make_surface_pass,
    make_ticket_data,
)

MARCH = [None, *(date(2025, 3, day) for day in range(1, 32))]


def test_every_link_row_has_ticket_level_metrics(spark):
    data = make_ticket_data(
        spark,
        subway_passages=[make_subway_passage(1, "2025-03-02 08:00")] * 2
        + [make_subway_passage(1, "2025-03-04 08:00")],
        surface_passes=[
            make_surface_pass(1, "2025-03-01 09:00"),
            make_surface_pass(1, "2025-03-01 09:00", ticket_type="Tram"),
            make_surface_pass(1, "2025-03-09 09:00", ticket_type="Tram"),
            make_surface_pass(1, "2025-03-30 09:00", ticket_type="tram"),
        ],
        ticket_goods=[goods(1, "Basic"), goods(1, "Basic"), goods(1, None)],
        ticket_type_map=[
            make_type_mapping(1, name)
            for name in ("Day", "Day", "Tram", "Unused", None)
        ],
    )
    assert_rows_equal(
        link_tickets(data),
        [
            ("a", 1, 1, subway_name, surface_name, MARCH[1], MARCH[9], 4)
            for subway_name in ("Basic", None)
            for surface_name in ("Day", "Tram")
        ],
    )


def test_allows_null_chips_and_timestamps_but_excludes_null_tickets_and_expired_versions(
    spark,
):
    event_time = "2025-03-02 08:00"
    data = make_ticket_data(
        spark,
        subway_passages=[
            make_subway_passage(1, event_time, hash_ticket_uid=None),
            make_subway_passage(2, None),
            make_subway_passage(None, event_time),
            make_subway_passage(3, event_time, gd_id=2),
            make_subway_passage(4, event_time, gd_id=3),
            make_subway_passage(5, event_time),
        ],
        surface_passes=[
            make_surface_pass(ticket_num, None) for ticket_num in (1, 2, None, 3, 4, 6)
        ],
        ticket_goods=[
            goods(1, "Basic"),
            goods(2, "Old", day=MARCH[31]),
            goods(3, "Plus"),
        ],
        ticket_type_map=[
            make_type_mapping(1, "Day"),
            make_type_mapping(2, "Day"),
            make_type_mapping(3, "Day", day=MARCH[31]),
        ],
    )
    assert_rows_equal(
        link_tickets(data),
        [
            (None, 1, 1, "Basic", "Day", MARCH[2], MARCH[2], 1),
            ("a", 2, 1, "Basic", "Day", None, None, 0),
        ],
    )


def test_window_filters_by_service_day_with_inclusive_bounds(spark):
    data = make_ticket_data(
        spark,
        subway_passages=[
            *(make_subway_passage(1, f"2025-03-0{day} 08:00") for day in (1, 2, 4, 5)),
            make_subway_passage(1, "2025-03-05 00:10", day=MARCH[4]),
            make_subway_passage(1, "2025-03-03 08:00", day=None),
        ],
        surface_passes=[make_surface_pass(1, "2025-03-03 09:00")],
    )
    links_df = link_tickets(data.within(DateWindow(MARCH[2], MARCH[4])))
    assert_rows_equal(links_df.select(*LINK_METRICS), [(MARCH[2], MARCH[5], 4)])


def test_current_version_sentinel_date_is_configurable(spark):
    sentinel_date = date(2999, 1, 1)
    data = make_ticket_data(
        spark,
        subway_passages=[make_subway_passage(1, None)],
        surface_passes=[make_surface_pass(1, None)],
        ticket_goods=[goods(1, "Basic"), goods(1, "Marked", day=sentinel_date)],
        ticket_type_map=[make_type_mapping(1, "Day", day=sentinel_date)],
    )
    links_df = link_tickets(TicketData(data.table, current_version=sentinel_date))
    assert_rows_equal(links_df.select("subway_ticket_type_nm"), [("Marked",)])


def test_accepts_sources_with_string_dates_ltz_timestamps_and_only_required_columns(
    spark,
):
    current_version_expr = "'9999-12-31' AS day"
    columns = {
        "subway_passages": """'a' AS hash_ticket_uid, 1 AS crd_no, 1 AS gd_id,
            DATE '2025-03-02' AS psg_date, '2025-3-2' AS day""",
        "surface_passes": """1L AS ticket_code, 'Day' AS ticket_type,
            TIMESTAMP_LTZ '2025-03-09 23:30' AS pass_datetime, '2025-03-09' AS day""",
        "ticket_goods": f"1 AS gd_id, 'Basic' AS name, {current_version_expr}",
        "ticket_type_map": f"1 AS subway_ticket_type_id, 'Day' AS public_ticket_type_nm, {current_version_expr}",
    }
    data = TicketData(lambda alias: spark.sql(f"SELECT {columns[alias]}"))
    links_df = link_tickets(data.within(DateWindow.year(2025)))
    assert_rows_equal(links_df, [("a", 1, 1, "Basic", "Day", MARCH[2], MARCH[9], 2)])


def test_link_by_window_matches_separate_runs(odd_data):
    windows = [
        DateWindow.year(2025),
        DateWindow(MARCH[1], MARCH[9]),
        DateWindow.year(2030),
    ]
    expected = [
        (*link, window.first, window.last, index)
        for index, window in enumerate(windows)
        for link in link_tickets(odd_data.within(window)).collect()
    ]
    assert_rows_equal(link_by_window(odd_data, windows), expected)
    with pytest.raises(ValueError, match="windows"):
        link_by_window(odd_data, windows[:1] * (MAX_WINDOWS + 1))


def test_fuzzy_name_link_matches_brute_force(spark, odd_dir):
    def normalize_name(name: str) -> str:
        return re.sub(" +", " ", unicodedata.normalize("NFKC", name).lower()).strip(" ")

    pairs = fetch_sql_rows(
        odd_dir,
        """SELECT DISTINCT s.hash_ticket_uid, s.crd_no, s.gd_id, g.name, m.public_ticket_type_nm,
               p.ticket_type, s.psg_date, p.pass_datetime
           FROM subway_passages s
           JOIN ticket_goods g ON g.gd_id = s.gd_id AND year(g.day) = 9999
           JOIN ticket_type_map m ON m.subway_ticket_type_id = s.gd_id AND year(m.day) = 9999
           JOIN surface_passes p ON p.ticket_code = s.crd_no
           WHERE year(s.day) = 2025 AND year(p.day) = 2025
               AND p.ticket_type IS NOT NULL AND m.public_ticket_type_nm IS NOT NULL""",
    )
    names_by_link = defaultdict(set)
    rides_by_ticket = defaultdict(set)
    for pair in pairs:
        if normalize_name(pair[4]) == normalize_name(pair[5]):
            names_by_link[pair[:5]].add(pair[5])
            rides_by_ticket[pair[:3]].update(
                ride for ride in enumerate(pair[6:]) if ride[1]
            )
    expected = []
    for key, matched_names in names_by_link.items():
        dates = [event_time.date() for _, event_time in rides_by_ticket[key[:3]]]
        date_range = (min(dates, default=None), max(dates, default=None))
        expected.append((*key, *date_range, len(dates), key[4] not in matched_names))
    assert any(row[-1] for row in expected)
    assert_rows_equal(ticket_link_fuzzy_names(spark, odd_dir), expected)


def test_approx_link_has_counts_within_tolerance_and_exact_keys_and_dates(
    spark, odd_dir
):
    num_exact_cols = len(LINK_KEY) + 2
    for data_dir in (odd_dir, sample_dir("sf0.01")):
        exact = {
            row[:num_exact_cols]: row.relation_cnt
            for row in ticket_link(spark, data_dir).collect()
        }
        estimates = {
            row[:num_exact_cols]: row[-1]
            for row in ticket_link_approx(spark, data_dir).collect()
        }
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)
