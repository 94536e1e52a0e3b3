"""Test column expressions against Python's date and string handling. All inputs are synthetic."""

import hashlib
import re
import unicodedata
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapweave.functions import dates, text
from tests.odd_tables import DATE_STRINGS, MISSPELT_NAMES, NAMES


def evaluate_expression(
    spark, expression: Column, values: list, data_type: str = "string"
) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def parse_date_strict(value: str | None) -> date | None:
    if value is None or not re.fullmatch(dates.DATE_PATTERN, value):
        return None
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except ValueError:
        return None


def test_parse_date_accepts_only_valid_year_month_day_strings(spark):
    grid = [
        f"{y}-{m}-{d}"
        for y in ("1582", "1900", "2000")
        for m in range(14)
        for d in range(33)
    ]
    values = [*DATE_STRINGS, *grid, "10000-01-01", "2025-01", "2025-01- 5", None]
    parsed = evaluate_expression(spark, dates.parse_date(F.col("value")), values)
    assert parsed == [parse_date_strict(value) for value in values]


def test_iso_weekday_uses_date_prefix(spark):
    values = [
        "2025-03-02 08:15:00",
        "2025-3-2",
        "2025-03-03T00",
        "2025-3-2 8:15",
        "",
        None,
    ]
    weekdays = evaluate_expression(
        spark, dates.iso_weekday_of_text(F.col("value")), values
    )
    assert weekdays == [7, 7, 1, None, None, None]


def test_timestamp_functions_ignore_daylight_saving(spark):
    dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    dst_overlap = datetime(2025, 11, 2, 1, 59)
    timestamps = [dst_gap, dst_overlap, datetime(1969, 1, 1)]
    micros = dates.elapsed_units(F.col("value"), dates.MICROSECOND)
    expression = F.array(dates.timestamp_from_micros(micros), dates.hour_start("value"))
    assert evaluate_expression(spark, expression, timestamps, "timestamp_ntz") == [
        [timestamp, timestamp.replace(minute=0, microsecond=0)]
        for timestamp in timestamps
    ]
    assert evaluate_expression(spark, micros, timestamps, "timestamp_ntz") == [
        (timestamp - datetime.min) // timedelta(microseconds=1)
        for timestamp in timestamps
    ]


def test_parse_number_accepts_only_ascii_digits(spark):
    values = ["007", "9" * 18, "9" * 19, "-1", " 1", "1\n", "1e3", "١٢", "", None]
    numbers = evaluate_expression(spark, text.parse_number(F.col("value")), values)
    assert numbers == [7, 10**18 - 1, *[None] * 8]


def test_normalize_name_standardizes_case_spacing_and_unicode_form(spark):
    names = [*NAMES, *MISSPELT_NAMES, "ЛАЗУРНЫЙ  3", "ﬂexi", "İ", "ΟΔΟΣ", "a\tb "]
    expected = [
        re.sub(" +", " ", unicodedata.normalize("NFKC", name).lower()).strip(" ")
        for name in names
    ]
    assert evaluate_expression(
        spark, text.normalize_name(F.col("value")), [*names, None]
    ) == [*expected, None]


def test_pseudonymize_returns_salted_hash(spark):
    hashes = evaluate_expression(
        spark, text.pseudonymize(F.col("value"), "sél"), [-12, None], "bigint"
    )
    assert hashes == [hashlib.sha256("sél:-12".encode()).hexdigest(), None]
