"""The range of service days that a job covers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.functions.dates import DATE_PATTERN, date_literal

# The default window starts 365 days before the run date and ends the day before it.
DEFAULT_START_LOOKBACK_DAYS = 365
DEFAULT_END_LOOKBACK_DAYS = 1


def as_date(value: date | str, arg_name: str) -> date:
    """Convert `value` to a date, allowing unpadded months and days. Errors include `arg_name`."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    error_message = f"{arg_name} must be a year-month-day date, got {value!r}"
    if not re.fullmatch(DATE_PATTERN, str(value)):
        raise ValueError(error_message)
    try:
        return date(*map(int, value.split("-")))
    except ValueError as error:
        raise ValueError(error_message) from error


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the window ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def for_run(
        cls,
        run_date: date | str | None = None,
        date_from: date | str | None = None,
        date_to: date | str | None = None,
    ) -> DateWindow:
        """Build the window for `run_date` (today if omitted). Each bound defaults independently."""
        reference_date = (
            date.today() if run_date is None else as_date(run_date, "run_date")
        )
        if date_from is None:
            date_from = reference_date - timedelta(DEFAULT_START_LOOKBACK_DAYS)
        if date_to is None:
            date_to = reference_date - timedelta(DEFAULT_END_LOOKBACK_DAYS)
        return cls(as_date(date_from, "date_from"), as_date(date_to, "date_to"))

    @classmethod
    def ending(
        cls, end_date: date, days: int = DEFAULT_START_LOOKBACK_DAYS
    ) -> DateWindow:
        """Build a window of `days` days ending on `end_date`, inclusive."""
        return cls(end_date - timedelta(days - 1), end_date)

    @classmethod
    def year(cls, year: int) -> DateWindow:
        """Build a window covering one calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    def days(self) -> list[date]:
        """Return all dates in the window in ascending order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def calendar(self, spark: SparkSession, column: str = "day") -> DataFrame:
        """Return a date spine for the window, so that reports can include days with no data."""
        days = F.sequence(date_literal(self.first), date_literal(self.last))
        return spark.tvf.explode(days).toDF(column)

    def reaching_back(self, days: int) -> DateWindow:
        """Return a window with the same end date that starts `days` days earlier."""
        return DateWindow(self.first - timedelta(days), self.last)

    def shifted(self, days: int) -> DateWindow:
        """Return a window of the same length, shifted forward by `days` days."""
        return DateWindow(self.first + timedelta(days), self.last + timedelta(days))

    def contains(self, column: str = "day") -> Column:
        """Test whether `column`, compared as a date, is in the window. Allows partition pruning."""
        return F.col(column).between(date_literal(self.first), date_literal(self.last))
