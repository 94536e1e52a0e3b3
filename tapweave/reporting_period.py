"""The reporting period for predefined queries. Jobs and plans take theirs as a parameter."""

from datetime import date

from tapweave.date_window import DateWindow

RUN_DATE = date(2026, 1, 1)
REPORT_YEAR = DateWindow.for_run(RUN_DATE)
