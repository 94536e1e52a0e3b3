"""Generate small tables with many edge cases. All values, including invalid ones, are synthetic.

Low-cardinality values produce key collisions, timestamp ties, and time gaps at and near the
thresholds that the jobs apply. Every nullable column contains nulls, and rows are duplicated.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tapweave.schemas import TABLE_SCHEMAS
from tapweave.settings import FAR_FUTURE

TICK = timedelta(microseconds=1)
HOT_TICKET_NUMBER = 100
TICKET_NUMBERS = [101, 102, 110, 111, 200, 1000, -10, 0, 2**63 - 1, *range(300, 340)]
SURFACE_ONLY_TICKET_NUMBERS = [103, 120, 900, 1001, -11, 7, 345]
CHIPS = ["a", "b", "B", "", "é", "😀", "～"]
TYPES = [1, 2, 3, 4, 5, 6, 0]
NAMES = ["Day", "Day tram", "Month", "Café", "", "Ferry"]
MISSPELT_NAMES = ["DAY", " day  tram ", "Café", "Cafe", "Ｍonth", "Day tram", " "]
DAYS = [
    *(date(2024, 12, day) for day in (2, 11, 24, 25, 31)),
    *(date(2025, 1, day) for day in (1, 2, 5, 8, 30, 31)),
    *(date(2025, 3, day) for day in (1, 9, 30)),
    date(2025, 11, 2),
    date(2025, 11, 30),
    *(date(2025, 12, day) for day in (1, 24, 25, 31)),
    *(date(2026, 1, day) for day in (1, 3, 7, 15)),
]
OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 20, 40, 60, 80, 119, 180, 181, 5400, 5460, 10800)
]
DELAYS = [timedelta(hours=h) for h in (0, 1, 1, 1, 24, 71, 72, 200, 1000, -1)]
DATE_STRINGS = [
    *("2025-01-01", "2025-1-5", "2025-03-09", "2025-12-24", "2024-2-29", "0001-01-01"),
    *(
        "9999-12-31",
        "9999-12-31",
        "9999-12-31 ",
        "2025-02-30",
        "0000-01-01",
        "25-01-05",
    ),
    *(
        "+2025-01-05",
        "2025-01-05\n",
        "2025-03-02 08:15:00",
        "2025-3-2 8:15",
        "２025-01-05",
        "",
    ),
]
REMARKS = [
    "",
    " ",
    "NULL",
    'say "hi", then',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    '"',
    "#",
]


class EdgeCaseTableGenerator:
    """Generates random rows for each table from a single seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def subway_passages(self) -> list[tuple]:
        rows = []
        for _ in range(1500):
            ticket_num = self._number(TICKET_NUMBERS)
            ticket_chips = [
                f"chip{ticket_num}",
                f"chip{(ticket_num or 0) + self._random.choice([0, 0, 1])}",
            ]
            chip = self._pick(
                CHIPS if ticket_num in (HOT_TICKET_NUMBER, 101) else ticket_chips,
                nulls=0.2,
            )
            event_time, load_time, day = self._times()
            ticket = (chip, self._pick(["s1", "s2"]), ticket_num, self._pick(TYPES))
            location = (self._pick([1, 1, 2, 10]), self._pick(["", "note"], nulls=0.8))
            rows.append(
                (
                    self._random.randrange(1200),
                    *ticket,
                    event_time,
                    *location,
                    load_time,
                    day,
                )
            )
        return self._with_repeats(rows)

    def surface_passes(self) -> list[tuple]:
        rows = []
        for _ in range(1200):
            ticket = (
                self._number(TICKET_NUMBERS[:-8] + SURFACE_ONLY_TICKET_NUMBERS),
                self._name(),
            )
            event_time, load_time, day = self._times()
            route = self._pick(["B1", "B10", "b2", "", "Т5"])
            rows.append(
                (
                    self._random.randrange(1000),
                    *ticket,
                    event_time,
                    route,
                    load_time,
                    day,
                )
            )
        return self._with_repeats(rows)

    def ticket_goods(self) -> list[tuple]:
        names = ["Basic", "Plus", ""]
        durations = [0, 1, 30, 36500, 36501, -5]
        columns = (TYPES[:-2] + [0], names, durations)
        rows = [(*map(self._pick, columns), *self._validity()) for _ in range(25)]
        return rows + rows[:5]

    def ticket_type_map(self) -> list[tuple]:
        rows = [
            (self._pick(TYPES[1:]), self._pick(NAMES[:-1]), *self._validity())
            for _ in range(35)
        ]
        return rows + rows[:5]

    def ticket_relations(self) -> list[tuple]:
        end_dates = [date(2025, month, 30) for month in (6, 7, 8, 9, 11)]
        edge_case_partitions = ["2025-9-30", "2025-12-1", "2025-02-30", "n/a: 50%", ""]
        rows = []
        for _ in range(500):
            key = [
                self._pick(values)
                for values in (["a"], [100, 101, 5], [1, 2], ["Plus"], NAMES)
            ]
            ride_dates = [
                self._pick(values) for values in ([DAYS[6]] * 9 + DAYS[-1:], DAYS[7:8])
            ]
            counts = (self._pick([3] * 8 + [-1, 9]), self._pick([1, 1, 0, 100, -1]))
            end_date = self._random.choice(end_dates)
            period = (self._pick([date(2025, 1, 2)]), self._pick([end_date]))
            write_time = self._pick(
                [datetime(2025, 1, 9), datetime(2025, 3, 9, 2, 30) + TICK]
            )
            partition = self._random.choice(
                [end_date.isoformat()] * 20 + edge_case_partitions
            )
            rows.append(
                (
                    *key,
                    *ride_dates,
                    None,
                    *counts,
                    self._pick(["X"]),
                    *period,
                    write_time,
                    partition,
                )
            )
        return rows + rows[:30]

    def period_extract(self) -> list[tuple]:
        ticket_nums = [
            "100",
            "0100",
            "101",
            "310",
            "311",
            " 102",
            "-10",
            "1" * 19,
            "1e3",
            "",
            "١٢",
        ]
        columns = (
            ticket_nums,
            NAMES,
            DATE_STRINGS,
            DATE_STRINGS[:5] + DATE_STRINGS[8:],
            REMARKS,
        )
        return [(record_no, *map(self._pick, columns)) for record_no in range(-3, 400)]

    def surface_upload_lines(self) -> list[tuple]:
        timestamps = ["2025-03-09 02:30:00"] * 8 + [
            "",
            "2025-01-01 24:00:00",
            "2025-1-1 00:00:00",
        ]
        header = "pass_id,ticket_code,ticket_type,pass_datetime,route_no,day"
        lines = [None, "", " ", ",,,,,", header]
        for _ in range(400):
            fields = [
                [str(self._random.randrange(900, 1050))] * 9
                + ["007", "", "x", "9" * 19],
                ["100"] * 5 + ["", "-1"],
                ["Day", '"Day"', " Day", "", "Day", "a,b"],
                timestamps + ["0000-01-01 00:00:00", "2025-06-30 23:59:60"],
                ["B1", ""],
                DATE_STRINGS[:4] * 8 + DATE_STRINGS,
            ]
            lines.append(",".join(map(self._random.choice, fields)))
        return [
            (
                line_id,
                f"depot{line_id % 3}.csv",
                line,
                datetime(2026, 2, 3 - line_id % 3),
            )
            for line_id, line in enumerate(lines)
        ]

    def link_reviews(self) -> list[tuple]:
        columns = (
            TICKET_NUMBERS,
            TYPES,
            [0, 1, 1, 7],
            [date(2026, 2, 10), date(2026, 3, 1)],
        )
        return [(review_id, *map(self._pick, columns)) for review_id in range(120)]

    def period_payments(self) -> list[tuple]:
        columns = (range(-3, 420), [0, 1, 999, 2500, -999, -3000, 2**31 - 1], DAYS)
        return [(payment_id, *map(self._pick, columns)) for payment_id in range(800)]

    def _pick(self, values: list, nulls: float = 0.06):
        return None if self._random.random() < nulls else self._random.choice(values)

    def _number(self, ticket_nums: list[int]) -> int | None:
        return (
            HOT_TICKET_NUMBER
            if self._random.random() < 0.4
            else self._pick(ticket_nums)
        )

    def _name(self) -> str | None:
        return self._pick(NAMES * 5 + MISSPELT_NAMES)

    def _times(self) -> tuple:
        """Return an event time (near midnight, a DST change or 06:00), load time and service day."""
        choice = self._random.choice
        day = choice(DAYS)
        midnight = datetime.combine(choice([day] * 12 + DAYS[5:6]), datetime.min.time())
        base_time = midnight + choice(
            [timedelta(0), timedelta(hours=2), timedelta(hours=6)]
        )
        event_time = (
            base_time
            - timedelta(seconds=40)
            + choice(OFFSETS)
            + choice([0, 0, 0, 1]) * TICK
        )
        load_time = event_time + choice(DELAYS) + choice([0, 0, 0, 1]) * TICK
        return (
            self._pick([event_time] * 40 + [datetime(1969, 12, 31, 23)]),
            load_time,
            self._pick([day]),
        )

    def _validity(self) -> tuple:
        return self._pick(DAYS[:14]), self._pick(DAYS[5:] + [FAR_FUTURE] * 20)

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        """Append exact duplicates and redelivered rows that differ only in load time."""
        sampled = self._random.sample(rows, 80)
        redelivered = [
            (*row[:-2], row[-2] + abs(self._random.choice(DELAYS)), row[-1])
            for row in sampled
        ]
        return rows + self._random.sample(rows, 80) + redelivered


def write_table(
    output_dir: Path, alias: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows to a single Parquet file. Values must follow the column order of table `alias`."""
    schema = to_arrow_schema(TABLE_SCHEMAS[alias])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / (file_name or f"{alias}.parquet")
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all edge-case tables to `output_dir` and return its path."""
    generator = EdgeCaseTableGenerator(seed)
    for alias in TABLE_SCHEMAS:
        write_table(output_dir, alias, getattr(generator, alias)())
    return str(output_dir)
