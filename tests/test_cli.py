"""Test every CLI command end to end, from argument parsing to output files."""

import json
from datetime import date

import pytest

from tapweave import DateWindow
from tapweave.cli import main, parse_arguments
from tapweave.reports import REPORTS_AROUND_WINDOW, build_report
from tapweave.sinks.csv_files import write_csv

# Dummy salt, for tests only.
SALT = "pepper"

COMMAND_LINES = [
    "backfill --destination {out} --first-end 2026-1-1 --last-end 2026-1-2 --progress-dir {side}",
    "incremental --destination {out} --state-dir {side} --loaded-before 2026-01-01 {year}",
    "check-dates --input {csv} --destination {out}",
    "load-uploads --destination {out} --quarantine {side} --load-id 1",
    "load-periods --input {csv} --destination {out} --quarantine {side} --load-id 1",
    "merge-uploads --destination {out} --quarantine {side} --load-id 1 --changes-dir {side}-days",
    "reload-days --feed surface_passes --destination {out} --loaded-since 2026-01-01T00:00",
    "upsert-links --destination {out} {year}",
    "ridership --destination {out} {year}",
    "versions --destination {out}",
    "export --output {out}",
    "preview --input {csv} --output {out}",
    "pseudonymize --salt-file {salt} --output {out} {year}",
    "sample --fraction 0.5 --output {out}",
    "sketch --destination {side} --output {out} {year}",
    "report unlinked-subway --csv --output {out} {year}",
    "stream csv-filter --input {csv} --folder {out}",
    "stream notices --input {landing} --folder {out} --state-partitions 2",
]


@pytest.fixture(scope="module")
def inputs(odd_data, tmp_path_factory) -> dict[str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    write_csv(odd_data.table("period_extract"), str(input_dir / "csv"))
    for alias in ("subway_passages", "surface_passes"):
        odd_data.table(alias).write.parquet(str(input_dir / "landing" / alias))
    (input_dir / "salt").write_text(SALT)
    paths = {name: str(input_dir / name) for name in ("csv", "landing", "salt")}
    return {**paths, "year": "--run-date 2026-01-01"}


def test_date_options_accept_alternate_spellings():
    line = "link --destination t --date_from 2025-3-1 --date-to 2025-11-30"
    assert parse_arguments(line.split()).window == DateWindow(
        date(2025, 3, 1), date(2025, 11, 30)
    )


@pytest.mark.parametrize(
    ("dates", "complaint"),
    [
        ("--date-to 2025-02-30", "--date-to"),
        ("--date-from 2025-2-2 --date-to 2025-2-1", "before"),
    ],
)
def test_rejects_invalid_dates(capsys, dates, complaint):
    with pytest.raises(SystemExit):
        parse_arguments(f"link --destination t {dates}".split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_table_maintenance_commands(spark, odd_data, odd_dir, tmp_path):
    subway, surface, links = (
        tmp_path / name for name in ("subway", "surface", "links")
    )
    lines = [
        f"reload-days --feed subway_passages --destination {subway} --loaded-since 2000-01-01",
        f"link --destination {links} --run-date 2026-01-01",
        f"compact --feed subway_passages --destination {subway} --cutoff 2025-12-31",
        f"remove-rejected --destination {links} --quarantine {tmp_path / 'rejected'}",
        f"erase-idle --subway {subway} --surface {surface} --destination {links} --cutoff 9000-1-1",
    ]
    for line in lines:
        main(["--data-dir", odd_dir, *line.split()])
    ticket_nums = [row.crd_no for row in spark.read.orc(str(subway)).collect()]
    assert ticket_nums == [None] * odd_data.table("subway_passages").distinct().count()


@pytest.mark.parametrize(
    "line", COMMAND_LINES, ids=lambda line: line.partition(" --")[0]
)
def test_command_writes_output(spark, odd_dir, inputs, tmp_path, line):
    arguments = line.format(
        **inputs, out=tmp_path / "out", side=tmp_path / "side"
    ).split()
    main(["--data-dir", odd_dir, *arguments])
    assert any(path.stat().st_size for path in (tmp_path / "out").rglob("part-*"))


@pytest.mark.parametrize("name", REPORTS_AROUND_WINDOW)
def test_reports_reading_outside_date_window_return_rows(odd_data, name):
    assert not build_report(name, odd_data, DateWindow.year(2025)).isEmpty()
