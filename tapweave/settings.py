"""Deployment settings, optionally read from a JSON file."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path

from tapweave.date_window import as_date
from tapweave.schemas import TABLE_SCHEMAS

# The sentinel `day` for current dimension rows, and the default `source` written by link runs.
FAR_FUTURE = date(9999, 12, 31)
DEFAULT_SOURCE = "TEST"


@dataclass(frozen=True)
class Settings:
    """Deployment-specific configuration.

    Attributes:
        current_version: The far-future date that marks current rows and open-ended periods.
        source: The label written to the relation table's `source` column.
        csv_record_end: The line separator for CSV extracts. If omitted, it is detected per
            file, and a CRLF inside a value of a CRLF file is read as LF.
        tables: Catalog table names by alias. Unmapped aliases are used as the table name.
        spark: Spark options for sessions created by the CLI.
    """

    current_version: date = FAR_FUTURE
    source: str = DEFAULT_SOURCE
    csv_record_end: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_aliases := sorted(set(self.tables) - set(TABLE_SCHEMAS)):
            raise ValueError(f"unknown table aliases: {', '.join(unknown_aliases)}")

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Read settings from a JSON object whose keys are the attribute names."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := sorted(
            set(config) - {setting.name for setting in fields(cls)}
        ):
            raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
        if "current_version" in config:
            config["current_version"] = as_date(
                config["current_version"], "current_version"
            )
        return cls(**config)

    def table_name(self, alias: str) -> str:
        """Resolve an alias to its catalog table name."""
        return self.tables.get(alias, alias)
