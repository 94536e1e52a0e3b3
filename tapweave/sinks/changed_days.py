"""Change log of rewritten feed partitions, telling incremental jobs which days to reprocess."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from tapweave.folders import Folder


class ChangedDays:
    """A single-writer log of numbered entries, each listing the days affected by one rewrite."""

    def __init__(self, spark: SparkSession, location: str):
        self._notes = Folder(spark, location)

    def note(self, days: Iterable[str | None]) -> None:
        """Append an entry. Call this before the rewrite, since reprocessing a day is harmless."""
        if changed_days := sorted(filter(None, days)):
            self._notes.write(f"{self.count():08d}", {"days": changed_days})

    def count(self) -> int:
        """Return the number of log entries."""
        return len(self._notes.names())

    def since(self, offset: int) -> list[date]:
        """Return the sorted, distinct days in the log, skipping the first `offset` entries."""
        entries = map(self._notes.read, self._notes.names()[offset:])
        return sorted(
            {date.fromisoformat(day) for entry in entries for day in entry["days"]}
        )
