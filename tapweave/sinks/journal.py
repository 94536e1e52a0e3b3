"""Write-ahead journal for overwriting partitions with rows derived from those same partitions.

Spark commits an overwrite by deleting each old partition and moving the new one into place. A
crash between those steps would lose the only copy of the data. The output is therefore staged in
full next to the table first, so the next run can replay an interrupted write.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapweave.folders import Folder

WriteFn = Callable[[DataFrame, list[str | None]], None]

STAGED = "staged"
FINISHED = "finished"


class Journal:
    """Stores staged data and a journal entry for each in-progress rewrite of a table."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._staged_rows = Folder(spark, f"{location}/rows")
        self._entries = Folder(spark, f"{location}/entries")

    def run(
        self, df: DataFrame, partitions: list[str | None], write_fn: WriteFn
    ) -> None:
        """Stage `df` and pass the staged copy to `write_fn`.

        The journal entry is always removed before the staged data it references.
        """
        with self._staged_rows.staging_subfolder() as staging_dir:
            df.write.parquet(staging_dir.location)
            with self._entries.staging_subfolder() as entry:
                entry.write(
                    STAGED, {"rows": staging_dir.location, "partitions": partitions}
                )
                write_fn(
                    self._spark.read.schema(df.schema).parquet(staging_dir.location),
                    partitions,
                )

    def finish_interrupted(self, write_fn: WriteFn) -> None:
        """Replay every write that was staged but not finished.

        The files belong to an earlier run, so they are marked as finished and left in place.
        """
        for entry in self._entries.subfolders():
            if entry.names() == [STAGED]:
                manifest = entry.read(STAGED)
                write_fn(
                    self._spark.read.parquet(manifest["rows"]), manifest["partitions"]
                )
                entry.write(FINISHED, {})
