"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapweave.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder set by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tapweave-")
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create the block's scratch paths in a new folder, and delete it if the block succeeds.

    DataFrames built inside the block must be written or collected before it exits.
    """
    with Folder(spark, _scratch_folder(spark)).staging_subfolder() as staging:
        token = _scope_folder.set(staging.location)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `df` to the shared folder and read it back, using the `reader` session if given.

    This computes it once and truncates its lineage. Unlike a checkpoint, it also gives Spark
    accurate size statistics, which later joins need to choose between a broadcast and a shuffle.
    """
    spark = reader or df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or f"{shared_folder(spark).rstrip('/')}/tapweave"
