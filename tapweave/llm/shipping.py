"""Make this library importable in Python tasks, even if it is not installed on the executors."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import tapweave
from tapweave.folders import Folder
from tapweave.workspace import shared_folder

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library into the shared folder and ship it with `addPyFile`, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(tapweave.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, f"{shared_folder(spark)}/tapweave")
    name = f"code-{uuid.uuid4().hex}.zip"
    folder.write_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/{name}")
    _contexts_with_library.add(spark.sparkContext)
