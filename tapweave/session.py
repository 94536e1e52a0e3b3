"""SparkSession creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    # The jobs rely on adaptive query execution to size shuffles and split skewed joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # In strict mode, Hive rejects inserts in which every partition column is dynamic.
    "spark.hadoop.hive.exec.dynamic.partition.mode": "nonstrict",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The Spark UI would expose plans, including ticket numbers and the salt, without authentication.
    "spark.ui.enabled": "false",
}

# Maps (session, option) to the original value, followed by each active override in order.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_active_overrides_lock = threading.Lock()


def start_session(
    app_name: str, options: Mapping[str, str], hive: bool = False
) -> SparkSession:
    """Get or create a session. Master and cluster size come from `spark-submit` or `options`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_OPTIONS, **options}
    )
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options, restoring each when its last override is removed.

    Contexts in different threads may overlap without blocking each other. If they set the same
    option, the most recently entered context takes precedence.
    """
    token = object()
    try:
        with _active_overrides_lock:
            for name, value in options.items():
                overrides = _active_overrides.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )
                overrides[token] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _active_overrides_lock:
            for name in options:
                _remove_override(spark, name, token)


def _remove_override(spark: SparkSession, name: str, token: object) -> None:
    overrides = _active_overrides.get((spark, name), {})
    if overrides.pop(token, None) is None:
        return
    *earlier_values, latest_value = overrides.values()
    if latest_value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, latest_value)
    if not earlier_values:
        del _active_overrides[spark, name]
