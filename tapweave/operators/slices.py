"""Time slicing, which distributes ordered operations on a hot key across tasks.

A window partitioned by ticket sorts all of that ticket's rows in one task. For a typical ticket
this is the cheapest plan: one shuffle and one sort. A hot key's rows are instead sorted within
time slices. Data needed from adjacent slices is either replicated or propagated through one
summary row per slice. The date range bounds the number of summary rows.

Operators take a predicate (`busy` or `is_hot_key`) that identifies hot keys. It must depend only
on the key. It affects only partitioning: any such predicate gives the same result.

The event timestamp is in the `moment` column. Timestamps and keys must be non-null.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import MICROSECOND, timestamp_from_micros, elapsed_units

SLICE_LENGTH = timedelta(hours=6)

# Sentinel slice ID for all rows of a non-hot key.
UNSLICED = -1

HOT_KEY_ROW_THRESHOLD = 5_000
MAX_HOT_KEYS = 10_000
SAMPLE_FRACTION = 0.01


def find_hot_keys(df: DataFrame, key: str) -> Column:
    """Return a predicate matching `key` values estimated to exceed `HOT_KEY_ROW_THRESHOLD` rows.

    Eagerly runs a job that reads one column and shuffles a 1% sample of it. Only the
    `MAX_HOT_KEYS` most frequent values are included. Any value beyond that cap has at most
    1 / `MAX_HOT_KEYS` of all rows, which is a normal load for a task.
    """
    sampled = (
        df.select(key).where(F.col(key).isNotNull()).sample(SAMPLE_FRACTION, seed=0)
    )
    hot_keys = (
        sampled.groupBy(key)
        .count()
        .where(F.col("count") > HOT_KEY_ROW_THRESHOLD * SAMPLE_FRACTION)
    )
    return F.col(key).isin(
        [row[key] for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]
    )


def with_slice(
    events: DataFrame, length: timedelta, timestamp_col: str = "moment"
) -> DataFrame:
    """Add each event's time slice ID as `slice`."""
    return events.withColumn(
        "slice",
        F.coalesce(elapsed_units(F.col(timestamp_col), length), F.lit(UNSLICED)),
    )


def with_hot_key_slice(
    events: DataFrame, is_hot_key: Column, length: timedelta
) -> DataFrame:
    """Like `with_slice`, but only for hot keys. All other keys are assigned `UNSLICED`."""
    slice_id = F.when(is_hot_key, elapsed_units(F.col("moment"), length))
    return events.withColumn("slice", F.coalesce(slice_id, F.lit(UNSLICED)))


def slice_start(length: timedelta) -> Column:
    """Return the start timestamp of a row's `slice`."""
    return timestamp_from_micros(F.col("slice") * (length // MICROSECOND))


def with_slices_reached(
    events: DataFrame, lookback: timedelta, length: timedelta
) -> DataFrame:
    """Assign each event to its slice and replicate it to later slices starting within `lookback`.

    Each slice then contains all events up to `lookback` before any of its own. `is_copy` flags
    the replicated rows.
    """
    own_slice = elapsed_units(F.col("moment"), length)
    last_slice = elapsed_units(F.col("moment") + F.lit(lookback), length)
    replicated = events.withColumn(
        "slice", F.explode(F.sequence(own_slice, last_slice))
    )
    return replicated.withColumn("is_copy", F.col("slice") != own_slice)
