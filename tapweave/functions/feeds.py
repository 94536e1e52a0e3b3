"""Column expressions for the combined feeds, where the `feed` column identifies the source."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapweave.schemas import SUBWAY, SURFACE


def on_subway() -> Column:
    """Test whether a row comes from the subway feed."""
    return F.col("feed") == SUBWAY


def on_surface() -> Column:
    """Test whether a row comes from the surface feed."""
    return F.col("feed") == SURFACE


def stop_name() -> Column:
    """Return a row's location as `station:<id>` or `route:<number>`, or null if unknown."""
    station = F.concat(F.lit("station:"), F.col("station_id").cast("string"))
    return F.when(on_subway(), station).otherwise(F.concat(F.lit("route:"), "route_no"))


def arrived_within(max_delay: timedelta) -> Column:
    """Test whether a row was loaded 0 to `max_delay` after its event time; false if that is null."""
    ingestion_delay = F.col("load_dttm") - F.col("moment")
    return F.coalesce(
        ingestion_delay.between(F.lit(timedelta(0)), F.lit(max_delay)), F.lit(False)
    )
