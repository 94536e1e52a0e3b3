"""Segment riders by time of travel."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.functions.dates import iso_weekday
from tapweave.sources.ticket_data import TicketData
from tapweave.workspace import materialize

MIN_RIDES = 10
NUM_SEGMENTS = 4
SEEDS = (1, 2)
MAX_ITERATIONS = 50
SATURDAY = 6

SHARES = [
    "morning_share",
    "midday_share",
    "evening_share",
    "night_share",
    "weekend_share",
]


def travel_times(data: TicketData, min_rides: int = MIN_RIDES) -> DataFrame:
    """Compute time-of-day and weekend ride shares for ticket numbers with at least `min_rides`."""
    hour = F.hour("moment")
    periods = [
        hour.between(5, 9),
        hour.between(10, 15),
        hour.between(16, 19),
        ~hour.between(5, 19),
        iso_weekday("moment") >= SATURDAY,
    ]
    shares = (
        (F.count_if(period) / F.count("*")).alias(name)
        for name, period in zip(SHARES, periods, strict=True)
    )
    profiles = data.rides.groupBy("ticket_num").agg(
        F.count("*").alias("rides"), *shares
    )
    return profiles.where(F.col("rides") >= min_rides)


def usage_segments(data: TicketData, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a k-means `segment` to `travel_times`, using the lower-cost of two initializations.

    Segments are numbered by descending morning share, so their meaning is stable between runs.
    The number of segments is capped at the number of distinct feature vectors.
    """
    profiles = materialize(travel_times(data), "travel-times")
    segments = profiles.select(*SHARES).distinct().limit(segments).count()
    if segments < 2:
        return profiles.withColumn("segment", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.array(*SHARES)))
    candidates = (
        KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS).fit(vectors)
        for seed in SEEDS
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    segment = F.get(F.lit(segment_ids), "prediction")
    return model.transform(vectors).select(*profiles.columns, segment.alias("segment"))
