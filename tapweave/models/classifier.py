"""Distributed logistic regression with a fallback for empty or single-class training data."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 regularization, divided by the number of examples so it weakens as the training set grows.
PENALTY_EXAMPLES = 10
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def with_probability(
    rows: DataFrame, examples: DataFrame, features: Mapping[str, Column], name: str
) -> DataFrame:
    """Train on `examples` and add the positive-class probability to `rows` as column `name`.

    `examples` must have a `label` of 0 or 1. Null features are imputed with 0. If either class is
    missing, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    values = (
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features.values()
    )
    vector = array_to_vector(F.array(*values)).alias("features")
    training = examples.select(F.col("label").cast("double"), vector).persist()
    try:
        total, positives = training.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, total):
            return rows.withColumn(name, F.lit((positives + 1) / (total + 2)))
        estimator = LogisticRegression(
            regParam=PENALTY_EXAMPLES / total, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(training)
    finally:
        training.unpersist()
    scored = model.setProbabilityCol("chances").transform(rows.select("*", vector))
    return scored.select(
        *rows.columns, vector_to_array(F.col("chances"))[1].alias(name)
    )
