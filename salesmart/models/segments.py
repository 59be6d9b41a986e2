"""Customer segmentation by purchase behaviour, using k-means."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, avg, floor, lit, stddev_pop, struct

from salesmart.functions.columns import row_count
from salesmart.models.linear import log_scale
from salesmart.plans.customers.value import rfm_measures
from salesmart.session import run_concurrently
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging

# The width of a grid cell in standard deviations, much smaller than any segment.
_CELL_WIDTH = 0.05


def _standardize_measures(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Return z-scores of the log-transformed measures. A constant measure becomes 0."""
    log_cols = [log_scale(name) for name in measures]
    moments = df.agg(*(struct(avg(col), stddev_pop(col)) for col in log_cols)).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments, strict=True)
    ]


def with_segments(
    df: DataFrame, measures: Sequence[str], segments: int, restarts: int
) -> DataFrame:
    """Add ``segment``, the nearest centroid from the lowest-cost of ``restarts`` k-means runs.

    k-means scans its input dozens of times, so rows are first aggregated into weighted means on
    a fine grid, whose number of cells does not grow with the data. Every row contributes to the
    fit and is assigned to a segment by its own exact feature values.
    """
    if df.isEmpty():
        return df.withColumn("segment", lit(0))
    features = _standardize_measures(df, measures)
    cells = df.groupBy(
        array(*(floor(feature / _CELL_WIDTH) for feature in features))
    ).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        row_count().alias("weight"),
    )
    cells = materialize(cells.select("features", "weight"))
    fit_jobs = [
        partial(
            KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, weightCol="weight").fit,
            cells,
        )
        for seed in range(restarts)
    ]
    best_model = min(
        run_concurrently(df.sparkSession, fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )

    distances = [
        struct(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            ).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(
            sorted(c.tolist() for c in best_model.clusterCenters())
        )
    ]
    return df.withColumn("segment", array_min(array(*distances))["segment"])


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Cluster persons by recency, frequency and monetary value. Segment 0 is the most recent."""
    persons = materialize(rfm_measures(Staging(spark, data_dir)))
    return with_segments(
        persons, ["recency_days", "orders", "paid_cents"], segments, restarts
    )
