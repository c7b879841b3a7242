"""Segment customers by purchases, spending and workshop visits."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from forecourt.reports.revenue import sales_aggregates
from forecourt.session import materialize, run_concurrently

ACTIVITY_FEATURES = ("n_sales", "total", "n_visits")


def aggregate_customer_activity(
    customers: DataFrame, valid_sales: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return each customer's `id` and `ACTIVITY_FEATURES`."""
    customer_id = F.col("customer_id").alias("id")
    return (
        customers.select("id")
        .join(valid_sales.groupBy(customer_id).agg(*sales_aggregates()), "id", "left")
        .join(
            visits.groupBy(customer_id).agg(count("*").alias("n_visits")), "id", "left"
        )
        .fillna(0)
    )


def _fit_centroids(points: DataFrame, k: int, num_runs: int) -> list[Sequence[float]]:
    """Return the lowest-cost centroids of several runs, since k-means can hit a local optimum."""
    if len(first_points := points.head(k + 1)) <= k:
        return sorted(list(point.features.toArray()) for point in first_points)

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=50, tol=0.01, weightCol="count").fit(
            points
        )

    models = run_concurrently(points.sparkSession, fit, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def segment_customers(
    activity: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add `segment` using k-means on the log-transformed, standardized activity features.

    The log transform keeps fleet customers from forming singleton clusters. Customers with
    identical features are clustered as one weighted point.
    """
    activity = materialize(activity)
    log_cols = [log1p(greatest(name, lit(0))) for name in ACTIVITY_FEATURES]
    stats = activity.agg(
        *[array(avg(col), stddev_pop(col)) for col in log_cols]
    ).first()
    scaled = {
        f"scaled_{name}": (col - mean) / stddev if stddev else lit(0.0)
        for name, col, (mean, stddev) in zip(ACTIVITY_FEATURES, log_cols, stats)
    }
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    weighted = activity.withColumns(scaled).groupBy(*scaled).count()
    points = materialize(assembler.transform(weighted).select("features", "count"))
    if not (centroids := _fit_centroids(points, num_segments, num_runs)):
        return activity.withColumn("segment", lit(0))

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (col - float(coord)) ** 2 for col, coord in zip(scaled.values(), centroid)
        )

    distances = array(*map(squared_distance, centroids))
    nearest = array_position(distances, array_min(distances)) - 1
    return activity.withColumn("segment", nearest.cast("int"))
