"""Customer segmentation with k-means, as an alternative to fixed order count thresholds."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.plans.reports import customer_summary
from salesift.sources.scratch import materialize

_FEATURE_COLUMNS = ("orders", "revenue", "active_days")
_POINTS_PER_TASK, _MIN_TASKS = 250_000, 8
_TOLERANCE = 0.002
_MAX_ITERATIONS = 200
_ATTEMPTS = 10


def customer_clusters(sales: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Cluster customers by orders, revenue and active days. Cluster 1 has the lowest mean revenue."""
    active_days = F.datediff("last_order", "first_order").alias("active_days")
    customers = customer_summary(sales).select(
        "customer_email", "orders", "revenue", active_days
    )
    customers = materialize(customers, "customers")
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(1))

    clustered_df = _assign_clusters(
        customers.withColumn("point", _standardize_features(customers)), n_clusters
    )
    clusters_by_revenue = (
        clustered_df.groupBy("group")
        .agg(*alias_columns(mean=F.avg("revenue"), tie_break=F.min("point")))
        .orderBy("mean", "tie_break")
        .take(n_clusters)
    )
    rank = F.array_position(
        F.lit([row.group for row in clusters_by_revenue]), F.col("group")
    )
    return clustered_df.select(*customers.columns, rank.cast("int").alias("cluster"))


def _standardize_features(customers: DataFrame) -> Column:
    """Log-transform features and scale to zero mean and unit variance. Constant ones become 0."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS]
    # Round to remove floating-point noise that depends on summation order.
    moments = [
        F.struct(F.round(F.avg(x), 9), F.round(F.stddev_pop(x), 9))
        for x in log_features
    ]
    scaled_features = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(
            log_features, customers.agg(*moments).first(), strict=True
        )
    ]
    return F.array(*scaled_features)


def _assign_clusters(df: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``group`` by k-means on the distinct points, or one cluster per point if too few."""
    points = materialize(
        df.groupBy("point").agg(F.count("*").alias("weight")), "points"
    )
    n_points = points.count()
    if n_points <= n_clusters:
        return df.withColumn("group", F.col("point"))

    # Seeded initialization depends on partitioning and row order, so derive both from the data.
    n_partitions = max(_MIN_TASKS, math.ceil(n_points / _POINTS_PER_TASK))
    features = array_to_vector(F.col("point"))
    train_df = points.repartition(n_partitions, "point").sortWithinPartitions("point")
    kmeans = KMeans(
        k=n_clusters,
        initMode="random",
        weightCol="weight",
        predictionCol="group",
        tol=_TOLERANCE,
    ).setMaxIter(_MAX_ITERATIONS)
    for seed in range(_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(train_df.withColumn("features", features))
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means did not converge in {_MAX_ITERATIONS} iterations"
            )
        if all(model.summary.clusterSizes):
            return model.transform(df.withColumn("features", features))
    raise RuntimeError(f"k-means left a cluster empty in each of {_ATTEMPTS} attempts")
