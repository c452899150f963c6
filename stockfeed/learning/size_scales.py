"""Cluster styles by size distribution to infer the size scales behind the 13 slots."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from stockfeed.functions.sizes import slot_exprs, positive_sums, row_total, slot_array
from stockfeed.learning.models import MAX_ITERATIONS, warn_if_unconverged
from stockfeed.sinks.tables import publish_table
from stockfeed.sources.tables import read_table
from stockfeed.storage.workspace import checkpoint, resolve_output_folder

_SEED = 13
_TOLERANCE = 0.005


def size_profiles(stock: DataFrame) -> DataFrame:
    """Compute each style's positive ``units`` and its ``profile``, the share of units per slot."""
    return (
        stock.where("style_ref IS NOT NULL")
        .groupBy("style_ref")
        .agg(*positive_sums())
        .withColumn("units", row_total())
        .where("units > 0")
        .select("style_ref", "units", slot_array("{gross} / units").alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Assign each profile a ``cluster_no`` using k-means."""
    # Spark's k-means fails unless there are at least two distinct points.
    (all_identical,) = profiles.selectExpr("min(profile) <=> max(profile)").first()
    if all_identical:
        return profiles.withColumn("cluster_no", lit(0))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    k_means = KMeans(
        k=num_clusters,
        seed=_SEED,
        maxIter=max_iterations,
        tol=_TOLERANCE,
        predictionCol="cluster_no",
    )
    model = k_means.fit(points)
    warn_if_unconverged("size scale", model.summary.numIter, max_iterations)
    return model.transform(points).drop("features")


def size_curve_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 6,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster the styles, save the centroids, and return each style's distance to its centroid.

    A warning is logged if k-means has not converged within ``max_iterations``.
    """
    profiles = checkpoint(size_profiles(read_table(spark, data_dir, "branch_stock")))
    assignments = cluster_profiles(profiles, clusters, max_iterations)
    centroids = publish_table(
        assignments.groupBy("cluster_no").agg(
            count("*").alias("styles"),
            slot_array("avg(profile[{slot} - 1])").alias("mean_profile"),
        ),
        f"{resolve_output_folder(spark, output_dir)}/size_scales",
    )
    squared_distance = " + ".join(
        slot_exprs("pow(profile[{slot} - 1] - mean_profile[{slot} - 1], 2)")
    )
    # Safe to broadcast: the centroid table has only one row per cluster.
    return assignments.join(broadcast(centroids), "cluster_no").selectExpr(
        "style_ref", "units", "cluster_no", f"sqrt({squared_distance}) AS distance"
    )
