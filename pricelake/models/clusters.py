"""Cluster commodities by the shape of their monthly price series over a year."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, avg, col, expr, isnotnull, lit

from pricelake.functions.numbers import to_cents
from pricelake.operators.monthly import by_month
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint

SHAPE_MONTHS = 12
MAX_ITERATIONS = 100
# K-means has converged once all centroids move less than this, on the 0-100 scale.
CONVERGENCE_TOLERANCE = 0.25


def compute_price_shapes(facts: DataFrame, first_month: date) -> DataFrame:
    """Compute `shape`: twelve monthly mean prices from `first_month`, min-max scaled to 0-100.

    Commodities with a missing month or constant monthly means are excluded.
    """
    start = lit(first_month)
    in_year = (col("data_ref") >= start) & (
        col("data_ref") < add_months(start, SHAPE_MONTHS)
    )
    return (
        by_month(facts.where(in_year & isnotnull("preco")), "id_commodity")
        .agg(avg(to_cents("preco")).alias("mean"))
        .groupBy("id_commodity")
        .agg(
            expr("sort_array(collect_list((mes, mean))).mean AS means"),
            F.min("mean").alias("lowest"),
            F.max("mean").alias("highest"),
        )
        .where(f"size(means) = {SHAPE_MONTHS} AND lowest < highest")
        .selectExpr(
            "id_commodity",
            "transform(means, mean -> (mean - lowest) / (highest - lowest) * 100) AS shape",
        )
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Run k-means and replace `shape` with `cluster` and the Euclidean `distance` to its centroid."""
    shapes = checkpoint(shapes)
    if shapes.isEmpty():
        assigned_df = shapes.withColumn("cluster", lit(0))
    else:
        features_df = shapes.withColumn("features", array_to_vector(col("shape")))
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            predictionCol="cluster",
            # The block solver fails when there are fewer distinct shapes than clusters.
            solver="row",
        )
        assigned_df = k_means.fit(features_df).transform(features_df).drop("features")

    by_cluster = Series(assigned_df, "cluster", at_most=num_clusters)
    centroid = array(*(avg(col("shape")[month]) for month in range(SHAPE_MONTHS)))
    squared_diffs = "zip_with(shape, centre, (own, mean) -> pow(own - mean, 2))"
    return (
        by_cluster.attach(by_cluster.summarize(centroid.alias("centre")))
        .withColumn(
            "distance",
            expr(f"sqrt(aggregate({squared_diffs}, 0D, (sum, x) -> sum + x))"),
        )
        .select(*shapes.drop("shape").columns, "cluster", "distance")
    )
