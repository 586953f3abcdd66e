"""Cluster tables by behaviour, so that each cluster can share a maintenance policy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.schemas import NAME_COLUMNS
from tablewatch.workspace import materialize

FEATURE_COLUMNS = ("log_size", "mean_unsorted", "mean_stats_off", "log_ids")


def compute_table_features(log: DataFrame) -> DataFrame:
    """Compute per-table features: log-scaled size, mean unsorted percentage and staleness, and log-scaled rebuilds."""
    return log.groupBy(*NAME_COLUMNS).agg(
        F.zeroifnull(F.log1p(F.avg("size_mb"))).alias("log_size"),
        F.zeroifnull(
            F.try_divide(F.sum("unsorted").cast("double"), F.count("unsorted"))
        ).alias("mean_unsorted"),
        F.zeroifnull(
            F.try_divide(F.sum("stats_off").cast("double"), F.count("stats_off"))
        ).alias("mean_stats_off"),
        F.log1p(F.count_distinct("table_id")).alias("log_ids"),
    )


def cluster_tables(
    log: DataFrame, num_clusters: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return each table's features with a ``cluster_no`` from k-means on the standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded runs is used.
    """
    features = materialize(compute_table_features(log))
    count, *feature_stats = features.agg(
        F.count("*"),
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    if not count:
        return features.withColumn("cluster_no", F.lit(0))
    standardized = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    vectors = features.withColumn("features", array_to_vector(F.array(*standardized)))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, maxIter=100, tol=0.01, solver="row", predictionCol="cluster_no"
    )
    models = [kmeans.setSeed(seed).fit(vectors) for seed in range(num_restarts)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
