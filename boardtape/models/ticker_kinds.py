"""Cluster tickers by price level, liquidity, post volume and mean target."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from boardtape.models.inputs import with_features
from boardtape.sources.scratch import materialize

PROFILE_FEATURES = ["log_price", "log_volume", "log_posts", "mean_target"]


def build_ticker_profiles(labelled: DataFrame, min_days: int = 20) -> DataFrame:
    """Average the profile features of each ticker with at least ``min_days`` labelled days."""
    return (
        with_features(labelled)
        .withColumnRenamed("target", "mean_target")
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            *(avg(name).alias(name) for name in PROFILE_FEATURES)
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def cluster_tickers(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the profile features, scaled to unit standard deviation."""
    profiles = materialize(profiles)
    stddevs = profiles.agg(
        *(stddev_pop(name).alias(name) for name in PROFILE_FEATURES)
    ).first()
    scaled_features = [
        col(name) / stddevs[name]
        for name in PROFILE_FEATURES
        if (stddevs[name] or 0) > 1e-12
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
