"""Profile and cluster feeds by latency and data quality."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    lit,
    stddev_pop,
    when,
)

from tickloom.functions.clock import HOUR, SECOND, floor_to, micros_between
from tickloom.operators.quotes import is_valid_tick
from tickloom.operators.staleness import mark_stale
from tickloom.scratch import materialize
from tickloom.session import run_concurrently

_RATIO_COLUMNS = ("invalid_share", "stale_share", "slow_share")


def hourly_profiles(
    ticks: DataFrame, min_rows: int = 20, latency_threshold: int = SECOND // 10
) -> DataFrame:
    """Compute invalid, stale and slow ratios per feed and arrival hour with at least `min_rows`."""
    flagged = mark_stale(ticks.withColumn("ts", when(is_valid_tick(), col("ts"))))
    conditions = (
        isnull("ts"),
        col("stale"),
        micros_between("ts", "recv_ts") > latency_threshold,
    )
    row_count = count("*")
    ratios = (
        (count_if(cond) / row_count).alias(name)
        for cond, name in zip(conditions, _RATIO_COLUMNS)
    )
    by_feed_hour = flagged.groupBy("feed", floor_to("recv_ts", HOUR).alias("hour_ts"))
    profiles = by_feed_hour.agg(row_count.alias("rows"), *ratios)
    return profiles.filter(col("rows") >= min_rows).drop("rows")


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_restarts: int = 8
) -> DataFrame:
    """Add a `cluster` column using k-means on the standardized ratios.

    K-means can converge to a poor local optimum, so several fits run concurrently and the one with
    the lowest cost is used. With at most `n_clusters` distinct profiles, each gets its own cluster.
    """
    profiles = materialize(profiles)
    ratios = array(*_RATIO_COLUMNS)
    distinct_profiles = sorted(
        row[0] for row in profiles.select(ratios).distinct().take(n_clusters + 1)
    )
    if len(distinct_profiles) <= n_clusters:
        rank_terms = (
            (ratios > lit(profile)).cast("int") for profile in distinct_profiles
        )
        return profiles.withColumn("cluster", sum(rank_terms, lit(0)))

    stddevs = profiles.agg(*map(stddev_pop, _RATIO_COLUMNS)).first()
    scaled = (
        col(name) / (stddev or 1.0) for name, stddev in zip(_RATIO_COLUMNS, stddevs)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))

    estimators = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster")
        for seed in range(n_restarts)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
