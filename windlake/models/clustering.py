"""Cluster complexes by their daily wind speed profile."""

import logging
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from windlake.functions.measures import is_plausible_wind
from windlake.operators.cleaning import get_distinct_valid_readings
from windlake.operators.name_keys import NameKeys
from windlake.schema import INSTANT, NAME_KEY, WIND
from windlake.session import run_in_parallel
from windlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

_HOURS_PER_DAY = 24

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITS = 4


def cluster_wind_profiles(plants: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each complex's cluster and its distance to the cluster mean.

    Cluster ids are ordered by the peak hour of the centroid.
    """
    profiles = materialize(compute_daily_profiles(plants), "wind-profiles")
    centroids = lit(_fit_centroids(profiles, n_clusters))
    distances = transform(centroids, _euclidean_distance)
    nearest_cluster = (array_position(distances, array_min(distances)) - 1).cast("int")
    assigned_df = profiles.withColumn("cluster_id", nearest_cluster)
    mean_profile = array(*(avg(get("profile", hour)) for hour in range(_HOURS_PER_DAY)))
    cluster_means_df = assigned_df.groupBy("cluster_id").agg(mean_profile.alias("mean"))
    return assigned_df.join(cluster_means_df, "cluster_id").select(
        NAME_KEY,
        "n_rows",
        "cluster_id",
        _euclidean_distance(col("mean")).alias("distance"),
    )


def compute_daily_profiles(plants: DataFrame) -> DataFrame:
    """Return each complex's mean wind speed per hour of day, normalized by the 24-hour mean.

    Complexes without readings for all 24 hours are dropped.
    """
    usable_df = plants.filter(is_plausible_wind(WIND) & (col(WIND) > 0))
    normalized_profile = transform("hours", lambda hour: hour["wind"] / col("level"))
    return (
        NameKeys.of(plants)
        .attach(get_distinct_valid_readings(usable_df))
        .filter(col(NAME_KEY) != "")
        .groupBy(NAME_KEY, F.hour(INSTANT).alias("hour"))
        .agg(count("*").alias("n_rows"), avg(WIND).alias("wind"))
        .groupBy(NAME_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            avg("wind").alias("level"),
            sort_array(collect_list(struct("hour", "wind"))).alias("hours"),
        )
        .filter(size("hours") == _HOURS_PER_DAY)
        .select(NAME_KEY, "n_rows", normalized_profile.alias("profile"))
    )


def _fit_centroids(profiles: DataFrame, n_clusters: int) -> list[list[float]]:
    if profiles.isEmpty():
        return [[1.0] * _HOURS_PER_DAY]
    features_df = profiles.select(array_to_vector(col("profile")).alias("features"))
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=100) for seed in range(_NUM_INITS)
    ]
    models = run_in_parallel(
        profiles.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= best_model.getMaxIter():
        logger.warning(
            "K-means did not converge in %d iterations", best_model.getMaxIter()
        )
    return [
        centroid.tolist()
        for centroid in sorted(best_model.clusterCenters(), key=np.argmax)
    ]


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
