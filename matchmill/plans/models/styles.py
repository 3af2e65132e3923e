"""Identify playing styles by clustering players' per-minute stats."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
)

from matchmill.operators.checkpoints import materialize, materialize_with_metrics
from matchmill.plans.marts.groupings import is_short_game
from matchmill.plans.marts.matches import load_matches

_FEATURE_COLUMNS = (
    "kills",
    "deaths",
    "assits",
    "cs",
    "damage_dealt",
    "damage_taken",
    "vision_score",
)
_PLAYERS_PER_PARTITION = 100_000
# A standard deviation this small relative to the mean is just floating-point rounding error.
_EPSILON = 1e-12


def cluster_styles(
    matches: DataFrame, num_clusters: int = 6, min_games: int = 5, num_inits: int = 2
) -> DataFrame:
    """Assign players with at least ``min_games`` a k-means ``cluster`` and their ``distance`` from its centroid.

    Clusters on standardised rates and keeps the lowest-cost model of ``num_inits`` seeded initialisations.
    """
    players = (
        matches.filter(~is_short_game())
        .groupBy("summoner_puuid")
        .agg(
            count("*").alias("games"),
            *(
                (F.sum(name) / F.sum("duration_min")).alias(name)
                for name in _FEATURE_COLUMNS
            ),
        )
        .filter(col("games") >= min_games)
    )
    moments = {name: array(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS}
    players, metrics = materialize_with_metrics(players, size=count("*"), **moments)
    non_constant_features = {
        name
        for name in _FEATURE_COLUMNS
        if metrics["size"] and metrics[name][1] > _EPSILON * metrics[name][0]
    }

    def standardise(name: str) -> Column:
        mean, stddev = metrics[name]
        return (
            (col(name) - mean) / stddev if name in non_constant_features else lit(0.0)
        )

    # K-means initialisation samples by row position, so fix the partitioning and sort order for deterministic clusters.
    features = materialize(
        players.withColumns({name: standardise(name) for name in _FEATURE_COLUMNS})
        .repartition(
            max(1, math.ceil(metrics["size"] / _PLAYERS_PER_PARTITION)),
            "summoner_puuid",
        )
        .sortWithinPartitions("summoner_puuid")
    ).withColumn("features", array_to_vector(array(*_FEATURE_COLUMNS)))
    if non_constant_features:
        kmeans = KMeans(k=num_clusters, maxIter=20, tol=1e-2, predictionCol="cluster")
        models = (kmeans.setSeed(seed).fit(features) for seed in range(num_inits))
        features = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )
    else:
        features = features.withColumn("cluster", lit(0))

    # One row per cluster, so the centroids are small enough to broadcast.
    centroids = features.groupBy("cluster").agg(
        array(*map(avg, _FEATURE_COLUMNS)).alias("centre")
    )
    distance = sqrt(
        sum(
            (col(name) - col("centre")[index]) ** 2
            for index, name in enumerate(_FEATURE_COLUMNS)
        )
    )
    assignments = features.join(broadcast(centroids), "cluster")
    return assignments.select(
        "summoner_puuid", "games", "cluster", distance.alias("distance")
    )


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six playing styles by their per-minute stats."""
    return cluster_styles(load_matches(spark, data_dir))
