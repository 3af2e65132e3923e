"""Hours of the day ranked by match quality, with bootstrap estimates of rank stability."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, posexplode, rank

from matchmill.functions.game import start_hour
from matchmill.operators.checkpoints import materialize
from matchmill.operators.ranks import medians
from matchmill.plans.marts.groupings import (
    is_short_game,
    is_surrendered_or_abandoned,
    aggregate_by_match,
)
from matchmill.plans.marts.matches import load_matches


def rank_hours(matches: DataFrame) -> DataFrame:
    """Rank hours by their share of surrendered or abandoned matches, lowest first, and add the median duration."""
    counts = {
        "matches": F.count("*"),
        "surrendered": count_if("surrender"),
        "short_matches": count_if(is_short_game()),
        "spoilt": count_if(is_surrendered_or_abandoned()),
    }
    grouped = aggregate_by_match(matches).groupBy(start_hour(), "duration_min")
    duration_counts = materialize(
        grouped.agg(*(count.alias(name) for name, count in counts.items()))
    )
    median_durations = medians(
        duration_counts,
        ["game_start_hour"],
        "duration_min",
        "median_length",
        weight="matches",
    )
    # The broadcast and the unpartitioned window process at most 24 rows.
    return (
        duration_counts.groupBy("game_start_hour")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("spoilt_share", col("spoilt") / col("matches"))
        .join(broadcast(median_durations.drop("rows_in_group")), "game_start_hour")
        .withColumn(
            "hour_rank", rank().over(Window.orderBy("spoilt_share")).cast("long")
        )
    )


def bootstrap_rank_stability(
    matches: DataFrame, resamples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Bootstrap each hour's probabilities of having the lowest and highest share of surrendered or abandoned matches.

    Sampling an hour's matches with replacement gives a binomial ``spoilt`` count, so the
    resamples are drawn from each hour's two counts and their cost is independent of data size.
    """
    counts = F.count("*").alias("matches"), count_if(
        is_surrendered_or_abandoned()
    ).alias("spoilt")
    hourly_counts = aggregate_by_match(matches).groupBy(start_hour()).agg(*counts)

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [
                np.random.default_rng([seed, hour]).binomial(
                    match_count, spoilt / match_count, resamples
                )
                / match_count
                for hour, match_count, spoilt in zip(*batch.to_pydict().values())
            ]
            yield batch.append_column(
                "shares", pa.array(shares, pa.list_(pa.float64()))
            )

    resample_window = Window.partitionBy("draw")

    def normalize_ties(flag: str) -> Column:
        return col(flag).cast("int") / count_if(flag).over(resample_window)

    return (
        hourly_counts.mapInArrow(
            resample, f"{hourly_counts.schema.toDDL()}, shares array<double>"
        )
        .select(*hourly_counts.columns, posexplode("shares").alias("draw", "share"))
        .withColumn("best", col("share") == F.min("share").over(resample_window))
        .withColumn("worst", col("share") == F.max("share").over(resample_window))
        .withColumns({"best": normalize_ties("best"), "worst": normalize_ties("worst")})
        .groupBy(*hourly_counts.columns)
        .agg(avg("best").alias("chance_best"), avg("worst").alias("chance_worst"))
    )


def best_hours_to_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by how often their matches are surrendered or end early."""
    return rank_hours(load_matches(spark, data_dir, by_match=True))


def hour_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each hour is the best or the worst time to play."""
    return bootstrap_rank_stability(load_matches(spark, data_dir, by_match=True))
