"""Impute lanes for participants that the marts drop because their lane is missing."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log,
    struct,
    var_pop,
    when,
)

from matchmill.functions.game import LANES
from matchmill.operators.checkpoints import collect_at_most, materialize
from matchmill.operators.joins import adaptive_join
from matchmill.plans.marts.groupings import is_short_game
from matchmill.plans.marts.matches import (
    deduplicate_participants,
    has_lane,
    latest_first_order,
)
from matchmill.plans.models.features import (
    STAT_COLUMNS,
    TRAIN_BEFORE,
    log_rates,
    started_before,
)
from matchmill.sources.tables import PARTICIPANT_KEY, RAW_MATCHES, load

_INPUT_COLUMNS = ["champion", "duration_min", *STAT_COLUMNS]
_PICK_PSEUDOCOUNT = 0.5
_VARIANCE_FLOOR = 1e-4


def _log_likelihood(lane_stats: Row) -> Column:
    """Return the Gaussian log-likelihood of a row's features for a lane, or 0 for a short game, whose rates are noise."""
    variances = [variance + _VARIANCE_FLOOR for variance in lane_stats.variances]
    squared_distance = sum(
        (rate - mean) ** 2 / variance
        for rate, mean, variance in zip(log_rates(), lane_stats.means, variances)
    )
    return when(is_short_game(), 0.0).otherwise(
        -(squared_distance + sum(map(math.log, variances))) / 2
    )


def _build_lane_prediction(training_rows: DataFrame) -> Column:
    """Build the prediction expression. Scored rows need their champion's pick counts in columns named after each lane."""
    means, variances = (
        array(*map(agg_func, log_rates())) for agg_func in (avg, var_pop)
    )
    stats_by_lane = training_rows.groupBy("lane").agg(
        means.alias("means"), variances.alias("variances")
    )
    scores = []
    for lane_stats in collect_at_most(stats_by_lane, len(LANES), "lanes"):
        log_prior = log(coalesce(lane_stats.lane, lit(0)) + _PICK_PSEUDOCOUNT)
        score = log_prior + _log_likelihood(lane_stats)
        scores.append(struct(score.alias("score"), lit(lane_stats.lane).alias("lane")))
    return array_max(array(*scores))["lane"] if scores else lit(LANES[0])


def predict_lanes(
    raw_matches: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return a ``predicted_lane`` for rows of ``kind`` blank (missing lane) and test (held-out ``true_lane``).

    Uses Gaussian naive Bayes: the champion's pick frequency in a lane, times a normal density for each of
    the player's rates. Training takes two aggregations.
    """
    versions = raw_matches.withColumn("lane", when(has_lane(), col("lane")))
    latest_records = deduplicate_participants(
        versions, col("lane").isNull(), *latest_first_order(versions)
    )
    rows = materialize(
        latest_records.select(
            *PARTICIPANT_KEY, "game_start_time", "lane", *_INPUT_COLUMNS
        )
    )
    is_labelled = col("lane").isin(*LANES) & ~is_short_game()
    training_rows = rows.filter(is_labelled & started_before(train_before))
    pick_counts = training_rows.groupBy("champion").agg(
        *(count_if(col("lane") == lane).alias(lane) for lane in LANES)
    )
    scoring_rows = rows.filter(
        col("lane").isNull() | (is_labelled & ~started_before(train_before))
    )
    return adaptive_join(scoring_rows, pick_counts, ["champion"], "left").select(
        *PARTICIPANT_KEY,
        when(col("lane").isNull(), "blank").otherwise("test").alias("kind"),
        col("lane").alias("true_lane"),
        _build_lane_prediction(training_rows).alias("predicted_lane"),
    )


def lane_imputation(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the missing lanes, and score a labelled holdout set for measuring accuracy."""
    return predict_lanes(load(spark, data_dir, RAW_MATCHES), train_before)
