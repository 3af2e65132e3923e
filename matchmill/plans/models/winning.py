"""Win probability models based on post-game player stats or pre-game champion picks."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    explode_outer,
    inline,
    lit,
    log,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from matchmill.functions.game import LANES
from matchmill.functions.stats import sigmoid
from matchmill.operators.checkpoints import materialize
from matchmill.operators.joins import adaptive_join
from matchmill.operators.vectors import compute_gram_matrix
from matchmill.plans.marts.groupings import build_full_lobbies, is_short_game
from matchmill.plans.marts.matches import load_matches
from matchmill.plans.models.features import (
    STAT_COLUMNS,
    TRAIN_BEFORE,
    log_rates,
    started_before,
)
from matchmill.sources.tables import PARTICIPANT_KEY

_MAX_INT = 2**31 - 1


def _fit_log_odds_weights(
    examples: DataFrame, num_features: int, ridge: float
) -> list[float]:
    """Fit a log-odds weight per feature from sparse (``codes``, ``values``) vectors labelled by ``win``.

    Runs ridge regression on the label, encoded as 1 or -1. Doubling the coefficients and dividing by the
    fraction of unexplained variance gives the linear discriminant weights. This performs as well as
    logistic regression on held-out games and takes one pass over the data instead of dozens.
    """
    label = when(col("win"), 1.0).otherwise(-1.0)
    labelled_vectors = examples.select(
        array_append("codes", num_features), array_append("values", label), lit(1.0)
    )
    gram = compute_gram_matrix(labelled_vectors, num_features + 1) + ridge * np.eye(
        num_features + 1
    )
    coefficients = np.linalg.solve(gram[:-1, :-1], gram[-1, :-1])
    unexplained_variance_ratio = 1 - coefficients @ gram[-1, :-1] / gram[-1, -1]
    return (2 * coefficients / unexplained_variance_ratio).tolist()


def score_performances(
    matches: DataFrame, train_before: datetime = TRAIN_BEFORE, ridge: float = 0.1
) -> DataFrame:
    """Predict ``win_probability`` from each player's own stats for full-length games at or after ``train_before``."""
    columns = (
        *PARTICIPANT_KEY,
        "game_start_time",
        "duration_min",
        "lane",
        "win",
        *STAT_COLUMNS,
    )
    games = materialize(matches.filter(~is_short_game()).select(*columns))
    is_training = started_before(train_before)
    lane_one_hot = ((col("lane") == lane).cast("double") for lane in LANES)
    features = [lit(1.0), *log_rates(), log("duration_min"), *lane_one_hot]

    vector_columns = lit(list(range(len(features)))).alias("codes"), array(
        *features
    ).alias("values")
    weights = _fit_log_odds_weights(
        games.filter(is_training).select(*vector_columns, "win"), len(features), ridge
    )
    log_odds = sum(weight * feature for weight, feature in zip(weights, features))
    return games.filter(~is_training).select(
        *PARTICIPANT_KEY, "win", sigmoid(log_odds).alias("win_probability")
    )


def _build_drafts(matches: DataFrame) -> DataFrame:
    """Return one row per full match with the champions picked by its ``winners`` and ``losers``."""

    def get_team_champions(won: bool) -> Column:
        return sort_array(
            array_compact(
                F.filter("seats", lambda participant: participant["win"] == won)[
                    "champion"
                ]
            )
        )

    team_columns = get_team_champions(True).alias("winners"), get_team_champions(
        False
    ).alias("losers")
    return build_full_lobbies(matches, "champion").select(
        "match_id", "game_start_time", *team_columns
    )


def _mirror_drafts(drafts: DataFrame) -> DataFrame:
    """Expand each draft into two examples: ``picks`` from the winners' perspective (``label`` 1) and the losers' (0)."""

    def build_example(team_col: str, opponent_col: str, label: float) -> Column:
        team_picks = transform(
            team_col, lambda champion: concat(lit("with "), champion)
        )
        opponent_picks = transform(
            opponent_col, lambda champion: concat(lit("against "), champion)
        )
        return struct(
            concat(team_picks, opponent_picks).alias("picks"), lit(label).alias("label")
        )

    return drafts.select(
        "match_id",
        inline(
            array(
                build_example("winners", "losers", 1.0),
                build_example("losers", "winners", 0.0),
            )
        ),
    )


def _predict_winner_log_odds(
    train_drafts: DataFrame, test_drafts: DataFrame, ridge: float
) -> DataFrame:
    """Fit logistic regression on sparse pick vectors and return the winners' log odds (``lead``) per test ``match_id``.

    The vocabulary is uncapped, so every champion in the training set gets a coefficient. Unseen champions contribute zero.
    """
    examples = _mirror_drafts(train_drafts)
    if examples.filter(size("picks") > 0).isEmpty():
        return test_drafts.select("match_id", lit(0.0).alias("lead"))
    vectorizer = CountVectorizer(
        inputCol="picks", outputCol="features", vocabSize=_MAX_INT
    ).fit(examples)
    # Scale the penalty: a 50/50 outcome has variance 1/4, and regParam applies per example.
    estimator = LogisticRegression(
        regParam=ridge / 4 / examples.count(), fitIntercept=False, standardization=False
    )
    weights = (
        estimator.fit(vectorizer.transform(examples)).coefficients.toArray().tolist()
    )
    # Score with a join: the fitted model references its SparkSession, which cannot always be serialized to executors.
    weights_df = train_drafts.sparkSession.createDataFrame(
        pa.table({"pick": vectorizer.vocabulary, "effect": weights})
    )
    picks = _mirror_drafts(test_drafts).select(
        "match_id", "label", explode_outer("picks").alias("pick")
    )
    log_odds_term = (col("label") - 0.5) * coalesce("effect", lit(0.0))
    return (
        adaptive_join(picks, weights_df, ["pick"], "left")
        .groupBy("match_id")
        .agg(F.sum(log_odds_term).alias("lead"))
    )


def score_drafts(
    matches: DataFrame, train_before: datetime = TRAIN_BEFORE, ridge: float = 80.0
) -> DataFrame:
    """Predict both teams' ``win_probability`` from champion picks alone for full matches at or after ``train_before``.

    ``ridge`` acts as a prior of that many 50/50 games per champion, so its effect shrinks as training data grows.
    """
    drafts = materialize(_build_drafts(matches))
    is_training = started_before(train_before)
    predictions = _predict_winner_log_odds(
        drafts.filter(is_training), drafts.filter(~is_training), ridge
    )
    team_probabilities = stack(
        lit(2), lit(True), sigmoid(col("lead")), lit(False), sigmoid(-col("lead"))
    )
    return predictions.select(
        "match_id", team_probabilities.alias("win", "win_probability")
    )


def win_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train a win probability model on individual player stats and score later games."""
    return score_performances(load_matches(spark, data_dir), train_before)


def draft_win_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train a win probability model on champion picks and score later matches."""
    return score_drafts(load_matches(spark, data_dir, by_match=True), train_before)
