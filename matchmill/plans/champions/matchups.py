"""Head-to-head lane matchups and Bradley-Terry champion strengths."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, stack

from matchmill.plans.marts.groupings import build_lane_duels
from matchmill.plans.marts.matches import load_matches

_LEAD_COLUMNS = {"avg_gold_lead": "gold", "avg_cs_lead": "cs", "avg_kill_lead": "kills"}
# Convergence tolerance for log-strength updates, and the maximum number of consecutive steps without improvement.
_SETTLED, _PATIENCE = 1e-10, 100


def compute_matchups(matches: DataFrame) -> DataFrame:
    """Compute win rates and mean leads per lane, ``champion`` and ``opponent``, from the champion's perspective."""
    player, opponent = col("own"), col("other")
    both_perspectives = stack(
        lit(2), "winner", "loser", lit(True), "loser", "winner", lit(False)
    )
    return (
        build_lane_duels(matches, "champion", *_LEAD_COLUMNS.values())
        .where(col("winner.champion").isNotNull() & col("loser.champion").isNotNull())
        .select("lane", both_perspectives.alias("own", "other", "won"))
        .groupBy(
            "lane",
            player["champion"].alias("champion"),
            opponent["champion"].alias("opponent"),
        )
        .agg(
            count("*").alias("games"),
            count_if("won").alias("wins"),
            (count_if("won") / count("*")).alias("win_rate"),
            *(
                avg(player[stat] - opponent[stat]).alias(name)
                for name, stat in _LEAD_COLUMNS.items()
            ),
        )
    )


def _solve(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve a linear system by preconditioned conjugate gradients, accurately enough for a Newton step."""
    solution = np.zeros(len(target))
    residual = target
    direction = target / diagonal
    initial_sq_norm = sq_norm = residual @ direction
    while sq_norm > 1e-12 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, previous_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / previous_sq_norm * direction
    return solution


def _fit_log_strengths(
    winners: np.ndarray, losers: np.ndarray, counts: np.ndarray, num_champions: int
) -> np.ndarray:
    """Fit Bradley-Terry log strengths to pairwise win counts by maximum likelihood, using damped Newton steps.

    Only observed pairs use memory. Raises ``ArithmeticError`` if the fit does not converge.
    """

    def sum_by_champion(values: np.ndarray, loser_sign: int) -> np.ndarray:
        return np.bincount(winners, values, num_champions) + loser_sign * np.bincount(
            losers, values, num_champions
        )

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        return (
            sum_by_champion(pair_weights * (vector[winners] - vector[losers]), -1)
            + anchor_weights * vector
        )

    log_strength = np.zeros(num_champions)
    best_gradient_norm = np.inf
    stalled_steps = 0
    while stalled_steps < _PATIENCE:
        loss_prob = 1 / (1 + np.exp(log_strength[winners] - log_strength[losers]))
        win_prob_vs_anchor = 1 / (1 + np.exp(-log_strength))
        gradient = sum_by_champion(counts * loss_prob, -1) + 1 - 2 * win_prob_vs_anchor
        pair_weights, anchor_weights = counts * loss_prob * (
            1 - loss_prob
        ), 2 * win_prob_vs_anchor * (1 - win_prob_vs_anchor)
        diagonal = sum_by_champion(pair_weights, 1) + anchor_weights
        step = _solve(apply_hessian, diagonal, gradient)
        log_strength += step / max(1.0, 2 * np.abs(step).max())
        # With billions of duels, the gradient can shrink to rounding error before the step meets the tolerance.
        if (
            np.abs(step).max() < _SETTLED
            or (np.abs(gradient) <= 1e-14 * diagonal).all()
        ):
            return log_strength
        stalled_steps = (
            0 if np.abs(gradient).sum() < best_gradient_norm else stalled_steps + 1
        )
        best_gradient_norm = min(best_gradient_norm, np.abs(gradient).sum())
    raise ArithmeticError("The champions' strengths don't converge.")


def _fit_lane(results: pd.DataFrame) -> pd.DataFrame:
    """Fit champion strengths for one lane from the duel ``count`` of each (``winner``, ``loser``) pair."""
    codes, champions = pd.factorize(
        pd.concat([results["winner"], results["loser"]]), sort=True
    )
    (winners, losers), counts = codes.reshape(2, -1), results["count"].to_numpy()
    return pd.DataFrame(
        {
            "lane": results["lane"].iloc[0],
            "champion": champions,
            "duels": np.bincount(codes, np.tile(counts, 2)).astype("int64"),
            "wins": np.bincount(winners, counts, len(champions)).astype("int64"),
            "strength": np.exp(
                _fit_log_strengths(winners, losers, counts, len(champions))
            ),
        }
    )


def fit_champion_strengths(matches: DataFrame) -> DataFrame:
    """Fit each champion's Bradley-Terry ``strength`` per lane. The odds of winning a duel are the ratio of strengths.

    The fit is regularized with one extra win and loss against an anchor of strength 1, which keeps undefeated
    champions' strengths finite. The likelihood depends only on pairwise win counts, so Spark first aggregates
    the duels to those counts, whose number is bounded by the roster size rather than the data volume.
    """
    return (
        build_lane_duels(matches, "champion")
        .select(
            "lane",
            col("winner.champion").alias("winner"),
            col("loser.champion").alias("loser"),
        )
        .where(col("winner") != col("loser"))
        .groupBy("lane", "winner", "loser")
        .count()
        .groupBy("lane")
        .applyInPandas(
            _fit_lane,
            "lane string, champion string, duels bigint, wins bigint, strength double",
        )
    )


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each champion's performance against each lane opponent."""
    return compute_matchups(load_matches(spark, data_dir, by_match=True))


def champion_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each champion's strength per lane, adjusted for opponent strength."""
    return fit_champion_strengths(load_matches(spark, data_dir, by_match=True))
