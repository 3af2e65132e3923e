"""Tests comparing approximate and iterative reports with exact or brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from matchmill.functions.clock import from_epoch_hours
from matchmill.plans.champions import matchups
from matchmill.plans.hours.audience import (
    build_daily_sketches,
    estimate_hourly_player_overlap,
    estimate_active_players,
)
from matchmill.plans.hours.effects import estimate_hour_effects
from matchmill.reports import REPORTS
from matchmill.sources.tables import RAW_MATCHES
from tests.building import at, copy, make_dataframe
from tests.comparing import assert_same_rows, run_query


@pytest.fixture(params=["sample", "awkward_as_if_huge"])
def data_dir(request) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")


def _group_players_by(data_dir: str, key_expr: str) -> dict[object, set[str]]:
    rows = run_query(
        data_dir,
        f"SELECT {key_expr}, list(summoner_puuid) FROM raw_matches WHERE lane <> '' GROUP BY ALL",
    )
    return {key: set(players) for key, players in rows}


def test_approx_active_players_matches_exact_counts(spark, data_dir):
    players_by_date = _group_players_by(data_dir, "game_start_time::DATE")
    rows = sorted(REPORTS["approx_active_players"](spark, data_dir).collect())

    num_days = (max(players_by_date) - min(players_by_date)).days + 1
    assert [row.game_date for row in rows] == [
        min(players_by_date) + timedelta(day) for day in range(num_days)
    ]
    for row in rows:
        for window_days in (1, 7, 30):
            active_players = set().union(
                *(
                    players_by_date.get(row.game_date - timedelta(lag), ())
                    for lag in range(window_days)
                )
            )
            assert row[f"players_{window_days}d"] == pytest.approx(
                len(active_players), rel=0.02
            )


def test_approx_hour_overlap_matches_exact_overlap(spark, data_dir):
    players_by_hour = _group_players_by(data_dir, "hour(game_start_time)")
    rows = sorted(REPORTS["approx_hour_overlap"](spark, data_dir).collect())

    assert [(row.hour_a, row.hour_b) for row in rows] == list(
        combinations(sorted(players_by_hour), 2)
    )
    for row in rows:
        players_a = players_by_hour[row.hour_a]
        players_b = players_by_hour[row.hour_b]
        assert row.players_either == pytest.approx(len(players_a | players_b), rel=0.02)
        assert row.jaccard == pytest.approx(
            len(players_a & players_b) / len(players_a | players_b), abs=0.01
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    # Players 0 to 299,999 play in hour 0 of the first day, and players 200,000 to 499,999 in hour 1 of the second.
    day_index = (col("id") >= 300_000).cast("long")
    raw_df = spark.range(600_000).select(
        (col("id") - 100_000 * day_index).cast("string").alias("summoner_puuid"),
        from_epoch_hours(25 * day_index).alias("game_start_time"),
        lit("TOP").alias("lane"),
    )
    sketches_df = build_daily_sketches(raw_df)

    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 40_000
    assert estimate_active_players(
        sketches_df, date(1970, 1, 1), date(1970, 1, 2)
    ).first()[0] == pytest.approx(500_000, rel=0.03)
    overlap = estimate_hourly_player_overlap(raw_df).first()
    assert overlap.players_either == pytest.approx(500_000, rel=0.03)
    assert overlap.jaccard == pytest.approx(0.2, abs=0.015)


def test_approx_hourly_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_query(
        data_dir,
        """SELECT hour(game_start_time), lane, list([cs, gold, damage_dealt]), list(duration_min)
        FROM {{matches_mart}} WHERE duration_min > 0 GROUP BY ALL""",
    )
    rates = {
        (hour, lane, metric): totals / np.array(durations)
        for hour, lane, game_stats, durations in groups
        for metric, totals in zip(
            ("cs_min", "gold_min", "dmg_min"), np.array(game_stats).T
        )
    }
    rows = REPORTS["approx_hourly_quantiles"](spark, data_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(rates)
    for row in rows:
        values = rates[row[:3]]
        assert row.player_rows == len(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            assert (values < estimate).mean() <= quantile + 0.001 and (
                values <= estimate
            ).mean() >= quantile - 0.001


def _fit_ridge_hour_effects(games: list[tuple]) -> list[tuple]:
    """Compute reference hour effects with one dense ridge regression over (hour, lane, player, rate) tuples."""
    *factors, rates = zip(*games)
    hour_one_hot, *other_one_hots = (
        np.array(factor)[:, None] == np.unique(factor) for factor in factors
    )
    design, rates = np.hstack([hour_one_hot, *other_one_hots]).astype(float), np.array(
        rates
    )
    coefficients = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ (rates - rates.mean())
    )
    hour_effects = hour_one_hot @ coefficients[: hour_one_hot.shape[1]]
    return [
        (
            hour,
            int(mask.sum()),
            rates[mask].mean(),
            rates.mean() + hour_effects[mask][0] - hour_effects.mean(),
        )
        for hour, mask in zip(sorted(set(factors[0])), hour_one_hot.T)
    ]


def test_hour_effects_match_dense_ridge_regression(spark, data_dir):
    games_sql = """SELECT hour(game_start_time), lane, summoner_puuid, cs / duration_min
        FROM {{matches_mart}} WHERE duration_min >= 5"""

    assert_same_rows(
        REPORTS["adjusted_hour_effects"](spark, data_dir),
        _fit_ridge_hour_effects(run_query(data_dir, games_sql)),
    )


def test_hour_effects_adjust_for_3000_distinct_lanes(spark):
    games = [
        (n // 2_000, f"lane {n % 3_000}", f"p{n % 2}", n * n % 17 + n // 1_500)
        for n in range(6_000)
    ]
    rows = [
        copy(player, f"M{n}", game_start_time=at(hour), lane=lane, cs=30 * rate)
        for n, (hour, lane, player, rate) in enumerate(games)
    ]

    assert_same_rows(
        estimate_hour_effects(make_dataframe(spark, RAW_MATCHES, rows)),
        _fit_ridge_hour_effects(games),
    )


def test_strength_fit_converges_on_long_win_chains_or_raises(monkeypatch):
    winners = np.arange(3_000)[np.arange(3_000) % 30 != 29]
    losers = winners + 1
    counts = np.full(len(winners), 10**9)

    strengths = np.exp(matchups._fit_log_strengths(winners, losers, counts, 3_000))

    expected_upsets = (
        counts * strengths[losers] / (strengths[winners] + strengths[losers])
    )
    win_residuals = np.bincount(winners, expected_upsets, 3_000) - np.bincount(
        losers, expected_upsets, 3_000
    )
    assert win_residuals + 1 == pytest.approx(
        2 * strengths / (strengths + 1), abs=1e-6
    ) and strengths.max() > np.exp(200)
    monkeypatch.setattr(matchups, "_solve", lambda *_: np.full(3_000, 1e-3))
    with pytest.raises(ArithmeticError):
        matchups._fit_log_strengths(winners, losers, counts, 3_000)


def test_rank_stability_matches_bootstrap_resampling(spark, data_dir):
    flags_by_hour = run_query(
        data_dir,
        "SELECT hour(started), list(given_up OR minutes < 5) FROM {{whole_matches}} GROUP BY ALL",
    )
    rng = np.random.default_rng(1)
    bootstrap_rates = np.array(
        [
            rng.choice(flags, (20_000, len(flags))).mean(axis=1)
            for _, flags in sorted(flags_by_hour)
        ]
    )
    rows = sorted(REPORTS["hour_rank_stability"](spark, data_dir).collect())

    assert [row[:3] for row in rows] == [
        (hour, len(flags), sum(flags)) for hour, flags in sorted(flags_by_hour)
    ]
    for column, extreme_rates in (
        ("chance_best", bootstrap_rates.min(axis=0)),
        ("chance_worst", bootstrap_rates.max(axis=0)),
    ):
        is_extreme = bootstrap_rates == extreme_rates
        probabilities = [row[column] for row in rows]
        assert probabilities == pytest.approx(
            (is_extreme / is_extreme.sum(axis=0)).mean(axis=1), abs=0.025
        )
        assert sum(probabilities) == pytest.approx(1)
    assert_same_rows(REPORTS["hour_rank_stability"](spark, data_dir), rows)


def test_champion_strengths_reproduce_observed_wins(spark, data_dir):
    """Predicted wins equal observed wins at the maximum likelihood estimate."""
    duel_sides = run_query(
        data_dir,
        """SELECT lane, a.champion, b.champion, a.win FROM {{duel_sides}} a JOIN {{duel_sides}} b USING (match_id, lane)
        WHERE a.champion <> b.champion""",
    )
    rows = REPORTS["champion_strength"](spark, data_dir).collect()
    strengths = {(row.lane, row.champion): row.strength for row in rows}
    duels = Counter()
    wins = Counter()
    predicted_wins = Counter()
    for lane, champion, opponent, won in duel_sides:
        duels[lane, champion] += 1
        wins[lane, champion] += won
        predicted_wins[lane, champion] += strengths[lane, champion] / (
            strengths[lane, champion] + strengths[lane, opponent]
        )

    assert sorted(row[:4] for row in rows) == sorted(
        (*key, duels[key], wins[key]) for key in duels
    )
    for key, strength in strengths.items():
        assert predicted_wins[key] + 2 * strength / (strength + 1) == pytest.approx(
            wins[key] + 1, abs=1e-8
        )


def test_win_rank_matches_exact_pagerank(spark, data_dir):
    duels = run_query(
        data_dir,
        """SELECT max(summoner_puuid) FILTER (win), max(summoner_puuid) FILTER (NOT win)
        FROM {{duel_sides}} GROUP BY match_id, lane""",
    )
    players, player_indices = np.unique(duels, return_inverse=True)
    num_players = len(players)
    win_matrix = np.zeros((num_players, num_players), dtype=int)
    np.add.at(win_matrix, tuple(player_indices.T), 1)
    wins = win_matrix.sum(axis=1)
    losses = win_matrix.sum(axis=0)
    transition_matrix = np.where(
        losses > 0, win_matrix / np.maximum(losses, 1), 1 / num_players
    )
    rows = sorted(REPORTS["player_win_rank"](spark, data_dir).collect())

    assert [row[:3] for row in rows] == list(zip(players, wins + losses, wins))
    exact_scores = np.linalg.solve(
        np.eye(num_players) - 0.85 * transition_matrix, np.full(num_players, 0.15)
    )
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-7)


def test_ratings_match_sequential_weekly_elo_updates(spark, data_dir):
    matches = run_query(
        data_dir,
        """SELECT date_trunc('week', max(game_start_time)) AS week,
            list(summoner_puuid) FILTER (win) AS winners, list(summoner_puuid) FILTER (NOT win) AS losers
        FROM {{matches_mart}} GROUP BY match_id HAVING len(winners) = 5 AND len(losers) = 5 ORDER BY week""",
    )
    ratings = defaultdict(lambda: [1500.0])
    game_counts = Counter()
    for _, weekly_matches in groupby(matches, key=lambda match: match[0]):
        residuals = defaultdict(list)
        for _, winners, losers in weekly_matches:
            for team, opponents, outcome in (
                (winners, losers, 1),
                (losers, winners, 0),
            ):
                rating_diff = mean(ratings[player][-1] for player in opponents) - mean(
                    ratings[player][-1] for player in team
                )
                for player in team:
                    residuals[player].append(
                        outcome - 1 / (1 + 10 ** (rating_diff / 400))
                    )
        for player, values in residuals.items():
            ratings[player].append(ratings[player][-1] + 64 * mean(values))
            game_counts[player] += len(values)
    expected = [
        (player, game_counts[player], len(history) - 1, history[-1], max(history))
        for player, history in ratings.items()
    ]

    assert_same_rows(REPORTS["player_ratings"](spark, data_dir), expected)
