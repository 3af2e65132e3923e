"""Tests for model quality on the holdout set and for leakage of holdout data into training."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from matchmill.functions.game import LANES
from matchmill.plans.marts.matches import load_matches
from matchmill.plans.models import tastes
from matchmill.plans.models.features import TRAIN_BEFORE, started_before
from matchmill.plans.models.forecast import forecast_volume, match_volume_forecast
from matchmill.plans.models.lanes import lane_imputation, predict_lanes
from matchmill.plans.models.styles import cluster_styles, playstyle_clusters
from matchmill.plans.models.winning import (
    draft_win_model,
    score_drafts,
    score_performances,
    win_model,
)
from matchmill.sources.tables import PARTICIPANT_KEY, RAW_MATCHES
from tests.building import copy, make_dataframe, make_match_rows
from tests.comparing import assert_same_rows, run_query

HOLDOUT_CONDITION = "game_start_time >= '2024-03-25'"


def _log_loss(predictions: pd.DataFrame) -> float:
    return -np.log(
        np.where(
            predictions.win,
            predictions.win_probability,
            1 - predictions.win_probability,
        )
    ).mean()


def test_win_model_meets_holdout_auc_and_log_loss_thresholds(spark, large_sample_dir):
    predictions = win_model(spark, large_sample_dir).toPandas()
    wins = predictions.win.sum()
    losses = (~predictions.win).sum()
    roc_auc = (
        predictions.win_probability.rank()[predictions.win].sum()
        - wins * (wins + 1) / 2
    ) / (wins * losses)

    assert roc_auc >= 0.85
    assert _log_loss(predictions) <= 0.48


def test_win_model_scores_all_holdout_games_without_label_leakage(spark, awkward_dir):
    matches_df = load_matches(spark, awkward_dir)
    rows = score_performances(matches_df).collect()
    flipped_df = score_performances(
        matches_df.withColumn("win", col("win") == started_before(TRAIN_BEFORE))
    )

    holdout_sql = (
        "SELECT summoner_puuid, match_id, win FROM {{matches_mart}} WHERE duration_min >= 5 AND "
        + HOLDOUT_CONDITION
    )
    assert_same_rows([row[:3] for row in rows], run_query(awkward_dir, holdout_sql))
    assert all(0 < row.win_probability < 1 for row in rows)
    assert_same_rows(flipped_df.withColumn("win", ~col("win")), rows)


def test_draft_model_beats_random_baseline(spark, large_sample_dir):
    assert _log_loss(draft_win_model(spark, large_sample_dir).toPandas()) <= 0.67


def test_draft_model_scores_both_teams_without_label_leakage(spark, awkward_dir):
    holdout_sql = (
        """SELECT match_id FROM {{match_summaries}} WHERE players = 10 AND winners = 5 AND """
        + HOLDOUT_CONDITION
    )
    match_ids = [match_id for (match_id,) in run_query(awkward_dir, holdout_sql)]
    matches_df = load_matches(spark, awkward_dir)
    rows = score_drafts(matches_df).collect()
    probabilities = {row[:2]: row.win_probability for row in rows}
    flipped_df = score_drafts(
        matches_df.withColumn("win", col("win") != col("match_id").isin(match_ids))
    )

    assert len(rows) == 2 * len(match_ids) > 0
    assert all(
        probabilities[match_id, True] + probabilities[match_id, False]
        == pytest.approx(1)
        for match_id in match_ids
    )
    assert_same_rows(flipped_df.withColumn("win", ~col("win")), rows)


def test_draft_model_learns_coefficient_for_rarest_of_3000_champions(spark):
    common_rows = [
        row for i in range(900) for row in make_match_rows(f"M{i}", "abcde", "fghij")
    ]
    common_rows = [
        row | {"champion": f"c{i % 3_000}"} for i, row in enumerate(common_rows)
    ]
    rare_rows = make_match_rows("won", "abcde", "fghij") + make_match_rows(
        "later", "abcde", "fghij", game_start_time=TRAIN_BEFORE
    )
    rare_rows = [
        row | {"champion": "rarest" if row["summoner_puuid"] == "a" else None}
        for row in rare_rows
    ]

    probabilities = dict(
        score_drafts(
            make_dataframe(spark, RAW_MATCHES, common_rows + rare_rows), ridge=4.0
        )
        .drop("match_id")
        .collect()
    )

    # After one win, the champion's coefficient x satisfies x = 1 - logistic(x).
    assert probabilities == pytest.approx({True: 0.599, False: 0.401}, abs=0.001)


def test_models_fall_back_to_uniform_prior_without_training_data(spark):
    raw_df = make_dataframe(
        spark,
        RAW_MATCHES,
        make_match_rows("M", "abcde", "fghij", game_start_time=TRAIN_BEFORE),
    )

    assert [row.win_probability for row in score_performances(raw_df).collect()] == [
        0.5
    ] * 10
    assert [row.win_probability for row in score_drafts(raw_df).collect()] == [0.5] * 2
    assert [row.predicted_lane in LANES for row in predict_lanes(raw_df).collect()] == [
        True
    ] * 10


def test_lane_imputation_meets_holdout_accuracy_threshold(spark, large_sample_dir):
    with_champion_df = load_matches(spark, large_sample_dir).where(
        col("champion").isNotNull()
    )
    predictions = (
        lane_imputation(spark, large_sample_dir)
        .join(with_champion_df, PARTICIPANT_KEY, "left_semi")
        .toPandas()
    )

    assert (predictions.true_lane == predictions.predicted_lane).mean() >= 0.93


@pytest.mark.usefixtures("as_if_huge")
def test_lane_imputation_covers_all_blank_and_holdout_rows(spark, awkward_dir):
    expected = run_query(
        awkward_dir,
        """SELECT summoner_puuid, match_id, 'blank', NULL FROM raw_matches
        GROUP BY ALL HAVING count(*) FILTER (lane <> '') = 0
        UNION ALL SELECT summoner_puuid, match_id, 'test', lane FROM {{matches_mart}}"""
        f" WHERE lane IN {LANES} AND duration_min >= 5 AND {HOLDOUT_CONDITION}",
    )
    rows = lane_imputation(spark, awkward_dir).collect()

    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.predicted_lane for row in rows} <= set(LANES)


def test_playstyle_clusters_have_low_inertia_and_exact_centroid_distances(
    spark, large_sample_dir
):
    metric_columns = (
        "kills",
        "deaths",
        "assits",
        "cs",
        "damage_dealt",
        "damage_taken",
        "vision_score",
    )
    rates_sql = ", ".join(f"sum({name}) / sum(duration_min)" for name in metric_columns)
    players = run_query(
        large_sample_dir,
        f"SELECT summoner_puuid, count(*), {rates_sql}"
        " FROM {{matches_mart}} WHERE duration_min >= 5 GROUP BY ALL HAVING count(*) >= 5 ORDER BY 1",
    )
    features = pd.DataFrame([player[2:] for player in players])
    features = (features - features.mean()) / features.std(ddof=0)
    rows = sorted(playstyle_clusters(spark, large_sample_dir).collect())
    clusters = np.array([row.cluster for row in rows])
    distances = np.linalg.norm(
        features - features.groupby(clusters).transform("mean"), axis=1
    )

    assert [row[:2] for row in rows] == [player[:2] for player in players]
    assert set(clusters) == set(range(6))
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.37 * (features**2).to_numpy().sum()


def test_playstyle_clusters_are_independent_of_input_partitioning(spark, awkward_dir):
    matches_df = load_matches(spark, awkward_dir)

    assert_same_rows(
        cluster_styles(matches_df.repartition(5)), cluster_styles(matches_df)
    )


def test_identical_players_share_one_cluster(spark):
    raw_df = make_dataframe(
        spark,
        RAW_MATCHES,
        [copy(player, f"M{game}") for player in "abc" for game in range(5)],
    )

    assert {
        (row.cluster, row.distance) for row in cluster_styles(raw_df).collect()
    } == {(0, 0.0)}


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_similar_players_approximate_exact_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    picks = run_query(
        data_dir,
        "SELECT summoner_puuid, champion FROM {{matches_mart}} WHERE champion IS NOT NULL",
    )
    counts = pd.crosstab(*map(np.array, zip(*picks)))
    counts = counts[counts.sum(axis=1) >= 10]
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    cosine = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    fifth_best = dict(zip(cosine.index, np.sort(cosine.to_numpy())[:, -5]))
    rows = sorted(tastes.similar_players(spark, data_dir).collect())

    assert [row[:2] for row in rows] == [
        (player, rank) for player in sorted(fifth_best) for rank in range(1, 6)
    ]
    assert len({(row.summoner_puuid, row.neighbour_puuid) for row in rows}) == len(rows)
    assert [row.similarity for row in rows] == pytest.approx(
        [cosine.at[row[0], row[2]] for row in rows]
    )
    assert all(
        a.similarity >= b.similarity for a, b in zip(rows, rows[1:]) if a[0] == b[0]
    )
    assert (
        np.mean(
            [row.similarity >= fifth_best[row.summoner_puuid] - 0.02 for row in rows]
        )
        >= 0.95
    )


def _get_champions_by_player(data_dir: str, condition: str) -> dict[str, set[str]]:
    picks_sql = "SELECT summoner_puuid, list(champion) FROM {{matches_mart}} WHERE champion IS NOT NULL AND "
    return {
        player: set(champions)
        for player, champions in run_query(
            data_dir, f"{picks_sql} {condition} GROUP BY ALL"
        )
    }


def _collect_recommendations(rows: list) -> dict[str, list[str]]:
    recommendations = defaultdict(list)
    for player, rank, champion in sorted(rows):
        recommendations[player].append(champion)
        assert rank == len(recommendations[player])
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    train_picks, holdout_picks = (
        _get_champions_by_player(large_sample_dir, condition)
        for condition in (f"NOT {HOLDOUT_CONDITION}", HOLDOUT_CONDITION)
    )
    player_counts = Counter(
        champion for champions in train_picks.values() for champion in champions
    )
    by_popularity = sorted(
        player_counts, key=lambda champion: (-player_counts[champion], champion)
    )
    baseline = {
        player: [
            champion
            for champion in by_popularity
            if champion not in train_picks[player]
        ][:5]
        for player in train_picks
    }
    recommendations = _collect_recommendations(
        tastes.champion_recommendations(spark, large_sample_dir).collect()
    )

    def count_hits(champions_by_player: dict[str, list[str]]) -> int:
        return sum(
            not holdout_picks.get(player, set()).isdisjoint(champions)
            for player, champions in champions_by_player.items()
        )

    assert count_hits(recommendations) >= 1.3 * count_hits(baseline)


def test_rarest_of_3000_champions_is_recommended_to_player_with_similar_picks(spark):
    common_rows = [
        copy(f"p{n // 3}", f"M{n}", champion=f"c{n % 3_000}") for n in range(9_000)
    ]
    rare_rows = [
        copy(player, pick, champion=pick)
        for player, pick in [("fan", "rare"), ("fan", "rarest"), ("new", "rare")]
    ]

    recommendations = _collect_recommendations(
        tastes.recommend_champions(
            make_dataframe(spark, RAW_MATCHES, common_rows + rare_rows)
        ).collect()
    )

    assert recommendations["new"][0] == "rarest" and {
        len(champions) for champions in recommendations.values()
    } == {5}


@pytest.mark.usefixtures("at_any_scale")
def test_recommendations_exclude_played_champions_and_ignore_holdout_games(
    spark, awkward_dir
):
    train_picks = _get_champions_by_player(awkward_dir, f"NOT {HOLDOUT_CONDITION}")
    matches_df = load_matches(spark, awkward_dir)
    all_champions = set().union(*train_picks.values())
    rows = tastes.recommend_champions(matches_df).collect()
    recommendations = _collect_recommendations(rows)

    for player, played in train_picks.items():
        assert set(recommendations[player]) <= all_champions - played
        assert (
            len(set(recommendations[player]))
            == len(recommendations[player])
            == min(5, len(all_champions - played))
        )
    assert_same_rows(
        tastes.recommend_champions(matches_df.where(started_before(TRAIN_BEFORE))), rows
    )


def test_forecast_beats_constant_baseline(spark, large_sample_dir):
    cutoff = datetime(2024, 4, 1)
    hourly_sql = "SELECT date_trunc('hour', started), count(*) FROM {{whole_matches}} GROUP BY ALL"
    hourly_counts = dict(run_query(large_sample_dir, hourly_sql))
    train_count = sum(count for hour, count in hourly_counts.items() if hour < cutoff)
    baseline = train_count / (24 * (cutoff.date() - min(hourly_counts).date()).days)
    hours, actual, forecast = map(
        np.array, zip(*sorted(match_volume_forecast(spark, large_sample_dir).collect()))
    )

    assert list(hours) == list(pd.date_range(cutoff, periods=14 * 24, freq="h"))
    assert list(actual) == [hourly_counts.get(hour, 0) for hour in hours]
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= 0.8 * np.linalg.norm(baseline - actual)


def test_forecast_ignores_data_in_forecast_horizon(spark, awkward_dir):
    matches_df = load_matches(spark, awkward_dir)
    forecast_start = date(2024, 4, 1)
    train_df = matches_df.join(
        matches_df.where(~started_before(datetime(2024, 4, 1))), "match_id", "left_anti"
    )

    assert_same_rows(
        *(
            forecast_volume(df, forecast_start).drop("actual")
            for df in (matches_df, train_df)
        )
    )
