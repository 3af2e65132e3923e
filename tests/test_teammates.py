"""Test that teammate detection in oversized matches is exact without generating every pair in each team."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from matchmill.plans.players import meetings
from matchmill.sources.tables import RAW_MATCHES
from tests.building import make_dataframe, make_match_rows
from tests.comparing import assert_same_rows

GRID_SIZE = 23
# Teams are lines of five different slopes on a player grid, so no two grid players share more than one team.
# The extra player "shadow" is on every team that includes player "0/0".
TEAMS = {
    f"M{slope}-{intercept}": [
        f"{x}/{(slope * x + intercept) % GRID_SIZE}" for x in range(GRID_SIZE)
    ]
    + ["shadow"] * (intercept == 0)
    for slope in range(5)
    for intercept in range(GRID_SIZE)
}


def _make_matches(spark, teams: dict[str, list[str]]):
    return make_dataframe(
        spark,
        RAW_MATCHES,
        [
            row
            for match_id, team in teams.items()
            for row in make_match_rows(match_id, team, [match_id])
        ],
    )


def test_oversized_match_candidates_exclude_infrequent_pairs(spark):
    participants_df = meetings._add_player_hash(_make_matches(spark, TEAMS))

    assert (
        meetings._find_oversized_candidate_pairs(participants_df, 5).distinct().count()
        == 1
    )


@pytest.mark.parametrize("min_games", [1, 5])
def test_pair_counts_are_exact_when_player_is_in_every_oversized_match(
    spark, min_games
):
    teams = {match_id: [*team, "everywhere"] for match_id, team in TEAMS.items()}
    pair_counts = Counter(
        pair for team in teams.values() for pair in combinations(sorted(team), 2)
    )

    actual_df = meetings.find_frequent_teammates(
        _make_matches(spark, teams), min_games
    ).select("puuid_a", "puuid_b", "games_together")

    assert_same_rows(
        actual_df,
        [
            (*pair, game_count)
            for pair, game_count in pair_counts.items()
            if game_count >= min_games
        ],
    )
