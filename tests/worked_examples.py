"""Synthetic edge-case inputs and hand-calculated expected results for each exact report.

By default, each row is a win as Ash at TOP that starts at noon on Friday, 1 March 2024, lasts 30 minutes,
has every counter set to 1, and is loaded at the next midnight.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product
from math import sqrt

from matchmill.sources.tables import (
    HISTORY_BLOBS,
    INGEST_RUNS,
    LADDER_DOCS,
    MATCH_BLOBS,
    MATCH_VERSIONS,
    RAW_MATCHES,
    RAW_PLAYERS,
)
from tests.building import (
    at,
    make_blob,
    copy,
    make_history_blob_name,
    make_player_row,
    make_match_rows,
)

SOLO = ("top", "RANKED_SOLO_5x5")


def _make_game_row(
    player: str, match_id: str, hour: float, **overrides: object
) -> dict:
    return copy(player, match_id, game_start_time=at(hour), **overrides)


def _make_champion_pick_rows(
    match_id: str, winners: Sequence[str | None], losers: Sequence[str | None]
) -> list[dict]:
    picks = [(champion, True) for champion in winners] + [
        (champion, False) for champion in losers
    ]
    return [
        copy(f"p{player_index}", match_id, champion=champion, win=won)
        for player_index, (champion, won) in enumerate(picks)
    ]


def _make_teammate_rows(team: Sequence[str], game_count: int) -> list[dict]:
    matches = ((f"{'+'.join(team)} {i}", at(i)) for i in range(game_count))
    return [
        row
        for match_id, start_time in matches
        for row in make_match_rows(
            match_id, team, [match_id], game_start_time=start_time
        )
    ]


def _make_march_date(day: int) -> date:
    return date(2024, 3, day)


_THREE_SNAPSHOTS = {
    RAW_PLAYERS: [
        *[make_player_row("a", at(0))] * 2,
        make_player_row("b", at(0)),
        make_player_row("c", at(0), leaguepoints=100),
        make_player_row("a", at(24), leaguepoints=400, totalgames=6),
        make_player_row("c", at(24), leaguepoints=700),
        make_player_row("a", at(96), leaguepoints=450),
        make_player_row("b", at(96), leaguepoints=300, summonerpuuid="a"),
    ]
}
LADDER_EXAMPLES = {
    "ladder_movement": (
        _THREE_SNAPSHOTS,
        [
            ("a", at(0), *SOLO, 500, 1, None, None, None),
            ("b", at(0), *SOLO, 500, 1, None, None, None),
            ("c", at(0), *SOLO, 100, 3, None, None, None),
            ("a", at(24), *SOLO, 400, 2, -1, -100, 2),
            ("c", at(24), *SOLO, 700, 1, 2, 600, 0),
            ("a", at(96), *SOLO, 450, 1, 1, 50, -2),
            ("b", at(96), *SOLO, 300, 2, None, None, None),
        ],
    ),
    "ladder_spells": (
        _THREE_SNAPSHOTS,
        [
            (*SOLO, "a", at(0), at(96), None, 1, 3, 500, 500),
            (*SOLO, "b", at(0), at(0), at(24), 1, 1, 500, 500),
            (*SOLO, "b", at(96), at(96), None, 2, 1, 300, 300),
            (*SOLO, "c", at(0), at(24), at(96), 1, 2, 100, 700),
        ],
    ),
    "ladder_turnover": (
        _THREE_SNAPSHOTS,
        [
            (*SOLO, at(0), 3, 100, 500, 500.0, 3, 0, 0, 0),
            (*SOLO, at(24), 2, 400, 700, 550.0, 0, 0, 1, 0),
            (*SOLO, at(96), 2, 300, 450, 375.0, 0, 1, 1, 1),
        ],
    ),
}

_HOURLY_GAME_ROWS = [
    _make_game_row("a", "M1", 1, duration_min=4.0, surrender=True),
    _make_game_row("a", "M2", 1, duration_min=5.0),
    _make_game_row("a", "M3", 1.5, duration_min=10.0, surrender=True),
    _make_game_row("b", "M3", 2, duration_min=20.0),
    _make_game_row("a", "M4", 2),
    _make_game_row("a", "M5", 3),
]
# Surrender rate by local hour for Sunday games starting 30 minutes before and exactly at the start of European DST.
_DST_TRANSITION_CASES = {
    "UTC": {0: 0.0, 1: 1.0},
    "Europe/London": {0: 0.0, 2: 1.0},
    "Europe/Berlin": {1: 0.0, 3: 1.0},
}
HOURLY_EXAMPLES = {
    "best_hours_to_play": (
        _HOURLY_GAME_ROWS,
        [
            (1, 2, 1, 1, 1, 0.5, 4.5, 2),
            (2, 2, 1, 0, 1, 0.5, 25.0, 2),
            (3, 1, 0, 0, 0, 0.0, 30.0, 1),
        ],
    ),
    "hourly_match_distribution": (_HOURLY_GAME_ROWS, [(1, 2), (2, 2), (3, 1)]),
    "night_vs_day_test": (
        [
            _make_game_row("a", f"M{kills}", hour, kills=kills, duration_min=1.0)
            for hour, kills in [(0, 1), (7.9, 3), (8, 4), (23, 8)]
        ]
        + [_make_game_row("a", "M0", 1, duration_min=0.0)],
        [("TOP", "kills_min", 2, 2, 2.0, 6.0, -4 / sqrt(5), 25 / 17)]
        + [
            ("TOP", metric, 2, 2, 1.0, 1.0, None, None)
            for metric in ("deaths_min", "cs_min", "gold_min", "dmg_min")
        ],
    ),
    "night_effect_trend": (
        [
            _make_game_row("a", "M1", 7, surrender=True),
            _make_game_row("a", "M2", 48 + 8),
        ],
        [
            (_make_march_date(1), 1, 0, 1.0, None, None),
            (_make_march_date(2), 1, 0, 1.0, None, None),
            (_make_march_date(3), 1, 1, 1.0, 0.0, sqrt(2)),
        ],
    ),
    "weekday_hour_heatmap": (
        [
            _make_game_row("a", "M1", 30 * 24 + 0.5),
            _make_game_row("a", "M2", 30 * 24 + 1, surrender=True),
        ],
        [
            (
                time_zone,
                day,
                hour,
                *(
                    (1, 30.0, rates[hour])
                    if day == 7 and hour in rates
                    else (0, None, None)
                ),
            )
            for (time_zone, rates), day, hour in product(
                _DST_TRANSITION_CASES.items(), range(1, 8), range(24)
            )
        ],
    ),
    "concurrent_games": (
        [
            _make_game_row("a", f"M{hour}", hour, duration_min=duration)
            for hour, duration in [(12, 30), (12.5, 90), (13.5, 30), (15, 0.008)]
        ],
        [(at(12), 2, 2, 1), (at(13), 1, 2, 2)],
    ),
    "hourly_lobby_strength": (
        {
            RAW_MATCHES: [
                *(_make_game_row(player, "M1", 200) for player in "abc"),
                copy("a", "M2"),
            ],
            RAW_PLAYERS: [
                make_player_row("a", at(200 - 168), leaguepoints=100),
                make_player_row("b", at(200), leaguepoints=300),
                make_player_row("twin", at(200), leaguepoints=400, summonerpuuid="b"),
                make_player_row("c", at(200 - 169)),
                make_player_row("c", at(199), queue="RANKED_FLEX"),
                make_player_row("c", at(201)),
            ],
        },
        [(8, 1, 3, 2, 250.0, 300.0), (12, 1, 1, 0, None, None)],
    ),
    "hourly_off_lane_share": (
        [
            _make_game_row("a", "M1", 1, win=False),
            _make_game_row("a", "M2", 2, lane="JUNGLE"),
            _make_game_row("b", "M1", 1),
        ],
        [(1, 2, 1, 0.5, 1.0, 0.0), (2, 1, 0, 0.0, 1.0, None)],
    ),
    "player_best_times": (
        [_make_game_row("a", f"M{i}", (7, 23)[i % 2]) for i in range(20)]
        + [
            copy("one game too short", f"M{i}", duration_min=4.0 + i) for i in range(20)
        ],
        [("a", 4, 10, 10, 1.0, 10 / (10 + 1.96**2), 20, 1.0)],
    ),
    "dashboard_cube": (
        [
            copy("a", "M1", gold=60),
            copy("a", "M2", champion=None, duration_min=0.0, win=False, kills=3),
        ],
        [
            row
            for grouping_id, hour, lane in [
                (0, 12, "TOP"),
                (2, 12, None),
                (4, None, "TOP"),
                (6, None, None),
            ]
            for row in [
                (grouping_id, hour, lane, "Ash", 1, 1, 1, 1.0, 1.0, 1.0, 1.0, 2.0),
                (grouping_id, hour, lane, None, 1, 1, 1, 0.0, 3.0, 1.0, 1.0, None),
                (grouping_id + 1, hour, lane, None, 2, 2, 1, 0.5, 2.0, 1.0, 1.0, 2.0),
            ]
        ],
    ),
}

MART_EXAMPLES = {
    "match_summaries": (
        [
            *make_match_rows("M1", "abcde", "fghi"),
            copy("j", "M1", win=False, kills=4, gold=3),
            copy("b", "M2", damage_dealt=0),
            _make_game_row("B", "M2", 13, damage_dealt=0, surrender=True, win=False),
        ],
        [
            ("M1", at(12), 30.0, 10, 5, False, 13, -3, -2, "a", 0.1),
            ("M2", at(13), 30.0, 2, 1, True, 2, None, None, "B", None),
        ],
    ),
    "game_statistics_history": (
        [
            copy("a", "M", kills=2, cs=60),
            *[copy("b", "M", kills=4, duration_min=0.0)] * 2,
            copy("a", "M", lane="JUNGLE", cs=30, retrieve_time=at(48)),
            copy("a", "M", lane="", retrieve_time=at(72)),
        ],
        [
            (_make_march_date(2), 12, "TOP", 2, 3.0, 1.0, 2.0),
            (_make_march_date(3), 12, "TOP", 1, 4.0, 1.0, None),
            (_make_march_date(3), 12, "JUNGLE", 1, 1.0, 1.0, 1.0),
            (_make_march_date(4), 12, "TOP", 1, 4.0, 1.0, None),
            (_make_march_date(4), 12, "JUNGLE", 1, 1.0, 1.0, 1.0),
        ],
    ),
    "players_mart_history": (
        {
            RAW_MATCHES: [
                _make_game_row("a", "M1", 1, champion=None),
                _make_game_row("a", "M2", 2, lane="JUNGLE", champion="Oak"),
            ],
            RAW_PLAYERS: [
                *(make_player_row("a", at(hour)) for hour in (1, 2, 3, 3)),
                make_player_row("twin", at(3), summonerpuuid="a"),
            ],
        },
        [
            ("a", at(2), *SOLO, "a", 500, 1, "TOP", None, 1),
            ("a", at(3), *SOLO, "a", 500, 2, "JUNGLE", "Oak", 1),
            ("twin", at(3), *SOLO, "a", 500, 2, "JUNGLE", "Oak", 1),
        ],
    ),
}

CHAMPION_EXAMPLES = {
    "champion_tier_list": (
        [
            copy("a", "M", deaths=0),
            *_make_champion_pick_rows("M", [None], ["Fir", "ash", "Elm", "ash"]),
        ],
        [
            ("TOP", "Ash", 1, 1, 1.0, 0.2, 2.0, 1 / (1 + 1.96**2), 1),
            ("TOP", "ash", 2, 0, 0.0, 0.4, 2.0, 0.0, 2),
            ("TOP", "Elm", 1, 0, 0.0, 0.2, 2.0, 0.0, 3),
            ("TOP", "Fir", 1, 0, 0.0, 0.2, 2.0, 0.0, 4),
        ],
    ),
    "champion_weekly_trend": (
        [
            _make_game_row("a", "Sunday night", 71),
            _make_game_row("a", "Monday", 72, win=False),
            _make_game_row("b", "Monday", 72, champion="Oak"),
            _make_game_row("b", "two weeks on", 72 + 336, champion="Oak"),
        ],
        [
            (date(2024, 2, 26), "Ash", 1, 1.0, 1.0, None, 1),
            (date(2024, 2, 26), "Oak", 0, 0.0, None, None, 2),
            (_make_march_date(4), "Ash", 1, 0.5, 0.0, 1.0, 1),
            (_make_march_date(4), "Oak", 1, 0.5, 1.0, 0.0, 1),
            (_make_march_date(18), "Ash", 0, 0.0, None, None, 2),
            (_make_march_date(18), "Oak", 1, 1.0, 1.0, None, 1),
        ],
    ),
    "champion_patch_trend": (
        {
            RAW_MATCHES: [
                *_make_champion_pick_rows("M1", ["Oak"], ["Ash"]),
                *_make_champion_pick_rows("M2", ["Ash"], [None]),
                copy("a", "M3"),
                copy("a", "M4"),
            ],
            MATCH_VERSIONS: [
                {"match_id": match_id, "game_version": version}
                for match_id, version in [
                    ("M1", "3.10"),
                    ("M2", "03.09.x"),
                    ("M3", "3.9b"),
                ]
            ],
        },
        [
            ("3.9", "Ash", 1, 1, 1.0, 1.0, None, None, None),
            ("3.9", "Oak", 0, 0, 0.0, None, None, None, None),
            ("3.10", "Ash", 1, 0, 0.5, 0.0, "3.9", -0.5, -1.0),
            ("3.10", "Oak", 1, 1, 0.5, 1.0, "3.9", 0.5, None),
        ],
    ),
    "champion_power_curves": (
        [
            copy("a", f"M{duration}", duration_min=duration, win=won)
            for duration, won in [
                (4.9, True),
                (5, True),
                (25, False),
                (35, True),
                (60, False),
            ]
        ],
        [
            ("Ash", "early", 1, 1, 1.0, 0.5),
            ("Ash", "mid", 1, 0, 0.0, -0.5),
            ("Ash", "late", 2, 1, 0.5, 0.0),
        ],
    ),
    "champion_learning_curves": (
        [
            copy(
                "a",
                f"M{game_number}",
                cs=30,
                win=game_number % 2 == 1,
                duration_min=30 * (game_number < 4),
            )
            for game_number in (1, 2, 3, 4)
        ],
        [
            ("Ash", 1, 1, 1.0, 2.0, 1.0),
            ("Ash", 2, 2, 0.5, 2.0, 1.0),
            ("Ash", 4, 1, 0.0, 2.0, None),
        ],
    ),
    "lane_matchups": (
        [
            copy("a", "M", gold=5, cs=3, kills=0),
            *_make_champion_pick_rows("M", [], ["Oak"]),
            *_make_champion_pick_rows("mirror", ["Ash"], ["Ash"]),
            *_make_champion_pick_rows("three in the lane", ["Ash"], ["Oak", "Elm"]),
            *_make_champion_pick_rows("unnamed", ["Ash"], [None]),
        ],
        [
            ("TOP", "Ash", "Oak", 1, 1, 1.0, 4.0, 2.0, -1.0),
            ("TOP", "Oak", "Ash", 1, 0, 0.0, -4.0, -2.0, 1.0),
            ("TOP", "Ash", "Ash", 2, 1, 0.5, 0.0, 0.0, 0.0),
        ],
    ),
    "champion_synergy": (
        [
            *_make_champion_pick_rows("M1", "AAB", [None]),
            *_make_champion_pick_rows("M2", "C", "BA"),
            *_make_champion_pick_rows("M3", "A", [None]),
            *_make_champion_pick_rows("M4", "AB", ""),
        ],
        [("A", "B", 2, 1, 0.5, 7 / 12, 2.0)],
    ),
    "frequent_team_cores": (
        [
            *_make_champion_pick_rows("M1", "ABCD", "X"),
            *_make_champion_pick_rows("M2", "X", "DCBA"),
            *_make_champion_pick_rows("six", "ABCEFG", "EFG"),
        ],
        [
            (list(core), len(core), 2, 0.5)
            for core in ("ABC", "ABD", "ACD", "BCD", "ABCD")
        ],
    ),
}

_DEATHS = [0, 0, 0, 0, 10, 10, 20, 20, 20, 100]
PLAYER_EXAMPLES = {
    "player_profiles": (
        {
            RAW_MATCHES: [
                _make_game_row("a", "M1", 7, summoner_name="Old", deaths=0),
                _make_game_row(
                    "a",
                    "M2",
                    8,
                    summoner_name="New",
                    deaths=0,
                    champion=None,
                    win=False,
                ),
                _make_game_row("a", "M3", 8, summoner_name="", deaths=0),
                copy("b", "M1"),
            ],
            RAW_PLAYERS: [
                make_player_row("a", at(0), leaguepoints=700),
                make_player_row("a", at(24)),
                make_player_row("idle", at(24)),
            ],
        },
        [
            ("a", "New", 3, 2, at(7), at(8), 1, 1.5, 6.0, 1 / 3, 700),
            ("b", None, 1, 1, at(12), at(12), 1, 0.5, 2.0, 0.0, None),
        ],
    ),
    "player_champion_pools": (
        [
            _make_game_row("a", f"M{i}", i, champion=champion)
            for i, champion in enumerate(
                [*["Oak"] * 4, "Fir", "Fir", "Elm", "Ash", None]
            )
        ]
        + [copy("b", "M")],
        [
            ("a", 1, "Oak", 4, 0.5, 1.0, at(3), 1.75),
            ("a", 2, "Fir", 2, 0.25, 1.0, at(5), 1.75),
            ("a", 3, "Ash", 1, 0.125, 1.0, at(7), 1.75),
            ("b", 1, "Ash", 1, 1.0, 1.0, at(12), 0.0),
        ],
    ),
    "player_streaks": (
        [
            _make_game_row("a", f"M{hour}", hour, win=result == "W")
            for hour, result in enumerate("WWLWWLLL")
        ]
        + [
            copy("b", "M", win=False),
            copy("tied", "M9"),
            copy("tied", "M10", win=False),
        ],
        [
            ("a", 8, 4, 2, 3, at(0), -3),
            ("b", 1, 1, 0, 1, None, -1),
            ("tied", 2, 2, 1, 1, at(12), 1),
        ],
    ),
    "player_recent_form": (
        [
            _make_game_row("a", "M1", 0, deaths=0),
            _make_game_row("a", "M2", 0, win=False),
            _make_game_row("a", "M3", 168),
            _make_game_row("a", "M4", 169),
        ],
        [
            ("a", "M1", 1, None, None, 0, None),
            ("a", "M2", 2, 1.0, 2.0, 0, at(0)),
            ("a", "M3", 3, 0.5, 4.0, 2, at(0)),
            ("a", "M4", 4, 2 / 3, 3.0, 1, at(168)),
        ],
    ),
    "player_name_history": (
        {
            RAW_PLAYERS: [
                make_player_row("a", at(hour), summonername="Ann")
                for hour in (0, 1, 1, 2, 3)
            ],
            RAW_MATCHES: [
                copy("a", "M1", summoner_name="ann", lane="", retrieve_time=at(2)),
                copy("a", "M2", summoner_name=""),
            ],
        },
        [
            ("a", "Ann", at(0), at(2), False, 2),
            ("a", "ann", at(2), at(3), False, 1),
            ("a", "Ann", at(3), None, True, 1),
        ],
    ),
    "session_tilt": (
        [
            _make_game_row("a", "long", 0, duration_min=120.0),
            _make_game_row("a", "overlapping", 0.5, win=False, deaths=3),
            _make_game_row("a", "after exactly 30 minutes", 2.5),
            _make_game_row("a", "after 45 minutes", 3.75, win=False),
        ],
        [
            (1, "none", 2, 1, 0.5, 1.0, 0.5),
            (2, "win", 1, 1, 0.0, 3.0, 0.0),
            (3, "loss", 1, 1, 1.0, 1.0, 1.0),
        ],
    ),
    "lane_percentile_ranks": (
        [
            copy("a", "M"),
            copy("b", "M", cs=2, duration_min=60.0),
            copy("c", "M", cs=3),
            copy("d", "M", duration_min=0.0),
            copy("e", "M", lane="JUNGLE"),
        ],
        [
            ("a", "M", "TOP", 0.0, 0.5, 0.5),
            ("b", "M", "TOP", 0.0, 0.0, 0.0),
            ("c", "M", "TOP", 1.0, 0.5, 0.5),
            ("e", "M", "JUNGLE", 0.0, 0.0, 0.0),
        ],
    ),
    "unusual_performances": (
        [
            copy("a", f"M{i}", deaths=deaths, duration_min=10.0)
            for i, deaths in enumerate(_DEATHS)
        ]
        + [
            copy("b", f"M{i}", deaths=deaths, champion="Oak", duration_min=10.0)
            for i, deaths in enumerate(_DEATHS[1:])
        ]
        + [copy("b", "too short to be the tenth", champion="Oak", duration_min=9.9)],
        [("a", "M9", "TOP", "Ash", 10.0, 1.0, 1.0, 0.6745 * 9)],
    ),
    "duo_partners": (
        [
            *_make_teammate_rows("ba", 5),
            *make_match_rows("opposed", "a", "b"),
            *_make_teammate_rows("cd", 4),
            *make_match_rows("one-sided", "cd", ""),
        ],
        [("a", "b", 5, 5, 1, at(4), 1.0, 0.0)],
    ),
    "premade_groups": (
        [
            row
            for team in ("ab", "bc", "cx", "dy")
            for row in _make_teammate_rows(team, 5)
        ]
        + _make_teammate_rows("x", 46)
        + _make_teammate_rows("y", 45),
        [
            ("a", "a", 3, 1, 2),
            ("b", "a", 3, 2, 2),
            ("c", "a", 3, 1, 2),
            ("d", "d", 2, 1, 1),
            ("y", "d", 2, 1, 1),
        ],
    ),
}
