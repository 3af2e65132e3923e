"""Aggregate the matches mart by match, lane duel, team and lobby for the reports.

Nothing guarantees that a match has only ten rows, so these functions avoid unbounded
collection of a match's rows: each aggregates or applies a limit before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from matchmill.functions.game import FULL_GAME_MINUTES, MATCH_SIZE, TEAM_SIZE
from matchmill.operators.top import top_n_per_group
from matchmill.plans.marts.matches import load_matches


def aggregate_by_match(matches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per match with its start time, duration, ``surrender`` flag and any ``extra_aggs``.

    Conflicting values within a match resolve to the maximum.
    """
    max_aggs = (
        F.max(name).alias(name)
        for name in ("game_start_time", "duration_min", "surrender")
    )
    return matches.groupBy("match_id").agg(*max_aggs, *extra_aggs)


def is_short_game() -> Column:
    """Return whether a game was abandoned in its first minutes."""
    return col("duration_min") < FULL_GAME_MINUTES


def is_surrendered_or_abandoned() -> Column:
    """Return whether a match was surrendered or abandoned."""
    return col("surrender") | is_short_game()


def build_lane_duels(matches: DataFrame, *columns: str) -> DataFrame:
    """Return a row per match and ``lane`` with exactly one ``winner`` and one ``loser``, both structs of ``columns``."""
    participant = struct(*columns)
    return (
        matches.groupBy("match_id", "lane")
        .agg(
            count("*").alias("players"),
            F.max(when(col("win"), participant)).alias("winner"),
            F.max(when(~col("win"), participant)).alias("loser"),
        )
        .filter(
            (col("players") == 2) & col("winner").isNotNull() & col("loser").isNotNull()
        )
        .select("lane", "winner", "loser")
    )


def build_teams(matches: DataFrame) -> DataFrame:
    """Return each team's ``win``, ``players`` count and sorted distinct ``champions``, for matches with both teams."""

    def aggregate_team(won: bool) -> Column:
        is_on_team = col("win") == won
        champions = sort_array(collect_set(when(is_on_team, col("champion"))))
        return struct(
            lit(won).alias("win"),
            count_if(is_on_team).alias("players"),
            champions.alias("champions"),
        )

    teams = matches.groupBy("match_id").agg(
        array(aggregate_team(True), aggregate_team(False)).alias("sides")
    )
    return teams.filter(array_min("sides.players") > 0).select(inline("sides"))


def build_lobbies(matches: DataFrame, *columns: str) -> DataFrame:
    """Return one row per match with its ``seats`` sorted by player, its ``winners`` count and a ``crowded`` flag.

    ``seats`` holds a struct of ``summoner_puuid``, ``win`` and ``columns`` per participant. A match with more
    than ten rows is flagged ``crowded`` and truncated to eleven participants; read its full rows from the mart.
    """
    participant = struct("summoner_puuid", "win", *columns)
    return (
        top_n_per_group(
            matches, ["match_id"], ["summoner_puuid"], MATCH_SIZE + 1, "seat_number"
        )
        .groupBy("match_id")
        .agg(
            sort_array(collect_list(participant)).alias("seats"),
            count_if("win").alias("winners"),
            (count("*") > MATCH_SIZE).alias("crowded"),
        )
    )


def build_full_lobbies(matches: DataFrame, *columns: str) -> DataFrame:
    """Return the ``seats`` and ``game_start_time`` of matches with exactly five winners and five losers."""
    return (
        build_lobbies(matches, "game_start_time", *columns)
        .filter((size("seats") == MATCH_SIZE) & (col("winners") == TEAM_SIZE))
        .select(
            "match_id",
            "seats",
            array_max("seats.game_start_time").alias("game_start_time"),
        )
    )


def summarize_matches(matches: DataFrame) -> DataFrame:
    """Return one row per match, with the winning team's kill and gold margins and the top damage dealer."""
    has_full_teams = (count("*") == MATCH_SIZE) & (count_if("win") == TEAM_SIZE)

    def compute_margin(stat: str) -> Column:
        return when(
            has_full_teams, F.sum(when(col("win"), col(stat)).otherwise(-col(stat)))
        )

    summary = aggregate_by_match(
        matches,
        count("*").alias("players"),
        count_if("win").alias("winners"),
        F.sum("kills").alias("total_kills"),
        compute_margin("kills").alias("kill_gap"),
        compute_margin("gold").alias("gold_gap"),
        F.min(struct(-col("damage_dealt"), "summoner_puuid"))["summoner_puuid"].alias(
            "top_damage_puuid"
        ),
        try_divide(F.max("damage_dealt"), F.sum("damage_dealt")).alias(
            "top_damage_share"
        ),
    )
    leading_columns = [
        "match_id",
        "game_start_time",
        "duration_min",
        "players",
        "winners",
        "surrender",
    ]
    return summary.select(*leading_columns, *summary.drop(*leading_columns).columns)


def match_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the participants into one row per match."""
    return summarize_matches(load_matches(spark, data_dir, by_match=True))
