"""Per-player time series reports. ``OrderedGroups`` handles data skew, since one account may hold much of the data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from matchmill.functions.clock import epoch_micros
from matchmill.functions.game import game_end, kda_ratio, takedowns
from matchmill.functions.stats import fraction_where
from matchmill.operators.ordered import OrderedGroups
from matchmill.plans.marts.matches import load_matches
from matchmill.sources.tables import PARTICIPANT_KEY, RAW_MATCHES, RAW_PLAYERS, load


def _order_games_by_player(matches: DataFrame, *columns: Column | str) -> OrderedGroups:
    start_micros = epoch_micros("game_start_time").alias("start_micros")
    games = matches.select(
        *PARTICIPANT_KEY, "game_start_time", start_micros, "win", *columns
    )
    return OrderedGroups(games, ["summoner_puuid"], ["start_micros", "match_id"])


def compute_streaks(matches: DataFrame) -> DataFrame:
    """Compute each player's longest win and loss streaks and their current streak (negative for losses)."""
    win, length = col("win"), col("length")
    games = _order_games_by_player(matches).scan(
        sums={"wins_before": win.cast("int"), "losses_before": (~win).cast("int")}
    )
    # Gaps and islands: the running count of opposite results is constant within a streak, so it identifies the streak.
    streak_id = when(win, col("losses_before")).otherwise(col("wins_before"))
    streaks = games.groupBy("summoner_puuid", "win", streak_id).agg(
        count("*").alias("length"),
        F.min("game_start_time").alias("began"),
        F.min(col("wins_before") + col("losses_before")).alias("position"),
    )
    return streaks.groupBy("summoner_puuid").agg(
        F.sum(length).alias("games"),
        count("*").alias("streaks"),
        F.max(when(win, length).otherwise(0)).alias("longest_wins"),
        F.max(when(win, 0).otherwise(length)).alias("longest_losses"),
        F.min(when(win, struct(-length, "began")))["began"].alias("longest_wins_start"),
        max_by(when(win, length).otherwise(-length), "position").alias(
            "current_streak"
        ),
    )


def compute_recent_form(matches: DataFrame, lookback_games: int = 20) -> DataFrame:
    """For each player and game, compute rolling stats over the previous ``lookback_games`` games and the trailing week."""

    def add_rolling_stats(games: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rowsBetween(-lookback_games, -1)
        return games.withColumns(
            {
                "recent_win_rate": fraction_where("win").over(lookback_window),
                "recent_kda": kda_ratio(
                    F.sum("takedowns").over(lookback_window),
                    F.sum("deaths").over(lookback_window),
                ),
                "previous_start": lag("game_start_time").over(window),
            }
        )

    rolling_stats = _order_games_by_player(
        matches, takedowns().alias("takedowns"), "deaths"
    ).scan(
        sums={"games_before": lit(1)},
        trailing_counts={
            "games_last_week": timedelta(weeks=1) // timedelta(microseconds=1)
        },
        derive=add_rolling_stats,
        reach=lookback_games,
    )
    game_number = (col("games_before") + 1).alias("game_number")
    return rolling_stats.select(
        *PARTICIPANT_KEY,
        game_number,
        "recent_win_rate",
        "recent_kda",
        "games_last_week",
        "previous_start",
    )


def compute_tilt_stats(
    matches: DataFrame,
    session_gap: timedelta = timedelta(minutes=30),
    max_position: int = 6,
) -> DataFrame:
    """Sessionize each player's games and aggregate results by position in the session and previous result.

    Positions are capped at ``max_position``.
    A session ends when more than ``session_gap`` passes after all of the player's earlier games have ended.
    """

    def sessionize(games: DataFrame, window: WindowSpec) -> DataFrame:
        is_session_start = col("busy_until").isNull() | (
            col("game_start_time") > col("busy_until") + lit(session_gap)
        )
        positions = (
            when(lag("opens", position - 1).over(window), position)
            for position in range(1, max_position)
        )
        previous_result = when(lag("win").over(window), "win").otherwise("loss")
        return games.withColumn("opens", is_session_start).withColumns(
            {
                "game_in_session": coalesce(*positions, lit(max_position)).cast("long"),
                "previous_result": when(col("opens"), "none").otherwise(
                    previous_result
                ),
                "closes": lead("opens", 1, True).over(window),
            }
        )

    return (
        _order_games_by_player(matches, game_end().alias("end"), "deaths")
        .scan(maxima={"busy_until": col("end")}, derive=sessionize, reach=max_position)
        .groupBy("game_in_session", "previous_result")
        .agg(
            count("*").alias("games"),
            countDistinct("summoner_puuid").alias("players"),
            fraction_where("win").alias("win_rate"),
            avg("deaths").alias("avg_deaths"),
            fraction_where("closes").alias("stop_rate"),
        )
    )


def build_name_history(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of account names, with one row per validity period and no gaps or overlaps."""
    observations = (
        raw_players.select("summonerpuuid", "summonername", "retrivetime")
        .union(raw_matches.select("summoner_puuid", "summoner_name", "retrieve_time"))
        .toDF("puuid", "name", "valid_from")
        .filter(col("name") != "")
        .groupBy("puuid", "valid_from")
        .agg(F.max("name").alias("name"))
    )
    name_changes = (
        OrderedGroups(observations, ["puuid"], ["valid_from"])
        .scan(
            sums={"position": lit(1)},
            totals={"all_sightings": lit(1)},
            derive=lambda df, window: df.withColumn(
                "old_name", lag("name").over(window)
            ),
            reach=1,
        )
        .filter(~col("name").eqNullSafe(col("old_name")))
    )
    next_change = lead(struct("valid_from", "position"))
    periods = OrderedGroups(name_changes, ["puuid"], ["valid_from"]).scan(
        derive=lambda df, window: df.withColumn("next", next_change.over(window)),
        reach=1,
    )
    return periods.select(
        "puuid",
        "name",
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        col("next").isNull().alias("is_current"),
        (coalesce("next.position", "all_sightings") - col("position")).alias(
            "sightings"
        ),
    )


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest winning and losing streaks and their current streak."""
    return compute_streaks(load_matches(spark, data_dir))


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling performance stats before every game."""
    return compute_recent_form(load_matches(spark, data_dir))


def session_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether players perform worse late in a session or immediately after a loss."""
    return compute_tilt_stats(load_matches(spark, data_dir))


def player_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's display name history from ladder snapshots and matches."""
    return build_name_history(
        load(spark, data_dir, RAW_PLAYERS), load(spark, data_dir, RAW_MATCHES)
    )
