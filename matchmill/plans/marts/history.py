"""Point-in-time history of the marts, computed for all dates at once rather than rebuilt for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lead,
    lit,
    sequence,
    stack,
    try_divide,
    when,
)

from matchmill.functions.clock import epoch_days
from matchmill.functions.game import per_minute, start_hour
from matchmill.functions.stats import to_fixed_point
from matchmill.operators.checkpoints import materialize, materialize_with_metrics
from matchmill.operators.hot_keys import repartition_unless_skewed
from matchmill.operators.intervals import with_latest_run
from matchmill.operators.joins import adaptive_join
from matchmill.operators.top import get_first_row_per_group
from matchmill.plans.ladder.snapshots import deduplicate_members
from matchmill.plans.marts.matches import has_lane, load_matches, latest_first_order
from matchmill.plans.marts.players import choices, most_played
from matchmill.sources.tables import RAW_MATCHES, RAW_PLAYERS, load

_CELL_KEY = ["game_start_hour", "lane"]


def _build_version_history(versions: DataFrame) -> DataFrame:
    """Return each participant's latest valid version per load ``day``, with the day it was ``replaced_on``."""
    participant_key = ["match_id", "summoner_puuid"]
    # Deduplicate to one version per day to bound the window, however often a participant was loaded.
    daily_versions = get_first_row_per_group(
        repartition_unless_skewed(versions.filter(has_lane()), "match_id"),
        [*participant_key, "day"],
        *latest_first_order(versions),
    )
    return daily_versions.withColumn(
        "replaced_on",
        lead("day").over(Window.partitionBy(*participant_key).orderBy("day")),
    )


def _compute_running_totals(versions: DataFrame) -> DataFrame:
    """Compute running totals per hour and lane, valid from each ``day`` they changed through ``holds_until``."""
    aggregates = {
        "player_rows": count("*"),
        "kills": F.sum("kills"),
        "deaths": F.sum("deaths"),
        "timed_rows": count(per_minute("cs")),
        "cs_min": to_fixed_point(F.sum(per_minute("cs"))),
    }
    running_window = Window.partitionBy(*_CELL_KEY).orderBy("day")
    return (
        versions.groupBy(start_hour(), "lane", "day", "replaced_on")
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .select(
            *_CELL_KEY,
            *aggregates,
            stack(lit(2), "day", lit(True), "replaced_on", lit(False)).alias(
                "day", "adds"
            ),
        )
        .filter(col("day").isNotNull())
        .groupBy(*_CELL_KEY, "day")
        .agg(
            *(
                F.sum(when(col("adds"), col(name)).otherwise(-col(name))).alias(name)
                for name in aggregates
            )
        )
        .withColumns({name: F.sum(name).over(running_window) for name in aggregates})
        .withColumn("holds_until", lead("day").over(running_window) - 1)
    )


def compute_statistics_by_load_date(raw_matches: DataFrame) -> DataFrame:
    """Compute the hourly lane statistics as of the end of each load date.

    A version is added to its hour and lane's totals on the day it was loaded and retracted on the day it
    was superseded. Running totals of these deltas give every day's state in one pass over the rows.
    """
    versions = raw_matches.withColumn("day", epoch_days("retrieve_time"))
    load_days, metrics = materialize_with_metrics(
        versions.select("day").distinct(), last=F.max("day")
    )
    effective_days = sequence("day", coalesce("holds_until", lit(metrics["last"])))
    daily_totals = (
        _compute_running_totals(_build_version_history(versions))
        .filter(col("player_rows") > 0)
        .withColumn("day", explode(effective_days))
    )
    return daily_totals.join(load_days, "day").select(
        date_from_unix_date("day").alias("load_date"),
        *_CELL_KEY,
        "player_rows",
        (col("kills") / col("player_rows")).alias("avg_kills"),
        (col("deaths") / col("player_rows")).alias("avg_deaths"),
        try_divide(col("cs_min").cast("double"), "timed_rows").alias("avg_cs_min"),
    )


def _compute_snapshot_favourites(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the prior game count and most played lane and champion per ``puuid`` and snapshot with prior games.

    Games are pre-aggregated per interval between runs, which limits even the most active account
    to one row per run and choice. Counts are monotonic, so the most played value at any time is
    the one with the highest running count so far.
    """
    games = matches.select(
        col("summoner_puuid").alias("puuid"), "game_start_time", "lane", "champion"
    )
    interval_counts = (
        with_latest_run(
            games, "game_start_time", members.select("retrivetime"), "retrivetime"
        )
        .select("puuid", "retrivetime", choices())
        .groupBy("puuid", "retrivetime", "facet", "choice")
        .agg(count("*").alias("new_games"))
    )
    # A snapshot row has a null facet, so it sorts before the games in the interval that it starts.
    timeline = interval_counts.unionByName(
        members.select("puuid", "retrivetime").distinct(), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy("puuid")
        .orderBy("retrivetime", "facet")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    choice_window = Window.partitionBy("puuid", "facet", "choice").orderBy(
        "retrivetime"
    )
    return (
        timeline.repartition("puuid")
        .withColumn("games", F.sum("new_games").over(choice_window))
        .select(
            "puuid",
            "retrivetime",
            "facet",
            F.sum(when(col("facet") == "lane", col("new_games")))
            .over(running_window)
            .alias("games"),
            most_played("lane").over(running_window).alias("lane"),
            most_played("champion").over(running_window).alias("champion"),
        )
        .filter(col("facet").isNull() & (col("games") > 0))
        .selectExpr(
            "puuid",
            "retrivetime",
            "games",
            "lane.value as lane",
            "champion.value as champion",
            "-champion.shortfall as games_played_with_champion",
        )
    )


def build_players_by_snapshot(raw_players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each snapshot's members with their most played lane and champion in the games before it."""
    column_mapping = {"summonerpuuid": "puuid", "leaguepoints": "lp"}
    members = materialize(
        deduplicate_members(raw_players, *column_mapping).withColumnsRenamed(
            column_mapping
        )
    )
    favourites = _compute_snapshot_favourites(members, matches)
    return adaptive_join(members, favourites, ["puuid", "retrivetime"]).select(
        *members.columns, *favourites.columns[2:]
    )


def game_statistics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly lane statistics as of the end of each load date."""
    return compute_statistics_by_load_date(load(spark, data_dir, RAW_MATCHES))


def players_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the players mart for every past ladder snapshot."""
    return build_players_by_snapshot(
        load(spark, data_dir, RAW_PLAYERS), load_matches(spark, data_dir)
    )
