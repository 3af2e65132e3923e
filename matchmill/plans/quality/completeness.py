"""Completeness checks that verify all expected data was ingested."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    stack,
    try_divide,
    when,
)

from matchmill.functions.blob_names import extract_match_id
from matchmill.functions.clock import interval_literal
from matchmill.operators.checkpoints import materialize
from matchmill.operators.hot_keys import repartition_unless_skewed
from matchmill.operators.intervals import with_latest_run
from matchmill.operators.joins import adaptive_join
from matchmill.plans.ingest.histories import extract_match_listings
from matchmill.plans.ladder.snapshots import deduplicate_members, is_solo_queue
from matchmill.plans.marts.matches import has_lane, load_matches
from matchmill.sources.documents import check_matches
from matchmill.sources.tables import (
    HISTORY_BLOBS,
    INGEST_RUNS,
    MATCH_BLOBS,
    RAW_MATCHES,
    RAW_PLAYERS,
    load,
    load_documents,
)

LATE_AFTER_HOURS = 48

_INTERVAL_KEY = ["summoner_puuid", "since", "retrivetime"]


def reconcile(
    history_blobs: DataFrame, match_blobs: DataFrame, raw_matches: DataFrame
) -> DataFrame:
    """Count match ids by whether they are ``listed``, and by their status in the ``lake`` and the ``warehouse``."""
    landed_matches = match_blobs.withColumn(
        "match_id", extract_match_id("blob_name")
    ).filter(col("match_id") != "")
    source_flags = (
        extract_match_listings(history_blobs).select(
            "match_id", lit(True).alias("listed")
        ),
        check_matches(landed_matches).select(
            "match_id", col("reason").isNull().alias("sound")
        ),
        raw_matches.select(
            "match_id", coalesce(has_lane(), lit(False)).alias("usable")
        ),
    )
    is_valid = col("sound")
    is_usable = col("usable")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_flags)
        .groupBy("match_id")
        .agg(*(bool_or(flag).alias(flag) for flag in ("listed", "sound", "usable")))
        .groupBy(
            col("listed").isNotNull().alias("listed"),
            when(is_valid, "sound")
            .when(~is_valid, "unsound")
            .otherwise("absent")
            .alias("lake"),
            when(is_usable, "usable")
            .when(~is_usable, "blank")
            .otherwise("absent")
            .alias("warehouse"),
        )
        .agg(count("*").alias("matches"), F.min("match_id").alias("first_match_id"))
    )


def audit_runs(
    runs: DataFrame, raw_players: DataFrame, raw_matches: DataFrame
) -> DataFrame:
    """Count the rows and matches loaded by each run, including how many matches were new or late.

    A raw match row is attributed to the latest run that started before it was retrieved.
    """
    snapshots = raw_players.groupBy(
        "leauge", "queue", col("retrivetime").alias("run_time")
    )
    snapshot_sizes = snapshots.agg(count("*").alias("player_rows"))
    match_rows = raw_matches.select("match_id", "retrieve_time", "game_start_time")
    rows_with_run = with_latest_run(
        match_rows, "retrieve_time", runs.select("run_time"), "run_time"
    )
    late_threshold = interval_literal(hours=LATE_AFTER_HOURS)
    # Each window partition has one row per run that loaded the match, regardless of the match's raw row count.
    match_window = Window.partitionBy("match_id")
    load_stats = (
        rows_with_run.groupBy("match_id", "run_time")
        .agg(
            count("*").alias("rows"),
            F.min("retrieve_time").alias("retrieved"),
            F.min("game_start_time").alias("started"),
        )
        .withColumn("is_new", col("retrieved") == F.min("retrieved").over(match_window))
        .withColumn(
            "is_late",
            col("retrieved") > F.min("started").over(match_window) + late_threshold,
        )
        .groupBy("run_time")
        .agg(
            F.sum("rows").alias("match_rows"),
            count("*").alias("matches"),
            count_if("is_new").alias("new_matches"),
            count_if(col("is_new") & col("is_late")).alias("late_matches"),
        )
    )
    max_run_ids = runs.groupBy("run_time").agg(F.max("run_id").alias("run_id"))
    return (
        runs.join(snapshot_sizes, ["leauge", "queue", "run_time"], "left")
        .join(load_stats.join(max_run_ids, "run_time"), ["run_id", "run_time"], "left")
        .select(
            "run_id",
            "run_time",
            "player_rows",
            "match_rows",
            "matches",
            "new_matches",
            "late_matches",
        )
        .fillna(0)
    )


def _compute_counter_deltas(raw_players: DataFrame) -> DataFrame:
    """Compute each solo-queue member's ``ladder_games`` since their previous snapshot, skipping counter resets."""
    member_window = Window.partitionBy("summonerid").orderBy("retrivetime")
    return (
        deduplicate_members(
            repartition_unless_skewed(
                raw_players.filter(is_solo_queue()), "summonerid"
            ),
            "summonerpuuid",
            "totalgames",
        )
        .select(
            "leauge",
            col("summonerpuuid").alias("summoner_puuid"),
            lag("retrivetime").over(member_window).alias("since"),
            "retrivetime",
            (col("totalgames") - lag("totalgames").over(member_window)).alias(
                "ladder_games"
            ),
        )
        .filter(col("ladder_games") >= 0)
    )


def _count_collected_games(deltas: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the ``collected_games`` for each distinct account and time interval in ``deltas``.

    Games are pre-aggregated between consecutive runs, so even the most active account has at most one row
    per run. An interval's count is then the difference between the cumulative counts at its boundaries.
    """
    signed_boundaries = stack(lit(2), "since", lit(-1), "retrivetime", lit(1)).alias(
        "time", "sign"
    )
    boundaries = (
        deltas.select(*_INTERVAL_KEY)
        .distinct()
        .select(*_INTERVAL_KEY, signed_boundaries)
    )
    snapshot_times = deltas.select(explode(array("since", "retrivetime")))
    game_starts = matches.select("summoner_puuid", "game_start_time")
    games = with_latest_run(game_starts, "game_start_time", snapshot_times, "time")
    cumulative_window = Window.partitionBy("summoner_puuid").orderBy(
        "time", col("sign").isNull()
    )
    return (
        boundaries.unionByName(
            games.groupBy("summoner_puuid", "time").count(), allowMissingColumns=True
        )
        .withColumn(
            "games_before", coalesce(F.sum("count").over(cumulative_window), lit(0))
        )
        .filter(col("sign").isNotNull())
        .groupBy(*_INTERVAL_KEY)
        .agg(F.sum(col("sign") * col("games_before")).alias("collected_games"))
    )


def compute_game_coverage(raw_players: DataFrame, matches: DataFrame) -> DataFrame:
    """For each solo-queue snapshot, compare the increase in members' game counters with the games collected."""
    deltas = materialize(_compute_counter_deltas(raw_players))
    return (
        adaptive_join(deltas, _count_collected_games(deltas, matches), _INTERVAL_KEY)
        .groupBy("leauge", "retrivetime")
        .agg(
            count("*").alias("players"),
            F.sum("ladder_games").alias("ladder_games"),
            F.sum("collected_games").alias("collected_games"),
            count_if(col("collected_games") < col("ladder_games")).alias(
                "players_short"
            ),
        )
        .withColumn("coverage", try_divide("collected_games", "ladder_games"))
    )


def lake_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile match ids across histories, lake and warehouse to show where matches are lost."""
    lake_dfs = (
        load_documents(spark, data_dir, table) for table in (HISTORY_BLOBS, MATCH_BLOBS)
    )
    return reconcile(*lake_dfs, load(spark, data_dir, RAW_MATCHES))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load counts for each ingest run, including runs that loaded nothing."""
    return audit_runs(
        *(
            load(spark, data_dir, table)
            for table in (INGEST_RUNS, RAW_PLAYERS, RAW_MATCHES)
        )
    )


def ladder_game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of the games recorded by the ladder were actually collected."""
    return compute_game_coverage(
        load(spark, data_dir, RAW_PLAYERS), load_matches(spark, data_dir)
    )
