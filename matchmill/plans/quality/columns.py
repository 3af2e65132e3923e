"""Row-level data quality rules for the raw tables, evaluated in a single pass per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from matchmill.functions.game import LANES, has_champion, per_minute
from matchmill.sources.layout import Table
from matchmill.sources.tables import RAW_MATCHES, RAW_PLAYERS, load

# Relative tolerance: the upstream service computes its rates from a more precise game duration than it reports.
_RATE_TOLERANCE = 0.01


def _is_within_tolerance(reported_col: str, expected: Column) -> Column:
    return F.abs(col(reported_col) - expected) <= _RATE_TOLERANCE * expected


def _build_match_rules() -> dict[str, Column]:
    return {
        "has_name": coalesce(col("summoner_name") != "", lit(False)),
        "has_champion": has_champion(),
        "has_known_lane": coalesce(col("lane").isin(*LANES), lit(False)),
        "has_length": col("duration_min") > 0,
        "created_before_start": col("creation_time") <= col("game_start_time"),
        "started_before_load": col("game_start_time") <= col("retrieve_time"),
        "gold_rate_agrees": _is_within_tolerance("gold_per_min", per_minute("gold")),
        "damage_rate_agrees": _is_within_tolerance(
            "damage_per_min", per_minute("damage_dealt")
        ),
    }


def _build_player_rules() -> dict[str, Column]:
    return {
        "has_name": coalesce(col("summonername") != "", lit(False)),
        "has_level": col("summonerlevel").isNotNull(),
        "games_add_up": col("totalgames") == col("wins") + col("losses"),
        "win_rate_agrees": _is_within_tolerance(
            "winrate", try_divide("wins", "totalgames")
        ),
    }


def check_rules(
    df: DataFrame, table: Table, load_time_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ``rule`` with its checked and failed row counts and the latest load time of a failed row.

    Rows for which a rule evaluates to null are excluded from that rule's results.
    """
    results = (
        struct(
            lit(name).alias("rule"),
            count(condition).alias("checked_rows"),
            count_if(~condition).alias("failed_rows"),
            F.max(when(~condition, col(load_time_col))).alias("last_failed_at"),
        )
        for name, condition in rules.items()
    )
    return df.agg(array(*results).alias("results")).select(
        lit(table.name).alias("source"), inline("results")
    )


def raw_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows with missing or inconsistent values and report when each rule last failed."""
    match_checks = check_rules(
        load(spark, data_dir, RAW_MATCHES),
        RAW_MATCHES,
        "retrieve_time",
        _build_match_rules(),
    )
    return match_checks.union(
        check_rules(
            load(spark, data_dir, RAW_PLAYERS),
            RAW_PLAYERS,
            "retrivetime",
            _build_player_rules(),
        )
    )
