"""Data quality checks for rule violations and conflicting duplicates in the raw matches table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    size,
    when,
)

from matchmill.functions.game import LANES, MATCH_SIZE, TEAM_SIZE
from matchmill.operators.hot_keys import repartition_unless_skewed
from matchmill.operators.joins import adaptive_join
from matchmill.plans.marts.matches import get_latest_records
from matchmill.sources.tables import (
    VERSIONED_PARTICIPANT_COLUMNS,
    PARTICIPANT_COLUMNS,
    PARTICIPANT_KEY,
    RAW_MATCHES,
    load,
)


def find_rule_violations(raw_matches: DataFrame) -> DataFrame:
    """Validate the latest records against 5v5 game rules and return one row per match and violated ``rule``."""

    def sum_for_team(column: str, won: bool) -> Column:
        return F.sum(when(col("win") == won, col(column)).otherwise(0))

    row_count = count("*")
    team_lane_conditions = (
        (col("win") == won) & (col("lane") == lane)
        for won in (True, False)
        for lane in LANES
    )
    rules = {
        "size": row_count != MATCH_SIZE,
        "winners": count_if("win") != TEAM_SIZE,
        "lane": count_if(col("lane").isin(*LANES)) < row_count,
        "lane_twice": reduce(
            or_, (count_if(condition) > 1 for condition in team_lane_conditions)
        ),
        "champion": size(collect_set("champion")) < row_count,
        "start": F.min("game_start_time") < F.max("game_start_time"),
        "duration": bool_or(col("duration_min") == 0),
        "kills": reduce(
            or_,
            (
                sum_for_team("kills", won) > sum_for_team("deaths", not won)
                for won in (True, False)
            ),
        ),
    }
    violations = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return (
        get_latest_records(repartition_unless_skewed(raw_matches, "match_id"))
        .groupBy("match_id")
        .agg(violations.alias("rules"), row_count.alias("player_rows"))
        .select("match_id", explode("rules").alias("rule"), "player_rows")
    )


def find_conflicting_records(raw_matches: DataFrame) -> DataFrame:
    """Return the participants whose record versions conflict, with the ``changed_columns``.

    Most participants are loaded only once. A first pass over the keys identifies the reloaded ones,
    so full rows are compared only for those.
    """
    reloaded_keys = (
        raw_matches.groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("retrieve_time").alias("first_retrieved"),
            F.max("retrieve_time").alias("last_retrieved"),
        )
        .filter(col("first_retrieved") < col("last_retrieved"))
        .select(*PARTICIPANT_KEY)
    )
    versions = adaptive_join(
        raw_matches.select(*VERSIONED_PARTICIPANT_COLUMNS),
        reloaded_keys,
        PARTICIPANT_KEY,
        "left_semi",
    ).distinct()

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    value_columns = sorted(set(PARTICIPANT_COLUMNS) - set(PARTICIPANT_KEY))
    return (
        versions.groupBy(*PARTICIPANT_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("retrieve_time").alias("first_retrieved"),
            F.max("retrieve_time").alias("last_retrieved"),
            concat_ws(
                ",", *(when(has_conflict(column), column) for column in value_columns)
            ).alias("changed_columns"),
        )
        .filter(col("changed_columns") != "")
    )


def raw_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded matches that violate game rules, and the rules they violate."""
    return find_rule_violations(load(spark, data_dir, RAW_MATCHES))


def copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between repeated loads of the same participant."""
    return find_conflicting_records(load(spark, data_dir, RAW_MATCHES))
