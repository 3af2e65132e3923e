"""Duo statistics and premade group detection for frequent teammates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, try_divide

from matchmill.operators.checkpoints import materialize
from matchmill.operators.graphs import connected_components
from matchmill.operators.joins import adaptive_join
from matchmill.plans.marts.matches import load_matches
from matchmill.plans.players.meetings import find_frequent_teammates

MIN_GAMES_TOGETHER = 5


def compute_duo_stats(
    matches: DataFrame, min_games: int = MIN_GAMES_TOGETHER
) -> DataFrame:
    """Compute frequent teammates' results together and each player's win rate without the other."""

    def win_rate_apart(suffix: str) -> Column:
        wins, games = (
            col(f"{stat}_{suffix}") - col(f"{stat}_together")
            for stat in ("wins", "games")
        )
        return try_divide(wins, games).alias(f"win_rate_{suffix}_apart")

    stat_cols = "games_together", "wins_together", "games_against", "last_together"
    return find_frequent_teammates(matches, min_games).select(
        "puuid_a", "puuid_b", *stat_cols, win_rate_apart("a"), win_rate_apart("b")
    )


def find_teammate_groups(
    matches: DataFrame, min_games: int = MIN_GAMES_TOGETHER, max_games_ratio: int = 10
) -> DataFrame:
    """Group players by connected component of the teammate graph, using the smallest puuid as ``group_id``.

    Frequent teammates share an edge if each played at least ``1 / max_games_ratio`` of their games
    with the other, which prevents very active players from merging unrelated groups. Membership is
    transitive, and players with no edges are omitted.
    """
    edges = materialize(
        find_frequent_teammates(matches, min_games, with_opposition=False)
        .filter(
            col("games_together") * max_games_ratio >= greatest("games_a", "games_b")
        )
        .selectExpr("puuid_a as source", "puuid_b as target")
    )
    endpoints = edges.select(explode(array("source", "target")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("links"))
    members = materialize(connected_components(edges).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        expr("sum(links) div 2 as group_links"),
    )
    return adaptive_join(members, groups, ["component"]).selectExpr(
        "node as summoner_puuid", "group_id", "group_size", "links", "group_links"
    )


def duo_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of players who are often teammates, and compare their results together and apart."""
    return compute_duo_stats(load_matches(spark, data_dir, by_match=True))


def premade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of players who queue together."""
    return find_teammate_groups(load_matches(spark, data_dir, by_match=True))
