"""PageRank and Elo player ratings computed from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from matchmill.functions.clock import week_start
from matchmill.functions.game import TEAM_SIZE
from matchmill.operators.checkpoints import (
    collect_at_most,
    materialize_with_metrics,
    scratch_tables,
)
from matchmill.operators.graphs import pagerank
from matchmill.operators.joins import JoinStrategy, estimate_size_bytes
from matchmill.plans.marts.groupings import build_lane_duels, build_full_lobbies
from matchmill.plans.marts.matches import load_matches
from matchmill.sources.catalog import build_empty_query

INITIAL_RATING = 1500.0
# A rating advantage of this many points makes a win ten times as likely as a loss.
_ELO_SCALE = 400
_MAX_WEEKS = 10_000
_RATING_SCHEMA = "summoner_puuid string, games bigint, weeks bigint, rating double, peak_rating double"


def compute_duel_pagerank(matches: DataFrame) -> DataFrame:
    """Run PageRank over lane duels, with edges from loser to winner weighted by duel count. Scores average 1."""
    edges = (
        build_lane_duels(matches, "summoner_puuid")
        .groupBy(
            col("loser.summoner_puuid").alias("source"),
            col("winner.summoner_puuid").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges).selectExpr(
        "node as summoner_puuid",
        "weight_in + weight_out as duels",
        "weight_in as duels_won",
        "score",
    )


def _update_ratings(
    ratings: DataFrame, rated_participants: DataFrame, k_factor: float
) -> DataFrame:
    """Return all players' ratings after one week, given that week's participant rows with their start-of-week ``rating``."""
    sign = when(col("win"), 1).otherwise(-1)
    prior_rating = coalesce("rating", lit(INITIAL_RATING))
    # Each window partition holds one match's ten participants. A winner's residual is their predicted loss probability.
    rating_diff = (
        F.sum(sign * prior_rating).over(Window.partitionBy("match_id")) / TEAM_SIZE
    )
    residual = sign / (1 + F.pow(10.0, rating_diff / _ELO_SCALE))
    residuals = rated_participants.select("summoner_puuid", residual.alias("surprise"))
    game_count = count("surprise")
    new_rating = coalesce(F.max("rating"), lit(INITIAL_RATING)) + k_factor * coalesce(
        avg("surprise"), lit(0.0)
    )
    return (
        ratings.unionByName(residuals, allowMissingColumns=True)
        .groupBy("summoner_puuid")
        .agg(
            (coalesce(F.max("games"), lit(0)) + game_count).alias("games"),
            (coalesce(F.max("weeks"), lit(0)) + least(game_count, lit(1))).alias(
                "weeks"
            ),
            new_rating.alias("rating"),
            greatest(F.max("peak_rating"), new_rating, lit(INITIAL_RATING)).alias(
                "peak_rating"
            ),
        )
    )


def compute_weekly_ratings(matches: DataFrame, k_factor: float = 64.0) -> DataFrame:
    """Compute Elo ratings from team results in full matches.

    Ratings are updated weekly by ``k_factor`` times the player's mean residual (actual minus expected result).
    Each week depends on the previous one, so weeks are processed sequentially; each reads only its own partition.
    """
    participants = (
        build_full_lobbies(matches)
        .select(
            "match_id",
            unix_date(week_start("game_start_time")).alias("week"),
            explode("seats").alias("seat"),
        )
        .select("match_id", "seat.summoner_puuid", "seat.win", "week")
    )
    ratings = matches.sparkSession.sql(build_empty_query(_RATING_SCHEMA))
    metrics = {"size": 0}
    with scratch_tables(matches.sparkSession) as write_scratch_table:
        participants = write_scratch_table(
            participants.hint("rebalance", "week"), "week"
        )
        weeks = sorted(
            collect_at_most(participants.select("week").distinct(), _MAX_WEEKS, "weeks")
        )
        for (week,) in weeks:
            week_df = participants.filter(col("week") == week).drop("week")
            join = JoinStrategy(
                week_df, ["summoner_puuid"], metrics["size"], len(weeks)
            )
            ratings = _update_ratings(
                ratings,
                join(week_df, ratings.select("summoner_puuid", "rating"), "left"),
                k_factor,
            )
            ratings, metrics = materialize_with_metrics(
                ratings, size=estimate_size_bytes(ratings)
            )
    return ratings


def player_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank over lane duels, so that wins over strong opponents count for more."""
    return compute_duel_pagerank(load_matches(spark, data_dir, by_match=True))


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every player's Elo rating from team results, updated weekly."""
    return compute_weekly_ratings(load_matches(spark, data_dir, by_match=True))
