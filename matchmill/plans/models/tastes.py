"""Player similarity and champion recommendations based on champion pick counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log1p,
    sort_array,
    struct,
    transform,
    when,
)

from matchmill.functions.game import has_champion
from matchmill.operators.checkpoints import materialize
from matchmill.operators.joins import adaptive_join
from matchmill.operators.neighbours import nearest_neighbours
from matchmill.operators.top import top_n_per_group
from matchmill.operators.vectors import encode
from matchmill.plans.marts.matches import load_matches
from matchmill.plans.models.features import TRAIN_BEFORE, started_before

# Code and weight of a sentinel pick added to every player. It co-occurs with every champion and acts as a popularity prior.
_EVERYONE, _TRACE = -1, 1e-6


def _build_pick_vectors(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each player's ``picks`` as a sorted array of (code, games), and the champion code lookup table."""
    grouped_picks = matches.filter(has_champion()).groupBy("summoner_puuid", "champion")
    pick_counts = materialize(grouped_picks.agg(count("*").alias("games")))
    champion_codes, _ = encode(pick_counts, "champion")
    picks = sort_array(collect_list(struct("code", "games"))).alias("picks")
    return (
        adaptive_join(pick_counts, champion_codes, ["champion"])
        .groupBy("summoner_puuid")
        .agg(picks),
        champion_codes,
    )


def find_similar_players(
    matches: DataFrame, top_n: int = 5, min_games: int = 10
) -> DataFrame:
    """Find each player's ``top_n`` nearest neighbours by cosine similarity of games per champion.

    Players with fewer than ``min_games`` games are excluded.
    """
    players, _ = _build_pick_vectors(matches)
    total_games = aggregate(
        "picks.games", lit(0).cast("long"), lambda acc, games: acc + games
    )
    eligible_players = players.filter(total_games >= min_games)
    vectors = eligible_players.selectExpr(
        "summoner_puuid as id", "picks.code as codes", "picks.games as values"
    )
    return nearest_neighbours(vectors, top_n).toDF(
        "summoner_puuid", "neighbour_rank", "neighbour_puuid", "similarity"
    )


def _compute_affinities(preferences: DataFrame, damping: float) -> DataFrame:
    """Compute item-item ``affinities`` from each champion ``code`` to every champion it co-occurs with."""
    weight = 1 / aggregate("tastes.liking", lit(0.0), lambda acc, x: acc + x * x)
    cooccurrences = materialize(
        preferences.select(weight.alias("weight"), "tastes")
        .select("weight", "tastes", inline("tastes"))
        .select(
            "code",
            (col("weight") * col("liking")).alias("weight"),
            explode("tastes").alias("other"),
        )
        .groupBy("code", col("other.code").alias("suggested"))
        .agg(F.sum(col("weight") * col("other.liking")).alias("both"))
    )
    popularity = cooccurrences.filter("code = suggested").select("code", "both")
    pairs = adaptive_join(cooccurrences, popularity.toDF("code", "own"), ["code"])
    pairs = adaptive_join(
        pairs, popularity.toDF("suggested", "other"), ["suggested"]
    ).filter(col("suggested") != _EVERYONE)
    affinity = col("both") / when(
        col("code") == _EVERYONE, col("own") / _TRACE
    ).otherwise(col("own"))
    damped_affinity = struct(
        "suggested", (affinity / col("other") ** damping).alias("affinity")
    )
    return pairs.groupBy("code").agg(collect_list(damped_affinity).alias("affinities"))


def recommend_champions(
    matches: DataFrame,
    train_before: datetime = TRAIN_BEFORE,
    top_n: int = 5,
    damping: float = 0.25,
) -> DataFrame:
    """Rank the ``top_n`` champions for each player among those they had not played before ``train_before``.

    A champion's score is the weighted sum of its affinities with the player's picks. Affinities come from a
    sparse co-occurrence matrix over all champions, normalized so that every player has equal weight regardless
    of activity. To reduce popularity bias, they are divided by the champion's popularity raised to ``damping``.
    """
    players, champion_codes = _build_pick_vectors(
        matches.filter(started_before(train_before))
    )
    pick_weights = transform(
        "picks",
        lambda pick: struct(pick.code.alias("code"), log1p(pick.games).alias("liking")),
    )
    sentinel_pick = struct(lit(_EVERYONE).alias("code"), lit(_TRACE).alias("liking"))
    prefs = materialize(
        players.select(
            "summoner_puuid", array_append(pick_weights, sentinel_pick).alias("tastes")
        )
    )
    scores = (
        adaptive_join(
            prefs.select("summoner_puuid", inline("tastes")),
            _compute_affinities(prefs, damping),
            ["code"],
        )
        .select("summoner_puuid", "code", "liking", inline("affinities"))
        .groupBy("summoner_puuid", "suggested")
        # Cast to float so that scores differing only by summation order tie. Ties go to the more popular champion.
        .agg(
            expr("float(sum(liking * affinity)) as score"),
            expr("any(code = suggested) as played"),
        )
        .filter("not played")
        .withColumnRenamed("suggested", "code")
    )
    top_scores = materialize(
        top_n_per_group(
            scores,
            ["summoner_puuid"],
            [desc("score"), "code"],
            top_n,
            "suggestion_rank",
        )
    )
    return adaptive_join(top_scores, champion_codes, ["code"]).select(
        "summoner_puuid", "suggestion_rank", "champion"
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every regular player, find the five players with the most similar champion picks."""
    return find_similar_players(load_matches(spark, data_dir))


def champion_recommendations(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Recommend five previously unplayed champions to each player."""
    return recommend_champions(load_matches(spark, data_dir), train_before)
