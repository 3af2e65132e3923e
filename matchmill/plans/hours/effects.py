"""The effect of the hour of day on creep score (CS) per minute, controlling for player and lane."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from matchmill.functions.game import per_minute, start_hour
from matchmill.operators.checkpoints import materialize, materialize_with_metrics
from matchmill.operators.joins import JoinStrategy, adaptive_join
from matchmill.operators.solvers import conjugate_gradients
from matchmill.operators.vectors import MAX_MATRIX_SIZE, encode, compute_gram_matrix
from matchmill.plans.marts.groupings import is_short_game
from matchmill.plans.marts.matches import load_matches

_HOURS_PER_DAY = 24
_BYTES_PER_EFFECT = 32


def _values() -> Column:
    """Return a cell's values at its three ``codes``: the row count for hour and for lane, then the centered CS sum."""
    return array("rows", "rows", "excess").alias("values")


def _build_cell_vectors(encoded: DataFrame) -> DataFrame:
    """Build a weighted vector per hour and lane. Their Gram matrix is the normal equations without player effects."""
    cells = encoded.groupBy("codes").agg(
        F.sum("rows").alias("rows"), F.sum("excess").alias("excess")
    )
    return cells.select("codes", _values(), 1 / col("rows"))


def _build_player_vectors(encoded: DataFrame, ridge: float) -> DataFrame:
    """Sum each player's cells into one vector, weighted negatively to partial out the player effect."""
    return (
        encoded.select("summoner_puuid", inline(arrays_zip("codes", _values())))
        .groupBy("summoner_puuid", col("codes").alias("code"))
        .agg(F.sum("values").alias("value"))
        .groupBy("summoner_puuid")
        .agg(
            collect_list(struct("code", "value")).alias("vector"),
            F.sum(when(col("code") < _HOURS_PER_DAY, col("value"))).alias("rows"),
        )
        .select("vector.code", "vector.value", -1 / (col("rows") + ridge))
    )


def _solve_directly(vectors: DataFrame, levels: int, ridge: float) -> np.ndarray:
    """Solve for the hour effects in one pass. The system must be small enough to collect to the driver."""
    gram = compute_gram_matrix(vectors, levels + 1)
    return np.linalg.solve(
        gram[:levels, :levels] + ridge * np.eye(levels), gram[:levels, levels]
    )[:_HOURS_PER_DAY]


def _solve_iteratively(vectors: DataFrame, levels: int, ridge: float) -> np.ndarray:
    """Solve for the hour effects with matrix-free conjugate gradients, which scales to any number of lanes."""
    indexed = vectors.toDF("codes", "values", "weight").withColumn(
        "vector", monotonically_increasing_id()
    )
    excess = element_at("values", array_position("codes", levels).cast("int")).alias(
        "excess"
    )
    entries = (
        materialize(indexed)
        .select(
            "vector", "weight", excess, arrays_zip("codes", "values").alias("entries")
        )
        .select("vector", "weight", "excess", inline("entries").alias("code", "entry"))
        .filter(col("code") < levels)
    )
    join = JoinStrategy(entries, ["code"], _BYTES_PER_EFFECT * levels)
    weighted = col("weight") * col("entry")

    def matvec(effects: DataFrame) -> DataFrame:
        dot_product = F.sum(col("entry") * col("value")).over(
            Window.partitionBy("vector")
        )
        penalties = effects.select("code", ridge * col("value"))
        return (
            join(entries, effects)
            .select("code", (weighted * dot_product).alias("value"))
            .union(penalties)
        )

    equations = entries.groupBy("code").agg(
        F.sum(weighted * col("excess")).alias("target"),
        (F.sum(weighted * col("entry")) + ridge).alias("diagonal"),
    )
    solution = dict(
        conjugate_gradients(equations, matvec)
        .filter(col("code") < _HOURS_PER_DAY)
        .collect()
    )
    return np.array([solution.get(hour, 0.0) for hour in range(_HOURS_PER_DAY)])


def estimate_hour_effects(matches: DataFrame, ridge: float = 1.0) -> DataFrame:
    """Return mean CS per minute by hour, raw and adjusted by a ridge regression with player, lane and hour effects.

    There is an effect for every player, but each has a closed form once the lane and hour
    effects are known. Substituting it leaves one equation per lane and hour, whose coefficients
    are sums over players. With the usual few lanes, these are solved without iterating over the data.
    """
    cells, totals = materialize_with_metrics(
        matches.filter(~is_short_game() & col("game_start_time").isNotNull())
        .groupBy("summoner_puuid", "lane", start_hour())
        .agg(count("*").alias("rows"), F.sum(per_minute("cs")).alias("total")),
        rows=F.sum("rows"),
        total=F.sum("total"),
    )
    mean = (totals["total"] or 0.0) / (totals["rows"] or 1)
    lane_codes, lane_count = encode(cells, "lane")
    levels = _HOURS_PER_DAY + lane_count
    encoded = adaptive_join(cells, lane_codes, ["lane"]).select(
        "summoner_puuid",
        "rows",
        (col("total") - mean * col("rows")).alias("excess"),
        array("game_start_hour", col("code") + _HOURS_PER_DAY, lit(levels)).alias(
            "codes"
        ),
    )
    solve = _solve_directly if levels < MAX_MATRIX_SIZE else _solve_iteratively
    effects = solve(
        _build_cell_vectors(encoded).union(_build_player_vectors(encoded, ridge)),
        levels,
        ridge,
    )
    hourly_stats = materialize(
        cells.groupBy("game_start_hour").agg(
            F.sum("rows").alias("player_rows"),
            (F.sum("total") / F.sum("rows")).alias("raw_cs_min"),
        )
    )
    mean_effect = sum(
        effects[hour] * row_count for hour, row_count, _ in hourly_stats.collect()
    ) / (totals["rows"] or 1)
    return hourly_stats.withColumn(
        "adjusted_cs_min",
        lit((mean + effects - mean_effect).tolist())[col("game_start_hour")],
    )


def adjusted_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each hour on CS per minute, controlling for player and lane."""
    return estimate_hour_effects(load_matches(spark, data_dir))
