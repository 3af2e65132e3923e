"""Additional tables for the hourly dashboard: a cube over its filters and quantiles of its metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    getbit,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from matchmill.functions.game import RATE_COUNTERS, per_minute, start_hour
from matchmill.operators.checkpoints import materialize
from matchmill.plans.marts.matches import load_matches
from matchmill.sources.tables import PARTICIPANT_KEY

# Maps each dashboard dimension to the grouping id bit that marks it as rolled up.
_DIMENSION_BITS = {"game_start_hour": 4, "lane": 2, "champion": 1}
_CELL_KEY = ["rolled_up", *_DIMENSION_BITS]
_HOURS_PER_DAY = 24
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Emit each row once per grouping set of the trailing dimensions. Unlike ``cube``, this preserves partitioning."""
    grouping_ids = sequence(lit(0), lit(2 ** len(dimensions) - 1).cast("long"))
    masked_columns = {
        name: when(col("rolled_up").bitwiseAND(_DIMENSION_BITS[name]) == 0, col(name))
        for name in dimensions
    }
    return df.withColumn("rolled_up", explode(grouping_ids)).withColumns(masked_columns)


def _count_distinct_per_cell(
    df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Count a column's distinct values in every cube cell without shuffling the rows eight times.

    The hours in which a value occurs are stored as a bitmask, so even a hot key has only one row
    per lane and champion. After repartitioning by value, those rows are rolled up within each partition.
    """
    dimensions = ["lane", "champion"]
    hour_mask = col("hours")
    finest_grain = df.groupBy(column, *dimensions).agg(
        expr("bit_or(shiftleft(1, game_start_hour)) as hours")
    )
    # The 24 hourly counts are followed by the distinct count across all hours.
    counts = array(
        *(F.sum(getbit(hour_mask, lit(hour))) for hour in range(_HOURS_PER_DAY)),
        count("*"),
    )
    is_hour_rollup = col("index") == _HOURS_PER_DAY
    return (
        _expand_grouping_sets(finest_grain.repartition(column), dimensions)
        .groupBy(column, "rolled_up", *dimensions)
        .agg(bit_or(hour_mask).alias("hours"))
        .groupBy("rolled_up", *dimensions)
        .agg(counts.alias("counts"))
        .select(
            "rolled_up", *dimensions, posexplode("counts").alias("index", output_column)
        )
        .filter(col(output_column) > 0)
        .withColumn(
            "rolled_up",
            col("rolled_up")
            + when(is_hour_rollup, _DIMENSION_BITS["game_start_hour"]).otherwise(0),
        )
        .select(
            "rolled_up",
            when(~is_hour_rollup, col("index")).alias("game_start_hour"),
            *dimensions,
            output_column,
        )
    )


def build_cube(matches: DataFrame) -> DataFrame:
    """Build the metrics cube over hour, lane and champion; ``rolled_up`` distinguishes subtotals from nulls."""
    mean_columns = {
        "win_rate": "won",
        "avg_kills": "kills",
        "avg_deaths": "deaths",
        "avg_assists": "assits",
    }
    derived = (
        start_hour(),
        col("win").cast("int").alias("won"),
        per_minute("gold").alias("gold_min"),
    )
    participants = materialize(
        matches.select(
            *PARTICIPANT_KEY, "lane", "champion", "kills", "deaths", "assits", *derived
        )
    )
    sums = participants.groupBy(*_DIMENSION_BITS).agg(
        count("*").alias("player_rows"),
        count("gold_min").alias("timed_rows"),
        F.sum("gold_min").alias("gold_min"),
        *(F.sum(column).alias(name) for name, column in mean_columns.items()),
    )
    return (
        _expand_grouping_sets(sums, list(_DIMENSION_BITS))
        .unionByName(
            _count_distinct_per_cell(participants, "match_id", "matches"),
            allowMissingColumns=True,
        )
        .unionByName(
            _count_distinct_per_cell(participants, "summoner_puuid", "players"),
            allowMissingColumns=True,
        )
        .groupBy(*_CELL_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("player_rows", "matches", "players")
            ),
            *(
                (F.sum(name) / F.sum("player_rows")).alias(name)
                for name in mean_columns
            ),
            try_divide(F.sum("gold_min"), F.sum("timed_rows")).alias("avg_gold_min"),
        )
    )


def compute_hourly_quantiles(matches: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of each per-minute ``metric`` by hour and lane, with rank error at most ``1 / accuracy``."""
    probabilities = list(_QUANTILES.values())
    metric_aggs = (
        struct(
            lit(metric).alias("metric"),
            percentile_approx(per_minute(counter), probabilities, accuracy).alias("at"),
        )
        for metric, counter in RATE_COUNTERS.items()
    )
    quantiles = (col("at")[index].alias(name) for index, name in enumerate(_QUANTILES))
    return (
        matches.filter(col("duration_min") > 0)
        .groupBy(start_hour(), "lane")
        .agg(count("*").alias("player_rows"), array(*metric_aggs).alias("metrics"))
        .select("*", inline("metrics"))
        .select("game_start_hour", "lane", "metric", "player_rows", *quantiles)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard's metrics for every combination of its filters."""
    return build_cube(load_matches(spark, data_dir))


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the performance metrics by hour and lane."""
    return compute_hourly_quantiles(load_matches(spark, data_dir))
