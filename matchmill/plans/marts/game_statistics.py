"""The game statistics mart: average performance by start hour and lane, with hourly match counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from matchmill.functions.game import RATE_COUNTERS, per_minute, start_hour
from matchmill.operators.hot_keys import repartition_unless_skewed
from matchmill.plans.marts.matches import build_mart_rows, load_matches
from matchmill.sources.layout import Table
from matchmill.sources.tables import RAW_MATCHES, load
from matchmill.sources.warehouse import Transaction, Warehouse

GAME_STATISTICS = Table(
    "marts.game_statistics",
    "Average performance by hour of the day and lane, with the number of matches that start in the hour.",
    """game_start_hour bigint, lane string, avg_kills double, avg_deaths double, avg_assists double,
    avg_game_length double, avg_cs_min double, avg_gold_min double, avg_dmg_min double, games_played bigint""",
)


def get_average_measures() -> dict[str, Column]:
    """Map each of the mart's average columns to the row-level expression that it averages."""
    source_columns = {
        "avg_kills": "kills",
        "avg_deaths": "deaths",
        "avg_assists": "assits",
        "avg_game_length": "duration_min",
    }
    rates = {f"avg_{rate}": per_minute(stat) for rate, stat in RATE_COUNTERS.items()}
    return {name: col(column) for name, column in source_columns.items()} | rates


def count_matches_per_hour(matches: DataFrame) -> DataFrame:
    """Count ``games_played`` by hour of the day. A match with conflicting start times counts once, at the latest one."""
    start_times = matches.groupBy("match_id").agg(
        F.max("game_start_time").alias("game_start_time")
    )
    return (
        start_times.dropna(subset="game_start_time")
        .groupBy(start_hour())
        .agg(count("*").alias("games_played"))
    )


def game_statistics(matches: DataFrame) -> DataFrame:
    """Compute the mart's rows. Rates are averages of row-level rates and exclude zero-duration games.

    Grouping sets aggregate by hour and lane and by match in one pass. Match-level groups have a null
    lane, and are then counted in the hour of their latest start time. Rows with a null start time are excluded.
    """
    measures = get_average_measures()
    group_keys = ["game_start_hour", "lane"]
    means = (avg(value).alias(name) for name, value in measures.items())
    return (
        matches.select("*", start_hour())
        .groupingSets([group_keys, ["match_id"]], *group_keys, "match_id")
        .agg(F.max("game_start_time").alias("game_start_time"), *means)
        .groupBy(start_hour(), "lane")
        .agg(
            *(F.max(name).alias(name) for name in measures),
            count("match_id").alias("games_played"),
        )
        .withColumn(
            "games_played",
            F.max("games_played").over(Window.partitionBy("game_start_hour")),
        )
        .filter(col("games_played") > 0)
        .dropna(subset=group_keys)
    )


def write_game_statistics(txn: Transaction, matches: DataFrame) -> None:
    """Overwrite the game statistics mart."""
    txn.replace(GAME_STATISTICS, game_statistics(matches))


def game_statistics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the game statistics mart and return it."""
    warehouse = Warehouse.scratch(spark)
    matches = build_mart_rows(
        repartition_unless_skewed(load(spark, data_dir, RAW_MATCHES), "match_id")
    )
    with warehouse.draft() as txn:
        write_game_statistics(txn, matches)
    return warehouse.read(GAME_STATISTICS)


def hourly_match_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches that start in each hour of the day."""
    return count_matches_per_hour(load_matches(spark, data_dir, by_match=True))
