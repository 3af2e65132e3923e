"""Data freshness checks: the latency from the end of a game to its warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, when

from matchmill.functions.clock import date_of, interval_literal
from matchmill.functions.game import game_end
from matchmill.operators.checkpoints import materialize
from matchmill.operators.ranks import medians
from matchmill.sources.tables import RAW_MATCHES, load


def compute_ingest_latency(raw_matches: DataFrame, target_hours: int = 26) -> DataFrame:
    """Compute latency statistics and the share of matches loaded within the target, per ``game_date``.

    Latency is the number of whole minutes from the end of a match to its first load.
    A daily run should ingest every game within one day plus the run's own duration.
    Each match uses the earliest start and end times across all of its records.
    """
    latency = call_function(
        "div", F.min("retrieve_time") - F.min(game_end()), interval_literal(minutes=1)
    )
    latency_counts = materialize(
        raw_matches.groupBy("match_id")
        .agg(
            date_of(F.min("game_start_time")).alias("game_date"),
            latency.alias("minutes"),
        )
        .groupBy("game_date", "minutes")
        .count()
    )
    on_target_count = when(col("minutes") <= target_hours * 60, col("count")).otherwise(
        0
    )
    daily_stats = latency_counts.groupBy("game_date").agg(
        F.sum("count").alias("matches"),
        (F.sum(on_target_count) / F.sum("count")).alias("on_target_share"),
        F.max("minutes").alias("max_minutes"),
    )
    daily_medians = medians(
        latency_counts, ["game_date"], "minutes", "median_minutes", weight="count"
    )
    return daily_stats.join(daily_medians.drop("rows_in_group"), "game_date")


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match ingest latency for each game date."""
    return compute_ingest_latency(load(spark, data_dir, RAW_MATCHES))
