"""Champion performance trends across game patches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lag,
    regexp_extract,
    try_divide,
)

from matchmill.functions.game import has_champion
from matchmill.operators.checkpoints import materialize
from matchmill.operators.joins import adaptive_join
from matchmill.plans.marts.matches import load_matches
from matchmill.sources.tables import MATCH_VERSIONS, load

_PATCH_PATTERN = r"\A(\d{1,9})\.(\d{1,9})(?:\.|\z)"


def parse_patch_versions(versions: DataFrame) -> DataFrame:
    """Parse each match's version into a sortable [major, minor] ``numbers`` array, dropping unparseable versions."""
    major_minor = array(
        *(
            regexp_extract("game_version", _PATCH_PATTERN, group).try_cast("int")
            for group in (1, 2)
        )
    )
    return versions.filter(col("game_version").rlike(_PATCH_PATTERN)).select(
        "match_id", major_minor.alias("numbers")
    )


def compute_patch_trend(matches: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each champion's pick share, win rate and patch-over-patch changes for every patch with games."""
    patch_stats = materialize(
        adaptive_join(
            matches.filter(has_champion()).select("match_id", "champion", "win"),
            parse_patch_versions(versions),
            ["match_id"],
        )
        .groupBy("numbers", "champion")
        .agg(count("*").alias("games"), count_if("win").alias("wins"))
    )
    champions = (
        patch_stats.select("champion")
        .distinct()
        .withColumn("patches", patch_stats.agg(collect_set("numbers")).scalar())
    )
    champion_window = Window.partitionBy("champion").orderBy("numbers")
    return (
        champions.select(explode("patches").alias("numbers"), "champion")
        .join(patch_stats, ["numbers", "champion"], "left")
        .fillna({"games": 0, "wins": 0})
        .select(
            concat_ws(".", col("numbers").cast("array<string>")).alias("patch"), "*"
        )
        .withColumn(
            "pick_share",
            col("games") / F.sum("games").over(Window.partitionBy("numbers")),
        )
        .withColumn("win_rate", try_divide("wins", "games"))
        .withColumn("previous_patch", lag("patch").over(champion_window))
        .withColumn(
            "pick_share_change",
            col("pick_share") - lag("pick_share").over(champion_window),
        )
        .withColumn(
            "win_rate_change", col("win_rate") - lag("win_rate").over(champion_window)
        )
        .drop("numbers")
    )


def champion_patch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion's pick share and win rate between consecutive patches."""
    return compute_patch_trend(
        load_matches(spark, data_dir), load(spark, data_dir, MATCH_VERSIONS)
    )
