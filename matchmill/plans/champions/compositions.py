"""Team composition reports: champion pair synergy and frequent champion sets."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, posexplode, when

from matchmill.functions.game import TEAM_SIZE
from matchmill.functions.stats import fraction_where
from matchmill.operators.checkpoints import materialize_with_metrics
from matchmill.plans.marts.groupings import build_teams
from matchmill.plans.marts.matches import load_matches


def compute_pair_synergy(matches: DataFrame) -> DataFrame:
    """Compute the win rate, mean individual win rate and pick lift for each pair of champions that shared a team.

    Champions are distinct within a team, so the roster size bounds its pair count regardless of its row count.
    """
    teams, metrics = materialize_with_metrics(build_teams(matches), teams=count("*"))
    picks = teams.select("*", posexplode("champions").alias("index", "champion_a"))
    champion_stats = picks.groupBy("champion_a").agg(
        count("*").cast("double"), fraction_where("win")
    )
    remaining_champions = F.slice("champions", col("index") + 2, F.size("champions"))
    pair_stats = (
        picks.select(
            "win", "champion_a", explode(remaining_champions).alias("champion_b")
        )
        .groupBy("champion_a", "champion_b")
        .agg(count("*").alias("teams"), count_if("win").alias("wins"))
    )
    return (
        pair_stats.join(
            champion_stats.toDF("champion_a", "teams_a", "rate_a"), "champion_a"
        )
        .join(champion_stats.toDF("champion_b", "teams_b", "rate_b"), "champion_b")
        .select(
            *pair_stats.columns,
            (col("wins") / col("teams")).alias("win_rate"),
            ((col("rate_a") + col("rate_b")) / 2).alias("expected_win_rate"),
            (
                col("teams")
                * float(metrics["teams"])
                / (col("teams_a") * col("teams_b"))
            ).alias("pick_lift"),
        )
    )


def find_frequent_champion_sets(
    matches: DataFrame, min_size: int = 3, support_denominator: int = 5_000
) -> DataFrame:
    """Find frequent itemsets of ``min_size`` to five champions.

    A set must appear in at least two teams and have a support of at least ``1 / support_denominator``.
    A team of five has only sixteen subsets of three or more, so a single aggregation replaces level-wise mining.
    """
    teams, metrics = materialize_with_metrics(
        build_teams(matches).filter(col("players") <= TEAM_SIZE), teams=count("*")
    )
    subsets = [
        when(
            F.size("champions") > max(indices),
            array(*(col("champions")[index] for index in indices)),
        )
        for size in range(min_size, TEAM_SIZE + 1)
        for indices in combinations(range(TEAM_SIZE), size)
    ]
    return (
        teams.select("win", explode(array(*subsets)).alias("champions"))
        .filter(col("champions").isNotNull())
        .groupBy("champions")
        .agg(
            F.size("champions").cast("long").alias("size"),
            count("*").alias("teams"),
            fraction_where("win").alias("win_rate"),
        )
        .filter(
            (col("teams") >= 2)
            & (col("teams") * support_denominator >= metrics["teams"])
        )
    )


def champion_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion pair's pick and win rates with those expected from the individual champions."""
    return compute_pair_synergy(load_matches(spark, data_dir, by_match=True))


def frequent_team_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of three to five champions that are frequently picked together, with their win rates."""
    return find_frequent_champion_sets(load_matches(spark, data_dir, by_match=True))
