"""The players mart: the latest ladder snapshot with each player's most played lane and champion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, when

from matchmill.functions.clock import timestamp_literal
from matchmill.functions.stats import mode_sort_key
from matchmill.operators.joins import adaptive_join
from matchmill.plans.ladder.snapshots import prefilter_member_matches
from matchmill.plans.marts.matches import build_mart_rows
from matchmill.sources.layout import Table
from matchmill.sources.tables import RAW_MATCHES, RAW_PLAYERS, load
from matchmill.sources.warehouse import Transaction, Warehouse

PLAYERS = Table(
    "marts.players",
    "The members of the latest ladder snapshot who have played, with their favourite lane and champion.",
    """puuid string, summonername string, lane string, lp bigint, wins bigint, losses bigint,
    win_rate double, champion string, games_played_with_champion bigint""",
)
DUPLICATE_ACCOUNTS = Table(
    "quality.repeated_accounts",
    "Accounts with more than one row in the latest snapshot. Their game counts in the players mart are multiplied.",
    "puuid string, snapshot_rows bigint",
)


def get_latest_snapshot(raw_players: DataFrame) -> DataFrame:
    """Return the rows of the latest non-empty run, regardless of league and queue."""
    (latest_load_time,) = raw_players.agg(F.max("retrivetime")).first()
    return raw_players.filter(col("retrivetime") == timestamp_literal(latest_load_time))


def choices() -> Column:
    """Unpivot each game's lane and champion into ``facet`` and ``choice`` rows, so one aggregation counts both."""
    return stack(lit(2), lit("lane"), "lane", lit("champion"), "champion").alias(
        "facet", "choice"
    )


def most_played(facet: str) -> Column:
    """Aggregate ``choices`` rows and their ``games`` into the facet's most played ``value`` and its negated count."""
    return F.min(
        when(col("facet") == facet, mode_sort_key(col("games"), col("choice")))
    )


def _count_rows_per_account(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(col("summonerpuuid").alias("puuid")).agg(
        count("*").alias("snapshot_rows")
    )


def build_players_mart(snapshot: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the mart's rows: one per snapshot row whose account has games.

    Game counts are multiplied by the account's snapshot row count, preserving the dashboard's existing behaviour.
    """
    games = matches.select(col("summoner_puuid").alias("puuid"), "lane", "champion")
    favourites = (
        games.select("puuid", choices())
        .groupBy("puuid", "facet", "choice")
        .agg(count("*").alias("games"))
        .groupBy("puuid")
        .agg(
            most_played("lane").alias("lane"), most_played("champion").alias("champion")
        )
        .join(_count_rows_per_account(snapshot), "puuid")
        .select(
            "puuid",
            col("lane.value").alias("lane"),
            col("champion.value").alias("champion"),
            (-col("champion.shortfall") * col("snapshot_rows")).alias(
                "games_played_with_champion"
            ),
        )
    )
    standings = snapshot.selectExpr(
        "summonerpuuid as puuid",
        "summonername",
        "leaguepoints as lp",
        "wins",
        "losses",
        "winrate as win_rate",
    )
    return adaptive_join(standings, favourites, ["puuid"])


def write_players(txn: Transaction, snapshot: DataFrame, matches: DataFrame) -> None:
    """Overwrite the players mart and the table of duplicate accounts in its snapshot."""
    txn.replace(PLAYERS, build_players_mart(snapshot, matches))
    txn.replace(
        DUPLICATE_ACCOUNTS,
        _count_rows_per_account(snapshot).filter(col("snapshot_rows") > 1),
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ladder snapshot from the latest run."""
    release = Warehouse(spark, data_dir).current()
    if day_partitions := release.partitions(RAW_PLAYERS):
        return get_latest_snapshot(release.read(RAW_PLAYERS, {max(day_partitions)}))
    return get_latest_snapshot(load(spark, data_dir, RAW_PLAYERS))


def players_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the players mart and return it."""
    warehouse = Warehouse.scratch(spark)
    snapshot = latest_snapshot(spark, data_dir)
    with warehouse.draft() as txn:
        write_players(
            txn,
            snapshot,
            build_mart_rows(
                prefilter_member_matches(load(spark, data_dir, RAW_MATCHES), snapshot)
            ),
        )
    return warehouse.read(PLAYERS)
