"""Load ladder snapshots into the raw players table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, try_add, try_divide

from matchmill.operators.checkpoints import materialize_with_metrics
from matchmill.operators.joins import KeyFilter, adaptive_join
from matchmill.plans.ingest.accounts import (
    ACCOUNT_KEY,
    LADDER_IDENTITY,
    build_account_candidates,
    explode_ladder_entries,
    add_cache_keys,
    add_lookup_keys,
    resolve_accounts,
)
from matchmill.plans.ingest.lake import Lake
from matchmill.plans.ingest.quarantine import DocumentValidator
from matchmill.sources.layout import Table
from matchmill.sources.tables import (
    INGEST_RUNS,
    LADDER_DOCS,
    PLAYER_BLOBS,
    RAW_PLAYERS,
    SUMMONER_LOOKUPS,
    load,
)
from matchmill.sources.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)

ENTRY_RESOLUTION = Table(
    "quality.entry_resolution",
    "For each load of a ladder: how many entries it had, and for how many an account was found.",
    "run_id bigint, entries bigint, resolved bigint",
)


def build_run_lookup_keys(runs: DataFrame) -> KeyFilter:
    """Build a key filter that selects ladder documents by ``run_id`` and attaches the remaining run columns."""
    return KeyFilter(runs, ["run_id"], runs.drop("run_id").columns)


def load_players(
    txn: Transaction, validator: DocumentValidator, lake: Lake, run_filter: KeyFilter
) -> DataFrame:
    """Append the ladder entries that resolve to an account, and return them with their run's columns.

    Args:
        run_filter: The runs to load, as returned by ``build_run_lookup_keys``.
    """
    entries = explode_ladder_entries(
        validator.admit(LADDER_DOCS, lake.ladder_docs, run_filter), *run_filter.attached
    )
    # Parse only the cached accounts and lookup responses that match these entries.
    account_filter = KeyFilter(build_account_candidates(entries), ACCOUNT_KEY)
    cached = validator.admit(
        PLAYER_BLOBS, add_cache_keys(lake.player_blobs), account_filter
    )
    lookups = validator.admit(
        SUMMONER_LOOKUPS, add_lookup_keys(lake.summoner_lookups), account_filter
    )
    accounts = resolve_accounts(account_filter.rows, cached, lookups).select(
        *LADDER_IDENTITY, "puuid", "summoner_level"
    )
    metric_exprs = {"entries": count("*"), "resolved": count("puuid")}
    entries, metrics = materialize_with_metrics(
        adaptive_join(entries, accounts, LADDER_IDENTITY, "left"), **metric_exprs
    )
    _log.info(
        "Resolved %d of %d ladder entries", metrics["resolved"], metrics["entries"]
    )
    total_games = try_add("wins", "losses")
    snapshots = entries.filter(col("puuid").isNotNull()).select(
        *run_filter.rows.columns,
        col("summoner_id").alias("summonerid"),
        col("summoner_name").alias("summonername"),
        "leaguepoints",
        "wins",
        "losses",
        col("puuid").alias("summonerpuuid"),
        col("summoner_level").alias("summonerlevel"),
        try_divide("wins", total_games).alias("winrate"),
        total_games.alias("totalgames"),
        col("run_time").alias("retrivetime"),
    )
    txn.append(RAW_PLAYERS, snapshots)
    run_metrics = entries.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    txn.append(ENTRY_RESOLUTION, run_metrics)
    return snapshots


def append_ladders(warehouse: Warehouse, lake: Lake, runs: DataFrame) -> None:
    """Append the runs' landed ladders to the raw players table, without loading their matches."""
    validator = DocumentValidator()
    with warehouse.draft() as txn:
        load_players(txn, validator, lake, build_run_lookup_keys(runs))
        validator.quarantine(txn)


def ingest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every landed ladder to a new raw players table and return its rows."""
    warehouse = Warehouse.scratch(spark)
    append_ladders(
        warehouse, Lake.at(spark, data_dir), load(spark, data_dir, INGEST_RUNS)
    )
    return warehouse.read(RAW_PLAYERS)
