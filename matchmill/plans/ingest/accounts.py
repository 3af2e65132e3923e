"""Resolve ladder summoner names and ids to accounts, whose puuid is the downstream join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, explode, lit, posexplode, when

from matchmill.functions.blob_names import player_blob_name
from matchmill.operators.checkpoints import materialize
from matchmill.operators.joins import KeyFilter, adaptive_join
from matchmill.operators.top import get_first_row_per_group
from matchmill.sources.documents import (
    filter_valid,
    check_accounts,
    check_ladders,
    check_lookups,
)
from matchmill.sources.tables import (
    LADDER_DOCS,
    PLAYER_BLOBS,
    SUMMONER_LOOKUPS,
    import_tables,
    load,
    load_documents,
)
from matchmill.sources.upsert import overwrite_keys
from matchmill.sources.warehouse import Transaction, Warehouse

LADDER_IDENTITY = ["summoner_name", "summoner_id"]
# An account's lookup key and its source: the cache, a lookup by name or a lookup by id.
ACCOUNT_KEY = ["key", "source"]
CACHE = "cache"
BY_NAME = "name"
BY_ID = "id"
UNRESOLVED = "none"


def explode_ladder_entries(ladders: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid ladder documents to one row per entry, keeping duplicates and the document's ``extra_columns``."""
    return ladders.select(
        "run_id", *extra_columns, explode("document.entries").alias("entry")
    ).selectExpr(
        "run_id",
        *extra_columns,
        "entry.summonerName as summoner_name",
        "entry.summonerId as summoner_id",
        "entry.leaguePoints as leaguepoints",
        "entry.wins as wins",
        "entry.losses as losses",
    )


def build_account_candidates(entries: DataFrame) -> DataFrame:
    """Return three candidate ``ACCOUNT_KEY`` values per distinct (name, id) pair, ranked by ``preference``."""
    keys = {
        CACHE: player_blob_name(*LADDER_IDENTITY),
        BY_NAME: col("summoner_name"),
        BY_ID: col("summoner_id"),
    }
    candidates = posexplode(
        create_map(
            *(part for source, key in keys.items() for part in (lit(source), key))
        )
    )
    return (
        entries.select(*LADDER_IDENTITY)
        .distinct()
        .select("*", candidates.alias("preference", "source", "key"))
    )


def add_cache_keys(player_blobs: DataFrame) -> DataFrame:
    """Add the ``ACCOUNT_KEY`` columns to the cached player blobs."""
    return player_blobs.withColumns({"source": lit(CACHE), "key": col("blob_name")})


def add_lookup_keys(lookups: DataFrame) -> DataFrame:
    """Filter to lookups by name or id and add the ``ACCOUNT_KEY`` columns."""
    name_or_id_lookups = lookups.filter(col("lookup_by").isin(BY_NAME, BY_ID))
    return name_or_id_lookups.withColumns(
        {"source": col("lookup_by"), "key": col("lookup_key")}
    )


def resolve_accounts(
    candidates: DataFrame, cached: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Resolve each (name, id) pair to a ``puuid`` and ``summoner_level``, with their ``source`` and ``lookup_id``.

    The cache takes precedence, then the latest lookup by name, then the latest lookup by id. Both values
    always come from the same document. ``cached`` and ``lookups`` must be valid rows with ``ACCOUNT_KEY`` columns.
    """
    accounts = lookups.unionByName(cached, allowMissingColumns=True)
    latest = get_first_row_per_group(
        accounts, ACCOUNT_KEY, desc("fetched_at"), desc("lookup_id")
    ).selectExpr(
        *ACCOUNT_KEY,
        "document.puuid",
        "document.summonerLevel as summoner_level",
        "lookup_id",
    )
    joined = candidates.join(latest, ACCOUNT_KEY, "left")
    is_unresolved = col("puuid").isNull()
    return get_first_row_per_group(
        joined, LADDER_IDENTITY, is_unresolved, "preference"
    ).select(
        *LADDER_IDENTITY,
        when(is_unresolved, UNRESOLVED).otherwise(col("source")).alias("source"),
        "puuid",
        "summoner_level",
        "lookup_id",
    )


def resolve_accounts_from_raw(
    entries: DataFrame, player_blobs: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Validate the raw cache and lookups, run ``resolve_accounts`` and materialize the result.

    Only the documents that match the entries are parsed.
    """
    key_filter = KeyFilter(build_account_candidates(entries), ACCOUNT_KEY)
    cached = filter_valid(
        check_accounts(key_filter.screen(add_cache_keys(player_blobs)))
    )
    return materialize(
        resolve_accounts(
            key_filter.rows,
            cached,
            filter_valid(check_lookups(key_filter.screen(add_lookup_keys(lookups)))),
        )
    )


def resolve_and_cache_accounts(
    txn: Transaction, entries: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Resolve each distinct (name, id) pair and upsert the lookups that were used into the cache.

    A newly resolved account replaces an invalid cache entry. Valid entries are left unchanged,
    and unresolved pairs are not cached, so they are retried on the next run.
    """
    resolved = resolve_accounts_from_raw(entries, txn.read(PLAYER_BLOBS), lookups)
    # Names and ids may both contain underscores, so two pairs can collide on one blob name.
    cache_updates = (
        resolved.filter(col("lookup_id").isNotNull())
        .groupBy(player_blob_name(*LADDER_IDENTITY).alias("blob_name"))
        .agg(F.max("lookup_id").alias("lookup_id"))
    )
    blobs = adaptive_join(
        cache_updates,
        lookups.selectExpr("lookup_id", "fetched_at as landed_at", "payload"),
        ["lookup_id"],
    )
    overwrite_keys(
        txn, PLAYER_BLOBS, materialize(blobs.drop("lookup_id")), ["blob_name"]
    )
    return resolved.drop("lookup_id")


def ladder_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid ladder documents to one row per run and entry."""
    return explode_ladder_entries(
        filter_valid(check_ladders(load_documents(spark, data_dir, LADDER_DOCS)))
    )


def resolve_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every name and id on the landed ladders, upserting newly resolved accounts into a copy of the cache."""
    warehouse = import_tables(Warehouse.scratch(spark), data_dir, PLAYER_BLOBS)
    with warehouse.draft() as txn:
        return resolve_and_cache_accounts(
            txn,
            ladder_entries(spark, data_dir),
            load(spark, data_dir, SUMMONER_LOOKUPS),
        )
