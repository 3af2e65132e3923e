"""The lake and raw tables. The spellings ``leauge``, ``retrivetime`` and ``assits`` are kept for existing readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmill.sources.layout import Table, partition_by_day, partition_by_hour
from matchmill.sources.warehouse import Warehouse

# Schema of the matches mart: one row per player per match.
PARTICIPANT_SCHEMA = """
    summoner_puuid string, summoner_id string, summoner_name string, match_id string,
    creation_time timestamp_ntz, game_start_time timestamp_ntz, duration_min double, champion string,
    kills bigint, deaths bigint, assits bigint, kda double, lane string,
    damage_dealt bigint, damage_per_min double, damage_taken bigint, gold bigint, gold_per_min double,
    win boolean, cs bigint, vision_score bigint, vision_score_per_min double, surrender boolean"""
PARTICIPANT_COLUMNS = [column.split()[0] for column in PARTICIPANT_SCHEMA.split(",")]
PARTICIPANT_KEY = ["summoner_puuid", "match_id"]
# Each version is a participant record as of one load.
VERSIONED_PARTICIPANT_SCHEMA = f"{PARTICIPANT_SCHEMA}, retrieve_time timestamp_ntz"
VERSIONED_PARTICIPANT_COLUMNS = [*PARTICIPANT_COLUMNS, "retrieve_time"]


def _define_blob_table(name: str, description: str) -> Table:
    schema = "blob_name string, landed_at timestamp_ntz, payload string"
    return Table(
        name, description, schema, partition_by_day("landed_at"), ("blob_name",)
    )


INGEST_RUNS = Table(
    "lake.ingest_runs",
    "One row per call of the ingest job, with the match window if one was given.",
    """run_id bigint, leauge string, queue string,
    run_time timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz""",
)
LADDER_DOCS = Table(
    "lake.ladder_docs",
    "The divisions of a ladder as each run fetched them.",
    "doc_id bigint, run_id bigint, http_status int, payload string",
    clustering=("run_id",),
)
SUMMONER_LOOKUPS = Table(
    "lake.summoner_lookups",
    "Answers of the account service to questions by name or by id.",
    "lookup_id bigint, lookup_by string, lookup_key string, fetched_at timestamp_ntz, http_status int, payload string",
    partition_by_day("fetched_at"),
)
HISTORY_PAGES = Table(
    "lake.history_pages",
    "Answers to paged requests for an account's match ids.",
    """page_id bigint, puuid string, match_type string, start_time timestamp_ntz, end_time timestamp_ntz,
    page_start int, fetched_at timestamp_ntz, http_status int, match_ids array<string>""",
    partition_by_day("fetched_at"),
)
PLAYER_BLOBS = _define_blob_table(
    "lake.player_blobs", "The cache of resolved accounts."
)
HISTORY_BLOBS = _define_blob_table(
    "lake.history_blobs", "The match ids of one account in one window."
)
MATCH_BLOBS = _define_blob_table(
    "lake.match_blobs", "The detail document of one match."
)
BLOB_TABLES = (PLAYER_BLOBS, HISTORY_BLOBS, MATCH_BLOBS)

RAW_PLAYERS = Table(
    "raw.players",
    "Ladder snapshots, one row per run and ladder entry. Only ever appended to.",
    """summonerid string, summonername string, leaguepoints bigint, wins bigint, losses bigint,
    summonerpuuid string, summonerlevel bigint, winrate double, totalgames bigint,
    leauge string, queue string, retrivetime timestamp_ntz""",
    partition_by_day("retrivetime"),
)
RAW_MATCHES = Table(
    "raw.matches",
    "One row per participant and load of a match, only ever appended to. Imported rows have no run_id or from_lake.",
    f"{VERSIONED_PARTICIPANT_SCHEMA}, run_id bigint, from_lake boolean",
    partition_by_hour("game_start_time"),
    ("lane", "champion"),
)
MATCH_VERSIONS = Table(
    "lake.match_versions",
    "The full game version on which each match was played, loaded or not.",
    "match_id string, game_version string",
    clustering=("match_id",),
)

SOURCE_TABLES = (
    INGEST_RUNS,
    LADDER_DOCS,
    SUMMONER_LOOKUPS,
    HISTORY_PAGES,
    *BLOB_TABLES,
    MATCH_VERSIONS,
    RAW_PLAYERS,
    RAW_MATCHES,
)


def get_export_name(table: Table) -> str:
    """Return the table's name in an export directory, e.g. ``match_blobs`` or ``raw_matches``."""
    return table.name.removeprefix("lake.").replace(".", "_")


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, from a warehouse or from a directory of Parquet exports."""
    snapshot = Warehouse(spark, data_dir).current()
    if snapshot.number:
        return snapshot.read(table)
    return spark.read.schema(table.schema).parquet(
        f"{data_dir}/{get_export_name(table)}.parquet"
    )


def load_documents(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Load a table with enough partitions to parse its JSON in parallel.

    JSON compresses well, so a large input may have fewer splits than cores. It is repartitioned only in that case.
    """
    df = load(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, table.columns[0])
    )


def import_tables(warehouse: Warehouse, data_dir: str, *tables: Table) -> Warehouse:
    """Overwrite the given warehouse tables with copies of those in ``data_dir``."""
    with warehouse.draft() as txn:
        for table in tables:
            txn.replace(table, load(warehouse.spark, data_dir, table))
    return warehouse
