"""Load match documents into the raw matches table, one row per participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    inline,
    size,
    struct,
    try_add,
)

from matchmill.functions.blob_names import (
    extract_ranked_history_puuid,
    extract_ranked_history_window,
    match_blob_name,
)
from matchmill.functions.clock import from_epoch_millis
from matchmill.operators.joins import KeyFilter, adaptive_join
from matchmill.plans.ingest.histories import HISTORY_KEY, add_history_key
from matchmill.plans.ingest.lake import Lake
from matchmill.plans.ingest.quarantine import DocumentValidator
from matchmill.plans.ingest.runs import add_run_window
from matchmill.plans.marts.players import latest_snapshot
from matchmill.sources.documents import filter_valid, check_matches
from matchmill.sources.tables import (
    VERSIONED_PARTICIPANT_COLUMNS,
    HISTORY_BLOBS,
    INGEST_RUNS,
    MATCH_BLOBS,
    RAW_MATCHES,
    load,
    load_documents,
)
from matchmill.sources.warehouse import Transaction, Warehouse

# Maps raw table columns to the participant fields that are copied unchanged.
_PARTICIPANT_FIELDS = {
    "summoner_puuid": "puuid",
    "summoner_id": "summonerId",
    "summoner_name": "summonerName",
    "champion": "championName",
    "kills": "kills",
    "deaths": "deaths",
    "assits": "assists",
    "kda": "challenges.kda",
    "lane": "teamPosition",
    "damage_dealt": "totalDamageDealtToChampions",
    "damage_per_min": "challenges.damagePerMinute",
    "damage_taken": "totalDamageTaken",
    "gold": "goldEarned",
    "gold_per_min": "challenges.goldPerMinute",
    "win": "win",
    "vision_score": "visionScore",
    "vision_score_per_min": "challenges.visionScorePerMinute",
    "surrender": "gameEndedInSurrender",
}


def explode_participants(matches: DataFrame) -> DataFrame:
    """Explode each match ``document`` into one raw row per participant, keeping ``retrieve_time`` and ``run_id``."""
    info = col("document.info")
    player = col("player")
    return (
        matches.select(
            col("document.metadata.matchId").alias("match_id"),
            from_epoch_millis(info["gameCreation"]).alias("creation_time"),
            from_epoch_millis(info["gameStartTimestamp"]).alias("game_start_time"),
            (info["gameDuration"] / 60).alias("duration_min"),
            "retrieve_time",
            "run_id",
            explode(info["participants"]).alias("player"),
        )
        .selectExpr(
            "*",
            *(
                f"player.{field} as {column}"
                for column, field in _PARTICIPANT_FIELDS.items()
            ),
        )
        .withColumn(
            "cs", try_add(player["totalMinionsKilled"], player["neutralMinionsKilled"])
        )
        .selectExpr(*VERSIONED_PARTICIPANT_COLUMNS, "run_id", "true as from_lake")
    )


def extract_landed_participants(valid_blobs: DataFrame) -> DataFrame:
    """Return participant rows for documents loaded outside a run, using ``landed_at`` as ``retrieve_time``."""
    return explode_participants(
        valid_blobs.selectExpr(
            "document", "landed_at as retrieve_time", "bigint(null) as run_id"
        )
    )


def load_listed_matches(
    txn: Transaction, validator: DocumentValidator, lake: Lake, run_histories: DataFrame
) -> DataFrame:
    """Append each match once per run whose histories list it.

    Args:
        run_histories: ``run_id``, ``run_time`` and the ``blob_name`` of each history to read match IDs from.

    Returns:
        Per ``run_id``, one ``is_listed`` row per listed match and one ``participants`` count row per loaded match.
    """
    # Filter blobs by name first, so only the documents these runs need are parsed. Each name carries
    # a small array of the runs that reference it, so a parsed document is joined at most once.
    run_struct = struct("run_id", col("run_time").alias("retrieve_time"))
    history_keys = add_history_key(
        run_histories.groupBy("blob_name").agg(collect_set(run_struct).alias("runs"))
    )
    histories = validator.admit(
        HISTORY_BLOBS,
        add_history_key(lake.history_blobs),
        KeyFilter(history_keys, HISTORY_KEY, ["runs"]),
    )
    match_filter = KeyFilter(
        histories.select("document", explode("runs").alias("run"))
        .select("run", explode("document").alias("match_id"))
        .groupBy(match_blob_name("match_id").alias("blob_name"))
        .agg(collect_set("run").alias("runs")),
        ["blob_name"],
        ["runs"],
    )
    matches = validator.admit(MATCH_BLOBS, lake.match_blobs, match_filter).select(
        "document", inline("runs")
    )
    txn.append(RAW_MATCHES, explode_participants(matches))
    listings = match_filter.rows.selectExpr(
        "explode(runs.run_id) as run_id", "true as is_listed"
    )
    participant_counts = matches.select(
        "run_id", size("document.info.participants").alias("participants")
    )
    return listings.unionByName(participant_counts, allowMissingColumns=True)


def find_landed_histories(
    puuids: DataFrame, runs: DataFrame, history_blobs: DataFrame
) -> DataFrame:
    """Join each run to the blob names of the given players' landed ranked histories for its time window.

    Parses the existing blob names to avoid a cross join of players and runs.
    """
    parsed_names = history_blobs.select(
        "blob_name",
        extract_ranked_history_puuid("blob_name").alias("puuid"),
        extract_ranked_history_window("blob_name").alias("window"),
    )
    run_windows = add_run_window(runs).select("run_id", "run_time", "window")
    matched_names = adaptive_join(
        parsed_names, puuids.toDF("puuid").distinct(), ["puuid"], "left_semi"
    )
    return adaptive_join(matched_names, run_windows, ["window"])


def append_player_matches(
    warehouse: Warehouse, lake: Lake, puuids: DataFrame, runs: DataFrame
) -> None:
    """Append the given players' matches within the runs' time windows. The players need not be on a ladder."""
    validator = DocumentValidator()
    with warehouse.draft() as txn:
        load_listed_matches(
            txn,
            validator,
            lake,
            find_landed_histories(puuids, runs, lake.history_blobs),
        )
        validator.quarantine(txn)


def ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run's matches for the players in the latest ladder snapshot into a new raw table, and return it."""
    warehouse = Warehouse.scratch(spark)
    players = latest_snapshot(spark, data_dir).select("summonerpuuid")
    append_player_matches(
        warehouse, Lake.at(spark, data_dir), players, load(spark, data_dir, INGEST_RUNS)
    )
    return warehouse.read(RAW_MATCHES).select("run_id", *VERSIONED_PARTICIPANT_COLUMNS)


def landed_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the lake's valid match documents to participant rows without writing them to a table."""
    valid_blobs = filter_valid(
        check_matches(load_documents(spark, data_dir, MATCH_BLOBS))
    )
    return extract_landed_participants(valid_blobs).select(
        *VERSIONED_PARTICIPANT_COLUMNS
    )
