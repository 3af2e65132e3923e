"""Plan the next fetch by listing the documents that pending runs are missing from the lake. Makes no API calls."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, explode, lit, struct

from matchmill.functions.blob_names import RANKED, match_blob_name, player_blob_name
from matchmill.operators.checkpoints import materialize
from matchmill.operators.joins import adaptive_join, semi_join
from matchmill.plans.ingest.accounts import (
    LADDER_IDENTITY,
    explode_ladder_entries,
    resolve_accounts_from_raw,
)
from matchmill.plans.ingest.histories import (
    REQUEST_KEY,
    build_history_requests,
    filter_histories_by_name,
)
from matchmill.plans.ingest.lake import Lake
from matchmill.sources.documents import filter_valid, check_histories, check_ladders
from matchmill.sources.layout import Table
from matchmill.sources.service import PAGE_SIZE
from matchmill.sources.tables import INGEST_RUNS, RAW_PLAYERS, load
from matchmill.sources.warehouse import Warehouse

OPEN_REQUESTS = Table(
    "lake.open_requests",
    "What the next fetch has to ask for, each once, with the arguments of its kind and the runs that wait for it.",
    """kind string, target string, runs bigint, first_run_id bigint, leauge string, queue string,
    summoner_name string, summoner_id string, puuid string, match_type string,
    start_time timestamp_ntz, end_time timestamp_ntz, page_size int, match_id string""",
    clustering=("kind", "target"),
)


def _deduplicate_requests(
    requests: DataFrame, kind: str, target: Column, *argument_cols: str
) -> DataFrame:
    return (
        requests.groupBy(target.alias("target"))
        .agg(
            countDistinct("run_id").alias("runs"),
            F.min("run_id").alias("first_run_id"),
            F.min(struct(*argument_cols)).alias("arguments"),
        )
        .select(
            lit(kind).alias("kind"), "target", "runs", "first_run_id", "arguments.*"
        )
    )


def find_open_requests(
    lake: Lake, runs: DataFrame, match_type: str = RANKED, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List the runs' missing ladders, accounts, histories and matches, as far as existing lake data identifies them.

    Invalid ladders, accounts and histories are requested again. Invalid matches are quarantined instead.
    """
    runs = materialize(runs)
    ladders = filter_valid(check_ladders(semi_join(lake.ladder_docs, runs, ["run_id"])))
    ladders = materialize(ladders.select("run_id", "document"))
    entries = (
        explode_ladder_entries(ladders).select("run_id", *LADDER_IDENTITY).distinct()
    )
    accounts = resolve_accounts_from_raw(
        entries, lake.player_blobs, lake.summoner_lookups
    ).select(*LADDER_IDENTITY, "puuid")
    members = materialize(entries.join(accounts, LADDER_IDENTITY))

    history_requests = build_history_requests(
        members.dropna(subset="puuid"), runs, match_type
    ).distinct()
    history_requests = materialize(
        history_requests.withColumn("page_size", lit(page_size))
    )
    valid_histories = filter_valid(
        check_histories(filter_histories_by_name(lake.history_blobs, history_requests))
    ).select("blob_name", "document")
    histories = adaptive_join(history_requests, valid_histories, ["blob_name"], "left")
    listed_matches = histories.select("run_id", explode("document").alias("match_id"))

    runs_without_ladder = runs.join(
        ladders.select("run_id").distinct(), "run_id", "left_anti"
    )
    match_requests = _deduplicate_requests(
        listed_matches, "match", match_blob_name("match_id"), "match_id"
    )
    request_dfs = [
        _deduplicate_requests(
            runs_without_ladder,
            "ladder",
            col("run_id").cast("string"),
            "leauge",
            "queue",
        ),
        _deduplicate_requests(
            members.filter("puuid is null"),
            "account",
            player_blob_name(*LADDER_IDENTITY),
            *LADDER_IDENTITY,
        ),
        _deduplicate_requests(
            histories.filter("document is null"),
            "history",
            col("blob_name"),
            *REQUEST_KEY,
            "page_size",
        ),
        match_requests.join(
            lake.match_blobs, col("target") == col("blob_name"), "left_anti"
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), request_dfs)


def open_requests(
    spark: SparkSession,
    data_dir: str,
    match_type: str = RANKED,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write the outstanding requests of runs without a snapshot to a new table, and return them."""
    snapshot_times = (
        load(spark, data_dir, RAW_PLAYERS)
        .selectExpr("retrivetime as run_time")
        .distinct()
    )
    pending_runs = load(spark, data_dir, INGEST_RUNS).join(
        snapshot_times, "run_time", "left_anti"
    )
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as txn:
        txn.replace(
            OPEN_REQUESTS,
            find_open_requests(
                Lake.at(spark, data_dir), pending_runs, match_type, page_size
            ),
        )
    return warehouse.read(OPEN_REQUESTS).select(
        "kind", "target", "runs", "first_run_id"
    )
