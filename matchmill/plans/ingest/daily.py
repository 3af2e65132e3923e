"""The daily ingest job: load a ladder snapshot, then its players' matches."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from matchmill.functions.blob_names import RANKED, history_blob_name
from matchmill.plans.ingest.fetch import fetch_missing
from matchmill.plans.ingest.lake import Lake
from matchmill.plans.ingest.matches import load_listed_matches
from matchmill.plans.ingest.players import load_players, build_run_lookup_keys
from matchmill.plans.ingest.quarantine import DocumentValidator
from matchmill.plans.ingest.runs import build_run_record, register_run, add_run_window
from matchmill.sources.layout import Table
from matchmill.sources.service import GameService
from matchmill.sources.tables import INGEST_RUNS, load
from matchmill.sources.warehouse import Warehouse

RUN_LOG = Table(
    "raw.run_log",
    "What each ingest run appended. A run with status ok is never loaded again.",
    """run_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, status string,
    player_rows bigint, match_ids bigint, matches_loaded bigint, match_rows bigint""",
)
OK, FAILED = "ok", "failed"


def _build_run_log(
    runs: DataFrame, players: DataFrame, listed_matches: DataFrame
) -> DataFrame:
    return (
        runs.select("run_id", "window_start", "window_end")
        .unionByName(
            players.selectExpr("run_id", "true as is_player"), allowMissingColumns=True
        )
        .unionByName(listed_matches, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.max("window_start").alias("window_start"),
            F.max("window_end").alias("window_end"),
            when(count("is_player") > 0, OK).otherwise(FAILED).alias("status"),
            count("is_player").alias("player_rows"),
            count("is_listed").alias("match_ids"),
            count("participants").alias("matches_loaded"),
            coalesce(F.sum("participants"), lit(0)).alias("match_rows"),
        )
    )


def execute_runs(
    warehouse: Warehouse, lake: Lake, runs: DataFrame, match_type: str = RANKED
) -> DataFrame:
    """Load the pending runs in one pass and return the log rows for all of ``runs``.

    Both raw tables and the log are committed atomically, so an interrupted run is either fully
    loaded or still pending. A run without players fails, appends nothing and stays pending.
    """
    initial_snapshot = warehouse.current()
    completed_runs = initial_snapshot.read(RUN_LOG).filter(col("status") == OK)
    pending_runs = build_run_lookup_keys(
        add_run_window(runs.join(completed_runs, "run_id", "left_anti"))
    )
    if pending_runs.count:
        validator = DocumentValidator()
        with warehouse.draft() as txn:
            players = load_players(txn, validator, lake, pending_runs)
            blob_name = history_blob_name(
                "summonerpuuid", lit(match_type), col("window")
            ).alias("blob_name")
            listed_matches = load_listed_matches(
                txn, validator, lake, players.select("run_id", "run_time", blob_name)
            )
            validator.quarantine(txn)
            other_runs = txn.read(RUN_LOG).join(
                pending_runs.rows, "run_id", "left_anti"
            )
            txn.replace(
                RUN_LOG,
                other_runs.unionByName(
                    _build_run_log(pending_runs.rows, players, listed_matches)
                ),
            )
    run_log = warehouse.read(RUN_LOG)
    return (
        run_log.join(runs, "run_id", "left_semi")
        if initial_snapshot.has(RUN_LOG)
        else run_log
    )


def ingest(
    warehouse: Warehouse,
    league: str,
    queue: str,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    *,
    run_time: datetime | None = None,
    match_type: str = RANKED,
    service: GameService | None = None,
) -> DataFrame:
    """Ingest one ladder and its players' matches of one type, and return the run's log row.

    The window is the 24 hours before ``run_time`` unless bounds are given. With a ``service``,
    documents missing from the warehouse's lake are fetched first. Pass the same ``run_time``
    again to resume an interrupted run.
    """
    spark = warehouse.spark
    now = datetime.now(UTC)
    run = register_run(
        warehouse,
        build_run_record(spark, league, queue, run_time or now, start_time, end_time),
    )
    if service:
        fetch_missing(warehouse, service, run, now, match_type)
    return execute_runs(warehouse, Lake.at(spark, warehouse.root), run, match_type)


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run with a landed ladder into new raw tables and return the run log."""
    lake = Lake.at(spark, data_dir)
    runs = load(spark, data_dir, INGEST_RUNS).join(
        lake.ladder_docs.select("run_id").distinct(), "run_id"
    )
    return execute_runs(Warehouse.scratch(spark), lake, runs)
