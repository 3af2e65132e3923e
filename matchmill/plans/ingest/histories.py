"""Assemble match histories from paginated responses, and find the histories and matches still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from matchmill.functions.blob_names import (
    RANKED,
    history_blob_name,
    extract_history_suffix,
    match_blob_name,
    extract_ranked_history_puuid,
    extract_ranked_history_window,
    window_label,
)
from matchmill.operators.checkpoints import materialize
from matchmill.operators.joins import adaptive_join, semi_join
from matchmill.operators.top import get_first_row_per_group
from matchmill.plans.ingest.runs import add_run_window
from matchmill.sources.documents import (
    filter_valid,
    check_histories,
    is_successful_response,
)
from matchmill.sources.layout import Table
from matchmill.sources.service import PAGE_SIZE
from matchmill.sources.tables import (
    HISTORY_BLOBS,
    HISTORY_PAGES,
    INGEST_RUNS,
    MATCH_BLOBS,
    RAW_PLAYERS,
    load,
    load_documents,
)
from matchmill.sources.upsert import overwrite_keys
from matchmill.sources.warehouse import Transaction, Warehouse

INCOMPLETE_HISTORIES = Table(
    "lake.incomplete_histories",
    "Landed histories that broke off before their last page. They are fetched again.",
    "blob_name string, pages_read bigint",
)

REQUEST_KEY = ["puuid", "match_type", "start_time", "end_time"]
# The blob name's window suffix is the leading key, so histories for other days are filtered out before any join.
HISTORY_KEY = ["name_ending", "blob_name"]


def assemble_histories(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per request, concatenating match IDs from the first page up to a missing or partial page.

    Retried and repeated pages are deduplicated to the latest response before grouping by request.
    A history is ``complete`` if it ends with a partial page rather than at a missing one.
    """
    offset = col("page_start")
    is_valid_page = (
        is_successful_response()
        & col("match_ids").isNotNull()
        & (offset >= 0)
        & (offset % page_size == 0)
    )
    # A request's invalid rows deduplicate to one row with a null page, which keeps the request in the result.
    responses = pages.select(
        *REQUEST_KEY,
        "fetched_at",
        "page_id",
        when(is_valid_page, (offset / page_size).cast("long")).alias("page"),
        when(is_valid_page, col("match_ids")).alias("ids"),
    )
    latest_pages = get_first_row_per_group(
        responses, [*REQUEST_KEY, "page"], desc("fetched_at"), desc("page_id")
    )

    is_partial_page = array_size("ids") < page_size
    preceding_window = (
        Window.partitionBy(*REQUEST_KEY)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Page n is reachable if and only if n full pages precede it.
    is_reachable = col("page") == count_if(~is_partial_page).over(preceding_window)
    sorted_pages = sort_array(collect_list(when(col("reached"), struct("page", "ids"))))
    return (
        latest_pages.withColumn("reached", is_reachable)
        .groupBy(*REQUEST_KEY)
        .agg(
            history_blob_name(
                "puuid", "match_type", window_label("start_time", "end_time")
            ).alias("blob_name"),
            count_if("reached").alias("pages_read"),
            (count_if(col("reached") & is_partial_page) > 0).alias("complete"),
            flatten(sorted_pages["ids"]).alias("match_ids"),
            F.max("fetched_at").alias("landed_at"),
        )
    )


def land_histories(
    txn: Transaction, pages: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Upsert the histories in ``pages`` as JSON arrays by blob name, flag incomplete ones, and return all histories."""
    histories = materialize(assemble_histories(pages, page_size))
    # Windows that differ only by fractions of a second share a blob name; keep the most complete history.
    dedup_order = desc("complete"), desc("pages_read"), desc("end_time"), "start_time"
    deduped = get_first_row_per_group(
        histories, ["blob_name"], *dedup_order
    ).withColumn("payload", to_json("match_ids"))
    deduped = materialize(
        deduped.select(*HISTORY_BLOBS.columns, "complete", "pages_read")
    )
    overwrite_keys(
        txn, HISTORY_BLOBS, deduped.select(*HISTORY_BLOBS.columns), ["blob_name"]
    )
    existing_incomplete = txn.read(INCOMPLETE_HISTORIES).join(
        deduped, "blob_name", "left_anti"
    )
    new_incomplete = deduped.filter(~col("complete")).select(
        *INCOMPLETE_HISTORIES.columns
    )
    txn.replace(
        INCOMPLETE_HISTORIES,
        existing_incomplete.union(new_incomplete).hint("rebalance"),
    )
    return histories.drop("landed_at")


def add_history_key(histories: DataFrame) -> DataFrame:
    """Add the ``name_ending`` column of ``HISTORY_KEY``, derived from ``blob_name``."""
    return histories.withColumn("name_ending", extract_history_suffix("blob_name"))


def filter_histories_by_name(
    history_blobs: DataFrame, blob_names: DataFrame
) -> DataFrame:
    """Return the history blobs whose ``blob_name`` appears in ``blob_names``."""
    return semi_join(
        add_history_key(history_blobs), add_history_key(blob_names), HISTORY_KEY
    ).select(*history_blobs.columns)


def extract_match_listings(history_blobs: DataFrame) -> DataFrame:
    """Return ``match_id``, ``puuid`` and ``listed_at`` for each distinct match ID in each valid ranked history."""
    ranked = history_blobs.filter(extract_ranked_history_window("blob_name") != "")
    return filter_valid(check_histories(ranked)).select(
        explode(array_distinct("document")).alias("match_id"),
        extract_ranked_history_puuid("blob_name").alias("puuid"),
        col("landed_at").alias("listed_at"),
    )


def find_pending_matches(history_blobs: DataFrame, match_blobs: DataFrame) -> DataFrame:
    """Return listed matches that have no blob yet, with player and history counts and the time first listed.

    Only the ``blob_name`` column of ``match_blobs`` is read.
    """
    return (
        extract_match_listings(history_blobs)
        .groupBy("match_id")
        .agg(
            countDistinct("puuid").alias("players"),
            count("*").alias("histories"),
            F.min("listed_at").alias("first_listed_at"),
        )
        .join(match_blobs, col("blob_name") == match_blob_name("match_id"), "left_anti")
    )


def find_unusable_histories(required: DataFrame, history_blobs: DataFrame) -> DataFrame:
    """Return the rows of ``required`` that have no valid blob, with a ``reason`` of ``absent`` or ``malformed``.

    Only the required blobs are parsed. ``required`` is read twice and should be materialized.
    """
    validated = check_histories(filter_histories_by_name(history_blobs, required))
    blob_status = validated.select(
        "blob_name", col("document").isNotNull().alias("usable")
    )
    reason = (
        when(col("usable").isNull(), "absent")
        .when(~col("usable"), "malformed")
        .alias("reason")
    )
    return (
        required.join(blob_status, "blob_name", "left")
        .select(*required.columns, reason)
        .filter(col("reason").isNotNull())
    )


def build_history_requests(
    players: DataFrame, runs: DataFrame, match_type: str
) -> DataFrame:
    """Return the ``REQUEST_KEY`` columns and history ``blob_name`` for each ``puuid`` in its run's time window."""
    return adaptive_join(
        players.select("run_id", "puuid"), add_run_window(runs), ["run_id"]
    ).select(
        "run_id",
        history_blob_name("puuid", lit(match_type), col("window")).alias("blob_name"),
        "puuid",
        lit(match_type).alias("match_type"),
        col("window_start").alias("start_time"),
        col("window_end").alias("end_time"),
    )


def get_pending_run_histories(runs: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Return the histories required by runs without a snapshot, based on their ladder's latest prior snapshot."""
    snapshot_key = ["leauge", "queue", "retrivetime"]
    # One row per run and per snapshot. A run sorts before a snapshot with the same timestamp.
    timeline = add_run_window(runs).unionByName(
        raw_players.select(*snapshot_key).distinct(), allowMissingColumns=True
    )
    event_time = coalesce("run_time", "retrivetime")
    as_of_window = Window.partitionBy("leauge", "queue").orderBy(
        event_time, col("run_id").isNull()
    )
    pending_runs = (
        timeline.select(
            "run_id",
            "window",
            "leauge",
            "queue",
            F.max("retrivetime").over(as_of_window).alias("retrivetime"),
            count("retrivetime")
            .over(Window.partitionBy(event_time))
            .alias("own_snapshots"),
        )
        .filter(col("run_id").isNotNull() & (col("own_snapshots") == 0))
        .drop("own_snapshots")
    )
    members = raw_players.select(*snapshot_key, col("summonerpuuid").alias("puuid"))
    blob_name = history_blob_name("puuid", lit(RANKED), col("window")).alias(
        "blob_name"
    )
    players = (
        adaptive_join(members, pending_runs, snapshot_key)
        .select("run_id", "puuid", "window")
        .distinct()
    )
    return players.select("run_id", "puuid", blob_name)


def land_match_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the fetched pages into histories and write them to a scratch warehouse."""
    with Warehouse.scratch(spark).draft() as txn:
        return land_histories(txn, load(spark, data_dir, HISTORY_PAGES))


def pending_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches that are referenced by histories but are not in the lake yet."""
    return find_pending_matches(
        load_documents(spark, data_dir, HISTORY_BLOBS),
        load(spark, data_dir, MATCH_BLOBS),
    )


def missing_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the histories that pending runs need to fetch or refetch."""
    required = get_pending_run_histories(
        load(spark, data_dir, INGEST_RUNS), load(spark, data_dir, RAW_PLAYERS)
    )
    return find_unusable_histories(
        materialize(required), load_documents(spark, data_dir, HISTORY_BLOBS)
    )
