"""Incrementally update the matches and game statistics marts from a stream of raw rows arriving in any order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from matchmill.functions.game import start_hour
from matchmill.functions.stats import to_fixed_point
from matchmill.operators.checkpoints import materialize
from matchmill.plans.marts.game_statistics import GAME_STATISTICS, get_average_measures
from matchmill.plans.marts.matches import (
    has_lane,
    get_latest_records,
    without_older_copies,
)
from matchmill.sources.layout import Table, partition_by_id_range
from matchmill.sources.tables import (
    VERSIONED_PARTICIPANT_COLUMNS,
    VERSIONED_PARTICIPANT_SCHEMA,
    RAW_MATCHES,
    load,
)
from matchmill.sources.upsert import read_matching_rows, upsert
from matchmill.sources.warehouse import Transaction, Warehouse
from matchmill.streaming.runner import process_available_batches, replay

LIVE_MATCHES = Table(
    "live.matches",
    "The matches mart as a stream keeps it. Each row remembers its load, so that an older copy cannot replace it.",
    f"{VERSIONED_PARTICIPANT_SCHEMA}, from_lake boolean",
    partition_by_id_range("match_id"),
    ("match_id",),
)
COUNTED_VERSIONS = Table(
    "live.counted_copies",
    "Every copy that the live statistics have counted at some time. A participant's latest one still counts.",
    """summoner_puuid string, match_id string, retrieve_time timestamp_ntz, from_lake boolean,
    game_start_time timestamp_ntz, lane string, duration_min double,
    kills bigint, deaths bigint, assits bigint, cs bigint, gold bigint, damage_dealt bigint""",
    partition_by_id_range("match_id"),
    ("match_id",),
)
RUNNING_TOTALS = Table(
    "live.running_totals",
    "The sum and count behind each live average. Rows without a lane count the hour's matches.",
    "game_start_hour bigint, lane string, measure string, total decimal(38, 15), rows bigint",
)
LIVE_GAME_STATISTICS = replace(GAME_STATISTICS, name="live.game_statistics")


def follow_matches(warehouse: Warehouse, raw_matches: DataFrame) -> None:
    """Upsert newly landed raw rows into the live matches mart."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(has_lane()).select(*LIVE_MATCHES.columns)
        upsert(txn, LIVE_MATCHES, valid_df, ["match_id"], without_older_copies)

    process_available_batches(warehouse, "matches", raw_matches, process_batch)


def _signed_total(measure: str, value: Column) -> Column:
    """Return an aggregate expression for a measure's sum and count, weighting each row by its ``sign``."""
    sign = when(value.isNotNull(), col("sign"))
    total = F.sum(to_fixed_point(sign * value))
    row_count = F.sum(sign)
    return struct(
        lit(measure).alias("measure"), total.alias("total"), row_count.alias("rows")
    )


def _compute_totals_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the totals of ``after`` minus those of ``before``. Fixed-point sums retract superseded records exactly."""
    signed_df = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    totals = array(
        *(_signed_total(*measure) for measure in get_average_measures().items())
    ).alias("totals")
    by_lane = (
        signed_df.groupBy(start_hour(), "lane")
        .agg(totals)
        .select("game_start_hour", "lane", inline("totals"))
    )
    match_starts = signed_df.groupBy("match_id", "sign").agg(
        F.max("game_start_time").alias("game_start_time")
    )
    return by_lane.unionByName(
        match_starts.groupBy(start_hour()).agg(F.sum("sign").alias("rows")),
        allowMissingColumns=True,
    )


def _compute_statistics(totals: DataFrame) -> DataFrame:
    mean = col("total").cast("double") / col("rows")
    games_played = F.max(when(col("lane").isNull(), col("rows"))).over(
        Window.partitionBy("game_start_hour")
    )
    return (
        totals.withColumn("games_played", games_played)
        .dropna(subset=["game_start_hour", "lane", "games_played"])
        .groupBy("game_start_hour", "lane", "games_played")
        .agg(
            *(
                F.max(when(col("measure") == name, mean)).alias(name)
                for name in get_average_measures()
            )
        )
    )


def follow_game_statistics(warehouse: Warehouse, raw_matches: DataFrame) -> None:
    """Incrementally update the live statistics from newly landed raw rows, without re-aggregating history."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Only matches in this batch can change, so compute the delta for those alone.
        before = read_matching_rows(
            txn, COUNTED_VERSIONS, batch_df, ["match_id"]
        ).withColumn("is_new", lit(False))
        if txn.has(COUNTED_VERSIONS):
            before = materialize(get_latest_records(before))
        after = materialize(
            get_latest_records(
                before.unionByName(batch_df.withColumn("is_new", lit(True)))
            )
        )
        totals = (
            txn.read(RUNNING_TOTALS)
            .unionByName(_compute_totals_delta(before, after))
            .groupBy("game_start_hour", "lane", "measure")
            .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
            .filter(col("rows") > 0)
        )
        txn.append(COUNTED_VERSIONS, after.filter("is_new"))
        txn.replace(RUNNING_TOTALS, totals)
        txn.replace(LIVE_GAME_STATISTICS, _compute_statistics(txn.read(RUNNING_TOTALS)))

    process_available_batches(
        warehouse,
        "game_statistics",
        raw_matches.filter(has_lane()).select(*COUNTED_VERSIONS.columns),
        process_batch,
    )


def stream_matches_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into a new live matches mart and return it."""
    warehouse = Warehouse.scratch(spark)
    for stream in replay(load(spark, data_dir, RAW_MATCHES), "retrieve_time"):
        follow_matches(warehouse, stream)
    return warehouse.read(LIVE_MATCHES).select(*VERSIONED_PARTICIPANT_COLUMNS)


def stream_game_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into a new live game statistics table and return it."""
    warehouse = Warehouse.scratch(spark)
    for stream in replay(
        load(spark, data_dir, RAW_MATCHES).select(*COUNTED_VERSIONS.columns),
        "retrieve_time",
    ):
        follow_game_statistics(warehouse, stream)
    return warehouse.read(LIVE_GAME_STATISTICS)
