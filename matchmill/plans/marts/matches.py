"""The matches mart: the latest valid record for each player in each match."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, right

from matchmill.functions.clock import as_utc, timestamp_literal
from matchmill.operators.hot_keys import repartition_unless_skewed
from matchmill.operators.joins import split_by_candidate_keys
from matchmill.operators.top import get_first_row_per_group
from matchmill.sources.layout import Table, partition_by_hour, partition_by_id_range
from matchmill.sources.tables import (
    PARTICIPANT_COLUMNS,
    PARTICIPANT_SCHEMA,
    RAW_MATCHES,
    load,
)
from matchmill.sources.warehouse import Transaction, Warehouse

MATCHES = Table(
    "marts.matches",
    "Every player's part in every ranked match, once, as it was last loaded with a lane.",
    PARTICIPANT_SCHEMA,
    partition_by_hour("game_start_time"),
    ("lane", "champion"),
    hidden="retrieve_time timestamp_ntz, from_lake boolean",
)
MERGED_VERSIONS = Table(
    "marts.merged_copies",
    "For merges: the start times of each match in the mart, and the load of every copy merged since its last rebuild.",
    """match_id string, summoner_puuid string,
    retrieve_time timestamp_ntz, from_lake boolean, game_start_time timestamp_ntz""",
    partition_by_id_range("match_id"),
    ("match_id",),
)


def has_lane() -> Column:
    """Return whether a record is valid: its lane is neither null nor empty."""
    return col("lane") != ""


def latest_first_order(copies: DataFrame) -> list[Column]:
    """Return a latest-first sort order for versions. On ties, a data lake document precedes an imported row."""
    return [
        desc(column)
        for column in ("retrieve_time", "from_lake")
        if column in copies.columns
    ]


def deduplicate_participants(copies: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep the first record per player and match in the given sort order."""
    # Loads arrive nearly sorted by match id, which makes this sort cheap.
    return get_first_row_per_group(copies, ["match_id", "summoner_puuid"], *order_by)


def get_latest_records(copies: DataFrame) -> DataFrame:
    """Return the latest record per player and match."""
    return deduplicate_participants(copies, *latest_first_order(copies))


def without_older_copies(copies: DataFrame) -> DataFrame:
    """Like ``get_latest_records``, but shuffle only matches with duplicates. Suits wide rows that are cheap to rescan.

    Duplicates are detected by player hash. A collision shuffles one extra match and does not affect the result.
    """
    participant_counts = copies.groupBy("match_id", F.hash("summoner_puuid")).count()
    duplicate_candidates, unique_rows = split_by_candidate_keys(
        copies, participant_counts.filter(col("count") > 1), ["match_id"]
    )
    return unique_rows.unionByName(get_latest_records(duplicate_candidates))


def build_mart_rows(raw_matches: DataFrame) -> DataFrame:
    """Build the mart's rows. Records without a lane are dropped first, so they never supersede a valid one."""
    return get_latest_records(raw_matches.filter(has_lane())).select(
        *PARTICIPANT_COLUMNS
    )


def load_matches(
    spark: SparkSession, data_dir: str, by_match: bool = False
) -> DataFrame:
    """Read the matches mart if ``data_dir`` is a warehouse that contains it, else derive it from the raw rows.

    Pass ``by_match`` if the next step groups the rows by match; deduplication then needs no extra shuffle.
    """
    release = Warehouse(spark, data_dir).current()
    if release.has(MATCHES):
        return release.read(MATCHES)
    raw_matches = load(spark, data_dir, RAW_MATCHES)
    return build_mart_rows(
        repartition_unless_skewed(raw_matches, "match_id") if by_match else raw_matches
    )


def build_mart_rows_with_lineage(raw_matches: DataFrame) -> DataFrame:
    """Like ``build_mart_rows``, but include the stored lineage columns that identify each row's load."""
    if "from_lake" not in raw_matches.columns:
        raw_matches = raw_matches.withColumn("from_lake", lit(None).cast("boolean"))
    return MATCHES.conform(without_older_copies(raw_matches.filter(has_lane())))


def write_matches(txn: Transaction, raw_matches: DataFrame) -> None:
    """Overwrite the matches mart and clear ``MERGED_VERSIONS``."""
    txn.replace(MATCHES, build_mart_rows_with_lineage(raw_matches))
    txn.clear(MERGED_VERSIONS)


def read_window(
    warehouse: Warehouse,
    start: datetime,
    end: datetime,
    hours: Collection[int] = range(24),
    lanes: Collection[str] | None = None,
) -> DataFrame:
    """Read the mart's rows from ``start`` (inclusive) to ``end`` (exclusive) for the given hours of the day and lanes.

    Partition pruning limits the scan to the hourly partitions that can contain matching rows.
    """
    first_partition, last_partition = (
        as_utc(bound).isoformat(timespec="hours")
        for bound in (start, end - timedelta(microseconds=1))
    )
    partition_hour = col(MATCHES.partitioning.column)
    start_time = col("game_start_time")
    rows = (
        warehouse.current()
        .scan(MATCHES)
        .filter(
            partition_hour.between(first_partition, last_partition)
            & right(partition_hour, lit(2)).isin([f"{hour:02d}" for hour in hours])
        )
        .filter(
            (start_time >= timestamp_literal(start))
            & (start_time < timestamp_literal(end))
        )
        .select(*MATCHES.columns)
    )
    return rows if lanes is None else rows.filter(col("lane").isin(*lanes))


def _create_warehouse_with_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as txn:
        write_matches(txn, load(spark, data_dir, RAW_MATCHES))
    return warehouse


def matches_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the matches mart and return it."""
    return _create_warehouse_with_mart(spark, data_dir).read(MATCHES)


def match_window_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1),
    end: datetime = datetime(2024, 4, 1),
    hours: Collection[int] = range(8),
    lanes: Collection[str] = ("MIDDLE", "BOTTOM"),
) -> DataFrame:
    """Write the matches mart and read it back filtered by time and lane."""
    return read_window(
        _create_warehouse_with_mart(spark, data_dir), start, end, hours, lanes
    )
