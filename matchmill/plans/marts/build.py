"""Rebuild all marts from the raw tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from matchmill.plans.ladder.snapshots import prefilter_member_matches
from matchmill.plans.marts.game_statistics import GAME_STATISTICS, write_game_statistics
from matchmill.plans.marts.matches import MATCHES, write_matches
from matchmill.plans.marts.players import PLAYERS, latest_snapshot, write_players
from matchmill.sources.tables import RAW_MATCHES, load
from matchmill.sources.warehouse import Warehouse

# The column summed as each mart's control total, used to reconcile consecutive builds.
_CONTROL_COLUMNS = {MATCHES: "kills", PLAYERS: "lp", GAME_STATISTICS: "games_played"}
MARTS = tuple(_CONTROL_COLUMNS)


def build_marts(
    warehouse: Warehouse,
    raw_matches: DataFrame,
    snapshot: DataFrame,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the three marts, and report each one's ``row_count`` and ``control_total``.

    ``snapshot`` is the latest load of the raw players. The matches mart is written first and the
    other two read it. All three are committed atomically, so the dashboard never sees a partial
    build. If ``database`` is set, they are also registered as views in that Spark catalog database.
    """
    with warehouse.draft() as txn:
        write_matches(txn, raw_matches)
        matches = txn.read(MATCHES)
        write_players(txn, snapshot, prefilter_member_matches(matches, snapshot))
        write_game_statistics(txn, matches)
        if database:
            txn.show_in(database, *MARTS)
    reports = (
        (matches if mart == MATCHES else txn.read(mart)).agg(
            lit(mart.short_name).alias("mart"),
            count("*").alias("row_count"),
            coalesce(F.sum(column), lit(0)).alias("control_total"),
        )
        for mart, column in _CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.union, reports)


def build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three marts in a new warehouse and catalog database, and report on each."""
    raw_inputs = load(spark, data_dir, RAW_MATCHES), latest_snapshot(spark, data_dir)
    return build_marts(
        Warehouse.scratch(spark), *raw_inputs, database=f"marts_{uuid.uuid4().hex[:12]}"
    )
