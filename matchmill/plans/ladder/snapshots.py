"""Ladder snapshot helpers. A ladder is keyed by league and queue, and each ingestion run produces a snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead, row_number

from matchmill.operators.joins import broadcast_prefilter

LADDER_KEY = ["leauge", "queue"]
SNAPSHOT_KEY = [*LADDER_KEY, "retrivetime"]
MEMBER_KEY = [*LADDER_KEY, "summonerid"]
SOLO_QUEUE = "RANKED_SOLO_5x5"


def is_solo_queue() -> Column:
    """Return whether a row is from a solo-queue ladder."""
    return col("queue") == SOLO_QUEUE


def deduplicate_members(raw_players: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct members of each snapshot, with the given additional columns.

    This leaves at most one row per member and run, which bounds every window over a member's history.
    """
    return raw_players.select(
        "summonerid", "retrivetime", *LADDER_KEY, *columns
    ).distinct()


def prefilter_member_matches(matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Drop match rows whose account is not in ``raw_players``, if a broadcast can do so cheaply."""
    return broadcast_prefilter(
        matches,
        raw_players.selectExpr("summonerpuuid as summoner_puuid"),
        ["summoner_puuid"],
    )


def build_snapshot_calendar(raw_players: DataFrame) -> DataFrame:
    """Return one row per snapshot with its per-ladder ``snapshot_number`` and the ``next_snapshot`` timestamp."""
    ladder_window = Window.partitionBy(*LADDER_KEY).orderBy("retrivetime")
    snapshots = raw_players.select(*SNAPSHOT_KEY).distinct()
    return snapshots.withColumns(
        {
            "snapshot_number": row_number().over(ladder_window),
            "next_snapshot": lead("retrivetime").over(ladder_window),
        }
    )
