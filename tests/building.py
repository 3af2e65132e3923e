"""Build rows, documents and tables for tests. All players, names and matches are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from matchmill.functions.game import LANES
from matchmill.sources.layout import Table
from matchmill.sources.tables import SOURCE_TABLES, get_export_name

BASE_TIME = datetime(2024, 3, 1)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(hours=hours)


def copy(puuid: str, match_id: str, **values: object) -> dict:
    """Build a row of the raw matches table, overriding the defaults with ``values``."""
    defaults = {
        "summoner_puuid": puuid,
        "match_id": match_id,
        "creation_time": at(11.9),
        "game_start_time": at(12),
        "retrieve_time": at(24),
        "duration_min": 30.0,
        "champion": "Ash",
        "lane": "TOP",
        "win": True,
        "surrender": False,
    }
    counters = (
        "kills",
        "deaths",
        "assits",
        "damage_dealt",
        "damage_taken",
        "gold",
        "cs",
        "vision_score",
    )
    return defaults | dict.fromkeys(counters, 1) | values


def make_match_rows(
    match_id: str, winners: Sequence[str], losers: Sequence[str], **values: object
) -> list[dict]:
    """Build the raw rows for one match, assigning each team's players to lanes in order."""
    return [
        copy(player, match_id, win=won, lane=LANES[position % len(LANES)], **values)
        for team, won in ((winners, True), (losers, False))
        for position, player in enumerate(team)
    ]


def make_player_row(
    summoner_id: str, retrieve_time: datetime, **values: object
) -> dict:
    """Build a row of the raw players table, overriding the defaults with ``values``."""
    defaults = {
        "summonerid": summoner_id,
        "summonerpuuid": summoner_id,
        "retrivetime": retrieve_time,
        "leauge": "top",
        "queue": "RANKED_SOLO_5x5",
        "leaguepoints": 500,
        "wins": 3,
        "losses": 1,
        "totalgames": 4,
        "winrate": 0.75,
    }
    return defaults | values


def make_participant(puuid: str, **fields: object) -> dict:
    """Build a participant entry for a match document."""
    defaults = {
        "puuid": puuid,
        "championName": "Ash",
        "teamPosition": "TOP",
        "kills": 1,
        "deaths": 2,
        "assists": 3,
        "totalDamageDealtToChampions": 4,
        "totalDamageTaken": 5,
        "goldEarned": 6,
        "totalMinionsKilled": 7,
        "neutralMinionsKilled": 8,
        "visionScore": 9,
        "win": True,
        "gameEndedInSurrender": False,
    }
    return defaults | fields


def make_match_document(
    match_id: str, participants: Sequence[object], start: datetime = at(12)
) -> dict:
    start_ms = (start - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    time_fields = {
        "gameCreation": start_ms - 60_000,
        "gameStartTimestamp": start_ms,
        "gameDuration": 1800,
    }
    return {
        "metadata": {"matchId": match_id},
        "info": time_fields | {"participants": list(participants)},
    }


def make_ladder_json(*members: tuple[str, str], wins: int = 3, losses: int = 1) -> str:
    """Build a ladder JSON document with one entry per (name, ID) pair."""
    record = {"leaguePoints": 500, "wins": wins, "losses": losses, "veteran": False}
    return json.dumps(
        {
            "entries": [
                {"summonerName": name, "summonerId": key} | record
                for name, key in members
            ]
        }
    )


def make_account_json(puuid: str, level: int = 30) -> str:
    return json.dumps({"puuid": puuid, "summonerLevel": level})


def make_blob(name: str, payload: str | None, landed_at: datetime = at(24)) -> dict:
    return {"blob_name": name, "landed_at": landed_at, "payload": payload}


def make_match_blob(
    match_id: str, *puuids: str, start: datetime = at(12), landed_at: datetime = at(24)
) -> dict:
    document = make_match_document(
        match_id, [make_participant(puuid) for puuid in puuids], start
    )
    return make_blob(
        f"matches/{match_id}.json", json.dumps(document, indent=2), landed_at
    )


def make_history_blob_name(
    puuid: str, start: datetime, end: datetime, match_type: str = "ranked"
) -> str:
    return f"match-history/{puuid}-{match_type}-{start:%Y%m%d%H%M%S}-{end:%Y%m%d%H%M%S}.json"


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_rows(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_exports(
    export_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Export every source table to Parquet, empty unless rows are given. Warehouse metadata columns are omitted."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table, ()))
        if "from_lake" in arrow_table.column_names:
            arrow_table = arrow_table.drop_columns(["run_id", "from_lake"])
        pq.write_table(arrow_table, export_dir / f"{get_export_name(table)}.parquet")
    return str(export_dir)
