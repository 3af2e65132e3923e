"""Schemas for the game's JSON documents, and the validation applied to every landed document.

Each ``check_*`` function keeps all rows and adds ``reason``. If it is null, ``document``
holds the parsed payload; otherwise it explains why the row should be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, size, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
)

from matchmill.functions.blob_names import match_blob_name
from matchmill.functions.strict_json import parse_with_schema, object_schema

HTTP_OK = 200

_TEXT = StringType()
_INTEGER = LongType()
_NUMBER = DoubleType()
_FLAG = BooleanType()

# The fields read from each document type, named as in the game API.
_LADDER_ENTRY_SCHEMA = object_schema(
    {
        "summonerId": _TEXT,
        "summonerName": _TEXT,
        "leaguePoints": _INTEGER,
        "wins": _INTEGER,
        "losses": _INTEGER,
    }
)
_CHALLENGES_SCHEMA = object_schema(
    {},
    {
        "kda": _NUMBER,
        "damagePerMinute": _NUMBER,
        "goldPerMinute": _NUMBER,
        "visionScorePerMinute": _NUMBER,
    },
)
_PARTICIPANT_SCHEMA = object_schema(
    {
        "puuid": _TEXT,
        "kills": _INTEGER,
        "deaths": _INTEGER,
        "assists": _INTEGER,
        "totalDamageDealtToChampions": _INTEGER,
        "totalDamageTaken": _INTEGER,
        "goldEarned": _INTEGER,
        "totalMinionsKilled": _INTEGER,
        "neutralMinionsKilled": _INTEGER,
        "visionScore": _INTEGER,
        "win": _FLAG,
        "gameEndedInSurrender": _FLAG,
    },
    {
        "summonerId": _TEXT,
        "summonerName": _TEXT,
        "championName": _TEXT,
        "teamPosition": _TEXT,
        "challenges": _CHALLENGES_SCHEMA,
    },
)
LADDER_SCHEMA = object_schema({"entries": ArrayType(_LADDER_ENTRY_SCHEMA)})
ACCOUNT_SCHEMA = object_schema({"puuid": _TEXT, "summonerLevel": _INTEGER})
HISTORY_SCHEMA = ArrayType(_TEXT)
MATCH_SCHEMA = object_schema(
    {
        "metadata": object_schema({"matchId": _TEXT}),
        "info": object_schema(
            {
                "gameCreation": _INTEGER,
                "gameStartTimestamp": _INTEGER,
                "gameDuration": _INTEGER,
                "participants": ArrayType(_PARTICIPANT_SCHEMA),
            }
        ),
    }
)


def is_successful_response() -> Column:
    """Return a predicate that matches successful API responses."""
    return col("http_status") == HTTP_OK


def _check_responses(responses: DataFrame, schema: DataType) -> DataFrame:
    parsed_df = parse_with_schema(responses, "payload", schema)
    return parsed_df.withColumn(
        "reason",
        when(is_successful_response(), col("reason")).otherwise("failed_fetch"),
    )


def check_ladders(ladder_docs: DataFrame) -> DataFrame:
    """Validate fetched ladder divisions."""
    return _check_responses(ladder_docs, LADDER_SCHEMA)


def check_lookups(lookups: DataFrame) -> DataFrame:
    """Validate account lookup responses."""
    return _check_responses(lookups, ACCOUNT_SCHEMA)


def check_accounts(player_blobs: DataFrame) -> DataFrame:
    """Validate cached accounts."""
    return parse_with_schema(player_blobs, "payload", ACCOUNT_SCHEMA)


def check_histories(history_blobs: DataFrame) -> DataFrame:
    """Validate match histories. Most are empty arrays, which are accepted without parsing."""
    return (
        parse_with_schema(history_blobs, "nullif(payload, '[]')", HISTORY_SCHEMA)
        .withColumn(
            "document", when(col("payload") == "[]", array()).otherwise(col("document"))
        )
        .withColumn("reason", when(col("document").isNull(), col("reason")))
    )


def check_matches(match_blobs: DataFrame) -> DataFrame:
    """Validate match documents.

    Each must conform to the schema, have a blob name that matches its id, and have a non-empty list of unique players.
    """
    puuids = col("document.info.participants.puuid")
    reason = (
        when(col("document").isNull(), col("reason"))
        .when(
            col("blob_name") != match_blob_name("document.metadata.matchId"),
            "wrong_name",
        )
        .when(size(puuids) == 0, "no_participants")
        .when(size(array_distinct(puuids)) < size(puuids), "repeated_player")
    )
    return parse_with_schema(match_blobs, "payload", MATCH_SCHEMA).withColumn(
        "reason", reason
    )


def filter_valid(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked_df.filter(col("reason").isNull()).drop("reason")
