"""Build and parse blob names, which are the keys of documents in the lake."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    right,
    startswith,
    substring,
    when,
)

from matchmill.functions.clock import format_compact_timestamp

RANKED = "ranked"

_HISTORY_PREFIX = "match-history/"
# Account ids can contain hyphens, so history blob names are parsed by their fixed-length suffix.
_RANKED_SUFFIX_PATTERN = rf"-{RANKED}-([0-9]{{14}}-[0-9]{{14}})\.json"
_RANKED_SUFFIX_LENGTH = len(f"-{RANKED}-yyyyMMddHHmmss-yyyyMMddHHmmss.json")
_LEGACY_TIMESTAMP_PATTERN = r"(\d\d)-(\d\d)-(\d{4})_(\d\d):(\d\d):(\d\d)"
_LEGACY_HISTORY_PATTERN = rf"(?s)\A({_HISTORY_PREFIX}.+-[a-z]+)-{_LEGACY_TIMESTAMP_PATTERN}-{_LEGACY_TIMESTAMP_PATTERN}\.json\z"
_MATCH_BLOB_PATTERN = r"(?s)\Amatches/(.*)\.json\z"


def player_blob_name(summoner_name: Column | str, summoner_id: Column | str) -> Column:
    """Build the blob name ``players/{name}_{id}.json``."""
    return concat(lit("players/"), summoner_name, lit("_"), summoner_id, lit(".json"))


def match_blob_name(match_id: Column | str) -> Column:
    """Build the blob name ``matches/{id}.json``."""
    return concat(lit("matches/"), match_id, lit(".json"))


def window_label(start: Column | str, end: Column | str) -> Column:
    """Format a time window for use in a history blob name."""
    return concat(
        format_compact_timestamp(start), lit("-"), format_compact_timestamp(end)
    )


def history_blob_name(
    puuid: Column | str, match_type: Column | str, window: Column
) -> Column:
    """``match-history/{puuid}-{type}-{start}-{end}.json``"""
    return concat(
        lit(_HISTORY_PREFIX),
        puuid,
        lit("-"),
        match_type,
        lit("-"),
        window,
        lit(".json"),
    )


def extract_history_suffix(name: Column | str) -> Column:
    """Extract a history blob name's window and extension, which sort chronologically across match types."""
    return right(name, lit(len("yyyyMMddHHmmss-yyyyMMddHHmmss.json")))


def normalize_history_name(name: Column | str) -> Column:
    """Convert legacy ``MM-dd-yyyy_HH:mm:ss`` history blob names to the current format; leave others unchanged."""
    return regexp_replace(
        name, _LEGACY_HISTORY_PATTERN, "$1-$4$2$3$5$6$7-$10$8$9$11$12$13.json"
    )


def extract_match_id(name: Column | str) -> Column:
    """Extract the match id from a match blob name; return null for any other name."""
    return when(
        regexp_like(name, lit(_MATCH_BLOB_PATTERN)),
        regexp_extract(name, _MATCH_BLOB_PATTERN, 1),
    )


def extract_ranked_history_window(name: Column | str) -> Column:
    """Extract the ``window_label`` from a ranked history blob name; return an empty string for any other name."""
    has_puuid = length(name) > len(_HISTORY_PREFIX) + _RANKED_SUFFIX_LENGTH
    window = regexp_extract(
        right(name, lit(_RANKED_SUFFIX_LENGTH)), _RANKED_SUFFIX_PATTERN, 1
    )
    return when(startswith(name, lit(_HISTORY_PREFIX)) & has_puuid, window).otherwise(
        ""
    )


def extract_ranked_history_puuid(name: Column | str) -> Column:
    """Extract the PUUID from a blob name. Only valid when ``extract_ranked_history_window`` is non-empty."""
    return substring(
        name,
        len(_HISTORY_PREFIX) + 1,
        length(name) - len(_HISTORY_PREFIX) - _RANKED_SUFFIX_LENGTH,
    )
