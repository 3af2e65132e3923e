"""Count shared matches per player pair without generating all pairs in oversized matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from matchmill.functions.game import MATCH_SIZE
from matchmill.operators.checkpoints import materialize, materialize_with_metrics
from matchmill.operators.joins import (
    JoinStrategy,
    adaptive_join,
    estimate_size_bytes,
    semi_join,
)
from matchmill.operators.top import top_n_per_group
from matchmill.plans.marts.groupings import build_lobbies

_PAIR_KEY = ["player_a", "player_b"]
_PARTICIPANT_COLUMNS = ["summoner_puuid", "win", "player", "game_start_time"]
_TEAM_KEY = ["match_id", "win"]
_MAX_TEAMS_TO_PAIR = 64


def _add_player_hash(matches: DataFrame) -> DataFrame:
    """Add ``player``, a 128-bit hash of the puuid used as a surrogate key because it is a fifth of the size to shuffle."""
    return matches.withColumn(
        "player", unhex(substring(sha2("summoner_puuid", 256), 1, 32))
    )


def _build_pair_columns(a: Column, b: Column) -> list[Column]:
    """Build the pair columns for two participants in the same match. ``player_a`` has the smaller puuid."""
    is_ordered = a["summoner_puuid"] < b["summoner_puuid"]
    return [
        when(is_ordered, a["player"]).otherwise(b["player"]).alias("player_a"),
        when(is_ordered, b["player"]).otherwise(a["player"]).alias("player_b"),
        (a["win"] == b["win"]).alias("together"),
        (a["win"] & b["win"]).alias("won"),
        greatest(a["game_start_time"], b["game_start_time"]).alias("started"),
    ]


def _pair_players_in_regular_matches(
    regular_lobbies: DataFrame, together: bool
) -> DataFrame:
    """Generate teammate pairs if ``together``, else opponent pairs, in matches of up to ten players (at most 45 per match)."""
    return (
        regular_lobbies.select("seats", posexplode("seats").alias("index", "a"))
        .select("a", explode(F.slice("seats", col("index") + 2, MATCH_SIZE)).alias("b"))
        .filter((col("a.win") == col("b.win")) == together)
        .select(*_build_pair_columns(col("a"), col("b")))
    )


def _find_oversized_candidate_pairs(
    oversized_df: DataFrame, min_games: int
) -> DataFrame:
    """Use prefix filtering to find a superset of the pairs that share ``min_games`` teams in oversized matches.

    A qualifying pair's two smallest shared teams cannot be among either player's ``min_games - 2`` largest.
    Those largest teams are dropped, and a pair is a candidate only if it shares two of the remaining teams.
    Players with too many remaining teams to enumerate team pairs are paired with all teammates in those teams instead.
    """
    members = adaptive_join(
        oversized_df.select("player", *_TEAM_KEY),
        oversized_df.groupBy(*_TEAM_KEY).count(),
        _TEAM_KEY,
    )
    largest_teams = top_n_per_group(
        members, ["player"], [desc("count"), *_TEAM_KEY], min_games - 2, "rank"
    )
    prefix = oversized_df.join(largest_teams, ["player", "match_id"], "left_anti")
    prefix = materialize(
        prefix.select(
            struct("summoner_puuid", "player").alias("who"),
            xxhash64(*_TEAM_KEY).alias("team"),
        )
    )
    prefix = adaptive_join(
        prefix,
        prefix.groupBy("who").count().filter(col("count") >= min(2, min_games)),
        ["who"],
    )
    use_fallback = (col("count") > _MAX_TEAMS_TO_PAIR) | lit(min_games < 2)

    team_pair_keys = materialize(
        prefix.filter(~use_fallback)
        .groupBy("who")
        .agg(sort_array(collect_list("team")).alias("teams"))
        .select("who", "teams", posexplode("teams").alias("index", "first"))
        .select(
            "who",
            "first",
            explode(F.slice("teams", col("index") + 2, _MAX_TEAMS_TO_PAIR)).alias(
                "second"
            ),
        )
        .select("who", xxhash64("first", "second"))
    )
    team_keys = prefix.select("who", "team")
    pairs = adaptive_join(
        team_pair_keys.toDF("a", "key"), team_pair_keys.toDF("b", "key"), ["key"]
    ).filter("a < b")
    pairs = pairs.unionByName(
        adaptive_join(
            team_keys.toDF("a", "key"),
            team_keys.filter(use_fallback).toDF("b", "key"),
            ["key"],
        )
    )
    return (
        pairs.filter("a != b")
        .select(least("a", "b")["player"], greatest("a", "b")["player"])
        .toDF(*_PAIR_KEY)
    )


def _pair_players_in_oversized_matches(
    oversized_df: DataFrame, regular_pairs: DataFrame, min_games: int
) -> DataFrame:
    """Return one row per shared oversized match for each pair that could reach ``min_games`` as teammates.

    To avoid generating all pairs, take the oversized matches of each candidate pair's less
    active player and look up the other player in them.
    """
    game_counts = oversized_df.groupBy("player").count()
    candidates = (
        regular_pairs.unionByName(
            _find_oversized_candidate_pairs(oversized_df, min_games),
            allowMissingColumns=True,
        )
        .groupBy(*_PAIR_KEY)
        .agg(count_if("together").alias("regular_games"))
    )
    for player_col, count_col in zip(_PAIR_KEY, ("crowded_a", "crowded_b")):
        candidates = materialize(
            adaptive_join(
                candidates, game_counts.toDF(player_col, count_col), [player_col]
            )
        )
    can_reach_min_games = (
        col("regular_games") + least("crowded_a", "crowded_b") >= min_games
    )
    probes = candidates.filter(can_reach_min_games).selectExpr(
        "if(crowded_a <= crowded_b, player_a, player_b) as player",
        "if(crowded_a <= crowded_b, player_b, player_a) as partner",
    )
    participants = oversized_df.select(
        "player", "match_id", struct(*_PARTICIPANT_COLUMNS)
    )
    probe_matches = adaptive_join(
        participants.toDF("player", "match_id", "a"), probes, ["player"]
    )
    shared_matches = adaptive_join(
        probe_matches,
        participants.toDF("partner", "match_id", "b"),
        ["partner", "match_id"],
    )
    return shared_matches.select(*_build_pair_columns(col("a"), col("b")))


def _get_two_sided_oversized_matches(
    matches: DataFrame, oversized_lobbies: DataFrame
) -> DataFrame:
    """Return all participant rows of the ``oversized_lobbies`` that have both winners and losers."""
    oversized_df = materialize(
        semi_join(
            matches.select("match_id", *_PARTICIPANT_COLUMNS),
            oversized_lobbies,
            ["match_id"],
        )
    )
    side_counts = oversized_df.groupBy("match_id").agg(
        countDistinct("win").alias("sides")
    )
    return materialize(
        semi_join(oversized_df, side_counts.filter("sides = 2"), ["match_id"])
    )


def _add_player_totals(pairs: DataFrame, games: DataFrame, min_games: int) -> DataFrame:
    """Join both players' puuids, total games and total wins onto ``pairs``."""
    totals = games.groupBy("player", "summoner_puuid").agg(
        count("*").alias("games"), count_if("win")
    )
    totals, metrics = materialize_with_metrics(
        totals.filter(col("games") >= min_games), size=estimate_size_bytes(totals)
    )
    enriched_pairs = pairs
    for suffix, player_col in zip("ab", _PAIR_KEY):
        player_totals = totals.toDF(
            player_col, f"puuid_{suffix}", f"games_{suffix}", f"wins_{suffix}"
        )
        enriched_pairs = JoinStrategy(pairs, [player_col], metrics["size"])(
            enriched_pairs, player_totals
        )
    return enriched_pairs


def find_frequent_teammates(
    matches: DataFrame, min_games: int, with_opposition: bool = True
) -> DataFrame:
    """Find pairs (``puuid_a``, ``puuid_b``) who were teammates at least ``min_games`` times in two-sided matches.

    Each row has the pair's stats and each player's total games and wins across all two-sided matches.
    A match with more than ten rows is malformed and may be arbitrarily large, but is still counted in full.
    Teammate games are counted first. If ``with_opposition`` is set, ``games_against`` is counted for qualifying pairs only.
    """
    matches = _add_player_hash(matches)
    lobbies, metrics = materialize_with_metrics(
        build_lobbies(matches, "player", "game_start_time"), crowded=count_if("crowded")
    )
    regular_lobbies = lobbies.filter(
        ~col("crowded") & col("winners").between(1, size("seats") - 1)
    )
    games = regular_lobbies.select(inline("seats"))
    pair_games = _pair_players_in_regular_matches(regular_lobbies, together=True)
    if metrics["crowded"]:
        oversized_df = _get_two_sided_oversized_matches(
            matches, lobbies.filter("crowded")
        )
        games = games.unionByName(oversized_df.drop("match_id"))
        pair_games = pair_games.union(
            _pair_players_in_oversized_matches(oversized_df, pair_games, min_games)
        )

    pairs = pair_games.groupBy(*_PAIR_KEY).agg(
        count_if("together").alias("games_together"),
        count_if("won").alias("wins_together"),
        count_if(~col("together")).alias("games_against"),
        F.max(when(col("together"), col("started"))).alias("last_together"),
    )
    pairs = materialize(pairs.filter(col("games_together") >= min_games))
    if not with_opposition:
        return _add_player_totals(pairs, games, min_games).drop(
            "games_against", *_PAIR_KEY
        )
    opponent_counts = (
        semi_join(
            _pair_players_in_regular_matches(regular_lobbies, together=False),
            pairs,
            _PAIR_KEY,
        )
        .groupBy(*_PAIR_KEY)
        .count()
    )
    games_against = col("games_against") + coalesce("count", lit(0))
    pairs = _add_player_totals(pairs, games, min_games).join(
        opponent_counts, _PAIR_KEY, "left"
    )
    return pairs.withColumn("games_against", games_against).drop("count", *_PAIR_KEY)
