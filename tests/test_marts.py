"""Tests for building, reading and upserting the marts, using small datasets that can be verified by hand."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from matchmill.functions.clock import interval_literal
from matchmill.plans.marts.build import MARTS, build_marts
from matchmill.plans.marts.game_statistics import (
    game_statistics,
    count_matches_per_hour,
)
from matchmill.plans.marts.matches import (
    MATCHES,
    build_mart_rows,
    read_window,
    write_matches,
)
from matchmill.plans.marts.players import (
    PLAYERS,
    DUPLICATE_ACCOUNTS,
    get_latest_snapshot,
    write_players,
)
from matchmill.plans.marts.upsert import merge_into_matches
from matchmill.sources.compaction import compact
from matchmill.sources.tables import RAW_MATCHES, RAW_PLAYERS
from tests.building import at, copy, make_dataframe, make_player_row
from tests.comparing import assert_same_rows, get_physical_plan
from tests.measuring import NAME_BYTES, make_large_match_rows, measure_shuffle_bytes
from tests.stopping import stopped

_FIELDS = (
    "game_start_time",
    "duration_min",
    "champion",
    "kills",
    "lane",
    "cs",
    "retrieve_time",
)
RAW_MATCH_ROWS = [
    copy(puuid, match_id, **dict(zip(_FIELDS, values)))
    for puuid, match_id, *values in [
        ("A", "M1", at(23.9), 30.0, "Ash", 5, "MIDDLE", 180, at(25)),
        ("A", "M1", at(23.9), 30.0, "Ash", 6, "MIDDLE", 210, at(48)),
        ("A", "M1", at(23.9), 30.0, "Ash", 9, "", 0, at(72)),
        ("B", "M1", at(23.9), 30.0, "Elm", 2, "BOTTOM", 240, at(25)),
        ("B", "M2", at(25.1), 20.0, "Elm", 4, "BOTTOM", 100, at(48)),
        ("C", "M2", at(25.1), 20.0, "Fir", 1, None, 10, at(48)),
        ("A", "M3", at(25.6), 40.0, "Oak", 10, "MIDDLE", 400, at(48)),
        ("A", "M4", at(25.8), 10.0, "Oak", 0, "BOTTOM", 10, at(48)),
    ]
]
RAW_PLAYER_ROWS = [
    make_player_row("A", at(24), summonername="old", leaguepoints=900),
    make_player_row("A", at(48), summonername="a", leaguepoints=1000),
    make_player_row(
        "B", at(48), summonername="b", leaguepoints=800, wins=0, losses=0, winrate=None
    ),
    make_player_row("D", at(48), summonername="d"),
]


@pytest.fixture
def raw(spark):
    return make_dataframe(spark, RAW_MATCHES, RAW_MATCH_ROWS)


@pytest.fixture
def snapshot(spark):
    return get_latest_snapshot(make_dataframe(spark, RAW_PLAYERS, RAW_PLAYER_ROWS))


@pytest.fixture
def with_matches_mart(warehouse, raw):
    with warehouse.draft() as draft:
        write_matches(draft, raw)


def test_deduplication_keeps_latest_record_with_lane(raw):
    deduplicated_df = build_mart_rows(raw).select("summoner_puuid", "match_id", "kills")

    assert_same_rows(
        deduplicated_df,
        [
            ("A", "M1", 6),
            ("A", "M3", 10),
            ("A", "M4", 0),
            ("B", "M1", 2),
            ("B", "M2", 4),
        ],
    )


def test_reingestion_is_idempotent(raw):
    reingested_df = raw.withColumn(
        "retrieve_time", col("retrieve_time") + interval_literal(days=10)
    )

    assert_same_rows(
        build_mart_rows(raw.union(raw).union(reingested_df)), build_mart_rows(raw)
    )


def test_game_statistics_average_per_row_rates(raw):
    columns = (
        "game_start_hour",
        "lane",
        "avg_kills",
        "avg_game_length",
        "avg_cs_min",
        "games_played",
    )
    expected = [
        (1, "BOTTOM", 2.0, 15.0, 3.0, 3),
        (1, "MIDDLE", 10.0, 40.0, 10.0, 3),
        (23, "BOTTOM", 2.0, 30.0, 8.0, 1),
        (23, "MIDDLE", 6.0, 30.0, 7.0, 1),
    ]

    assert_same_rows(game_statistics(build_mart_rows(raw)).select(*columns), expected)


def test_game_statistics_use_latest_start_hour_and_null_rates_for_zero_duration(spark):
    rows = [
        copy("a", "M", game_start_time=at(22.99)),
        copy("b", "M", game_start_time=at(23), duration_min=0.0),
    ]

    (row,) = game_statistics(make_dataframe(spark, RAW_MATCHES, rows)).collect()
    assert (row.game_start_hour, row.games_played, row.avg_kills, row.avg_cs_min) == (
        23,
        1,
        1.0,
        None,
    )


def test_hourly_aggregates_exclude_null_start_times(spark):
    df = make_dataframe(
        spark, RAW_MATCHES, [copy("a", "M1"), copy("a", "M2", game_start_time=None)]
    )

    assert [row.game_start_hour for row in game_statistics(df).collect()] == [12]
    assert_same_rows(count_matches_per_hour(df), [(12, 1)])


def test_write_players_reports_duplicate_accounts_and_breaks_ties_alphabetically(
    spark, warehouse
):
    match_rows = [
        copy("A", "M1", lane="TOP", champion=None),
        copy("A", "M2", lane="JUNGLE", champion="Oak"),
    ]
    duplicate_players = [
        make_player_row("A", at(0)),
        make_player_row("second id", at(0), summonerpuuid="A"),
    ]
    with warehouse.draft() as draft:
        write_players(
            draft,
            make_dataframe(spark, RAW_PLAYERS, duplicate_players),
            make_dataframe(spark, RAW_MATCHES, match_rows),
        )

    most_played_df = warehouse.read(PLAYERS).select(
        "lane", "champion", "games_played_with_champion"
    )
    assert_same_rows(most_played_df, [("JUNGLE", "Oak", 2)] * 2)
    assert_same_rows(warehouse.read(DUPLICATE_ACCOUNTS), [("A", 2)])


def test_build_replaces_all_marts_atomically(spark, warehouse, raw, snapshot):
    build_marts(warehouse, raw.filter("match_id = 'M4'"), snapshot)
    with stopped():
        build_marts(warehouse, raw, snapshot)
    assert [warehouse.read(mart).count() for mart in MARTS] == [1, 1, 1]

    report_df = build_marts(warehouse, raw, snapshot, database="built_marts")

    assert_same_rows(
        report_df, [("matches", 5, 22), ("players", 2, 1800), ("game_statistics", 4, 8)]
    )
    assert_same_rows(
        spark.table("built_marts.players"),
        [
            ("A", "a", "MIDDLE", 1000, 3, 1, 0.75, "Oak", 2),
            ("B", "b", "BOTTOM", 800, 0, 0, None, "Elm", 2),
        ],
    )
    descriptions = {
        view.name: view.description for view in spark.catalog.listTables("built_marts")
    }
    assert descriptions == {mart.short_name: mart.description for mart in MARTS}


@pytest.mark.usefixtures("with_matches_mart")
def test_read_window_prunes_hour_partitions(warehouse):
    (pruned_file,) = Path(warehouse.root).rglob("hour=2024-03-01T23/*.parquet")
    pruned_file.write_text(
        "Deliberately corrupted for the test: opening this file would fail."
    )

    window_df = read_window(
        warehouse, at(0), at(25.8), hours=range(8), lanes=["BOTTOM"]
    )

    assert [row.match_id for row in window_df.collect()] == ["M2"]
    assert re.search(
        r"PartitionFilters: \[.*hour#\d+ >= 2024-03-01T00", get_physical_plan(window_df)
    )
    assert read_window(warehouse, at(0), at(23)).isEmpty()


@pytest.mark.usefixtures("with_matches_mart")
def test_merge_moves_rows_skips_unchanged_partitions_and_is_idempotent(
    spark, warehouse, raw
):
    moved_rows = [
        row | {"game_start_time": at(5)}
        for row in (RAW_MATCH_ROWS[1], RAW_MATCH_ROWS[3])
    ]
    rows = [*moved_rows, RAW_MATCH_ROWS[6], copy("E", "M5")]
    batch_df = make_dataframe(
        spark, RAW_MATCHES, [row | {"retrieve_time": at(96)} for row in rows]
    )
    original_files = warehouse.read(MATCHES, {"2024-03-02T01"}).inputFiles()

    with stopped():
        merge_into_matches(warehouse, batch_df)
    changes_df = merge_into_matches(warehouse, batch_df)

    assert sorted(row.action for row in changes_df.collect()) == [
        "insert",
        "unchanged",
        "update",
        "update",
    ]
    assert warehouse.current().partitions(MATCHES) == {
        "2024-03-01T05",
        "2024-03-01T12",
        "2024-03-02T01",
    }
    assert warehouse.read(MATCHES, {"2024-03-02T01"}).inputFiles() == original_files
    assert {
        row.action for row in merge_into_matches(warehouse, batch_df).collect()
    } == {"unchanged"}
    assert_same_rows(warehouse.read(MATCHES), build_mart_rows(raw.union(batch_df)))


@pytest.mark.parametrize("order", [(0, 2, 1), (1, 0, 2), (2, 1, 0)])
def test_view_equals_full_rebuild_after_merging_batches_in_any_order(
    spark, warehouse, snapshot, order
):
    # The third batch reverts the correction made by the second.
    batches = [
        [
            copy(
                "A",
                "M1",
                kills=kills,
                game_start_time=at(hour),
                retrieve_time=at(day * 24),
            ),
            copy("A", f"own {day}"),
        ]
        for day, (kills, hour) in enumerate([(5, 12), (9, 13), (5, 12)], 1)
    ]
    initial_df, *incremental_dfs = (
        make_dataframe(spark, RAW_MATCHES, batches[i]) for i in order
    )

    build_marts(warehouse, initial_df, snapshot, database="merged_marts")
    for batch_df in incremental_dfs:
        merge_into_matches(warehouse, batch_df)
    compact(warehouse, MATCHES)
    warehouse.delete_own_unlisted(MATCHES)

    rebuilt_df = build_mart_rows(make_dataframe(spark, RAW_MATCHES, sum(batches, [])))
    assert_same_rows(spark.table("merged_marts.matches").drop("hour"), rebuilt_df)


def test_build_shuffles_rows_once_and_merge_does_not_shuffle_unaffected_rows(
    spark, warehouse
):
    rows = make_large_match_rows(range(200))
    correction = [copy("a", "M7", kills=99, retrieve_time=at(96))]

    def build_and_merge() -> None:
        with warehouse.draft() as draft:
            write_matches(draft, make_dataframe(spark, RAW_MATCHES, rows + rows[:3]))
        merge_into_matches(warehouse, make_dataframe(spark, RAW_MATCHES, correction))

    assert (
        0.8
        < measure_shuffle_bytes(spark, build_and_merge) / (len(rows) * NAME_BYTES)
        < 1.3
    )
    assert_same_rows(
        warehouse.read(MATCHES),
        build_mart_rows(make_dataframe(spark, RAW_MATCHES, rows + correction)),
    )
