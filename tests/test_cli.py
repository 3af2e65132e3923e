"""End-to-end tests of the warehouse lifecycle through the CLI."""

from __future__ import annotations

import re

import pytest

from matchmill.cli import API_KEY_VARIABLE, main
from matchmill.plans.marts.matches import MATCHES
from matchmill.reports import REPORTS
from matchmill.sources.tables import MATCH_BLOBS, RAW_MATCHES, RAW_PLAYERS
from matchmill.streaming.ladder import STANDINGS
from tests.building import (
    at,
    copy,
    make_match_blob,
    make_player_row,
    write_exports,
    write_rows,
)
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("matchmill.cli.build_session", lambda: spark)


def test_import_build_gather_backfill_merge_report_and_expire(
    spark, warehouse, tmp_path, capsys
):
    rows_by_table = {
        RAW_MATCHES: [copy("ann", "M1")],
        RAW_PLAYERS: [make_player_row("old", at(0)), make_player_row("ann", at(24))],
    }
    exports_dir = write_exports(tmp_path / "exports", rows_by_table)
    bucket_dir = tmp_path / "bucket"
    output_dir = tmp_path / "result"
    (bucket_dir / "matches").mkdir(parents=True)
    (bucket_dir / "matches/M2.json").write_text(
        make_match_blob("M2", "ann", "bob")["payload"]
    )

    main(["import", warehouse.root, exports_dir])
    main(["build", warehouse.root])
    main(["gather", warehouse.root, str(bucket_dir)])
    main(["backfill", warehouse.root])
    main(["merge", warehouse.root, "--since", "2024-03-03"])
    main(["compact", warehouse.root, MATCHES.name, "--partitions", "2024-03-01T12"])
    main(["report", "player_profiles", warehouse.root, "--output", str(output_dir)])

    profiles_df = spark.read.parquet(str(output_dir)).select(
        "summoner_puuid", "games", "peak_lp"
    )
    assert_same_rows(profiles_df, [("ann", 2, 500), ("bob", 1, None)])

    main(["expire", warehouse.root, "--days", "0"])
    capsys.readouterr()
    main(["unlisted", warehouse.root, MATCH_BLOBS.name])

    assert warehouse.read(MATCH_BLOBS).isEmpty()
    assert capsys.readouterr().out.startswith(f"{warehouse.root}/lake/match_blobs/")


def test_report_accepts_date_overrides(spark, empty_dir, tmp_path):
    command = [
        "report",
        "match_volume_forecast",
        empty_dir,
        "--output",
        str(tmp_path / "result"),
    ]

    main([*command, "--set", "first_day", "2024-03-01"])

    assert min(spark.read.parquet(command[-1]).collect()).hour_start == at(0)
    with pytest.raises(SystemExit, match="no time called last_day"):
        main([*command, "--set", "last_day", "2024-03-01"])


def test_follow_streams_from_inbox(warehouse, tmp_path):
    write_rows(
        tmp_path / "inbox/raw_players/first.parquet",
        RAW_PLAYERS,
        [make_player_row("ann", at(0))],
    )

    main(["follow", warehouse.root, "standings", "--inbox", str(tmp_path / "inbox")])

    assert warehouse.read(STANDINGS).count() == 1


def test_follow_does_not_reprocess_warehouse_table_after_compaction(
    warehouse, tmp_path
):
    exports_dir = write_exports(
        tmp_path / "exports",
        {RAW_PLAYERS: [make_player_row("ann", at(0)), make_player_row("ann", at(24))]},
    )
    main(["import", warehouse.root, exports_dir, "--tables", RAW_PLAYERS.name])

    main(["follow", warehouse.root, "standings"])
    main(["compact", warehouse.root, RAW_PLAYERS.name])
    main(["follow", warehouse.root, "standings"])

    assert [row.snapshots for row in warehouse.read(STANDINGS).collect()] == [2]
    with pytest.raises(SystemExit, match="needs --inbox"):
        main(["follow", warehouse.root, "match-ingest"])


def test_failed_ingest_run_exits_with_error(warehouse):
    with pytest.raises(SystemExit, match="no players"):
        main(
            ["ingest", warehouse.root, "top", "solo", "--at", "2024-03-02T01:00+01:00"]
        )


def test_fetch_requires_api_key(warehouse, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)

    with pytest.raises(SystemExit, match=API_KEY_VARIABLE):
        main(
            [
                "ingest",
                warehouse.root,
                "top",
                "solo",
                "--service",
                "https://a.invalid",
                "https://b.invalid",
                "Key",
            ]
        )


def test_list_prints_every_report_with_description(capsys):
    main(["list"])

    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if re.match(r"  \w", line)
    ]
    assert [name for name, _ in lines] == list(REPORTS)
