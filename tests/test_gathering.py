"""Tests for incrementally ingesting bucket files into an existing lake."""

from __future__ import annotations

import os

from matchmill.sources.files import Bucket, encode_document_files
from matchmill.sources.tables import PLAYER_BLOBS
from matchmill.streaming.gathering import ingest_new_files
from tests.building import make_blob, make_dataframe
from tests.comparing import assert_same_rows


def test_blob_with_long_name_is_not_reingested_after_expiry(warehouse, tmp_path):
    (tmp_path / "players").mkdir()
    long_name = "雲/" * 500 + ".json"
    for file_name, content in encode_document_files(long_name, b"{}").items():
        (tmp_path / "players" / file_name).write_bytes(content)

    ingest_new_files(warehouse, Bucket(str(tmp_path), escaped=True))
    assert_same_rows(
        warehouse.read(PLAYER_BLOBS).drop("landed_at"), [(f"players/{long_name}", "{}")]
    )

    with warehouse.draft() as draft:
        draft.clear(PLAYER_BLOBS)
    ingest_new_files(warehouse, Bucket(str(tmp_path), escaped=True))
    assert warehouse.read(PLAYER_BLOBS).isEmpty()


def test_file_overwrites_existing_blob_only_if_newer(spark, warehouse, tmp_path):
    (tmp_path / "players").mkdir()
    mtimes = {"players/_earlier": 1e9, "players/later": 2e9}
    for name, mtime in mtimes.items():
        (tmp_path / name).write_text("file")
        os.utime(tmp_path / name, (mtime, mtime))
    with warehouse.draft() as draft:
        draft.append(
            PLAYER_BLOBS,
            make_dataframe(
                spark, PLAYER_BLOBS, [make_blob(name, "lake") for name in mtimes]
            ),
        )

    ingest_new_files(warehouse, Bucket(str(tmp_path)))

    assert_same_rows(
        warehouse.read(PLAYER_BLOBS).drop("landed_at"),
        list(zip(mtimes, ["lake", "file"])),
    )
