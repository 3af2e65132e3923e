"""Tests for validating landed JSON and flattening match documents. The malformed JSON is synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from matchmill.functions import blob_names
from matchmill.plans.ingest.matches import extract_landed_participants
from matchmill.sources.documents import (
    filter_valid,
    check_accounts,
    check_histories,
    check_matches,
)
from matchmill.sources.files import Bucket
from matchmill.sources.tables import MATCH_BLOBS, PLAYER_BLOBS
from tests.building import (
    at,
    make_blob,
    make_dataframe,
    make_match_document,
    make_participant,
)
from tests.comparing import assert_same_rows


def _make_match_json(*participants: object) -> str:
    return json.dumps(make_match_document("M", participants))


def _get_rejection_reasons(spark, validate, payloads) -> dict[str | None, str | None]:
    blobs_df = make_dataframe(
        spark,
        MATCH_BLOBS,
        [make_blob("matches/M.json", payload) for payload in payloads],
    )
    return dict(validate(blobs_df).select("payload", "reason").collect())


def test_match_validation_reports_first_applicable_rejection_reason(spark):
    valid_json = _make_match_json(make_participant("a"))
    expected = {
        valid_json: None,
        f"\n {valid_json}\r\n\t": None,
        _make_match_json(
            make_participant(
                "a", championName=None, challenges=None, unknown={"deep": [1]}
            )
        ): None,
        _make_match_json(
            make_participant("a", challenges={"kda": 3, "goldPerMinute": None}),
            make_participant("A"),
        ): None,
        _make_match_json(
            make_participant("a", kills=2**63 - 1, Kills="other field")
        ): None,
        None: "not_json",
        " ": "not_json",
        valid_json[:-1]: "not_json",
        valid_json + "}": "not_json",
        valid_json + valid_json: "not_json",
        valid_json + ",": "not_json",
        valid_json + '],"closed":true}': "not_json",
        valid_json + '],"more":[1': "not_json",
        valid_json.replace('"', "'"): "not_json",
        _make_match_json(
            make_participant("a", challenges={"kda": float("nan")})
        ): "not_json",
        "null": "bad_shape",
        "{}": "bad_shape",
        f"[{valid_json}]": "bad_shape",
        valid_json.replace("matchId", "matchid"): "bad_shape",
        _make_match_json(make_participant("a"), None): "bad_shape",
        _make_match_json(make_participant("a", kills="1")): "bad_shape",
        _make_match_json(make_participant("a", kills=1.0)): "bad_shape",
        _make_match_json(make_participant("a", kills=2**63)): "bad_shape",
        _make_match_json(make_participant("a", win=1)): "bad_shape",
        _make_match_json(make_participant("a", teamPosition=5)): "bad_shape",
        _make_match_json(make_participant("a", challenges=[])): "bad_shape",
        _make_match_json(make_participant("a", challenges="")): "bad_shape",
        _make_match_json(make_participant("a", challenges={"kda": "NaN"})): "bad_shape",
        _make_match_json(make_participant("a", challenges={"kda": ""})): "bad_shape",
        json.dumps(make_match_document("other", [])): "wrong_name",
        _make_match_json(): "no_participants",
        _make_match_json(
            make_participant("a"), make_participant("b"), make_participant("a")
        ): "repeated_player",
    }

    assert _get_rejection_reasons(spark, check_matches, expected) == expected


def test_history_must_be_list_of_strings(spark):
    expected = {"[]": None, '["a", ""]': None, '["a"': "not_json", '["a",]': "not_json"}
    expected |= dict.fromkeys(
        ['"a"', "[1]", '["a", null]', '[["a"]]', '{"a": []}'], "bad_shape"
    )

    assert _get_rejection_reasons(spark, check_histories, expected) == expected


_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text(max_size=4)
)
_VALUES = st.recursive(
    _SCALARS,
    lambda children: st.lists(children)
    | st.dictionaries(st.text(max_size=2), children),
    max_leaves=4,
)
_ACCOUNTS = st.fixed_dictionaries(
    {},
    optional={
        "puuid": st.text() | _VALUES,
        "summonerLevel": st.integers() | _VALUES,
        "other": _VALUES,
    },
)
_TEXTS = st.builds(
    lambda value, length, suffix: json.dumps(value)[:length] + suffix,
    _ACCOUNTS | _VALUES,
    st.none() | st.integers(0, 30),
    st.just("") | st.text(' ,:[]{}"1', max_size=3),
)


def _get_reference_rejection_reason(payload: str) -> str | None:
    try:
        account = json.loads(payload)
    except ValueError:
        return "not_json"
    fields = (
        [account.get("puuid"), account.get("summonerLevel")]
        if isinstance(account, dict)
        else []
    )
    return (
        None
        if list(map(type, fields)) == [str, int] and -(2**63) <= fields[1] < 2**63
        else "bad_shape"
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_TEXTS, min_size=60, max_size=60))
def test_account_validation_matches_strict_json_parser(spark, payloads):
    assert _get_rejection_reasons(spark, check_accounts, payloads) == {
        payload: _get_reference_rejection_reason(payload) for payload in payloads
    }


def test_flattens_participant_into_raw_row(spark):
    # This timestamp falls in a daylight saving gap in the session time zone.
    start_time = datetime(2024, 3, 10, 2, 30, 0, 123_000)
    participant = make_participant(
        "a", summonerName=" Ann ", teamPosition="", challenges={"kda": 2}
    )
    blobs_df = make_dataframe(
        spark,
        MATCH_BLOBS,
        [
            make_blob(
                "matches/M.json",
                json.dumps(make_match_document("M", [participant], start_time)),
            )
        ],
    )

    (row,) = extract_landed_participants(
        filter_valid(check_matches(blobs_df))
    ).collect()
    assert (row.game_start_time, row.retrieve_time, row.duration_min) == (
        start_time,
        at(24),
        30.0,
    )
    assert (row.summoner_name, row.lane, row.cs, row.assits) == (" Ann ", "", 15, 3)
    assert (row.kda, row.gold_per_min, row.summoner_id) == (2.0, None, None)


def test_history_blob_names_are_parsed_from_the_right(spark):
    puuids = ["plain", "-a-b-", "a-ranked-20240101000000-20240102000000.json"]
    requests_df = spark.createDataFrame(
        [(puuid, datetime(2024, 3, 10, 2, 30, 59, 999_999)) for puuid in puuids],
        "puuid string, time timestamp_ntz",
    )
    blob_name_col = blob_names.history_blob_name(
        "puuid", lit("ranked"), blob_names.window_label("time", "time")
    )

    parsed_df = requests_df.select(
        blob_names.extract_ranked_history_puuid(blob_name_col),
        blob_names.extract_ranked_history_window(blob_name_col),
    )
    assert_same_rows(
        parsed_df, [(puuid, "20240310023059-20240310023059") for puuid in puuids]
    )


def test_bucket_reads_whole_files_and_preserves_names(spark, tmp_path):
    files = {
        "players/A b+c%20 _1.json": '{\n  "puuid": "é"\n}',
        "players/plain_2.json": "[]",
    }
    (tmp_path / "players").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")

    blobs_df = Bucket(str(tmp_path)).read(spark.read, PLAYER_BLOBS)
    assert dict(blobs_df.select("blob_name", "payload").collect()) == files
