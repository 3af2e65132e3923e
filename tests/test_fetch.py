"""Tests for fetching from the game API with the network stubbed out. Hosts, API key and responses are fake."""

from __future__ import annotations

import json
import sys
from collections.abc import Mapping
from dataclasses import dataclass, field
from io import BytesIO
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from matchmill.plans.ingest.daily import ingest
from matchmill.plans.ingest.fetch import fetch_missing
from matchmill.plans.ingest.histories import INCOMPLETE_HISTORIES
from matchmill.sources import tables
from matchmill.sources.service import THROTTLED, UNREACHABLE, GameService, Response
from tests.building import make_account_json, at, make_ladder_json, make_match_blob
from tests.comparing import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HISTORY_URL_SUFFIX = "ann/ids?type=ranked&startTime=1709251200&endTime=1709337600"
FIRST_PAGE, SECOND_PAGE = (
    f"{HISTORY_URL_SUFFIX}&start={start}&count=100" for start in (0, 100)
)


@dataclass
class StubService(GameService):
    """Stub that returns each URL suffix's responses in order, repeating the last one, and logs calls to a file."""

    log: Path = Path()
    script: Mapping[str, list[Response]] = field(default_factory=dict)

    def calls(self) -> list[str]:
        return self.log.read_text().splitlines()

    def send(self, url: str, request: Mapping[str, object]) -> Response:
        suffix = next((suffix for suffix in self.script if url.endswith(suffix)), url)
        with self.log.open("a") as log_file:
            log_file.write(f"{suffix}\n")
        return self.script.get(suffix, [Response(404)])[: self.calls().count(suffix)][
            -1
        ]


def _service(log_path: Path, responses: Mapping[str, list[Response]]) -> StubService:
    rate_limit_options = {
        "calls_per_second": 1e6,
        "connections": 2,
        "backoff_seconds": 0.0,
    }
    return StubService(
        "https://platform.invalid",
        "https://regional.invalid",
        log=log_path,
        script=responses,
        **rate_limit_options,
    )


def test_fetches_each_document_once_and_refetches_only_failures(warehouse, tmp_path):
    service = _service(
        tmp_path / "calls",
        {
            "top/by-queue/solo": [
                Response(THROTTLED),
                Response(200, make_ladder_json(("Ann é", "1"), ("Old", "2"))),
            ],
            "by-name/Ann%20%C3%A9": [Response(200, make_account_json("ann"))],
            "by-name/Old": [Response(404)],
            "summoners/2": [Response(200, make_account_json("bob"))],
            FIRST_PAGE: [Response(200, json.dumps(["M1"] * 100))],
            SECOND_PAGE: [Response(500), Response(200, '["M2"]')],
            FIRST_PAGE.replace("ann", "bob"): [Response(200, '["M1"]')],
            "matches/M1": [
                Response(200, make_match_blob("M1", "ann", "bob")["payload"])
            ],
            "matches/M2": [Response(200, make_match_blob("M2", "ann")["payload"])],
        },
    )

    run_log_df = ingest(warehouse, "top", "solo", run_time=at(24), service=service)

    assert run_log_df.first()[3:] == ("ok", 2, 1, 1, 2)
    initial_calls = service.calls()
    throttled_suffix = "top/by-queue/solo"
    undiscovered_suffix = "matches/M2"
    assert sorted(initial_calls) == sorted(
        [*service.script.keys() - {undiscovered_suffix}, throttled_suffix]
    )
    assert (
        warehouse.read(tables.PLAYER_BLOBS).count() == 2
        and warehouse.read(INCOMPLETE_HISTORIES).count() == 1
    )

    report_df = fetch_missing(
        warehouse, service, warehouse.read(tables.INGEST_RUNS), at(25)
    )

    assert service.calls()[len(initial_calls) :] == [
        FIRST_PAGE,
        SECOND_PAGE,
        "matches/M2",
    ]
    assert_same_rows(report_df, [("history", 2, 2, 0, 0), ("match", 1, 1, 0, 0)])
    assert (
        warehouse.read(tables.MATCH_BLOBS).count() == 2
        and warehouse.read(INCOMPLETE_HISTORIES).isEmpty()
    )


def test_retries_only_throttling_and_connection_errors_up_to_limit(spark, tmp_path):
    stub_responses = {
        "busy": [Response(THROTTLED)],
        "flaky": [Response(UNREACHABLE), Response(200, "ok")],
        "absent": [Response(404)],
    }
    requests_df = spark.createDataFrame(
        [(url,) for url in stub_responses], "url string"
    )

    responses_df = (
        _service(tmp_path / "calls", stub_responses)
        .get(requests_df)
        .select("url", "http_status", "retries")
    )

    assert_same_rows(
        responses_df, [("busy", THROTTLED, 5), ("flaky", 200, 1), ("absent", 404, 0)]
    )


def test_backoff_is_exponential_unless_retry_after_is_longer(monkeypatch, tmp_path):
    delays = []
    monkeypatch.setattr(
        "matchmill.sources.service.time",
        SimpleNamespace(sleep=delays.append, monotonic=lambda: 0.0),
    )
    responses = [
        Response(THROTTLED),
        Response(THROTTLED, retry_after=9.0),
        Response(THROTTLED),
        Response(200),
    ]
    service = StubService(
        "",
        "",
        calls_per_second=20,
        connections=2,
        log=tmp_path / "calls",
        script={"u": responses},
    )

    assert service.send_patiently("u", {}) == (Response(200), 3)
    assert delays == pytest.approx([0.5, 9.0, 2.0, 0.1])


def test_api_key_is_sent_with_every_request_and_omitted_from_repr(monkeypatch):
    def fake_urlopen(request, timeout):
        body = BytesIO(request.get_header("Key").encode())
        if request.host == "down.invalid":
            raise URLError("no route")
        if request.host == "busy.invalid":
            raise HTTPError(
                request.full_url,
                THROTTLED,
                "Too Many Requests",
                {"Retry-After": "3"},
                body,
            )
        return addinfourl(body, {}, request.full_url, 200)

    monkeypatch.setattr("matchmill.sources.service.urlopen", fake_urlopen)
    service = GameService("", "", {"Key": "made-up-key"})

    assert service.send("https://up.invalid", {}) == Response(200, "made-up-key")
    assert service.send("https://busy.invalid", {}) == Response(
        THROTTLED, "made-up-key", 3.0
    )
    assert service.send("https://down.invalid", {}) == Response(UNREACHABLE)
    assert "made-up-key" not in repr(service)
