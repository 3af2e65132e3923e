"""Spark source for the game API: takes a DataFrame of URLs and returns a DataFrame of responses."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException, HTTPResponse
from itertools import count
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    monotonically_increasing_id,
    replace,
    url_encode,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from matchmill.functions.clock import epoch_micros
from matchmill.operators.checkpoints import materialize
from matchmill.sources.documents import HTTP_OK

# Number of match ids in a full page of match history.
PAGE_SIZE = 100
# The API's status for a rate-limited request, and our sentinel for a request with no response.
THROTTLED, UNREACHABLE = 429, 0

_REQUESTS_PER_BATCH = 100
_RESPONSE_SCHEMA = "page_start int, http_status int, payload string, retries int"


class Response(NamedTuple):
    """An HTTP response's status, body and Retry-After delay in seconds."""

    status: int
    body: str | None = None
    retry_after: float = 0.0


def _build_url(host: str, route: str, *values: Column | str) -> Column:
    escaped = (replace(url_encode(value), lit("+"), lit("%20")) for value in values)
    return concat(lit(host.rstrip("/")), format_string(route, *escaped)).alias("url")


def _epoch_seconds(timestamp_col: str) -> Column:
    return call_function("div", epoch_micros(timestamp_col), lit(1_000_000)).cast(
        "string"
    )


def _is_full_page(response: Response, page_size: int) -> bool:
    try:
        ids = json.loads(response.body or "")
    except ValueError:
        return False
    return (
        response.status == HTTP_OK and isinstance(ids, list) and len(ids) >= page_size
    )


@dataclass
class GameService:
    """Game API client with its endpoints, rate limit and retry settings.

    Attributes:
        platform_url: the host that serves ladders and accounts.
        regional_url: the host that serves histories and matches.
        headers: sent with every request. Put the API key here; it never appears in a table or query plan.
        calls_per_second: the API key's rate limit, split evenly across ``connections`` tasks.
        retries: maximum number of retries for a request that is throttled or gets no response.
        backoff_seconds: the initial retry delay, doubled on each subsequent retry.
        page_size: number of match ids requested per page.
    """

    platform_url: str
    regional_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    calls_per_second: float = 20.0
    connections: int = 8
    retries: int = 5
    backoff_seconds: float = 0.5
    timeout_seconds: float = 30.0
    page_size: int = PAGE_SIZE

    # The routes below follow the service's public API.

    def ladder_url(self, league_col: str, queue_col: str) -> Column:
        """Build the ``url`` column for a ladder. Like the other URL methods, this takes column names."""
        return _build_url(
            self.platform_url, "/lol/league/v4/%s/by-queue/%s", league_col, queue_col
        )

    def account_by_name_url(self, name_col: str) -> Column:
        """Build the ``url`` column for an account lookup by display name."""
        return _build_url(
            self.platform_url, "/lol/summoner/v4/summoners/by-name/%s", name_col
        )

    def account_by_id_url(self, summoner_id_col: str) -> Column:
        """Build the ``url`` column for an account lookup by summoner id."""
        return _build_url(
            self.platform_url, "/lol/summoner/v4/summoners/%s", summoner_id_col
        )

    def history_url(
        self, puuid_col: str, type_col: str, start_col: str, end_col: str
    ) -> Column:
        """Build the paginated ``url`` column for an account's match ids in a time window."""
        route = "/lol/match/v5/matches/by-puuid/%s/ids?type=%s&startTime=%s&endTime=%s"
        return _build_url(
            self.regional_url,
            route,
            puuid_col,
            type_col,
            _epoch_seconds(start_col),
            _epoch_seconds(end_col),
        )

    def match_url(self, match_id_col: str) -> Column:
        """Build the ``url`` column for a match's detail document."""
        return _build_url(self.regional_url, "/lol/match/v5/matches/%s", match_id_col)

    def get(self, requests_df: DataFrame, paged: bool = False) -> DataFrame:
        """Fetch each row's ``url`` from the executors and add ``http_status``, ``payload`` and ``retries``.

        With ``paged``, returns one row per ``page_start`` up to and including the first page that is not
        full. Responses are materialized eagerly, with a unique ``answer_number``, so that downstream
        steps or executor loss never trigger a repeat request.
        """
        schema = StructType(
            requests_df.schema.fields + StructType.fromDDL(_RESPONSE_SCHEMA).fields
        )
        fetch_batches = partial(
            self._answer_all, schema=to_arrow_schema(schema), paged=paged
        )
        responses_df = requests_df.repartition(self.connections).mapInArrow(
            fetch_batches, schema
        )
        return materialize(
            responses_df.withColumn("answer_number", monotonically_increasing_id())
        )

    def send(self, url: str, request: Mapping[str, object]) -> Response:
        """Make one HTTP call for the ``request`` row. Override this to use a different transport."""
        try:
            with self._open(url) as response:
                body = response.read().decode(errors="replace")
                retry_after = response.headers.get("Retry-After", "")
        except (OSError, HTTPException):
            return Response(UNREACHABLE)
        return Response(
            response.status, body, float(retry_after) if retry_after.isdigit() else 0.0
        )

    def send_patiently(
        self, url: str, request: Mapping[str, object]
    ) -> tuple[Response, int]:
        """Call ``send`` with per-task rate limiting and retries. Return the last response and the retry count."""
        for retry in count():
            next_request_at = (
                time.monotonic() + self.connections / self.calls_per_second
            )
            response = self.send(url, request)
            should_retry = (
                response.status in (THROTTLED, UNREACHABLE) and retry < self.retries
            )
            delay = (
                max(response.retry_after, self.backoff_seconds * 2**retry)
                if should_retry
                else 0.0
            )
            time.sleep(max(delay, next_request_at - time.monotonic()))
            if not should_retry:
                return response, retry

    def _open(self, url: str) -> HTTPResponse | HTTPError:
        try:
            return urlopen(
                Request(url, headers=dict(self.headers)), timeout=self.timeout_seconds
            )
        except HTTPError as error:
            return error

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema, paged: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                requests = batch.slice(offset, _REQUESTS_PER_BATCH).to_pylist()
                responses = [
                    request | response
                    for request in requests
                    for response in self._answer(request, paged)
                ]
                yield pa.RecordBatch.from_pylist(responses, schema)

    def _answer(self, request: dict, paged: bool) -> Iterator[dict]:
        for start in count(0, self.page_size):
            page_params = f"&start={start}&count={self.page_size}" if paged else ""
            response, retries = self.send_patiently(
                request["url"] + page_params, request
            )
            yield {
                "page_start": start,
                "http_status": response.status,
                "payload": response.body,
                "retries": retries,
            }
            if not (paged and _is_full_page(response, self.page_size)):
                return
