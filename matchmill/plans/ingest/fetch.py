"""Fetch the documents that a set of runs needs but are missing from the lake: ladders, accounts, histories, matches.

Missing documents are identified with joins against the lake, so each is requested once
regardless of how many players or runs need it. Each of the four steps is committed before the
next one starts, so a restarted job repeats only the step that was interrupted.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from matchmill.functions.blob_names import RANKED, match_blob_name
from matchmill.functions.clock import timestamp_literal
from matchmill.operators.checkpoints import materialize
from matchmill.operators.joins import adaptive_join, semi_join
from matchmill.operators.top import get_first_row_per_group
from matchmill.plans.ingest import accounts, histories
from matchmill.plans.ingest.accounts import LADDER_IDENTITY
from matchmill.sources.documents import (
    filter_valid,
    check_histories,
    check_ladders,
    check_lookups,
    is_successful_response,
)
from matchmill.sources.service import GameService
from matchmill.sources.tables import (
    HISTORY_BLOBS,
    HISTORY_PAGES,
    LADDER_DOCS,
    MATCH_BLOBS,
    PLAYER_BLOBS,
    SUMMONER_LOOKUPS,
)
from matchmill.sources.warehouse import Transaction, Warehouse


def _generate_response_id(fetched_at: Column) -> Column:
    return shiftrightunsigned(xxhash64(fetched_at, "url", "answer_number"), 1)


def _extract_ladder_members(ladder_docs: DataFrame) -> DataFrame:
    return materialize(
        accounts.explode_ladder_entries(
            filter_valid(check_ladders(ladder_docs))
        ).select("run_id", *LADDER_IDENTITY)
    )


class _FetchJob:
    """Runs the four steps of a fetch job and records the outcome of each API request."""

    def __init__(self, service: GameService, fetched_at: datetime):
        self._service = service
        self._now = timestamp_literal(fetched_at)
        self._outcomes: list[DataFrame] = []

    def ladders(self, txn: Transaction, runs: DataFrame) -> DataFrame:
        """Fetch the ladder for each run that lacks a valid one, and return the ladder members of all runs."""
        existing_members = _extract_ladder_members(
            semi_join(txn.read(LADDER_DOCS), runs, ["run_id"])
        )
        runs_without_ladder = runs.join(
            existing_members.select("run_id").distinct(), "run_id", "left_anti"
        )
        responses = self._get(
            "ladder",
            runs_without_ladder.select(
                "run_id", self._service.ladder_url("leauge", "queue")
            ),
        )
        txn.append(
            LADDER_DOCS,
            responses.withColumn("doc_id", _generate_response_id(self._now)),
        )
        return existing_members.union(_extract_ladder_members(responses))

    def accounts(self, txn: Transaction, members: DataFrame) -> DataFrame:
        """Look up unresolved members by name, falling back to ID, and return ``run_id`` and ``puuid`` pairs."""
        existing = accounts.resolve_accounts_from_raw(
            members, txn.read(PLAYER_BLOBS), txn.read(SUMMONER_LOOKUPS)
        )
        unresolved = existing.filter(col("source") == accounts.UNRESOLVED)
        by_name = self._look_up(unresolved, accounts.BY_NAME, "summoner_name")
        matched_names = filter_valid(check_lookups(by_name)).selectExpr(
            "lookup_key as summoner_name"
        )
        by_id = self._look_up(
            adaptive_join(unresolved, matched_names, ["summoner_name"], "left_anti"),
            accounts.BY_ID,
            "summoner_id",
        )
        txn.append(SUMMONER_LOOKUPS, by_name.union(by_id))
        resolved = accounts.resolve_and_cache_accounts(
            txn, existing, txn.read(SUMMONER_LOOKUPS)
        )
        puuids = resolved.select(*LADDER_IDENTITY, "puuid").dropna()
        return adaptive_join(members, puuids, LADDER_IDENTITY).select("run_id", "puuid")

    def histories(self, txn: Transaction, required_histories: DataFrame) -> None:
        """Fetch the required histories that are absent, malformed or marked as incomplete."""
        complete = txn.read(HISTORY_BLOBS).join(
            txn.read(histories.INCOMPLETE_HISTORIES), "blob_name", "left_anti"
        )
        missing = histories.find_unusable_histories(
            required_histories, complete
        ).select(*histories.REQUEST_KEY)
        responses = self._get(
            "history",
            missing.select("*", self._service.history_url(*histories.REQUEST_KEY)),
            paged=True,
        )
        pages = check_histories(responses).withColumns(
            {
                "page_id": _generate_response_id(self._now),
                "fetched_at": self._now,
                "match_ids": col("document"),
            }
        )
        txn.append(HISTORY_PAGES, pages)
        histories.land_histories(txn, pages, self._service.page_size)

    def matches(self, txn: Transaction, required_histories: DataFrame) -> None:
        """Fetch the matches listed in the required histories that have no blob yet."""
        valid_histories = filter_valid(
            check_histories(
                histories.filter_histories_by_name(
                    txn.read(HISTORY_BLOBS), required_histories
                )
            )
        )
        match_ids = valid_histories.select(
            explode("document").alias("match_id")
        ).distinct()
        candidates = match_ids.select(
            match_blob_name("match_id").alias("blob_name"),
            self._service.match_url("match_id"),
        )
        requests = candidates.join(txn.read(MATCH_BLOBS), "blob_name", "left_anti")
        txn.append(
            MATCH_BLOBS,
            self._get("match", requests)
            .filter(is_successful_response())
            .withColumn("landed_at", self._now),
        )

    def report(self) -> DataFrame:
        """Return the response, success, failure and retry counts so far, grouped by document ``kind``."""
        return (
            reduce(DataFrame.union, self._outcomes)
            .groupBy("kind")
            .agg(
                count("*").alias("answers"),
                count_if(is_successful_response()).alias("succeeded"),
                count_if(~is_successful_response()).alias("failed"),
                F.sum("retries").alias("retries"),
            )
        )

    def _look_up(self, members: DataFrame, lookup_by: str, key_col: str) -> DataFrame:
        build_url = (
            self._service.account_by_name_url
            if lookup_by == accounts.BY_NAME
            else self._service.account_by_id_url
        )
        requests = members.select(
            lit(lookup_by).alias("lookup_by"),
            col(key_col).alias("lookup_key"),
            build_url(key_col),
        ).distinct()
        responses = self._get("account", requests)
        return responses.withColumns(
            {"lookup_id": _generate_response_id(self._now), "fetched_at": self._now}
        )

    def _get(self, kind: str, requests: DataFrame, paged: bool = False) -> DataFrame:
        responses = self._service.get(requests, paged)
        self._outcomes.append(
            responses.select(lit(kind).alias("kind"), "http_status", "retries")
        )
        return responses


def fetch_missing(
    warehouse: Warehouse,
    service: GameService,
    runs: DataFrame,
    fetched_at: datetime,
    match_type: str = RANKED,
) -> DataFrame:
    """Fetch the runs' missing documents into the lake and return response counts by document ``kind``.

    A failed request never fails the job. Its document still counts as missing, so the next call retries it.
    """
    job = _FetchJob(service, fetched_at)
    with warehouse.draft() as txn:
        members = job.ladders(txn, runs)
    with warehouse.draft() as txn:
        requests = histories.build_history_requests(
            job.accounts(txn, members), runs, match_type
        )
        required_histories = materialize(
            get_first_row_per_group(requests, ["blob_name"], "start_time", "end_time")
        )
    with warehouse.draft() as txn:
        job.histories(txn, required_histories)
    with warehouse.draft() as txn:
        job.matches(txn, required_histories)
    return job.report()
