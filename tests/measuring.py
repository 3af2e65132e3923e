"""Helpers for building large test rows and measuring a job's shuffle write size."""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from pyspark.sql import SparkSession

from tests.building import copy

NAME_BYTES = 10_000


def make_large_match_rows(match_ids: range) -> list[dict]:
    """Build one row per match, with a long, random synthetic summoner name that dominates the row size."""
    return [
        copy(
            "a",
            f"M{match_id}",
            summoner_name=Random(match_id).randbytes(NAME_BYTES // 2).hex(),
        )
        for match_id in match_ids
    ]


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle bytes written by its tasks."""
    spark_context = spark._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return (
            spark_context.statusStore().executorList(False).head().totalShuffleWrite()
        )

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before
