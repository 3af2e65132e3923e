"""Fault injection helpers: fail a job around a publish, or simulate executor loss after each write."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from matchmill.sources.folders import HadoopFileSystem


@contextmanager
def stopped(when: str = "before", release: int = 1) -> Iterator[None]:
    """Inject a failure ``before`` or ``after`` publish number ``release`` and assert that the block raises it."""
    original_publish = HadoopFileSystem.publish_text
    publish_counter = count(1)

    def publish_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        should_fail = next(publish_counter) == release
        if not should_fail or when == "after":
            original_publish(fs, path, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
        yield


def _simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing a local session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss after every checkpoint and Parquet write. The block must perform at least one."""
    losses = []

    def with_executor_loss(write_fn: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            result = write_fn(*args, **kwargs)
            losses.append(_simulate_executor_loss(spark))
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in (
            (type(spark.range(0)), "checkpoint"),
            (DataFrameWriter, "parquet"),
        ):
            patch.setattr(
                cls, method_name, with_executor_loss(getattr(cls, method_name))
            )
        yield
    assert losses
