"""Spark session setup, library settings and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Broadcast threshold: the maximum measured size of a broadcast table.
BROADCAST_BYTES = "spark.matchmill.broadcastBytes"
# Skew threshold: keys with at most this many rows are never split.
HOT_KEY_ROWS = "spark.matchmill.hotKeyRows"
# Limit on the bytes of backlog that a stream processes per micro-batch.
BATCH_BYTES = "spark.matchmill.batchBytes"

_DEFAULTS = {BROADCAST_BYTES: 32 * 1024**2, HOT_KEY_ROWS: 100_000, BATCH_BYTES: 1024**4}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Avoid recompiling generated code in streams and in jobs with many small steps.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return (
        SparkSession.builder.appName("matchmill")
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


@contextmanager
def scoped_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, initializing it if needed.

    It may be left unset only in local mode: on a cluster, a node-local temporary
    directory would be lost along with its executor.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="matchmill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/matchmill-{purpose}-{uuid.uuid4().hex}"
