"""Feature definitions and the training cutoff shared by the models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p

from matchmill.functions.clock import timestamp_literal
from matchmill.functions.game import per_minute

TRAIN_BEFORE = datetime(2024, 3, 25)
STAT_COLUMNS = (
    "kills",
    "deaths",
    "assits",
    "cs",
    "gold",
    "damage_dealt",
    "damage_taken",
    "vision_score",
)


def log_rates() -> list[Column]:
    """Return each stat's per-minute rate, log-transformed to compress its long tail."""
    return [log1p(per_minute(stat)) for stat in STAT_COLUMNS]


def started_before(cutoff: datetime) -> Column:
    """Return whether a game started before ``cutoff`` and is therefore eligible for training."""
    return col("game_start_time") < timestamp_literal(cutoff)
