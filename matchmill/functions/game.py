"""Game constants and metrics shared across reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, lit, stack, try_divide

from matchmill.functions.clock import hour_of_day, interval_literal

# The five team positions, as named by the game API.
LANES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
TEAM_SIZE = 5
MATCH_SIZE = 2 * TEAM_SIZE
# Shorter games were abandoned, so their stats are not representative of player performance.
FULL_GAME_MINUTES = 5

# Maps each per-minute dashboard metric to its source counter column.
RATE_COUNTERS = {"cs_min": "cs", "gold_min": "gold", "dmg_min": "damage_dealt"}


def start_hour() -> Column:
    """Return the hour of the day in which the game started."""
    return hour_of_day("game_start_time").alias("game_start_hour")


def game_end() -> Column:
    """Return the game's end timestamp, with its duration rounded to the nearest second."""
    seconds = floor(col("duration_min") * 60 + 0.5)
    return col("game_start_time") + interval_literal(seconds=1) * seconds


def per_minute(counter: str) -> Column:
    """Divide a counter by the game duration in minutes; return null if the duration is zero."""
    return try_divide(counter, "duration_min")


def explode_metric_rates(counters: Mapping[str, str]) -> Column:
    """Return a generator expression that unpivots counters into ``metric`` and per-minute ``rate`` rows."""
    stack_args = (
        arg
        for metric, counter in counters.items()
        for arg in (lit(metric), per_minute(counter))
    )
    return stack(lit(len(counters)), *stack_args).alias("metric", "rate")


def has_champion() -> Column:
    """Return whether ``champion`` is not null."""
    return col("champion").isNotNull()


def takedowns() -> Column:
    """Return a player's kills plus assists."""
    return col("kills") + col("assits")


def kda_ratio(total_takedowns: Column, total_deaths: Column) -> Column:
    """Return takedowns per death, treating zero deaths as one."""
    return total_takedowns / greatest(lit(1), total_deaths)
