"""Match volume and concurrency over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    convert_timezone,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stack,
    weekday,
)

from matchmill.functions.clock import (
    date_of,
    epoch_hours,
    hour_of_day,
    interval_literal,
    from_epoch_hours,
)
from matchmill.functions.game import game_end
from matchmill.functions.stats import fraction_where
from matchmill.operators.ordered import OrderedGroups
from matchmill.plans.marts.groupings import aggregate_by_match
from matchmill.plans.marts.matches import load_matches

TIME_ZONES = ("UTC", "Europe/London", "Europe/Berlin")


def build_heatmap(
    matches: DataFrame, time_zones: Sequence[str] = TIME_ZONES
) -> DataFrame:
    """Compute match count, mean duration and surrender rate for all 168 hours of the week in each time zone.

    Monday is weekday 1.
    """
    time_zone = explode(lit(list(time_zones))).alias("time_zone")
    local_time = convert_timezone(lit("UTC"), col("time_zone"), "game_start_time")
    cell_key = (
        "time_zone",
        (weekday(date_of(local_time)) + 1).alias("weekday"),
        hour_of_day(local_time).alias("local_hour"),
    )
    localized_matches = (
        aggregate_by_match(matches)
        .select("*", time_zone)
        .select(*cell_key, "duration_min", "surrender")
    )
    week_hours = matches.sparkSession.range(7 * 24, numPartitions=1)
    grid = week_hours.select(
        time_zone,
        (floor(col("id") / 24) + 1).alias("weekday"),
        (col("id") % 24).alias("local_hour"),
    )
    return (
        localized_matches.unionByName(grid, allowMissingColumns=True)
        .groupBy(*grid.columns)
        .agg(
            count("duration_min").alias("matches"),
            avg("duration_min").alias("avg_game_length"),
            fraction_where("surrender").alias("surrender_rate"),
        )
    )


def compute_concurrency(matches: DataFrame) -> DataFrame:
    """Compute matches started, matches running and peak concurrency for each clock hour.

    Matches are split at hour boundaries so that the sweep line can process each hour independently.
    """
    start = col("game_start_time")
    end = col("end")
    segment_start = greatest(start, from_epoch_hours("hour"))
    segment_end = least(end, from_epoch_hours(col("hour") + 1))
    deltas = (
        aggregate_by_match(matches)
        .withColumn("end", game_end())
        .filter(start < end)
        .withColumn(
            "hour",
            explode(
                sequence(
                    epoch_hours(start),
                    epoch_hours(end - interval_literal(microseconds=1)),
                )
            ),
        )
        .select(
            "hour",
            start,
            stack(lit(2), segment_start, lit(1), segment_end, lit(-1)).alias(
                "instant", "change"
            ),
        )
        .groupBy("hour", "instant")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("entered"),
            count_if(col("instant") == start).alias("started"),
        )
    )
    return (
        OrderedGroups(deltas, ["hour"], ["instant"])
        .scan(sums={"running": col("change")})
        .groupBy("hour")
        .agg(
            from_epoch_hours("hour").alias("hour_start"),
            F.sum("started").alias("matches_started"),
            F.sum("entered").alias("matches_running"),
            F.max(col("running") + col("change")).alias("peak_matches"),
        )
        .drop("hour")
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match volume and quality by weekday and hour, in UTC and in players' local time."""
    return build_heatmap(load_matches(spark, data_dir, by_match=True))


def concurrent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of running matches and the peak concurrency for each clock hour."""
    return compute_concurrency(load_matches(spark, data_dir, by_match=True))
