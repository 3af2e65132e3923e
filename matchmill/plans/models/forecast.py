"""Forecast hourly match volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    try_divide,
    unix_date,
)

from matchmill.functions.clock import epoch_hours, from_epoch_hours
from matchmill.operators.checkpoints import materialize
from matchmill.plans.marts.groupings import aggregate_by_match
from matchmill.plans.marts.matches import load_matches


def forecast_volume(
    matches: DataFrame,
    first_day: date,
    horizon_days: int = 14,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` match counts over ``horizon_days``, trained only on earlier days.

    The forecast is the weekday's exponentially weighted mean volume times the hour's share of daily volume.
    A day without matches is treated as missing data rather than zero volume, so it doesn't lower the mean.
    """
    hour = col("hour")
    day = floor(hour / 24)
    cutoff_day = unix_date(lit(first_day))
    by_hour = aggregate_by_match(matches).groupBy(
        epoch_hours("game_start_time").alias("hour")
    )
    hourly_counts = materialize(by_hour.agg(count("*").alias("actual")))
    history = hourly_counts.filter(day < cutoff_day)
    daily_counts = history.groupBy(day.alias("day")).agg(
        F.sum("actual").alias("matches")
    )
    age_days = daily_counts.agg(F.max("day")).scalar() - col("day")
    daily_counts = daily_counts.withColumn(
        "weight", F.pow(0.5, age_days / half_life_days)
    )

    def compute_weighted_mean() -> Column:
        return try_divide(F.sum(col("weight") * col("matches")), F.sum("weight"))

    weekday_means = daily_counts.groupBy(pmod("day", 7).alias("weekday")).agg(
        compute_weighted_mean().alias("level")
    )
    hourly_profile = history.groupBy(pmod(hour, 24).alias("hour_of_day")).agg(
        F.sum("actual").alias("in_hour")
    )
    day_total = coalesce("level", daily_counts.agg(compute_weighted_mean()).scalar())
    hour_share = col("in_hour") / history.agg(F.sum("actual")).scalar()
    return (
        matches.sparkSession.range(horizon_days * 24, numPartitions=1)
        .select((cutoff_day * 24 + col("id")).alias("hour"))
        .withColumns({"weekday": pmod(day, 7), "hour_of_day": pmod(hour, 24)})
        .join(hourly_counts, "hour", "left")
        .join(weekday_means, "weekday", "left")
        .join(hourly_profile, "hour_of_day", "left")
        .select(
            from_epoch_hours(hour).alias("hour_start"),
            "actual",
            (day_total * hour_share).alias("forecast"),
        )
        .fillna(0)
    )


def match_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 4, 1)
) -> DataFrame:
    """Forecast how many matches will start in each hour over a two-week horizon."""
    return forecast_volume(load_matches(spark, data_dir, by_match=True), first_day)
