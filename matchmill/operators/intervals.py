"""Point-in-interval joins that use an equi-join on day bins to avoid a nested loop join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from matchmill.functions.clock import epoch_days, timestamp_literal
from matchmill.operators.checkpoints import materialize_with_metrics
from matchmill.operators.joins import adaptive_join

_DAY_COL = "_day"


def interval_join(
    rows: DataFrame, intervals: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Inner-join each row to the intervals that share its join key and contain its ``time_col`` value.

    Intervals are half-open: [``valid_from``, ``valid_to``). Each is exploded into one row
    per day it touches, so intervals should span days rather than years.
    """
    daily_intervals = intervals.withColumn(
        _DAY_COL, explode(sequence(epoch_days("valid_from"), epoch_days("valid_to")))
    )
    return (
        adaptive_join(
            rows.withColumn(_DAY_COL, epoch_days(time_col)),
            daily_intervals,
            [*on, _DAY_COL],
        )
        .filter(
            (col(time_col) >= col("valid_from")) & (col(time_col) < col("valid_to"))
        )
        .drop(_DAY_COL, "valid_from", "valid_to")
    )


def with_latest_run(
    rows: DataFrame, time_col: str, run_times: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the latest run time at or before each row's ``time_col``, or null if there is none.

    ``run_times`` has one column, with one distinct value per ingest run. Only this small lookup
    table is sorted in a single task; the rows are matched to it with an as-of join.
    """
    run_starts, day_range = materialize_with_metrics(
        run_times.toDF(output_col).distinct(),
        first=F.min(epoch_days(output_col)),
        last=F.max(epoch_days(output_col)),
    )
    if day_range["first"] is None:
        return rows.withColumn(output_col, timestamp_literal(None))
    first_day = lit(day_range["first"])
    last_day = lit(day_range["last"])
    start, end = col(output_col), col("_end")
    days = sequence(
        coalesce(epoch_days(start), first_day), coalesce(epoch_days(end), last_day)
    )
    run_intervals = (
        run_starts.union(
            rows.sparkSession.range(1, numPartitions=1).select(timestamp_literal(None))
        )
        .withColumn(
            "_end", lead(output_col).over(Window.orderBy(start.asc_nulls_first()))
        )
        .withColumn(_DAY_COL, explode(days))
    )
    return (
        adaptive_join(
            rows.withColumn(
                _DAY_COL, greatest(first_day, least(last_day, epoch_days(time_col)))
            ),
            run_intervals,
            [_DAY_COL],
        )
        .filter(
            (start.isNull() | (start <= col(time_col)))
            & (end.isNull() | (col(time_col) < end))
        )
        .drop(_DAY_COL, "_end")
    )
