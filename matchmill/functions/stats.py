"""Statistics computed from counts, means and variances."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

_MAX_LOG_ODDS = 20.0


class SampleStats(NamedTuple):
    """The size, mean and sample variance of a group of values."""

    size: Column
    mean: Column
    variance: Column


def fraction_where(condition: Column | str) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy a condition."""
    flag = col(condition) if isinstance(condition, str) else condition
    return avg(flag.cast("int"))


def to_fixed_point(value: Column) -> Column:
    """Cast a value to decimal so that it can later be retracted from a sum without rounding error."""
    return value.cast("decimal(38, 15)")


def mode_sort_key(count: Column, value: Column) -> Column:
    """Build a struct sort key whose minimum is the mode. Ties are broken by ascending value, nulls last."""
    return struct(
        (-count).alias("shortfall"),
        value.isNull().alias("missing"),
        value.alias("value"),
    )


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, or exactly 0 if there are no successes."""
    rate = successes / trials
    margin = z * sqrt((rate * (1 - rate) + z * z / (4 * trials)) / trials)
    return when(successes == 0, 0.0).otherwise(
        (rate + z * z / (2 * trials) - margin) / (1 + z * z / trials)
    )


def welch_test(a: SampleStats, b: SampleStats) -> tuple[Column, Column]:
    """Return Welch's t-statistic for ``a.mean - b.mean`` and its degrees of freedom; null where undefined."""
    mean_var_a = try_divide(a.variance, a.size)
    mean_var_b = try_divide(b.variance, b.size)
    diff_variance = mean_var_a + mean_var_b
    dof_denominator = try_divide(mean_var_a**2, a.size - 1) + try_divide(
        mean_var_b**2, b.size - 1
    )
    return try_divide(a.mean - b.mean, sqrt(diff_variance)), try_divide(
        diff_variance**2, dof_denominator
    )


def two_proportion_z(
    successes_a: Column, size_a: Column, successes_b: Column, size_b: Column
) -> Column:
    """Return the pooled z-statistic for proportion ``a`` minus proportion ``b``; null where undefined."""
    pooled_rate = try_divide(successes_a + successes_b, size_a + size_b)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), size_a) + try_divide(lit(1), size_b))
    )
    return try_divide(
        try_divide(successes_a, size_a) - try_divide(successes_b, size_b),
        sqrt(variance),
    )


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function, clamping the input so that the result is strictly between 0 and 1."""
    return 1 / (
        1 + exp(-greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds)))
    )
