"""Distributed solver for linear systems of any size. The unknowns are never collected to the driver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from matchmill.operators.checkpoints import materialize_with_metrics


def conjugate_gradients(
    equations: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-13,
) -> DataFrame:
    """Solve a symmetric positive definite system, and return each unknown's ``code`` and ``value``.

    ``equations`` has one row per ``code``, with the right-hand side (``target``) and an approximate matrix
    ``diagonal``, which is used as a Jacobi preconditioner.
    ``matvec`` maps a (``code``, ``value``) vector to rows that, summed by ``code``, give the matrix-vector product.
    Iteration stops when the residual norm, relative to the right-hand side, is at most ``tolerance``.
    """
    solution, residual, direction, product = map(
        col, ("solution", "residual", "heading", "image")
    )
    preconditioned = residual / col("diagonal")
    sq_norm_expr = coalesce(F.sum(residual * preconditioned), lit(0.0))
    state = equations.selectExpr(
        "code", "diagonal", "0D as solution", "target as residual", "0D as heading"
    )
    state, metrics = materialize_with_metrics(state, left=sq_norm_expr)
    threshold = tolerance**2 * metrics["left"]
    beta = 0.0
    while (sq_norm := metrics["left"]) > threshold:
        state = state.withColumn("heading", preconditioned + beta * direction)
        terms = state.unionByName(
            matvec(state.select("code", direction.alias("value"))),
            allowMissingColumns=True,
        )
        state_aggs = (
            F.max(column).alias(column) for column in state.drop("code").columns
        )
        state, metrics = materialize_with_metrics(
            terms.groupBy("code").agg(*state_aggs, F.sum("value").alias("image")),
            curvature=F.sum(direction * product),
        )
        step_size = sq_norm / metrics["curvature"]
        state = state.withColumns(
            {
                "solution": solution + step_size * direction,
                "residual": residual - step_size * product,
            }
        )
        state = state.drop("image")
        metrics = state.agg(sq_norm_expr.alias("left")).first()
        beta = metrics["left"] / sq_norm
    return state.select("code", solution.alias("value"))
