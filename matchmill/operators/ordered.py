"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in a single task. Here, groups with hot keys are range-partitioned
across the cluster and split into pages instead. Each page receives the sums and maxima of the
preceding pages, plus copies of the rows just outside its boundaries, so the results exactly match
a standard window. All other groups use a standard window with no paging overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from matchmill.operators.checkpoints import materialize, materialize_with_metrics
from matchmill.operators.hot_keys import HotKeys, find_hot_keys
from matchmill.session import HOT_KEY_ROWS, get_setting

_PAGE_COL = "_page"
# Flags an overlap row copied from a neighbouring page.
_OVERLAP_COL = "_borrowed"
# Flags a row on the last page that contains it. Later pages account for it through their carried aggregates.
_LAST_PAGE_COL = "_last_page"


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def with_global_index(
    rows: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index in the given order without moving the data to a single partition."""
    ordered = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    partition_stats = ordered.groupBy("_part").agg(
        count("*").alias("size"), F.min(index_col).alias("first")
    )
    rows_before = _coalesce_zero(
        F.sum("size").over(_preceding_rows_frame(Window.orderBy("_part")))
    )
    offsets = partition_stats.select(
        "_part", (rows_before - col("first")).alias("_shift")
    )
    indexed = ordered.join(broadcast(offsets), "_part").withColumn(
        index_col, col(index_col) + col("_shift")
    )
    return indexed.drop("_part", "_shift")


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by``. These columns must be non-null and form a unique key."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._rows, metrics = materialize_with_metrics(rows, size=count("*"))
        may_have_hot_keys = metrics["size"] > get_setting(
            rows.sparkSession, HOT_KEY_ROWS
        )
        self._hot = (
            find_hot_keys(self._rows, keys) if may_have_hot_keys else HotKeys(keys)
        )

    def scan(
        self,
        *,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        trailing_counts: Mapping[str, int] | None = None,
        derive: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
        reach: int = 0,
    ) -> DataFrame:
        """Return the rows with window aggregates added, using the mapping keys as column names.

        Args:
            sums: running sums over the group's preceding rows; 0 for the first row.
            maxima: running maxima over the group's preceding rows; null for the first row.
            totals: sums over the whole group.
            trailing_counts: counts of the group's rows whose first sort column, an integer,
                is less than the current row's by at least 1 and at most the given span.
            derive: callback that adds further columns, given the rows and the group's ordered window.
            reach: maximum number of rows ``derive`` looks back or ahead, across all of its steps combined.
        """
        sums, maxima, totals, spans = (
            sums or {},
            maxima or {},
            totals or {},
            trailing_counts or {},
        )
        # Initialize each output column with the contribution from other pages, which is null except for hot keys.
        rows = self._rows.withColumns(
            {_PAGE_COL: lit(0), _OVERLAP_COL: lit(False)}
            | dict.fromkeys([*sums, *maxima, *totals, *spans], lit(None))
        )
        if self._hot:
            pages = self._with_carries(
                self._pages(self._hot_rows(spans), reach), sums, maxima, totals
            )
            rows = rows.filter(~self._hot.is_hot).unionByName(pages)

        page_window = Window.partitionBy(*self._keys, _PAGE_COL)
        window = page_window.orderBy(*self._order)

        def count_preceding(min_distance: int) -> Column:
            return count("*").over(
                page_window.orderBy(self._order[0]).rangeBetween(
                    Window.unboundedPreceding, -min_distance
                )
            )

        rows = rows.withColumns(
            {
                name: _coalesce_zero(name)
                + _coalesce_zero(F.sum(value).over(_preceding_rows_frame(window)))
                for name, value in sums.items()
            }
            | {
                name: greatest(name, F.max(value).over(_preceding_rows_frame(window)))
                for name, value in maxima.items()
            }
            | {
                name: coalesce(name, F.sum(value).over(page_window))
                for name, value in totals.items()
            }
            | {
                name: coalesce(name, count_preceding(1) - count_preceding(span + 1))
                for name, span in spans.items()
            }
        )
        if derive:
            rows = derive(rows, window)
        return rows.filter(~col(_OVERLAP_COL)).drop(_PAGE_COL, _OVERLAP_COL)

    def _hot_rows(self, spans: Mapping[str, int]) -> DataFrame:
        """Return the hot-key rows with their trailing counts, whose ranges may cover many pages.

        Each row emits a marker at both ends of its range. The trailing count is the difference
        between the cumulative row counts at the two markers.
        """
        hot_rows = with_counts = self._rows.filter(self._hot.is_hot)
        row_key = [*self._keys, *self._order]
        order_col = col(self._order[0])
        for name, span in spans.items():
            markers = array(
                *(
                    struct(
                        position.alias("_at"),
                        lit(weight).alias("_weight"),
                        lit(sign).alias("_sign"),
                    )
                    for position, weight, sign in (
                        (order_col - span, 0, -1),
                        (order_col, 0, 1),
                        (order_col, 1, 0),
                    )
                )
            )
            timeline = OrderedGroups(
                hot_rows.select(*row_key, inline(markers)),
                self._keys,
                ["_at", "_weight", "_sign", *self._order],
            )
            counts = (
                timeline.scan(sums={"_before": col("_weight")})
                .filter(col("_sign") != 0)
                .groupBy(*row_key)
                .agg(F.sum(col("_sign") * col("_before")).alias(name))
            )
            with_counts = with_counts.join(counts, row_key)
        return with_counts

    def _pages(self, hot_rows: DataFrame, reach: int) -> DataFrame:
        """Assign each row to a page and replicate it to every other page within ``reach`` rows."""

        def get_page_index(offset: int) -> Column:
            return floor((col("_position") + offset) / self._hot.piece_rows)

        return (
            with_global_index(hot_rows, [*self._keys, *self._order], "_position")
            .withColumn(
                _PAGE_COL,
                explode(sequence(get_page_index(-reach), get_page_index(reach))),
            )
            .withColumns(
                {
                    _OVERLAP_COL: col(_PAGE_COL) != get_page_index(0),
                    _LAST_PAGE_COL: col(_PAGE_COL) == get_page_index(reach),
                }
            )
            .drop("_position")
        )

    def _with_carries(
        self,
        pages: DataFrame,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
        totals: Mapping[str, Column],
    ) -> DataFrame:
        """Join each page to the sums and maxima carried over from preceding pages, and to its group's totals."""
        group_window = Window.partitionBy(*self._keys)
        preceding_pages = _preceding_rows_frame(group_window.orderBy(_PAGE_COL))
        agg_specs = (
            (sums, F.sum, preceding_pages),
            (maxima, F.max, preceding_pages),
            (totals, F.sum, group_window),
        )
        carry_specs = [
            (*column, agg_func, frame)
            for columns, agg_func, frame in agg_specs
            for column in columns.items()
        ]
        if not carry_specs:
            return pages.drop(_LAST_PAGE_COL)
        # Small enough to broadcast: one row per page and hot key, with only a few of either per shuffle partition.
        carries = (
            pages.groupBy(*self._keys, _PAGE_COL)
            .agg(
                *(
                    agg_func(when(col(_LAST_PAGE_COL), value)).alias(name)
                    for name, value, agg_func, _ in carry_specs
                )
            )
            .withColumns(
                {
                    name: agg_func(name).over(frame)
                    for name, _, agg_func, frame in carry_specs
                }
            )
        )
        return pages.drop(_LAST_PAGE_COL).join(
            broadcast(carries), [*self._keys, _PAGE_COL]
        )
