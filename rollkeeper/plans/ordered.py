"""Ordered window functions that also work for keys too large for one task.

Non-hot keys use a regular window. Each hot key is range-partitioned into slices by its sort order. The window
runs within each slice, and one summary row per slice propagates values from earlier or later slices. Both
paths return the same results, regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rollkeeper.plans.hot_keys import HotKeys
from rollkeeper.plans.scratch import materialize
from rollkeeper.plans.slices import Cuts


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    ``within_slice`` is the window function itself. ``slice_summary`` aggregates a slice to the value other slices
    need, ``across_slices`` computes each slice's carry-over value from those summaries, and ``combine`` merges
    that value into each row's local result.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(col_name: str) -> Scan:
    """Build a scan that returns a column's nearest preceding non-null value within each key."""
    return _nearest_non_null(col_name, "lag", max_by)


def next_non_null(col_name: str) -> Scan:
    """Build a scan that returns a column's nearest following non-null value within each key."""
    return _nearest_non_null(col_name, "lead", min_by)


def _nearest_non_null(
    col_name: str, window_func: str, agg_func: Callable[[str, Column], Column]
) -> Scan:
    def get_nearest_value(column: str, window: WindowSpec) -> Column:
        return expr(f"{window_func}(`{column}`) IGNORE NULLS").over(window)

    return Scan(
        within_slice=lambda window: get_nearest_value(col_name, window),
        slice_summary=lambda sort_key: agg_func(
            col_name, when(col(col_name).isNotNull(), sort_key)
        ),
        across_slices=get_nearest_value,
        combine=coalesce,
    )


def running_total(amount: Column) -> Scan:
    """Build a scan that returns the cumulative sum of ``amount`` within each key, including the current row."""
    start = Window.unboundedPreceding
    return Scan(
        within_slice=lambda window: F.sum(amount).over(window.rowsBetween(start, 0)),
        slice_summary=lambda sort_key: F.sum(amount),
        across_slices=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


@dataclass(frozen=True)
class Scanner:
    """Evaluates scans per key, either in a single window or, for hot keys, in slices of about ``slice_rows`` rows."""

    key: Sequence[str]
    slice_rows: int | None = None

    def scan(
        self, rows: DataFrame, order: Sequence[Column], **scans: Scan
    ) -> DataFrame:
        """Add one column per scan to ``rows``, evaluated in ascending ``order``.

        Any number of rows within a key may tie, but tied rows aren't guaranteed to be in each other's window.
        """
        if self.slice_rows is None:
            return _with_scans(
                rows, Window.partitionBy(*self.key).orderBy(*order), scans
            )

        # Materialize once: sampling, summaries and windows each read the input, which may come from an earlier scan.
        rows = materialize(rows, "hot-rows")
        sort_key = struct(*order)
        boundaries = Cuts.sample(rows, self.key, sort_key, self.slice_rows)
        window = Window.partitionBy(*self.key, "_slice", "_lane").orderBy(*order)
        partial_df = _with_scans(boundaries.in_lanes(rows), window, scans)
        carry_df = self._carried(boundaries.numbered(rows), sort_key, scans)
        joined_df = partial_df.join(broadcast(carry_df), [*self.key, "_slice"], "left")
        results = (
            scan.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        )
        return joined_df.select(*rows.columns, *results)

    def _carried(
        self, rows: DataFrame, sort_key: Column, scans: dict[str, Scan]
    ) -> DataFrame:
        """Compute each scan's carry-over from the key's other slices: one row per hot key plus two per boundary."""
        summaries_df = rows.groupBy(*self.key, "_slice").agg(
            *(scan.slice_summary(sort_key).alias(name) for name, scan in scans.items())
        )
        window = Window.partitionBy(*self.key).orderBy("_slice")
        carry_cols = (
            scan.across_slices(name, window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        )
        return summaries_df.select(*self.key, "_slice", *carry_cols)


def _with_scans(
    rows: DataFrame, window: WindowSpec, scans: dict[str, Scan]
) -> DataFrame:
    return rows.withColumns(
        {name: scan.within_slice(window) for name, scan in scans.items()}
    )


def apply_ordered_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame, Scanner], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func``, which must process each key independently, to non-hot and hot keys and union the results.

    Non-hot keys are repartitioned once here, so ``func`` can group or scan them by key without another
    shuffle. Hot keys are detected in ``rows``, or in the cheaper proxy table ``like`` if given.
    """
    hot_keys = HotKeys.find(rows if like is None else like, keys)
    if not hot_keys:
        return func(rows.repartition(*keys), Scanner(keys))
    non_hot_df, hot_df = hot_keys.split(rows)
    return func(non_hot_df.repartition(*keys), Scanner(keys)).union(
        func(hot_df, Scanner(keys, hot_keys.share_rows))
    )
