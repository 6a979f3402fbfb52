"""Window functions for lag, rolling and cumulative time series features.

The caller passes an ordered window whose partitioning selects the history to use: the same hour of earlier days,
the same weekday of earlier weeks, or the whole series. Offsets count rows, not calendar time, so missing days
are skipped. An offset that falls before the start of the partition yields null.

A group of features, such as 29 lags, is stored as one array column to keep query plans small.
Use :func:`unpack_array` to expand it into separate columns.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    try_divide,
    when,
    zip_with,
)


def lag_offsets(depth: int) -> range:
    """Return the offsets from 1 to ``depth``, inclusive."""
    if depth < 1:
        raise ValueError(f"history must reach at least one row back, not {depth}")
    return range(1, depth + 1)


def numbered_column_names(prefix: str, suffixes: Iterable[int]) -> list[str]:
    """Return column names with numeric suffixes, such as ``demand_d1``, ``demand_d2``."""
    return [f"{prefix}{suffix}" for suffix in suffixes]


def unpack_array(array_column: str, suffixes: Iterable[int]) -> list[Column]:
    """Expand an array column into one numbered column per element."""
    return [
        expr(f"`{array_column}`[{index}] AS `{name}`")
        for index, name in enumerate(numbered_column_names(array_column, suffixes))
    ]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of the whole partition. Keeping the ordering lets Spark evaluate all frames in one pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_total(column: str, window: WindowSpec) -> Column:
    """Return the cumulative sum including the current row, or null if the current value is null."""
    return when(isnotnull(column), F.sum(column).over(cumulative_frame(window)))


def period_total(column: str, window: WindowSpec) -> Column:
    """Return the sum over the whole window partition, treating nulls as 0."""
    return coalesce(F.sum(column).over(unbounded_frame(window)), lit(0))


def forward_fill(column: str, window: WindowSpec) -> Column:
    """Fill nulls with the most recent non-null value in the window partition."""
    return last(column, ignorenulls=True).over(cumulative_frame(window))


def lags(column: str, window: WindowSpec, offsets: Iterable[int]) -> Column:
    """Return an array with one lagged value per row offset."""
    value = col(column)
    return array(*(lag(value, offset).over(window) for offset in offsets))


def trailing_mean(column: str, window: WindowSpec, size: int) -> Column:
    """Return the mean of up to ``size`` preceding rows, ignoring nulls and excluding the current row."""
    return avg(column).over(window.rowsBetween(-size, -1))


def trailing_means(column: str, window: WindowSpec, sizes: Iterable[int]) -> Column:
    """Return an array with one :func:`trailing_mean` per window size."""
    return array(*(trailing_mean(column, window, size) for size in sizes))


def trailing_integer_means(
    column: str, window: WindowSpec, sizes: Sequence[int]
) -> Column:
    """Compute :func:`trailing_means` for an integer column, at a cost independent of the window sizes.

    Each mean is derived from the difference of two cumulative sums, which is exact only for integers.
    """
    cum_sum = coalesce(F.sum(column).over(preceding_frame(window)), lit(0))
    cum_count = F.count(column).over(preceding_frame(window))
    lagged_sums = array(*(lag(cum_sum, size, 0).over(window) for size in sizes))
    lagged_counts = array(*(lag(cum_count, size, 0).over(window) for size in sizes))
    return zip_with(
        lagged_sums,
        lagged_counts,
        lambda prev_sum, prev_count: try_divide(
            cum_sum - prev_sum, cum_count - prev_count
        ),
    )


def lag_pct_changes(lags_column: str, count: int) -> Column:
    """Return the relative change of each of the first ``count`` consecutive lags from the next older lag."""
    newer = F.slice(lags_column, 1, count)
    older = F.slice(lags_column, 2, count)
    return zip_with(newer, older, lambda new, old: try_divide(new - old, old))


def lag_changes(
    lags_column: str, offsets: Sequence[int], triples: Iterable[tuple[int, int, int]]
) -> Column:
    """Return an array of (lag a - lag b) / lag c for each triple (a, b, c), given an array of lags at ``offsets``."""

    def get_lag(offset: int) -> Column:
        return col(lags_column)[offsets.index(offset)]

    return array(
        *(try_divide(get_lag(a) - get_lag(b), get_lag(c)) for a, b, c in triples)
    ).cast("array<double>")


def filter_changes_by_depth(
    changes: Mapping[int, tuple[int, int, int]], depth: int
) -> dict[int, tuple[int, int, int]]:
    """Keep the numbered :func:`lag_changes` triples whose offsets do not exceed ``depth``."""
    return {
        number: triple for number, triple in changes.items() if max(triple) <= depth
    }
