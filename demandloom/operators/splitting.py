"""Splitting time series for training: walk-forward origins, folds and fixed-length sequences."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from demandloom.functions.history import unbounded_frame
from demandloom.functions.numbers import integer_divide
from demandloom.operators.ranking import with_offsets
from demandloom.runtime import materialize_lookup


def totals_by_origin(
    panel: DataFrame,
    keys: Sequence[str],
    time_col: str,
    target_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute point-in-time totals per key for each ``forecast_day`` from ``start_date`` to ``end_date``.

    Returns one row per day and key with a panel row on or before that day: ``train_rows`` and ``train_sum`` of the
    target over the earlier rows, and ``is_due``, whether the key has a row on the day itself. History before
    ``start_date`` is pre-aggregated before rows are exploded per day.
    """
    if start_date > end_date:
        raise ValueError(
            f"the first forecast day, {start_date}, lies after the last, {end_date}"
        )
    date_bucket = greatest(time_col, date_sub(lit(start_date), 1)).alias(time_col)
    buckets = panel.filter(col(time_col) <= end_date).groupBy(*keys, date_bucket)
    buckets = buckets.agg(
        count(target_col).alias("_rows"), F.sum(target_col).alias("_sum")
    )
    exploded = buckets.withColumn(
        "forecast_day",
        explode(sequence(greatest(time_col, lit(start_date)), lit(end_date))),
    )
    is_past = col(time_col) < col("forecast_day")
    return exploded.groupBy("forecast_day", *keys).agg(
        F.sum(when(is_past, col("_rows")).otherwise(0)).alias("train_rows"),
        F.sum(when(is_past, col("_sum"))).alias("train_sum"),
        bool_or(~is_past).alias("is_due"),
    )


def assign_folds(
    panel: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    num_folds: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based ``row_no``, ordered by series and time, and a zero-based ``fold_no`` within each ``by`` group.

    Folds are contiguous and differ in size by at most one row, with larger folds first. Only the per-series
    row counts are sorted globally; rows are numbered within their own series.
    """
    keys = [*by, *series_keys]
    series_offsets = materialize_lookup(
        with_offsets(panel.groupBy(*keys).count(), series_keys, col("count"), by).drop(
            "count"
        )
    )
    row_no = col("offset") + row_number().over(
        Window.partitionBy(*keys).orderBy(time_col)
    )
    numbered = panel.join(series_offsets, keys).withColumn("row_no", row_no)
    fold_no = fold_for_index(col("row_no") - 1, col("extent"), num_folds)
    return numbered.select(*panel.columns, "row_no", fold_no.alias("fold_no"))


def fold_for_index(index: Column, row_cnt: Column, num_folds: int) -> Column:
    """Return the fold for a zero-based ``index`` when ``row_cnt`` rows are split into contiguous folds, larger ones first."""
    fold_size = integer_divide(row_cnt, lit(num_folds))
    num_larger_folds = row_cnt % num_folds
    larger_fold_no = when(
        index < num_larger_folds * (fold_size + 1), integer_divide(index, fold_size + 1)
    )
    return larger_fold_no.otherwise(
        integer_divide(index - num_larger_folds, fold_size)
    ).cast("int")


def is_after_split(series_window: WindowSpec, train_fraction: float) -> Column:
    """Return whether a row follows the first floor(train_fraction * n) of its series' n rows, using exact arithmetic."""
    return row_number().over(series_window) > count("*").over(
        unbounded_frame(series_window)
    ) * Decimal(str(train_fraction))


def build_sequence_windows(
    panel: DataFrame,
    series_window: WindowSpec,
    value_col: str,
    length: int,
    output_col: str,
) -> DataFrame:
    """Add the previous ``length`` values, oldest first, as the array ``output_col``. Drop rows with too little history."""
    previous_values = collect_list(value_col).over(
        series_window.rowsBetween(-length, -1)
    )
    return panel.withColumn(output_col, previous_values).filter(
        size(output_col) == length
    )
