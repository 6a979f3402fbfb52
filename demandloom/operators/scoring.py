"""Metrics for evaluating forecasts against actuals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    median,
    try_divide,
    var_pop,
    when,
)

from demandloom.functions.numbers import is_non_constant
from demandloom.operators.joins import attach
from demandloom.operators.quantiles import exact_quantiles


def with_errors(df: DataFrame, actual: str, forecast: str) -> DataFrame:
    """Add ``gap`` (forecast minus actual) and ``accuracy`` (1 - |gap| / actual, or null if the actual is zero)."""
    error = col(forecast) - col(actual)
    return df.withColumns(
        {"gap": error, "accuracy": 1 - try_divide(F.abs(error), actual)}
    )


def r_squared(actual: str) -> Column:
    """Return the R-squared aggregate over the output of :func:`with_errors`; null if all actuals are equal.

    It is negative for forecasts worse than the mean, unlike ``regr_r2``, which is a squared correlation.
    """
    error = col("gap").cast("double")
    return when(
        is_non_constant(actual), 1 - try_divide(avg(error * error), var_pop(actual))
    )


def _score_aggregates(actual: str) -> list[Column]:
    zero_cnt = count_if(col(actual) == 0)
    return [
        count("*").alias("row_cnt"),
        zero_cnt.alias("zero_cnt"),
        r_squared(actual).alias("r2"),
    ]


def score_series(
    errors: DataFrame, series: Sequence[str], actual: str, *extra: Column
) -> DataFrame:
    """Compute ``row_cnt``, ``zero_cnt``, ``r2``, the exact ``median_accuracy`` and any ``extra`` aggregates per series.

    Intended for groups whose size is bounded by the date range. Use :func:`score_groups` for groups of many series.
    """
    return errors.groupBy(*series).agg(
        *_score_aggregates(actual), median("accuracy").alias("median_accuracy"), *extra
    )


def median_accuracy(errors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``median_accuracy`` for groups of any size."""
    return exact_quantiles(errors, by, "accuracy", {"median_accuracy": 0.5})


def score_groups(errors: DataFrame, by: Sequence[str], actual: str) -> DataFrame:
    """Compute the :func:`score_series` metrics for groups of any size, or for all rows if ``by`` is empty."""
    return attach(
        errors.groupBy(*by).agg(*_score_aggregates(actual)),
        median_accuracy(errors, by),
        by,
    )
