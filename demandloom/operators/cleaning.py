"""Handling of missing and malformed values."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from demandloom.runtime import single_row_df


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, even when used in downstream filters.

    After a plain ``withColumns``, predicate pushdown inlines the whole expression into every filter that references it.
    Spark cannot push those filters through a generator, so the values are emitted by a single-row generator.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of ``columns`` are non-null."""
    return reduce(and_, map(isnotnull, columns), lit(True))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(is_complete(columns))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that downstream reports keep their fixed entries when the input is empty."""
    return df.unionByName(single_row_df(df.sparkSession), allowMissingColumns=True)


def column_means(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return a single row with the mean of each column, or null for a column with no non-null values.

    ``weight_col`` is an optional column of frequency weights.
    """

    def weighted_mean(name: str) -> Column:
        return try_divide(
            F.sum(col(name) * col(weight_col)),
            F.sum(when(isnotnull(name), col(weight_col))),
        )

    return df.agg(
        *(
            (weighted_mean(name) if weight_col else avg(name)).alias(name)
            for name in columns
        )
    )


def fill_missing(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Impute nulls from a single-row DataFrame, such as the :func:`column_means` of the full or training data."""
    imputed = {
        name: coalesce(name, col("_fills")[name]) for name in fill_values.columns
    }
    return (
        df.withColumn("_fills", fill_values.select(struct("*")).scalar())
        .withColumns(imputed)
        .drop("_fills")
    )
