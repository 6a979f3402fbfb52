"""Exact quantiles for groups of any size, and sketch-based approximations.

Spark's ``percentile`` and ``median`` collect a group's distinct values in one task. That is fine for groups bounded
by the date range, but not for, say, all sales in regular weeks. Here no task processes a whole group:

1. Rows are aggregated to a count per distinct value.
2. Values are assigned to narrow log-scale buckets, about 2,400 per power of ten regardless of the row
   count. Cumulative bucket counts identify the buckets that contain the target ranks.
3. Only those buckets are sorted, each independently.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    percentile_approx,
    signum,
    when,
)

from demandloom.functions.history import cumulative_frame, unbounded_frame
from demandloom.operators.cleaning import drop_incomplete

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Values in the same bucket have a relative difference of at most 1 / _BAND_RESOLUTION.
_BAND_RESOLUTION = 1024
# Shifts the logarithm of the smallest double above zero, so that applying the sign keeps the buckets ordered.
_LOG_OFFSET = 746


def value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return ``by``, ``value_col`` and its frequency ``row_cnt``. Null keys and values are dropped.

    ``weight_col`` is an optional column of frequency weights.
    """
    frequency = F.sum(weight_col) if weight_col else count("*")
    return (
        drop_incomplete(df, [*by, value_col])
        .groupBy(*by, value_col)
        .agg(frequency.alias("row_cnt"))
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column for each named quantile level, skipping null keys and values.

    Level p is linearly interpolated at zero-based position p * (n - 1) of the sorted values.
    """
    return quantiles_from_counts(value_counts(df, by, value_col), by, value_col, levels)


def quantiles_from_counts(
    counts: DataFrame, by: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` from the output of :func:`value_counts`."""
    value = col(value_col).cast("double")
    bucketed = counts.withColumn("_band", _log_bucket(value))
    positions = {name: (col("_size") - 1) * level for name, level in levels.items()}

    group_window = Window.partitionBy(*by).orderBy("_band")
    buckets = bucketed.groupBy(*by, "_band").agg(F.sum("row_cnt").alias("_band_rows"))
    buckets = buckets.withColumns(
        {
            "_band_end": F.sum("_band_rows").over(cumulative_frame(group_window)),
            "_size": F.sum("_band_rows").over(unbounded_frame(group_window)),
        }
    )
    bucket_start = col("_band_end") - col("_band_rows")
    has_target_rank = reduce(
        or_,
        (
            (ceil(pos) >= bucket_start) & (floor(pos) < col("_band_end"))
            for pos in positions.values()
        ),
    )

    bucket_window = Window.partitionBy(*by, "_band").orderBy(value_col)
    ranked = bucketed.join(buckets.filter(has_target_rank), [*by, "_band"])
    ranked = ranked.withColumn(
        "_end", bucket_start + F.sum("row_cnt").over(cumulative_frame(bucket_window))
    )

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.min(when(col("_end") > rank, value)) for rank in (floor(pos), ceil(pos))
        )
        return lower + (upper - lower) * F.min(pos - floor(pos))

    return ranked.groupBy(*by).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def _log_bucket(value: Column) -> Column:
    """Return an integer log-scale bucket ID that is non-decreasing in ``value``. Zero maps to 0."""
    scale = (log(F.abs(value)) + _LOG_OFFSET) * _BAND_RESOLUTION
    return coalesce(floor(signum(value) * scale), lit(0))


def approx_quartiles(
    df: DataFrame, by: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute ``row_cnt`` and quartiles per group in a single pass, with a relative rank error of at most ``rank_error``."""
    sketch = percentile_approx(
        col(value_col).cast("double"), list(QUARTILES.values()), int(1 / rank_error)
    )
    groups = (
        drop_incomplete(df, [*by, value_col])
        .groupBy(*by)
        .agg(count("*").alias("row_cnt"), sketch.alias("_at"))
    )
    return groups.select(
        *by,
        "row_cnt",
        *(col("_at")[index].alias(name) for index, name in enumerate(QUARTILES))
    )
