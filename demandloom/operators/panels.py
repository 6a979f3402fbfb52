"""Building and transforming panels: long-format tables with one row per series and time step.

However many raw rows a series has, its panel row count is bounded by the date range. Everything downstream
of the aggregation can therefore safely process one series at a time.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from demandloom.functions.dates import period_start
from demandloom.functions.history import forward_fill, unbounded_frame
from demandloom.functions.numbers import sum_or_zero
from demandloom.operators.cleaning import drop_incomplete
from demandloom.operators.joins import attach, clear_partitioning
from demandloom.operators.quantiles import exact_quantiles
from demandloom.operators.ranking import stack_views
from demandloom.runtime import materialize_lookup, materialize


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per key, treating nulls as 0. Also supports streaming DataFrames."""
    return df.groupBy(*keys).agg(
        *(sum_or_zero(measure).alias(measure) for measure in measures)
    )


def to_panel(
    df: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    grain: str = "day",
) -> DataFrame:
    """Sum the measures per series and day, week or month. Rows with a null key are dropped; gaps are not filled."""
    keys = [*series_keys, time_col]
    return sum_by_key(
        drop_incomplete(df, keys).withColumn(
            time_col, period_start(col(time_col), grain)
        ),
        keys,
        measures,
    )


def add_matching_measures(
    panel: DataFrame, extra_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add the summed measures of ``extra_df`` to the panel row with the same key. Keys not in the panel are dropped."""
    amounts = sum_by_key(extra_df, keys, measures).select(
        *keys, struct(*measures).alias("_extra")
    )
    sums = {
        measure: col(measure) + coalesce(col("_extra")[measure], lit(0))
        for measure in measures
    }
    return (
        panel.join(amounts, list(keys), "left").withColumns(sums).select(*panel.columns)
    )


def allocate_unassigned(
    df: DataFrame,
    is_unassigned: Column,
    key_col: str,
    amount_col: str,
    shares: Mapping[str, float],
) -> DataFrame:
    """Allocate the amount of each unassigned row across the keys in ``shares``; other rows pass through."""

    def build_allocation(target_key: Column, share: float) -> Column:
        return struct(target_key.alias("receiver"), lit(float(share)).alias("share"))

    allocations = array(
        *(
            build_allocation(lit(target_key), share)
            for target_key, share in shares.items()
        )
    )
    exploded = df.withColumn(
        "_part",
        explode(
            when(is_unassigned, allocations).otherwise(
                array(build_allocation(col(key_col), 1))
            )
        ),
    )
    return exploded.withColumns(
        {
            key_col: col("_part.receiver"),
            amount_col: col(amount_col) * col("_part.share"),
        }
    ).drop("_part")


def spread_forward(
    panel: DataFrame, amount_col: str, period_window: WindowSpec
) -> DataFrame:
    """Prorate an amount booked on one row over the rest of its period.

    Null amounts are forward-filled, and every amount is then divided by the number of non-null rows
    in the period. Rows before the first amount get 0.
    """
    filled = panel.withColumn(amount_col, forward_fill(amount_col, period_window))
    prorated = try_divide(
        amount_col, count(amount_col).over(unbounded_frame(period_window))
    )
    return filled.withColumn(amount_col, coalesce(prorated, lit(0.0)))


def extend_panel(
    panel: DataFrame,
    series_keys: Sequence[str],
    date_col: str,
    slot_col: str,
    target_date: date,
    slots: Column,
) -> DataFrame:
    """Pad every series with a row for each of the ``slots`` (an array, such as hours) missing on ``target_date``.

    Added rows have null measures and ``is_added`` set to true. They are exploded from the first row of each series,
    so the panel is scanned once and stays partitioned by series.
    """
    series_window = Window.partitionBy(*series_keys).orderBy(date_col, slot_col)
    observed_slots = collect_list(
        when(col(date_col) == target_date, col(slot_col))
    ).over(unbounded_frame(series_window))
    missing_slots = when(
        row_number().over(series_window) == 1, array_except(slots, observed_slots)
    )
    exploded = panel.withColumn("_lacking", missing_slots).withColumn(
        "_slot", explode_outer(array_append("_lacking", None))
    )
    is_added = col("_slot").isNotNull()
    values = {
        name: when(~is_added, col(name))
        for name in panel.columns
        if name not in series_keys
    }
    values[date_col] = values[date_col].otherwise(lit(target_date))
    values[slot_col] = values[slot_col].otherwise(col("_slot"))
    return exploded.withColumns(values).select(
        *panel.columns, is_added.alias("is_added")
    )


def impute_by_quantile(
    df: DataFrame,
    invalid_col: str,
    by: Sequence[str],
    measures: Sequence[str],
    quantile: float,
    reference_filter: Column | None = None,
) -> DataFrame:
    """In rows where ``invalid_col`` is true, replace each measure with an exact quantile of the row's ``by`` group.

    Invalid rows are included in the quantile calculation. Quantiles are computed only for groups that need one, are
    rounded to four decimals so that 6.9999999 is not truncated to 6, and are then cast to the measure's type.
    Valid rows, the vast majority, pass through without a shuffle. If ``reference_filter`` is given, only matching rows
    contribute to the quantiles, and an invalid row whose group has no matches keeps its values.
    """
    invalid_df = materialize(df.filter(invalid_col))
    eligible_df = df if reference_filter is None else df.filter(reference_filter)
    reference_df = eligible_df.join(
        materialize_lookup(invalid_df.select(*by).distinct()), list(by), "left_semi"
    )
    reference_df = clear_partitioning(reference_df.select(*by, *measures))
    unpivoted = stack_views(
        reference_df,
        "measure",
        {name: {"value": col(name).cast("double")} for name in measures},
    )
    quantiles = exact_quantiles(
        unpivoted, [*by, "measure"], "value", {"typical": quantile}
    )
    fill_values = quantiles.groupBy(*by).agg(
        *(
            F.max(when(col("measure") == name, F.round("typical", 4))).alias(f"_{name}")
            for name in measures
        )
    )
    dtypes = dict(df.dtypes)
    imputed_df = attach(invalid_df, fill_values, by).withColumns(
        {name: coalesce(col(f"_{name}").cast(dtypes[name]), name) for name in measures}
    )
    return df.filter(~col(invalid_col).eqNullSafe(True)).union(
        imputed_df.select(*df.columns)
    )
