"""Forecasts per product and warehouse, using native Spark SQL to handle the many short, intermittent series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    month,
    try_divide,
    when,
    year,
)

from demandloom.functions.numbers import clip_lower, sum_or_zero, truncate
from demandloom.operators.joins import attach
from demandloom.operators.scoring import score_series, with_errors
from demandloom.plans.daily.baseline import with_weekday_mean
from demandloom.plans.daily.config import DAY, DEFAULTS, DEMAND, WAREHOUSE, DailyConfig
from demandloom.plans.daily.lines import daily_demand_panel
from demandloom.sources.tables import Source

PRODUCT_SERIES = ("prd_code", WAREHOUSE)
# Supply lead time exceeds one month, so the forecast for month M only uses data through month M-2.
LEAD_MONTHS = 2
# Exponential decay factor applied per month of history.
MONTHLY_DECAY = 0.9


def product_baseline_backtest(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Run and score the same-weekday walk-forward backtest per product and warehouse."""
    forecasts_df = with_weekday_mean(
        daily_demand_panel(spark, source, config, PRODUCT_SERIES),
        PRODUCT_SERIES,
        config,
    )
    errors_df = with_errors(
        forecasts_df.filter(isnotnull("pred_cnt")), DEMAND, "pred_cnt"
    )
    extra_aggs = F.sum(DEMAND).alias(DEMAND), F.sum(F.abs("gap")).alias("abs_gap")
    scores_df = score_series(errors_df, PRODUCT_SERIES, DEMAND, *extra_aggs)
    return scores_df.select(
        *PRODUCT_SERIES,
        col("row_cnt").alias("day_cnt"),
        DEMAND,
        "abs_gap",
        "median_accuracy"
    )


def product_month_after_next(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Forecast demand per product and warehouse for the cutoff month, with a two-month horizon.

    A series' level is its exponentially weighted mean monthly demand since its first order, with missing months as 0.
    Individual series are too sparse to estimate seasonality, so the level is scaled by a single pooled seasonal index.
    """
    age_months = (
        (config.cutoff.year - year(DAY)) * 12 + config.cutoff.month - month(DAY)
    )
    monthly_df = daily_demand_panel(
        spark, source, config, PRODUCT_SERIES, "month"
    ).withColumn("age", age_months)
    is_history = col("age") >= LEAD_MONTHS
    series_df = monthly_df.groupBy(*PRODUCT_SERIES).agg(
        count_if(is_history).cast("int").alias("active_months"),
        sum_or_zero(when(col("age") == 0, col(DEMAND))).alias(DEMAND),
        _smoothed_level(is_history).alias("level"),
    )
    joined_df = attach(
        series_df.filter(col("active_months") > 0),
        _seasonal_index(monthly_df, is_history),
    )
    # Round before truncating so that floating-point error (69.99999999) does not turn 70 into 69.
    pred_cnt = clip_lower(truncate(F.round(col("level") * col("seasonal_index"), 6)), 0)
    return joined_df.select(
        *PRODUCT_SERIES, "active_months", DEMAND, pred_cnt.alias("pred_cnt")
    )


def _smoothed_level(is_history: Column) -> Column:
    weighted_demand = F.sum(
        when(is_history, col(DEMAND) * MONTHLY_DECAY ** (col("age") - LEAD_MONTHS))
    )
    total_weight = (1 - MONTHLY_DECAY ** (F.max("age") - LEAD_MONTHS + 1)) / (
        1 - MONTHLY_DECAY
    )
    return try_divide(weighted_demand, total_weight)


def _seasonal_index(monthly_df: DataFrame, is_history: Column) -> DataFrame:
    """Return the target calendar month's historical mean demand divided by the overall mean, or 1 if undefined."""
    totals_df = monthly_df.groupBy("age").agg(
        F.sum(when(is_history, clip_lower(col(DEMAND), 0))).alias(DEMAND)
    )
    index = try_divide(avg(when(col("age") % 12 == 0, col(DEMAND))), avg(DEMAND))
    return totals_df.agg(coalesce(index, lit(1.0)).alias("seasonal_index"))
