"""Forecast next month's demand per warehouse from its recent level and seasonality pooled across warehouses."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    lead,
    lit,
    nullifzero,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from demandloom.functions.history import preceding_frame
from demandloom.functions.numbers import clip_lower, truncate
from demandloom.operators.joins import attach
from demandloom.operators.scoring import r_squared, score_series, with_errors
from demandloom.plans.daily.config import DAY, DEFAULTS, DEMAND, WAREHOUSE, DailyConfig
from demandloom.plans.daily.lines import daily_demand_panel
from demandloom.runtime import materialize
from demandloom.sources.tables import Source, write_tables

log = logging.getLogger(__name__)

MONTH = "month_start"
# The level is a weighted mean over this many months, with weights decaying by a factor of ``MONTHLY_DECAY`` per month.
LEVEL_MONTHS = 12
MONTHLY_DECAY = 0.8


def build_monthly_panel(panel_df: DataFrame, config: DailyConfig) -> DataFrame:
    """Return monthly demand from each warehouse's first month through ``last_month``, zero-filling missing months."""
    monthly_df = panel_df.withColumnRenamed(DAY, MONTH).filter(
        col(MONTH) <= config.last_month
    )
    next_observed_month = lead(MONTH).over(Window.partitionBy(WAREHOUSE).orderBy(MONTH))
    ranges_df = monthly_df.withColumn(
        "until", coalesce(add_months(next_observed_month, -1), lit(config.last_month))
    )
    exploded_df = ranges_df.select(
        WAREHOUSE,
        DEMAND,
        posexplode(sequence(MONTH, "until", expr("INTERVAL 1 MONTH"))),
    )
    demand = when(col("pos") == 0, col(DEMAND)).otherwise(0)
    return exploded_df.select(WAREHOUSE, col("col").alias(MONTH), demand.alias(DEMAND))


def fit_seasonal_factors(monthly_df: DataFrame) -> DataFrame:
    """For each month, fit 12 month-of-year seasonal ``factors`` using only earlier months.

    Each factor is the calendar month's mean total demand divided by the overall mean, or 1 if that is zero or null.
    """
    totals_df = monthly_df.groupBy(MONTH).agg(
        F.sum(clip_lower(col(DEMAND), 0)).alias(DEMAND)
    )
    history_window = preceding_frame(Window.orderBy(MONTH))
    means = (
        avg(when(F.month(MONTH) == month, col(DEMAND))).over(history_window)
        for month in range(1, 13)
    )
    factors = (
        coalesce(
            nullifzero(try_divide(mean, avg(DEMAND).over(history_window))), lit(1.0)
        )
        for mean in means
    )
    return totals_df.select(MONTH, array(*factors).alias("factors"))


def forecast_next_month(monthly_df: DataFrame, config: DailyConfig) -> DataFrame:
    """Compute a walk-forward ``pred_cnt`` from the output of :func:`build_monthly_panel`.

    Only rows from ``first_month`` onward with prior history are forecast. The forecast is the warehouse's
    deseasonalized level times the month's seasonal factor. A warehouse with no demand in the previous month is
    assumed to be closed. The seasonal factors have one row per month, so they are small enough to broadcast.
    """
    series_window = Window.partitionBy(WAREHOUSE).orderBy(MONTH)
    lags = range(1, LEVEL_MONTHS + 1)
    history_df = monthly_df.withColumns(
        {
            "history_months": row_number().over(series_window) - 1,
            "recent": array(*(F.lag(DEMAND, lag).over(series_window) for lag in lags)),
        }
    )
    target_df = history_df.filter(
        (col(MONTH) >= config.first_month) & (col("history_months") > 0)
    )

    def seasonal_factor(lag: int) -> Column:
        return element_at("factors", F.month(add_months(MONTH, -lag)))

    weighted_demand = sum(
        MONTHLY_DECAY**lag * zeroifnull(element_at("recent", lag)) for lag in lags
    )
    weighted_factors = sum(
        when(
            col("history_months") >= lag, MONTHLY_DECAY**lag * seasonal_factor(lag)
        ).otherwise(0)
        for lag in lags
    )
    # Round before truncating so that floating-point error (69.99999999) does not turn 70 into 69.
    pred_cnt = when(col("recent")[0] == 0, 0).otherwise(
        truncate(F.round(weighted_demand / weighted_factors * seasonal_factor(0), 6))
    )
    forecasts_df = target_df.join(broadcast(fit_seasonal_factors(monthly_df)), MONTH)
    return forecasts_df.select(
        WAREHOUSE, MONTH, "history_months", DEMAND, pred_cnt.alias("pred_cnt")
    )


def warehouse_next_month_run(
    spark: SparkSession,
    source: Source,
    config: DailyConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run a walk-forward forecast of monthly demand per warehouse from ``first_month`` through ``last_month``.

    The forecasts and per-warehouse scores, along with the overall R squared, are written to ``output``.
    """
    monthly_df = materialize(
        build_monthly_panel(
            daily_demand_panel(spark, source, config, grain="month"), config
        )
    )
    forecasts_df = materialize(
        with_errors(forecast_next_month(monthly_df, config), DEMAND, "pred_cnt")
    )
    overall_r2_df = materialize(forecasts_df.agg(r_squared(DEMAND).alias("overall_r2")))
    scores_df = attach(score_series(forecasts_df, [WAREHOUSE], DEMAND), overall_r2_df)
    write_tables(spark, {"forecasts": forecasts_df, "scores": scores_df}, output)
    log.info("overall R squared of the monthly forecasts: %s", overall_r2_df.first()[0])
    return forecasts_df
