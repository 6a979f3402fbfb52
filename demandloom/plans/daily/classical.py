"""Per-warehouse time-series models: ARIMA, Holt-Winters and LSTM."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, posexplode

from demandloom.functions.history import unbounded_frame
from demandloom.functions.numbers import inverse_min_max_scale, min_max_scale
from demandloom.models.per_series import (
    Extrapolator,
    arima_model,
    extrapolate,
    holt_winters_model,
    train_networks,
)
from demandloom.operators.scoring import with_errors
from demandloom.operators.splitting import is_after_split, build_sequence_windows
from demandloom.plans.daily.baseline import with_weekday_mean
from demandloom.plans.daily.config import (
    DAY,
    DEFAULTS,
    DEMAND,
    KEY,
    WAREHOUSE,
    DailyConfig,
)
from demandloom.plans.daily.lines import daily_demand_panel
from demandloom.runtime import materialize
from demandloom.sources.tables import Source, write_tables


def _forecast_from_cutoff(
    panel_df: DataFrame, config: DailyConfig, output_col: str, model: Extrapolator
) -> DataFrame:
    return extrapolate(
        panel_df, [WAREHOUSE], DAY, DEMAND, config.cutoff, {output_col: model}
    ).filter(col("train_rows") > 0)


def daily_arima_run(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Forecast daily demand per warehouse with ARIMA, starting at the cutoff."""
    panel_df = daily_demand_panel(spark, source, config)
    return _forecast_from_cutoff(
        panel_df, config, "ar_pred", arima_model(config.arima_order)
    )


def daily_holt_winters_run(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Fit Holt-Winters smoothing parameters per warehouse and forecast daily demand, starting at the cutoff."""
    panel_df = daily_demand_panel(spark, source, config)
    return _forecast_from_cutoff(
        panel_df, config, "es_pred", holt_winters_model(config.season_rows)
    )


def daily_model_comparison(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return ARIMA, Holt-Winters and same-weekday forecasts with actual demand, in long format for plotting."""
    models = {
        "arima": arima_model(config.arima_order),
        "holt_winters": holt_winters_model(config.season_rows),
    }
    panel_df = with_weekday_mean(
        daily_demand_panel(spark, source, config), [WAREHOUSE], config
    )
    panel_df = panel_df.withColumnRenamed("pred_cnt", "weekday_mean")
    wide_df = extrapolate(panel_df, [WAREHOUSE], DAY, DEMAND, config.cutoff, models)
    long_df = wide_df.unpivot(
        [*KEY, DEMAND], [*models, "weekday_mean"], "model_name", "forecast"
    )
    return with_errors(
        long_df.select(*KEY, "model_name", DEMAND, "forecast"), DEMAND, "forecast"
    )


def build_scaled_sequences(panel_df: DataFrame, config: DailyConfig) -> DataFrame:
    """Min-max scale pre-cutoff demand per warehouse and build a sequence for each day with a full lookback window."""
    series_window = Window.partitionBy(WAREHOUSE).orderBy(DAY)
    unbounded_window = unbounded_frame(series_window)
    bounds = {
        "demand_min": F.min(DEMAND).over(unbounded_window),
        "demand_max": F.max(DEMAND).over(unbounded_window),
    }
    history_df = panel_df.filter(col(DAY) < config.cutoff).withColumns(bounds)
    scaled_df = history_df.withColumn(
        "next_value", min_max_scale(col(DEMAND), *map(col, bounds))
    )
    sequences_df = build_sequence_windows(
        scaled_df, series_window, "next_value", config.sequence_rows, "inputs"
    )
    is_test = is_after_split(series_window, config.train_share)
    return sequences_df.select(
        *KEY, DEMAND, "inputs", "next_value", is_test.alias("is_test"), *bounds
    )


def daily_sequence_windows(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return input sequences and next-step targets, scaled to [0, 1] per warehouse, with a train/test flag."""
    return build_scaled_sequences(
        daily_demand_panel(spark, source, config), config
    ).drop(DEMAND)


def _train_warehouse_networks(
    spark: SparkSession, source: Source, config: DailyConfig
) -> DataFrame:
    sequences_df = build_scaled_sequences(
        daily_demand_panel(spark, source, config), config
    )
    return train_networks(sequences_df, [WAREHOUSE], DAY, config.network)


def _build_loss_curve(networks_df: DataFrame) -> DataFrame:
    epochs_df = networks_df.select("*", posexplode("epochs").alias("index", "losses"))
    return epochs_df.select(
        WAREHOUSE,
        (col("index") + 1).alias("epoch_no"),
        "fit_rows",
        "val_rows",
        "losses.*",
    )


def daily_lstm_loss_curve(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return the training and validation loss per epoch for each warehouse's LSTM."""
    return _build_loss_curve(_train_warehouse_networks(spark, source, config))


def daily_lstm_run(
    spark: SparkSession,
    source: Source,
    config: DailyConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Train an LSTM per warehouse and return one-step-ahead forecasts for the test set.

    The forecasts and per-epoch losses are written to ``output``.
    """
    networks_df = materialize(
        _train_warehouse_networks(spark, source, config).hint("rebalance")
    )
    demand_min = col("demand_min")
    demand_max = col("demand_max")
    forecasts_df = networks_df.select(WAREHOUSE, inline("forecasts")).select(
        *KEY,
        DEMAND,
        inverse_min_max_scale(col("output"), demand_min, demand_max).alias("lstm_pred")
    )
    write_tables(
        spark,
        {"forecasts": forecasts_df, "losses": _build_loss_curve(networks_df)},
        output,
    )
    return forecasts_df
