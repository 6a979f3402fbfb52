"""Tests for order line models: holdout accuracy, data leakage and consistency between related jobs."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from demandloom.kernels.ensembles import ForestSettings
from demandloom.plans.daily import classical, duckdb_sql
from demandloom.plans.daily.config import DEFAULTS, KEY, SEARCH_SPACE
from demandloom.plans.daily.months import warehouse_next_month_run
from demandloom.plans.daily.products import product_month_after_next
from demandloom.sources.schemas import DEMAND_LINES
from tests.support import (
    copy_with_modified_table,
    to_sorted_pandas,
    rows,
    run_sql,
    get_sample_dir,
    write_table,
)

CUTOFF = DEFAULTS.cutoff
# Two-day backtest with small models, for tests that check integration rather than accuracy.
FAST_CONFIG = replace(
    DEFAULTS,
    backtest_end=date(2016, 12, 2),
    boosting=replace(DEFAULTS.boosting, tree_cnt=3, max_depth=3),
    forest=ForestSettings(tree_cnt=3, max_depth=3),
    search=replace(DEFAULTS.search, draws=3),
)


def make_inflation_transform(date_pattern):
    def inflate_quantities(lines):
        mask = lines.order_date.str.match(
            date_pattern, na=False
        ) & lines.order_qty.str.fullmatch("[0-9]{1,5}", na=False)
        lines.loc[mask, "order_qty"] += "0"
        return lines

    return inflate_quantities


def load_demand_panel(data_dir):
    return run_sql(data_dir, f"{duckdb_sql.DEMAND_PANEL} ORDER BY ALL").to_pandas()


def test_search_trials_are_unique_deterministic_and_within_search_space():
    trials = DEFAULTS.search.trials()
    assert trials == DEFAULTS.search.trials() and len(set(trials.values())) == 50
    assert all(
        getattr(trial, name) in values
        for trial in trials.values()
        for name, values in SEARCH_SPACE.items()
    )


@pytest.mark.parametrize(
    ("job", "forecast", "least_rows", "allowance"),
    [
        (classical.daily_arima_run, "ar_pred", 60, 2),
        (classical.daily_holt_winters_run, "es_pred", 14, 1.3),
    ],
)
def test_classical_forecasts_have_bounded_error_and_no_leakage(
    spark, sample, tmp_path, job, forecast, least_rows, allowance
):
    result = to_sorted_pandas(job(spark, sample), *KEY)
    panel = load_demand_panel(sample)
    history = panel[panel.target_date < CUTOFF].groupby("warehouse").demand
    assert list(result.train_rows) == list(result.warehouse.map(history.size()))
    assert list(result.step_no) == list(result.groupby("warehouse").cumcount() + 1)
    assert result[forecast].notna().equals(result.train_rows >= least_rows)
    scored = result.dropna()
    baseline_error = (scored.demand - scored.warehouse.map(history.mean())).abs().sum()
    assert (scored.demand - scored[forecast]).abs().sum() <= allowance * baseline_error

    inflated_result = to_sorted_pandas(
        job(
            spark,
            copy_with_modified_table(
                sample,
                tmp_path / "tables",
                DEMAND_LINES,
                make_inflation_transform("2016/12/"),
            ),
        ),
        *KEY,
    )
    assert inflated_result[forecast].equals(
        result[forecast]
    ) and not inflated_result.demand.equals(result.demand)


def test_model_comparison_unions_three_jobs_and_keeps_null_forecasts(spark, awkward):
    comparison = classical.daily_model_comparison(spark, awkward).toPandas()
    pivoted = comparison.pivot(index=list(KEY), columns="model_name", values="forecast")
    assert (
        len(comparison) == 3 * (load_demand_panel(awkward).target_date >= CUTOFF).sum()
    )
    expected_by_model = {
        "arima": classical.daily_arima_run(spark, awkward)
        .toPandas()
        .set_index(list(KEY))
        .ar_pred,
        "holt_winters": classical.daily_holt_winters_run(spark, awkward)
        .toPandas()
        .set_index(list(KEY))
        .es_pred,
        "weekday_mean": run_sql(awkward, duckdb_sql.BASELINE_BACKTEST)
        .to_pandas()
        .set_index(list(KEY))
        .pred_cnt,
    }
    for model_name, forecasts in expected_by_model.items():
        np.testing.assert_array_equal(
            pivoted[model_name], forecasts.reindex(pivoted.index)
        )


def test_lstm_beats_naive_baseline_and_reports_losses(spark, sample, tmp_path):
    result = to_sorted_pandas(
        classical.daily_lstm_run(spark, sample, output=str(tmp_path)), *KEY
    )
    panel = load_demand_panel(sample)
    scored = result.merge(
        panel.assign(previous=panel.groupby("warehouse").demand.shift())
    )
    assert len(scored) == len(result)
    assert (
        np.square(scored.lstm_pred - scored.demand).sum()
        <= 0.75 * np.square(scored.previous - scored.demand).sum()
    )

    loss_curve = to_sorted_pandas(
        classical.daily_lstm_loss_curve(spark, sample), "warehouse", "epoch_no"
    )
    pd.testing.assert_frame_equal(
        loss_curve,
        to_sorted_pandas(
            spark.read.parquet(f"{tmp_path}/losses"), "warehouse", "epoch_no"
        ),
    )
    losses = loss_curve.groupby("epoch_no").train_loss.sum()
    assert list(losses.index) == list(range(1, 51)) and losses[50] < losses[1]
    windows = run_sql(sample, duckdb_sql.SEQUENCE_WINDOWS).to_pandas()
    train_counts = (
        windows[~windows.is_test]
        .groupby("warehouse")
        .size()
        .loc[lambda counts: counts >= 10]
    )
    assert dict(loss_curve.groupby("warehouse").fit_rows.max()) == dict(
        train_counts * 9 // 10
    )
    assert (
        len(result)
        == (windows.is_test & windows.warehouse.isin(train_counts.index)).sum()
    )


def test_lstm_handles_short_and_constant_series_and_fits_warehouses_independently(
    spark, awkward, tmp_path
):
    config = replace(DEFAULTS, network=replace(DEFAULTS.network, epochs=3))
    result = to_sorted_pandas(classical.daily_lstm_run(spark, awkward, config), *KEY)
    assert np.isfinite(result.lstm_pred).all() and not {
        "OPENS-LATE",
        "CLOSES-EARLY",
    } & set(result.warehouse)

    def select_warehouse_subset(lines):
        return pd.concat(
            [
                lines[lines.warehouse == "WH-A"],
                lines[lines.warehouse == "STEADY"].drop_duplicates(),
            ]
        )

    subset_dir = copy_with_modified_table(
        awkward, tmp_path / "tables", DEMAND_LINES, select_warehouse_subset
    )
    subset_forecasts = (
        to_sorted_pandas(classical.daily_lstm_run(spark, subset_dir, config), *KEY)
        .groupby("warehouse")
        .lstm_pred.agg(list)
    )
    assert subset_forecasts["WH-A"] == list(
        result.lstm_pred[result.warehouse == "WH-A"]
    ) and subset_forecasts["STEADY"] == [5, 5, 5]


def test_product_forecasts_beat_global_mean_and_exclude_lead_time_data(
    spark, sample, tmp_path
):
    keys = ["prd_code", "warehouse"]
    result = to_sorted_pandas(product_month_after_next(spark, sample), *keys)
    lines = run_sql(sample, duckdb_sql.CLEAN_LINES).to_pandas().dropna(subset=keys)
    lines["month"] = lines.target_date.map(lambda day: day.replace(day=1))
    history = lines[lines.month < date(2016, 11, 1)]
    assert list(result.active_months) == list(history.groupby(keys).month.nunique())
    baseline_error = (result.demand - history.qty.sum() / 58 / len(result)).abs().sum()
    assert (result.pred_cnt >= 0).all() and (
        result.demand - result.pred_cnt
    ).abs().sum() <= 0.8 * baseline_error

    inflated_dir = copy_with_modified_table(
        sample,
        tmp_path / "tables",
        DEMAND_LINES,
        make_inflation_transform("2016/1[12]/"),
    )
    inflated_result = to_sorted_pandas(
        product_month_after_next(spark, inflated_dir), *keys
    )
    assert inflated_result.pred_cnt.equals(
        result.pred_cnt
    ) and not inflated_result.demand.equals(result.demand)


def test_constant_product_demand_is_forecast_exactly(spark, tmp_path):
    constant_lines = [
        ("P1", "WH-A", None, f"2016/{month}/3", "70") for month in range(3, 13)
    ]
    other_lines = [
        ("P2", "WH-A", None, "2016/5/3", "-9"),
        ("P3", "WH-A", None, "2016/11/3", "1"),
    ]
    write_table(tmp_path, DEMAND_LINES, constant_lines + other_lines)
    forecasts = to_sorted_pandas(
        product_month_after_next(spark, str(tmp_path)), "prd_code"
    )
    assert forecasts.to_numpy().tolist() == [
        ["P1", "WH-A", 8, 70, 70],
        ["P2", "WH-A", 1, 0, 0],
    ]


def test_monthly_forecasts_beat_warehouse_mean_without_leakage(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    keys = ["warehouse", "month_start"]
    result = to_sorted_pandas(
        warehouse_next_month_run(spark, data_dir, output=str(tmp_path / "out")), *keys
    )
    panel = load_demand_panel(data_dir)
    panel["month_start"] = panel.target_date.map(lambda day: day.replace(day=1))
    monthly_demand = panel.groupby(keys).demand.sum()
    assert list(result.demand) == [
        monthly_demand.get(key, 0) for key in zip(result.warehouse, result.month_start)
    ]
    prior_totals = [
        monthly_demand[warehouse][lambda series: series.index < month].sum()
        for warehouse, month in result[keys].to_numpy()
    ]
    assert (
        result.gap.abs().sum()
        <= 0.95 * (result.demand - prior_totals / result.history_months).abs().sum()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/scores").count()
        == result.warehouse.nunique()
    )

    truncated_result = to_sorted_pandas(
        warehouse_next_month_run(
            spark, data_dir, replace(DEFAULTS, last_day=date(2016, 6, 30))
        ),
        *keys,
    )
    full_preds, truncated_preds = (
        forecasts.pred_cnt[forecasts.month_start <= date(2016, 7, 1)]
        for forecasts in (result, truncated_result)
    )
    assert list(full_preds) == list(truncated_preds)


def test_monthly_history_includes_empty_months_and_closed_warehouses(spark, tmp_path):
    lines = [("P1", "STEADY", None, f"2016/{month}/3", "70") for month in range(9, 13)]
    lines += [
        ("P1", "CLOSED", None, "2016/9/3", "0"),
        ("P1", "NEW", None, "2016/12/3", "5"),
    ]
    write_table(tmp_path, DEMAND_LINES, [*lines, ("P1", None, None, "2016/9/3", "5")])
    result_df = warehouse_next_month_run(spark, str(tmp_path)).drop(
        "month_start", "gap"
    )
    assert rows(result_df) == [
        *(("CLOSED", months, 0, 0, None) for months in (1, 2, 3)),
        *(("STEADY", months, 70, 70, 1.0) for months in (1, 2, 3)),
    ]
