"""End-to-end tests for CLI jobs and their output tables."""

import shutil
from datetime import date

import pytest

from demandloom.cli import main
from demandloom.plans.daily import duckdb_sql as daily_sql
from demandloom.plans.weekly import duckdb_sql as weekly_sql
from tests.support import assert_same_rows, rows, run_sql

PROFILES = {
    "line-profile": {
        "overview": daily_sql.ASSORTMENT,
        "rejects": daily_sql.LINE_REJECTS,
        "product_line_counts": daily_sql.PRODUCT_COUNTS,
        "top_categories_and_products": daily_sql.TOP_LISTS,
        "line_quantity_histogram": daily_sql.QUANTITY_HISTOGRAM,
        "line_box_stats": daily_sql.QUANTITY_BOXES,
        "seasonal_line_means": daily_sql.SEASONAL_MEANS,
        "warehouse_season_crosstab": daily_sql.SEASON_CROSSTAB,
        "monthly_warehouse_demand": daily_sql.MONTHLY_DEMAND,
        "monthly_demand_summary": daily_sql.MONTHLY_SUMMARY,
    },
    "weekly-profile": {
        "overview": weekly_sql.RAW_SALES_OVERVIEW,
        "weekly_null_counts": weekly_sql.NULL_COUNTS,
        "weekly_correlation_matrix": weekly_sql.CORRELATION_MATRIX,
        "weekly_sales_trend": weekly_sql.SALES_TREND,
        "holiday_sales_summary": weekly_sql.HOLIDAY_SUMMARY,
        "store_type_box_stats": weekly_sql.STORE_TYPE_BOXES,
        "store_size_sales": weekly_sql.STORE_SIZE_SALES,
    },
}


@pytest.mark.parametrize("job", PROFILES)
def test_profile_job_writes_all_tables(spark, awkward, tmp_path, job):
    main([job, "--input", awkward, "--output", str(tmp_path)])
    for table_name, query in PROFILES[job].items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table_name}").toArrow(),
            run_sql(awkward, query),
        )


def test_report_fails_fast_on_non_empty_output_dir(spark, tmp_path):
    (tmp_path / "scores").mkdir()
    with pytest.raises(SystemExit, match="not empty"):
        main(["weekly", "--input", "nowhere", "--output", str(tmp_path)])


def test_daily_job_applies_date_arguments(spark, awkward, tmp_path):
    date_args = [
        "--cutoff",
        "2016-06-01",
        "--backtest-end",
        "2016-06-10",
        "--last-day",
        "2016-06-10",
    ]
    main(["daily-classical", "--input", awkward, "--output", str(tmp_path), *date_args])
    date_range_df = spark.read.parquet(f"{tmp_path}/forecasts").selectExpr(
        "min(target_date)", "max(target_date)"
    )
    assert tuple(date_range_df.first()) == (date(2016, 6, 1), date(2016, 6, 10))
