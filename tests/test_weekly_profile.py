"""Tests that the weekly profile, built from pre-aggregated data, matches row-level reference queries."""

import random

import pytest
from demandloom.plans.weekly import duckdb_sql, tallies
from demandloom.plans.weekly.profile import weekly_profile_report
from demandloom.sources import schemas
from tests.support import assert_same_rows, run_sql, write_table

REFERENCE_QUERIES = {
    "weekly_null_counts": duckdb_sql.NULL_COUNTS,
    "weekly_correlation_matrix": duckdb_sql.CORRELATION_MATRIX,
    "weekly_sales_trend": duckdb_sql.SALES_TREND,
    "holiday_sales_summary": duckdb_sql.HOLIDAY_SUMMARY,
    "store_type_box_stats": duckdb_sql.STORE_TYPE_BOXES,
    "store_size_sales": duckdb_sql.STORE_SIZE_SALES,
}


@pytest.fixture
def empty(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    for table in (schemas.DEPT_SALES, schemas.STORE_WEEKS, schemas.STORES):
        write_table(source_dir, table, [])
    return str(source_dir)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_report_tables_match_reference_queries(spark, request, tmp_path, tables):
    source_dir = request.getfixturevalue(tables)
    overview_df = weekly_profile_report(spark, source_dir, str(tmp_path))
    assert_same_rows(
        overview_df.toArrow(), run_sql(source_dir, duckdb_sql.RAW_SALES_OVERVIEW)
    )
    assert {path.name for path in tmp_path.iterdir()} == set(REFERENCE_QUERIES)
    for name, query in REFERENCE_QUERIES.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)).toArrow(),
            run_sql(source_dir, query),
        )


def test_aggregation_by_amount_prunes_unused_columns(spark, sample):
    plan = (
        tallies.by_amount(spark, sample)._jdf.queryExecution().executedPlan().toString()
    )
    assert "struct<store:bigint,weekly_sales:double,isholiday:boolean>" in plan
