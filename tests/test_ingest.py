"""Tests for CSV ingestion into catalog tables, and for bucketed joins and partition pruning downstream."""

import re
from datetime import date
from pathlib import Path

import pytest

from demandloom.cli import main
from demandloom.plans.daily.config import DailyConfig
from demandloom.plans.daily.lines import demand_lines_clean
from demandloom.plans.ingest.duckdb_sql import CONTROL_TOTALS
from demandloom.plans.ingest.load import LAYOUTS, control_totals, ingest_sources
from demandloom.plans.weekly.star import weekly_star_load
from demandloom.sources import schemas
from demandloom.sources.catalog import Catalog
from demandloom.sources.tables import read_table
from tests import support
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    export_csv,
    get_executed_plan,
    rows,
    run_sql,
    settings,
    write_table,
)

TABLES = [layout.table for layout in LAYOUTS]


@pytest.fixture(scope="module")
def catalog(spark, awkward, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("ingest")
    target_catalog = Catalog(spark, f"{base_dir}/tables")
    ingest_sources(
        spark, export_csv(awkward, base_dir / "csv", TABLES), target_catalog, buckets=4
    )
    return target_catalog


def write_minimal_csv_tables(output_dir, lines):
    week = date(2012, 10, 5)
    write_table(output_dir, schemas.DEMAND_LINES, lines)
    write_table(output_dir, schemas.DEPT_SALES, [(1, 1, week, -0.1, False)])
    write_table(output_dir, schemas.STORE_WEEKS, [])
    write_table(output_dir, schemas.STORES, [(1, "", None), (2, None, 5)])
    return export_csv(str(output_dir), output_dir / "csv", TABLES)


def test_ingest_registers_tables_and_preserves_all_data(spark, awkward, catalog):
    for table in TABLES:
        ingested_df = spark.sql(
            f"SELECT {', '.join(table.columns)} FROM demand.{table.name}"
        )
        assert rows(ingested_df) == rows(read_table(spark, awkward, table))
    assert_same_rows(
        control_totals(catalog).toArrow(), run_sql(awkward, CONTROL_TOTALS)
    )


@pytest.mark.parametrize("job", [demand_lines_clean, weekly_star_load])
def test_jobs_return_same_rows_from_catalog_and_source_files(
    spark, awkward, catalog, job
):
    assert rows(job(spark, catalog)) == rows(job(spark, awkward))


@pytest.mark.parametrize("database", ["demand", "known_to_no_session"])
def test_star_join_does_not_shuffle_bucketed_tables(spark, catalog, database):
    filtered_catalog = Catalog(spark, catalog.root, database).months(
        date(2012, 9, 20), date(2012, 10, 5)
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "5k",
            "spark.sql.maxMetadataStringLength": "500",
        },
    ):
        star_df = weekly_star_load(spark, filtered_catalog)
        plan = get_executed_plan(star_df)
    assert rows(star_df.selectExpr("month(week_date) AS month").distinct()) == [
        (9,),
        (10,),
    ]
    assert (
        len(
            re.findall(
                r"Bucketed: true.*PartitionFilters: [^\]]*>= 2012-09[^\]]*<= 2012-10",
                plan,
            )
        )
        == 2
    )
    assert "SortMergeJoin" in plan
    # Only the stores table is shuffled, before it is broadcast.
    assert not re.search(r"\bExchange", plan[: plan.index("BroadcastExchange")])


def test_date_range_prunes_month_partitions(spark, tmp_path):
    order_dates = (
        "2016/1/31",
        "2016/2/1",
        " 2016-02-29 ",
        "2016/3/1",
        "0001/1/1",
        "0000/1/1",
        "2016/2/30",
        None,
    )
    target_catalog = Catalog(spark, f"{tmp_path}/tables", "ranges")
    totals_df = ingest_sources(
        spark,
        write_minimal_csv_tables(
            tmp_path, [("P", "W", "C", day, "1") for day in order_dates]
        ),
        target_catalog,
        buckets=2,
    )
    assert_same_rows(totals_df.toArrow(), run_sql(str(tmp_path), CONTROL_TOTALS))
    for path in list_parquet_files(Path(target_catalog.root)) - list_parquet_files(
        Path(target_catalog.root), "=2016-02"
    ):
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    february_config = DailyConfig(
        first_day=date(2016, 2, 2), last_day=date(2016, 2, 29)
    )
    assert rows(
        demand_lines_clean(spark, target_catalog, february_config).select("target_date")
    ) == [(date(2016, 2, 29),)]


def test_restart_and_rerun_do_not_lose_or_duplicate_rows(spark, tmp_path):
    line = ("P", "W", "C", "2016/1/2", "1")
    target_catalog = Catalog(spark, f"{tmp_path}/tables", "restarts")
    csv_dir = write_minimal_csv_tables(tmp_path, [line, line])
    with support.stopped_before_commit(after=2):
        ingest_sources(spark, csv_dir, target_catalog, buckets=2)
    assert len(target_catalog) == 2
    assert_same_rows(
        ingest_sources(spark, csv_dir, target_catalog, 2).toArrow(),
        run_sql(str(tmp_path), CONTROL_TOTALS),
    )

    files_before = list_parquet_files(Path(target_catalog.root))
    assert_same_rows(
        ingest_sources(spark, csv_dir, target_catalog, 2).toArrow(),
        run_sql(str(tmp_path), CONTROL_TOTALS),
    )
    assert list_parquet_files(Path(target_catalog.root)) == files_before

    csv_dir = write_minimal_csv_tables(tmp_path, [line] * 3)
    with support.stopped_before_commit():
        ingest_sources(spark, csv_dir, target_catalog, buckets=2)
    assert (
        spark.table("restarts.demand_lines").count()
        == target_catalog["demand_lines"].count()
        == 2
    )
    ingest_sources(spark, csv_dir, target_catalog, buckets=2)
    assert spark.table("restarts.demand_lines").count() == 3


def test_cli_ingests_and_reads_catalog_tables(spark, tmp_path):
    csv_dir = write_minimal_csv_tables(tmp_path, [("P", "W", "C", "2016/9/2", "4")])
    tables_dir = f"{tmp_path}/tables"
    main(
        [
            "ingest",
            "--input",
            csv_dir,
            "--tables",
            tables_dir,
            "--output",
            f"{tmp_path}/ingest",
        ]
    )
    totals_df = spark.read.parquet(f"{tmp_path}/ingest/control_totals")
    assert_same_rows(totals_df.toArrow(), run_sql(str(tmp_path), CONTROL_TOTALS))
    main(
        [
            "products",
            "--input",
            tables_dir,
            "--stored",
            "--output",
            f"{tmp_path}/products",
        ]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/products/forecasts").select(
            "prd_code", "warehouse"
        )
    ) == [("P", "W")]
