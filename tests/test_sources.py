"""Tests for source readers, report table writes and the shared scratch directory."""

import logging
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyarrow import csv
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from demandloom import runtime
from demandloom.plans.daily.lines import (
    daily_demand_panel,
    demand_line_rejects,
    demand_lines_clean,
)
from demandloom.plans.hourly.inputs import HourlyInputs, hourly_source_extract
from demandloom.plans.weekly.star import weekly_star_load
from demandloom.sources import schemas
from demandloom.sources.tables import (
    SPLIT_CSV_KEY,
    read_file_stream,
    read_table,
    write_tables,
)
from demandloom.streaming.lines import demand_panel
from tests.support import copy_with_modified_table, get_executed_plan, rows, settings


def test_demand_lines_csv_matches_parquet_regardless_of_header(spark, sample, tmp_path):
    lines = pq.read_table(f"{sample}/demand_lines.parquet").rename_columns(
        ["Code", "category", "x", "x", "Order"]
    )
    csv.write_csv(lines, tmp_path / "export.csv")
    assert rows(demand_lines_clean(spark, f"{tmp_path}/export.csv")) == rows(
        demand_lines_clean(spark, sample)
    )


def test_reads_multiline_quoted_fields_in_batch_and_streaming(spark, awkward, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    csv.write_csv(
        pq.read_table(f"{awkward}/demand_lines.parquet"),
        landing_dir / "demand_lines.csv",
    )
    assert rows(demand_lines_clean(spark, str(landing_dir))) == rows(
        demand_lines_clean(spark, awkward)
    )
    streamed_df = demand_panel(
        read_file_stream(spark, str(landing_dir), schemas.DEMAND_LINES, "csv")
    ).catch_up(f"{tmp_path}/out")
    assert rows(streamed_df.drop("line_cnt")) == rows(
        daily_demand_panel(spark, awkward)
    )


def test_text_inside_quoted_field_is_not_parsed_as_record(spark, tmp_path):
    order_record = 'P1,W,"C\n1",2016/1/2,7'
    note_record = 'P2,W,C,2016/1/2,"see\nP3,W,C,2016/1/2,900\n"'
    (tmp_path / "lines.csv").write_text(f"a,b,c,d,e\n{order_record}\n{note_record}\n")
    assert rows(
        demand_lines_clean(spark, f"{tmp_path}/lines.csv").select("category", "qty")
    ) == [("C\n1", 7)]


def test_csv_is_split_across_partitions_regardless_of_split_setting(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("a,b,c,d,e\n" + "P1,W,C,2016/1/2,7\n" * 500)
    for splittable in (False, True):
        with settings(
            spark,
            {SPLIT_CSV_KEY: str(splittable), "spark.sql.files.maxPartitionBytes": "2k"},
        ):
            partition_ids = (
                demand_lines_clean(spark, f"{tmp_path}/lines.csv")
                .select(spark_partition_id())
                .collect()
            )
        assert len(partition_ids) == 500 and len(set(partition_ids)) > 1


@pytest.mark.parametrize("line_end", ["\r\n", "\r"])
def test_store_csvs_match_parquet_with_header_aliases_and_alternate_line_endings(
    spark, awkward, tmp_path, line_end
):
    header_aliases = {"week_date": "Date", "store_type": "Type", "store_size": "Size"}
    for table, file_name in (
        ("dept_sales", "train"),
        ("store_weeks", "store_weeks"),
        ("stores", "stores"),
    ):
        pdf = (
            pq.read_table(f"{awkward}/{table}.parquet")
            .to_pandas(integer_object_nulls=True)
            .iloc[:, ::-1]
        )
        pdf.columns = [header_aliases.get(name, name.upper()) for name in pdf.columns]
        pdf.to_csv(tmp_path / f"{file_name}.csv", index=False, lineterminator=line_end)
    assert rows(weekly_star_load(spark, str(tmp_path))) == rows(
        weekly_star_load(spark, awkward)
    )


def test_accepts_dataframes_as_source_tables(spark, awkward):
    tables = {
        name: spark.read.parquet(f"{awkward}/{name}.parquet")
        for name in ("dept_sales", "store_weeks", "stores")
    }
    tables["stores"] = tables["stores"].selectExpr(
        "string(store) AS STORE", "store_size", "store_type", "1 AS extra"
    )
    assert rows(weekly_star_load(spark, tables)) == rows(
        weekly_star_load(spark, awkward)
    )


def test_na_is_null_in_numeric_columns_and_preserved_in_string_columns(spark, tmp_path):
    (tmp_path / "stores.csv").write_text("Store,Type,Size\n1,NA,NA\n")
    assert rows(read_table(spark, str(tmp_path), schemas.STORES)) == [(1, "NA", None)]


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stores"):
        read_table(spark, str(tmp_path), schemas.STORES)
    (tmp_path / "stores.csv").write_text("Store,Type\n1,A\n")
    with pytest.raises(ValueError, match="lacks store_size"):
        read_table(spark, str(tmp_path), schemas.STORES)


def test_rejected_lines_are_quarantined_unchanged(spark, awkward, tmp_path):
    reject_counts_df = demand_line_rejects(
        spark, awkward, output=f"{tmp_path}/quarantine"
    )
    raw_df = read_table(spark, awkward, schemas.DEMAND_LINES)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantined_df.drop("reason").exceptAll(raw_df).isEmpty()
    assert reject_counts_df.agg(F.sum("line_cnt")).first()[0] == quarantined_df.count()
    assert (
        quarantined_df.count() + demand_lines_clean(spark, awkward).count()
        == raw_df.count()
    )


def test_stored_query_date_filters_are_pushed_down(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_executed_plan(HourlyInputs(spark, sample).extract("pushes"))
    assert (
        "GreaterThanOrEqual(biz_ymd,2022-10-01), LessThanOrEqual(biz_ymd,2023-01-28)"
        in plan
    )
    assert "ReadSchema: struct<biz_ymd:date,biz_hour:int,push_cnt:double>" in plan


def test_warns_on_empty_sources_except_carryover(spark, awkward, tmp_path, caplog):
    source_dir = copy_with_modified_table(
        awkward, tmp_path / "tables", schemas.DISRUPTIONS, lambda pdf: pdf[:0]
    )
    with caplog.at_level(logging.WARNING, "demandloom"):
        summary_df = hourly_source_extract(spark, source_dir)
    assert [record.args[0] for record in caplog.records] == ["disruptions"]
    assert rows(summary_df.where("row_cnt = 0")) == [
        ("carryover", 0, None, None),
        ("disruptions", 0, None, None),
    ]


def test_report_tables_are_never_overwritten(spark, tmp_path):
    write_tables(spark, {"numbers": spark.range(3)}, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tables(spark, {"numbers": spark.range(9)}, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3


def test_output_uses_configured_root_or_falls_back_to_scratch_with_warning(
    spark, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING, "demandloom"):
        with settings(spark, {runtime.OUTPUT_DIR_KEY: str(tmp_path)}):
            assert write_tables(spark, {"numbers": spark.range(3)}).startswith(
                f"{tmp_path}/reports-"
            )
            assert (
                runtime.resolve_output_dir(spark, "forecasts", fresh=False)
                == f"{tmp_path}/forecasts"
            )
        assert not caplog.records
        assert runtime.resolve_output_dir(spark, "reports") in caplog.text


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    runtime.get_scratch_root(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {runtime.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert runtime.new_scratch_path(spark, "reports").startswith(
                f"{tmp_path}/reports-"
            )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 5000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for length, is_broadcast in ((1, True), (1000, False)):
            lookup_df = runtime.materialize_lookup(
                spark.range(10).withColumn("text", lit("x" * length))
            )
            assert (
                "BroadcastHashJoin"
                in get_executed_plan(spark.range(100).join(lookup_df, "id"))
            ) == is_broadcast
