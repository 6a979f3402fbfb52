"""Tests that streaming results do not depend on arrival order, micro-batch boundaries or restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from demandloom.plans.daily.lines import daily_demand_panel
from demandloom.sources import schemas
from demandloom.sources.tables import read_file_stream, read_table
from demandloom.streaming import lines, orders
from tests.support import rows, settings, write_table

FIRST, SECOND, THIRD = (date(2022, 10, day) for day in (1, 2, 3))


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def regions(spark, awkward):
    return read_table(spark, awkward, schemas.REGION_MAP)


@pytest.fixture
def arriving_orders(spark, landing):
    return read_file_stream(
        spark, str(landing), schemas.HOURLY_ORDERS, files_per_batch=1
    )


def test_streaming_daily_panel_matches_batch_after_restart(
    spark, awkward, landing, tmp_path
):
    raw_table = pq.read_table(f"{awkward}/demand_lines.parquet")
    view = lines.demand_panel(
        read_file_stream(spark, str(landing), schemas.DEMAND_LINES, files_per_batch=1)
    )
    pq.write_table(raw_table[:700], landing / "a.parquet")
    pq.write_table(raw_table[700:1500], landing / "b.parquet")
    view.catch_up(f"{tmp_path}/panel")
    pq.write_table(raw_table[1500:], landing / "c.parquet")
    assert rows(view.catch_up(f"{tmp_path}/panel").drop("line_cnt")) == rows(
        daily_demand_panel(spark, awkward)
    )


def test_goal_progress_accumulates_across_micro_batches(
    spark, arriving_orders, regions, landing, tmp_path
):
    goal_rows = [
        (FIRST, "FC1", "BASIC", 30.0),
        (FIRST, "FC1", "BASIC", 10.0),
        (SECOND, "FC1", "BASIC", 0.0),
    ]
    view = orders.build_goal_progress_view(
        arriving_orders,
        regions,
        spark.createDataFrame(goal_rows, schemas.ORDER_GOALS.schema),
    )
    write_table(
        landing,
        schemas.HOURLY_ORDERS,
        [(day, 9, "R1", 10, 1.0) for day in (FIRST, SECOND, THIRD)],
        "a",
    )
    write_table(landing, schemas.HOURLY_ORDERS, [(FIRST, 3, "R2", 20, 1.0)], "b")
    assert rows(view.catch_up(f"{tmp_path}/progress")) == [
        (FIRST, "FC1_BASIC", 9, 30, 40.0, 0.75),
        (SECOND, "FC1_BASIC", 9, 10, 0.0, None),
        (THIRD, "FC1_BASIC", 9, 10, None, None),
    ]


def test_late_data_updates_baselines_by_event_date(
    arriving_orders, regions, landing, tmp_path
):
    view = orders.build_hourly_baselines_view(arriving_orders, regions)
    initial_orders = [
        (FIRST, 9, "R1", 8, 1.0),
        (THIRD, 9, "R1", 16, 1.0),
        (FIRST, 10, "R1", None, None),
    ]
    write_table(landing, schemas.HOURLY_ORDERS, initial_orders, "a")
    unchanged_row = ("FC1_BASIC", 10, 1, FIRST, 0, 0.0, 0.0)
    assert rows(view.catch_up(f"{tmp_path}/baselines")) == [
        ("FC1_BASIC", 9, 2, THIRD, 16, 12.0, 10.0),
        unchanged_row,
    ]
    write_table(
        landing,
        schemas.HOURLY_ORDERS,
        [(FIRST, 9, "R2", 8, 1.0), (SECOND, 9, "R1", 64, 1.0)],
        "b",
    )
    assert rows(view.catch_up(f"{tmp_path}/baselines")) == [
        ("FC1_BASIC", 9, 3, THIRD, 16, 32.0, 25.0),
        unchanged_row,
    ]
