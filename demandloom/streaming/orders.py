"""Hourly totals, progress against the daily goal and next-day baselines, from a stream of regional orders."""

from collections import Counter
from collections.abc import Iterator
from datetime import date
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    try_divide,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from demandloom.functions.numbers import sum_or_zero
from demandloom.operators.panels import sum_by_key
from demandloom.plans.hourly.config import DAY, DEFAULTS, HOUR, KEY, MEASURES, SERIES
from demandloom.plans.hourly.features import with_goals
from demandloom.plans.hourly.panel import map_to_series
from demandloom.streaming.sink import LiveView

BASELINE_DAYS = 7

# Dates are passed to and from Python as days since the Unix epoch.
_BASELINE_COLUMNS = {
    SERIES: "string",
    HOUR: "int",
    "day_cnt": "bigint",
    "last_ymd": "int",
    "last_cnt": "bigint",
    "mean_7": "double",
    "ewm_7": "double",
}


def _map_orders_since(orders: DataFrame, regions: DataFrame, start: date) -> DataFrame:
    return map_to_series(orders.where(col(DAY) >= start), regions)


def build_series_totals_view(
    orders: DataFrame, regions: DataFrame, start: date = DEFAULTS.start
) -> LiveView:
    """Aggregate row counts, orders and sales per day, hour and series. Parcel carry-over is not included."""
    series_orders = _map_orders_since(orders, regions, start).withColumn(
        "row_cnt", lit(1)
    )
    return LiveView(sum_by_key(series_orders, KEY, ["row_cnt", *MEASURES]), KEY, DAY)


def build_goal_progress_view(
    orders: DataFrame,
    regions: DataFrame,
    goals: DataFrame,
    start: date = DEFAULTS.start,
) -> LiveView:
    """Compute each series' running daily order total and its share of the daily goal."""
    daily_groups = _map_orders_since(orders, regions, start).groupBy(DAY, SERIES)
    totals = daily_groups.agg(
        F.max(HOUR).alias("last_hour"), sum_or_zero("ord_cnt").alias("ord_cnt")
    )
    progress = with_goals(
        totals,
        goals.where(col(DAY) >= start).withColumnRenamed("center_cd", "center_code"),
    )
    return LiveView(
        progress.withColumn("goal_share", try_divide("ord_cnt", "ar_cnt")),
        (DAY, SERIES),
        DAY,
    )


def build_hourly_baselines_view(
    orders: DataFrame, regions: DataFrame, start: date = DEFAULTS.start
) -> LiveView:
    """Compute three next-day order baselines per series and hour: last value, trailing mean and EWMA.

    A late row changes its day's total and every later smoothed value, so the state stores one sum per day. Only the
    series and hours present in a micro-batch are recomputed.
    """
    series_orders = _map_orders_since(orders, regions, start).select(
        SERIES,
        HOUR,
        unix_date(DAY).alias("day"),
        coalesce("ord_cnt", lit(0)).alias("ord_cnt"),
    )
    hourly_groups = series_orders.mapInArrow(
        _preaggregate_batches, series_orders.schema
    ).groupBy(SERIES, HOUR)
    baselines = hourly_groups.applyInPandasWithState(
        _update_baseline_state,
        outputStructType=", ".join(
            f"{name} {dtype}" for name, dtype in _BASELINE_COLUMNS.items()
        ),
        stateStructType="days array<int>, sums array<bigint>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return LiveView(
        baselines.withColumn("last_ymd", date_from_unix_date("last_ymd")),
        (SERIES, HOUR),
    )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate before the shuffle to shrink hot keys. Spark does this automatically only for built-in aggregates."""
    for batch in batches:
        sums = (
            pa.table(batch)
            .group_by([SERIES, HOUR, "day"], use_threads=False)
            .aggregate([("ord_cnt", "sum")])
        )
        yield from sums.rename_columns({"ord_cnt_sum": "ord_cnt"}).select(
            batch.schema.names
        ).to_batches()


def _update_baseline_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    daily_totals = Counter(dict(zip(*state.get)) if state.exists else {})
    for batch in batches:
        for day, order_count in zip(batch["day"].tolist(), batch["ord_cnt"].tolist()):
            daily_totals[day] += order_count
    days = sorted(daily_totals)
    sums = [daily_totals[day] for day in days]
    state.update((days, sums))

    recent = sums[-BASELINE_DAYS:]
    alpha = 2 / (BASELINE_DAYS + 1)
    ewma = reduce(
        lambda level, value: (1 - alpha) * level + alpha * value,
        sums[1:],
        float(sums[0]),
    )
    metrics = len(days), days[-1], sums[-1], sum(recent) / len(recent), ewma
    yield pd.DataFrame([(*key, *metrics)], columns=list(_BASELINE_COLUMNS))
