"""Pre-aggregated sales from which all weekly profile tables are derived.

Each aggregate takes one pruned scan with partial aggregation, so individual sales rows are never materialized or
joined to the store-week table.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from demandloom.operators.correlation import group_figures
from demandloom.plans.weekly.config import SALES, STORE
from demandloom.plans.weekly.star import (
    JOIN_KEYS,
    read_valid_sales,
    with_holiday_flag,
    with_side_table,
)
from demandloom.runtime import materialize, run_concurrently
from demandloom.sources.schemas import DEPT_SALES, STORE_WEEKS, STORES
from demandloom.sources.tables import Source, read_table

# Columns that vary between sales rows within a store-week.
SALES_ROW_COLUMNS = ("dept", SALES)


def by_store_week(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate valid sales per store-week (``row_cnt``, ``total_sales``, group stats) and join both dimensions."""
    agg_exprs = group_figures({name: col(name) for name in SALES_ROW_COLUMNS})
    return (
        read_valid_sales(spark, source)
        .groupBy(*JOIN_KEYS[STORE_WEEKS.name])
        .agg(count("*").alias("row_cnt"), F.sum(SALES).alias("total_sales"), *agg_exprs)
        .transform(with_side_table, source, STORE_WEEKS)
        .transform(with_side_table, source, STORES)
        .transform(with_holiday_flag)
    )


def by_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per holiday flag, store type (possibly null) and sales amount, including negative and null amounts."""
    sales = with_side_table(
        read_table(spark, source, DEPT_SALES).select(STORE, "isholiday", SALES),
        source,
        STORES,
    )
    return (
        with_holiday_flag(sales)
        .groupBy("isholiday", "store_type", SALES)
        .agg(count("*").alias("row_cnt"))
    )


def extent(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of raw sales counts: ``row_cnt``, ``store_cnt``, ``dept_cnt`` and ``kept_cnt`` (valid rows)."""
    return read_table(spark, source, DEPT_SALES).agg(
        count("*").alias("row_cnt"),
        count_distinct(STORE).alias("store_cnt"),
        count_distinct("dept").alias("dept_cnt"),
        count_if(col(SALES) >= 0).alias("kept_cnt"),
    )


class SalesTallies(NamedTuple):
    """The materialized results of :func:`by_store_week`, :func:`by_amount` and :func:`extent`."""

    store_weeks: DataFrame
    amounts: DataFrame
    extent: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> "SalesTallies":
        """Materialize all three aggregates concurrently."""
        builders = by_store_week, by_amount, extent
        return cls(
            *run_concurrently(
                spark, lambda builder: materialize(builder(spark, source)), builders
            )
        )
