"""Load the weekly star schema: department sales joined to store-week conditions and store attributes."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from demandloom.functions.numbers import flag
from demandloom.operators.cleaning import column_means, fill_missing
from demandloom.operators.joins import audit_join, enrich
from demandloom.plans.weekly.config import KEY, SALES, STORE, WEEK
from demandloom.sources.schemas import (
    DEPT_SALES,
    MARKDOWNS,
    STORE_WEEKS,
    STORES,
    TableSpec,
)
from demandloom.sources.tables import Source, are_bucketed_alike, read_table

# Join keys for each dimension table.
JOIN_KEYS = {STORE_WEEKS.name: (STORE, WEEK, "isholiday"), STORES.name: (STORE,)}


def read_valid_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Read rows with non-negative sales. Negative and null sales are dropped, leaving gaps in the time series."""
    return read_table(spark, source, DEPT_SALES).filter(col(SALES) >= 0)


def with_side_table(sales: DataFrame, source: Source, table: TableSpec) -> DataFrame:
    """Left join a dimension table to ``sales``. The job fails if the join would duplicate sales rows."""
    dim_df = read_table(sales.sparkSession, source, table)
    bucketed = are_bucketed_alike(source, DEPT_SALES, table)
    return enrich(
        sales,
        dim_df,
        JOIN_KEYS[table.name],
        table.name,
        salted=table is STORES,
        bucketed=bucketed,
    )


def with_holiday_flag(sales: DataFrame) -> DataFrame:
    """Convert ``isholiday`` to a 0/1 flag."""
    return sales.withColumn("isholiday", flag(col("isholiday")))


def weekly_star_load(spark: SparkSession, source: Source) -> DataFrame:
    """Join valid weekly sales to store-week conditions and store attributes, keeping one row per sales row."""
    return (
        read_valid_sales(spark, source)
        .transform(with_side_table, source, STORE_WEEKS)
        .transform(with_side_table, source, STORES)
        .transform(with_holiday_flag)
    )


def weekly_join_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check the raw dimension tables for join fan-out and unmatched sales rows. Failures are reported, not raised."""
    sales = read_table(spark, source, DEPT_SALES)

    def audit_dimension(table: TableSpec) -> DataFrame:
        metrics = audit_join(
            sales, read_table(spark, source, table), JOIN_KEYS[table.name]
        )
        return metrics.select(lit(table.name).alias("side_table"), "*")

    return audit_dimension(STORE_WEEKS).unionByName(audit_dimension(STORES))


def weekly_markdown_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing markdowns with their column means and count the imputed values in each sales row."""
    sales = with_side_table(read_valid_sales(spark, source), source, STORE_WEEKS)
    non_null_count = reduce(add, (flag(isnotnull(name)) for name in MARKDOWNS))
    imputed = fill_missing(
        sales.withColumn("given_cnt", non_null_count), column_means(sales, MARKDOWNS)
    )
    return imputed.select(
        *KEY, *MARKDOWNS, (non_null_count - col("given_cnt")).alias("filled_cnt")
    )
