"""Profile order lines by product, warehouse, date and order size.

Every table is computed from a DataFrame with two additive measures, ``line_cnt`` and ``demand``. That input
(``counts_df``) can be the clean lines or any rollup of them. The full report therefore pre-aggregates the lines
into two small rollups and derives all of its tables from those.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    lit,
    percentile,
    stddev_samp,
    when,
    year,
)

from demandloom.functions.dates import DAY_NAMES, month_start
from demandloom.functions.numbers import flag, sum_or_zero, truncate, integer_divide
from demandloom.operators.cleaning import drop_incomplete, append_null_row
from demandloom.operators.panels import sum_by_key
from demandloom.operators.profiling import (
    HISTOGRAM_BINS,
    box_stats,
    histogram,
    with_empty_bins,
)
from demandloom.operators.quantiles import QUARTILES, approx_quartiles
from demandloom.operators.ranking import stack_views, top_k
from demandloom.plans.daily.config import DAY, DEFAULTS, DEMAND, WAREHOUSE, DailyConfig
from demandloom.plans.daily.lines import CODE_COLUMNS, demand_lines_clean
from demandloom.runtime import materialize, run_concurrently
from demandloom.sources.tables import Source, write_tables

TOP_N = 10
MONTHS = range(1, 13)
# HyperLogLog sketches with 2^14 registers have a standard error below 1% and are nearly exact at low cardinality.
SKETCH_PRECISION = 14


def aggregate_lines(
    spark: SparkSession, source: Source, config: DailyConfig
) -> DataFrame:
    """Return the clean lines with their month, weekday and the additive measures ``line_cnt`` and ``demand``."""
    return demand_lines_clean(spark, source, config).withColumns(
        {
            "month_start": month_start(col(DAY)),
            "weekday_no": F.weekday(DAY),
            "line_cnt": lit(1),
            DEMAND: col("qty"),
        }
    )


def roll_up_counts(
    counts_df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Sum line counts and demand by ``group_cols``."""
    return sum_by_key(counts_df, group_cols, ["line_cnt", DEMAND])


def _month_no() -> Column:
    return F.month("month_start").alias("month_no")


def summarize_assortment(counts_df: DataFrame) -> DataFrame:
    """Summarize lines, demand and distinct categories and products per warehouse, with a grand total under ``""``."""
    warehouse_and_total = explode(array_compact(array(WAREHOUSE, lit(""))))
    products_df = append_null_row(roll_up_counts(counts_df, CODE_COLUMNS)).withColumn(
        WAREHOUSE, warehouse_and_total
    )
    return products_df.groupBy(WAREHOUSE).agg(
        sum_or_zero("line_cnt").alias("line_cnt"),
        sum_or_zero(DEMAND).alias(DEMAND),
        count_distinct("category").alias("category_cnt"),
        count_distinct("prd_code").alias("product_cnt"),
    )


def count_product_lines(counts_df: DataFrame) -> DataFrame:
    """Sum line counts and demand per category and product."""
    keys = ["category", "prd_code"]
    return roll_up_counts(drop_incomplete(counts_df, keys), keys)


def build_top_lists(counts_df: DataFrame) -> DataFrame:
    """Rank the top categories by product count and by demand, and the top products by demand."""
    category = col("category")
    product = col("prd_code")
    demand = col(DEMAND)
    views = {
        "category_by_products": {"code": category, "amount": flag(product.isNotNull())},
        "category_by_demand": {"code": category, "amount": demand},
        "product_by_demand": {"code": product, "amount": demand},
    }
    stacked_df = stack_views(
        roll_up_counts(counts_df, [category, product]), "list_name", views
    ).where(isnotnull("code"))
    totals_df = sum_by_key(stacked_df, ["list_name", "code"], ["amount"])
    top_df = top_k(totals_df, ["list_name"], [desc("amount"), "code"], TOP_N)
    return top_df.select("list_name", "rank_no", "code", "amount")


def build_quantity_histogram(counts_df: DataFrame, large_order_qty: int) -> DataFrame:
    """Bin order sizes below ``large_order_qty`` into equal-width bins per warehouse, including empty bins."""
    regular_orders_df = counts_df.where(col("qty") < large_order_qty)
    nonempty_bins_df = histogram(
        regular_orders_df,
        [WAREHOUSE],
        "qty",
        HISTOGRAM_BINS,
        range_by=[WAREHOUSE],
        weight="line_cnt",
    )
    bins_df = with_empty_bins(nonempty_bins_df, [WAREHOUSE], HISTOGRAM_BINS)
    return bins_df.withColumnsRenamed(
        {"low": "qty_min", "high": "qty_max", "row_cnt": "line_cnt"}
    )


def compute_quantity_box_stats(counts_df: DataFrame, large_order_qty: int) -> DataFrame:
    """Compute order size box plot statistics by warehouse and weekday (with and without large orders) and by month."""
    warehouse = col(WAREHOUSE)
    weekday = col("weekday_no")
    qty = col("qty")
    views = {
        "weekday": {WAREHOUSE: warehouse, "season_no": weekday, "qty": qty},
        "weekday_small": {
            WAREHOUSE: warehouse,
            "season_no": weekday,
            "qty": when(qty < large_order_qty, qty),
        },
        "month": {WAREHOUSE: lit(""), "season_no": _month_no(), "qty": qty},
    }
    stats_df = box_stats(
        stack_views(counts_df, "view_name", views),
        ["view_name", WAREHOUSE, "season_no"],
        "qty",
        weight="line_cnt",
    )
    return stats_df.drop("mean").withColumnRenamed("row_cnt", "line_cnt")


def compute_seasonal_means(counts_df: DataFrame) -> DataFrame:
    """Compute mean order size by weekday and by month of the year."""
    views = {
        "weekday": {"season_no": col("weekday_no")},
        "month": {"season_no": _month_no()},
    }
    totals_df = roll_up_counts(
        stack_views(counts_df, "season", views), ["season", "season_no"]
    )
    return totals_df.select(
        "season",
        "season_no",
        "line_cnt",
        (col(DEMAND) / col("line_cnt")).alias("mean_qty"),
    )


def build_season_crosstab(counts_df: DataFrame) -> DataFrame:
    """Pivot warehouse demand by month, and truncated mean order size by month and weekday. Empty cells are null."""
    totals_df = roll_up_counts(
        drop_incomplete(counts_df, [WAREHOUSE]), [WAREHOUSE, _month_no(), "weekday_no"]
    )
    month_conditions = {f"m{month}": col("month_no") == month for month in MONTHS}
    weekday_conditions = {
        name.lower(): col("weekday_no") == weekday
        for weekday, name in enumerate(DAY_NAMES)
    }

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    return totals_df.groupBy(WAREHOUSE).agg(
        *(
            sum_if(DEMAND, condition).alias(f"sum_{name}")
            for name, condition in month_conditions.items()
        ),
        *(
            integer_divide(
                sum_if(DEMAND, condition), sum_if("line_cnt", condition)
            ).alias(f"mean_{name}")
            for name, condition in (month_conditions | weekday_conditions).items()
        ),
    )


def compute_monthly_demand(counts_df: DataFrame) -> DataFrame:
    """Sum demand per warehouse and calendar month."""
    return sum_by_key(
        drop_incomplete(counts_df, [WAREHOUSE]), [WAREHOUSE, "month_start"], [DEMAND]
    )


def summarize_monthly_demand(counts_df: DataFrame) -> DataFrame:
    """Compute monthly demand statistics per warehouse, truncated to integers. Groups stay small: one row per month."""
    aggs = {
        "month_cnt": count("*"),
        "mean_demand": integer_divide(F.sum(DEMAND), count("*")),
        # Round before truncating: floating-point error can put an integer standard deviation just below its true value.
        "sd_demand": F.round(stddev_samp(DEMAND), 7),
        "min_demand": F.min(DEMAND),
        **{name: percentile(DEMAND, quantile) for name, quantile in QUARTILES.items()},
        "max_demand": F.max(DEMAND),
    }
    by_warehouse = compute_monthly_demand(counts_df).groupBy(WAREHOUSE)
    return by_warehouse.agg(
        *(truncate(expr).alias(name) for name, expr in aggs.items())
    )


def product_line_counts(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return the order line count and total demand per category and product."""
    return count_product_lines(aggregate_lines(spark, source, config))


def top_categories_and_products(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return the top ten categories by product count and by demand, and the top ten products by demand."""
    return build_top_lists(aggregate_lines(spark, source, config))


def line_quantity_histogram(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return a histogram of order sizes per warehouse, excluding large orders."""
    return build_quantity_histogram(
        aggregate_lines(spark, source, config), config.large_order
    )


def line_box_stats(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return exact box plot statistics of order size by warehouse and weekday, and by month."""
    return compute_quantity_box_stats(
        aggregate_lines(spark, source, config), config.large_order
    )


def seasonal_line_means(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return mean order size by weekday and by month, across all years."""
    return compute_seasonal_means(aggregate_lines(spark, source, config))


def warehouse_season_crosstab(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return each warehouse's total demand by month, and its mean order size by month and by weekday."""
    return build_season_crosstab(aggregate_lines(spark, source, config))


def monthly_warehouse_demand(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return monthly demand per warehouse."""
    return compute_monthly_demand(aggregate_lines(spark, source, config))


def monthly_demand_crosstab(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Pivot warehouse demand to one column per month in the date range (e.g. ``m2016_12``). Empty months are null."""
    month_labels = (
        pd.period_range(config.first_day, config.last_day, freq="M")
        .strftime("m%Y_%m")
        .tolist()
    )
    monthly_df = compute_monthly_demand(
        aggregate_lines(spark, source, config)
    ).withColumn("month", format_string("m%04d_%02d", year("month_start"), _month_no()))
    return monthly_df.groupBy(WAREHOUSE).pivot("month", month_labels).sum(DEMAND)


def monthly_demand_summary(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Return the mean, standard deviation, min, max and quartiles of each warehouse's monthly demand."""
    return summarize_monthly_demand(aggregate_lines(spark, source, config))


def approx_line_quartiles(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Estimate order size quartiles per warehouse and weekday in a single pass."""
    quartiles_df = approx_quartiles(
        aggregate_lines(spark, source, config), [WAREHOUSE, "weekday_no"], "qty"
    )
    return quartiles_df.withColumnRenamed("row_cnt", "line_cnt")


def approx_distinct_products(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Estimate distinct product and category counts per warehouse and month using HyperLogLog sketches."""

    def estimate_distinct(column: str) -> Column:
        # Union the sketch with itself: a merged sketch's estimate depends only on the set of values, not their order.
        sketch = hll_sketch_agg(column, SKETCH_PRECISION)
        return hll_sketch_estimate(hll_union(sketch, sketch))

    by_warehouse_month = drop_incomplete(
        aggregate_lines(spark, source, config), [WAREHOUSE]
    ).groupBy(WAREHOUSE, "month_start")
    return by_warehouse_month.agg(
        sum_or_zero("line_cnt").alias("line_cnt"),
        estimate_distinct("prd_code").alias("product_cnt"),
        estimate_distinct("category").alias("category_cnt"),
    )


def line_profile_report(
    spark: SparkSession,
    source: Source,
    config: DailyConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write all order line profile tables to ``output`` and return the assortment summary per warehouse."""
    lines_df = aggregate_lines(spark, source, config)
    groupings = CODE_COLUMNS, (WAREHOUSE, "month_start", "weekday_no", "qty")
    product_counts_df, qty_counts_df = run_concurrently(
        spark, materialize, (roll_up_counts(lines_df, keys) for keys in groupings)
    )
    tables = {
        "product_line_counts": count_product_lines(product_counts_df),
        "top_categories_and_products": build_top_lists(product_counts_df),
        "line_quantity_histogram": build_quantity_histogram(
            qty_counts_df, config.large_order
        ),
        "line_box_stats": compute_quantity_box_stats(qty_counts_df, config.large_order),
        "seasonal_line_means": compute_seasonal_means(qty_counts_df),
        "warehouse_season_crosstab": build_season_crosstab(qty_counts_df),
        "monthly_warehouse_demand": compute_monthly_demand(qty_counts_df),
        "monthly_demand_summary": summarize_monthly_demand(qty_counts_df),
    }
    write_tables(spark, tables, output)
    return summarize_assortment(product_counts_df)
