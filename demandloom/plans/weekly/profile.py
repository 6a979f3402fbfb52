"""Weekly sales profiling: completeness, trends, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from demandloom.functions.dates import day_name, month_start
from demandloom.functions.numbers import truncate
from demandloom.operators.cleaning import column_means, drop_incomplete, fill_missing
from demandloom.operators.correlation import (
    correlation_matrix,
    correlation_matrix_of_groups,
)
from demandloom.operators.joins import attach, join_lookup
from demandloom.operators.panels import sum_by_key
from demandloom.operators.profiling import (
    box_stats,
    box_stats_of_counts,
    describe,
    describe_counts,
    null_counts,
)
from demandloom.operators.quantiles import approx_quartiles
from demandloom.operators.ranking import stack_views
from demandloom.plans.weekly.config import SALES, SERIES, STORE, WEEK
from demandloom.plans.weekly.star import (
    read_valid_sales,
    weekly_star_load,
    with_holiday_flag,
)
from demandloom.plans.weekly.tallies import SALES_ROW_COLUMNS, SalesTallies
from demandloom.runtime import materialize, run_concurrently
from demandloom.sources.schemas import (
    DEPT_SALES,
    MARKDOWNS,
    STORE_CONDITIONS,
    STORE_WEEKS,
    STORES,
)
from demandloom.sources.tables import Source, read_table, write_tables

NUMERIC_COLUMNS = (*SERIES, SALES, "isholiday", *STORE_CONDITIONS, "store_size")

_SALES_STAT_ALIASES = {stat: f"{stat}_sales" for stat in ("mean", "sd", "min", "max")}


def _join_sales_to_stores(spark: SparkSession, source: Source) -> DataFrame:
    return join_lookup(
        read_valid_sales(spark, source),
        read_table(spark, source, STORES),
        STORE,
        "inner",
    )


def _build_sales_trend(weekly_totals: DataFrame) -> DataFrame:
    week = col(WEEK)
    grains = {
        "week": {"period_date": week, "day_name": day_name(week)},
        "month": {"period_date": month_start(week), "day_name": lit(None)},
    }
    return sum_by_key(
        stack_views(weekly_totals, "grain", grains),
        ["grain", "period_date", "day_name"],
        ["row_cnt", "total_sales"],
    )


def _format_sales_box_stats(stats: DataFrame) -> DataFrame:
    return stats.withColumn("mean", truncate(col("mean"))).withColumnsRenamed(
        _SALES_STAT_ALIASES
    )


def weekly_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each column of the joined weekly table."""
    return null_counts(weekly_star_load(spark, source))


def weekly_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate chain-wide sales and row counts by week and by month. Weekly rows include the weekday name."""
    totals = count("*").alias("row_cnt"), F.sum(SALES).alias("total_sales")
    return _build_sales_trend(
        read_valid_sales(spark, source).groupBy(WEEK).agg(*totals)
    )


def holiday_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize weekly department sales for holiday and non-holiday weeks, with exact quartiles."""
    sales = with_holiday_flag(read_valid_sales(spark, source))
    return describe(sales, ["isholiday"], SALES).withColumnsRenamed(_SALES_STAT_ALIASES)


def store_type_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and exact box plot statistics of weekly department sales for each store type."""
    return _format_sales_box_stats(
        box_stats(_join_sales_to_stores(spark, source), ["store_type"], SALES)
    )


def store_size_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's size with the row count, min, mean and max of its weekly department sales."""
    sizes = drop_incomplete(read_table(spark, source, STORES), ["store_size"]).select(
        STORE, "store_size"
    )
    sales_by_store = read_valid_sales(spark, source).groupBy(STORE)
    agg_exprs = (
        F.min(SALES).alias("min_sales"),
        avg(SALES).alias("mean_sales"),
        F.max(SALES).alias("max_sales"),
    )
    return sizes.join(
        sales_by_store.agg(count("*").alias("row_cnt"), *agg_exprs), STORE
    )


def weekly_correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise Pearson correlations of the joined weekly table's numeric columns, with markdowns imputed."""
    joined = weekly_star_load(spark, source)
    return correlation_matrix(
        fill_missing(joined, column_means(joined, MARKDOWNS)), NUMERIC_COLUMNS
    )


def approx_sales_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate sales quartiles per store type and holiday flag in a single pass."""
    sales = with_holiday_flag(_join_sales_to_stores(spark, source))
    return approx_quartiles(sales, ["store_type", "isholiday"], SALES)


def _build_store_week_tables(store_weeks: DataFrame) -> dict[str, DataFrame]:
    """Build the profile tables derived from the store-week aggregates."""
    row_count = col("row_cnt")
    columns = dict.fromkeys(
        name for table in (DEPT_SALES, STORE_WEEKS, STORES) for name in table.columns
    )
    group_means = store_weeks.withColumnsRenamed(
        {f"mean_{name}": name for name in SALES_ROW_COLUMNS}
    ).select(*columns, row_count)
    imputed = fill_missing(store_weeks, column_means(store_weeks, MARKDOWNS, "row_cnt"))
    sales_by_store = drop_incomplete(store_weeks, ["store_size"]).groupBy(
        STORE, "store_size"
    )
    return {
        "weekly_correlation_matrix": correlation_matrix_of_groups(
            imputed, NUMERIC_COLUMNS, SALES_ROW_COLUMNS
        ),
        "weekly_null_counts": null_counts(group_means, "row_cnt"),
        "weekly_sales_trend": _build_sales_trend(
            store_weeks.select(WEEK, row_count, "total_sales")
        ),
        "store_size_sales": sales_by_store.agg(
            F.sum(row_count).alias("row_cnt"),
            F.min(f"min_{SALES}").alias("min_sales"),
            (F.sum("total_sales") / F.sum(row_count)).alias("mean_sales"),
            F.max(f"max_{SALES}").alias("max_sales"),
        ),
    }


def _build_amount_tables(amount_counts: DataFrame) -> dict[str, DataFrame]:
    """Build the profile tables derived from the row counts per sales amount."""
    valid = amount_counts.filter(col(SALES) >= 0)
    return {
        "holiday_sales_summary": describe_counts(
            valid, ["isholiday"], SALES
        ).withColumnsRenamed(_SALES_STAT_ALIASES),
        "store_type_box_stats": _format_sales_box_stats(
            box_stats_of_counts(valid, ["store_type"], SALES)
        ),
    }


def _build_overview(aggregates: SalesTallies) -> DataFrame:
    stats = describe_counts(aggregates.amounts, [], SALES).withColumnsRenamed(
        {"row_cnt": "sales_cnt", **_SALES_STAT_ALIASES}
    )
    overview = attach(stats, aggregates.extent)
    count_columns = "row_cnt", "store_cnt", "dept_cnt", "sales_cnt", "kept_cnt"
    return overview.select(*count_columns, *overview.drop(*count_columns).columns)


def weekly_profile_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all weekly profile tables to ``output`` and return a single-row summary of the raw sales.

    Sales are pre-aggregated into a shared :class:`SalesTallies`, from which every table is derived.
    """
    aggregates = SalesTallies.of(spark, source)

    def write_profile_tables() -> None:
        write_tables(
            spark,
            _build_amount_tables(aggregates.amounts)
            | _build_store_week_tables(aggregates.store_weeks),
            output,
        )

    _, overview = run_concurrently(
        spark,
        lambda step: step(),
        (write_profile_tables, lambda: materialize(_build_overview(aggregates))),
    )
    return overview
