"""Clean raw order lines and aggregate them into demand time series."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from demandloom.functions.text import (
    empty_to_null,
    is_blank,
    parse_date,
    parse_quantity,
)
from demandloom.operators.cleaning import with_columns_no_pushdown
from demandloom.operators.panels import to_panel
from demandloom.plans.daily.config import DAY, DEFAULTS, DEMAND, WAREHOUSE, DailyConfig
from demandloom.runtime import resolve_output_dir
from demandloom.sources.schemas import DEMAND_LINES
from demandloom.sources.tables import Source, read_table, prune_to_date_range

log = logging.getLogger(__name__)

CODE_COLUMNS = ("prd_code", WAREHOUSE, "category")


def _parse_lines(raw_df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        raw_df,
        {DAY: parse_date(col("order_date")), "qty": parse_quantity(col("order_qty"))},
    )


def _is_valid(config: DailyConfig) -> Column:
    return (
        isnotnull("qty")
        & isnotnull(DAY)
        & col(DAY).between(config.first_day, config.last_day)
    )


def clean_lines(raw_df: DataFrame, config: DailyConfig = DEFAULTS) -> DataFrame:
    """Keep batch or streaming lines with a numeric quantity and a date in range. Convert empty codes to null."""
    code_cols = (empty_to_null(col(name)).alias(name) for name in CODE_COLUMNS)
    return _parse_lines(raw_df).filter(_is_valid(config)).select(*code_cols, DAY, "qty")


def get_rejected_lines(raw_df: DataFrame, config: DailyConfig = DEFAULTS) -> DataFrame:
    """Return the raw lines that :func:`clean_lines` drops, with the first failed check in ``reason``."""
    reason = (
        when(is_blank(col("order_qty")), "missing_qty")
        .when(isnull("qty"), "bad_qty")
        .when(is_blank(col("order_date")), "missing_date")
        .when(isnull(DAY), "bad_date")
        .otherwise("out_of_range")
    )
    return (
        _parse_lines(raw_df)
        .filter(~_is_valid(config))
        .select(*raw_df.columns, reason.alias("reason"))
    )


def demand_lines_clean(
    spark: SparkSession, source: Source, config: DailyConfig = DEFAULTS
) -> DataFrame:
    """Read and parse order lines, keeping those with a numeric quantity and a date in range."""
    return clean_lines(
        read_table(
            spark,
            prune_to_date_range(source, config.first_day, config.last_day),
            DEMAND_LINES,
        ),
        config,
    )


def demand_line_rejects(
    spark: SparkSession,
    source: Source,
    config: DailyConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write rejected lines to a new quarantine directory at ``output`` and return counts by warehouse and reason."""
    quarantine_path = output or resolve_output_dir(spark, "quarantine")
    rejected_df = get_rejected_lines(read_table(spark, source, DEMAND_LINES), config)
    rejected_df.write.parquet(quarantine_path)
    log.info("wrote the rejected lines to %s", quarantine_path)
    quarantined_df = (
        spark.read.schema(rejected_df.schema)
        .parquet(quarantine_path)
        .fillna("", [WAREHOUSE])
    )
    return quarantined_df.groupBy(WAREHOUSE, "reason").agg(count("*").alias("line_cnt"))


def daily_demand_panel(
    spark: SparkSession,
    source: Source,
    config: DailyConfig = DEFAULTS,
    series_keys: Sequence[str] = (WAREHOUSE,),
    grain: str = "day",
) -> DataFrame:
    """Aggregate demand per series by day, week or month. Defaults to daily demand per warehouse."""
    lines_df = demand_lines_clean(spark, source, config).withColumnRenamed(
        "qty", DEMAND
    )
    return to_panel(lines_df, series_keys, DAY, [DEMAND], grain)
