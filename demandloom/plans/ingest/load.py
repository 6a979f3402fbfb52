"""Lossless ingestion of the four CSV sources into the tables read by the daily and weekly jobs."""

import logging
import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit, xxhash64

from demandloom.functions.numbers import sum_or_zero
from demandloom.functions.text import parse_date
from demandloom.plans.weekly.config import WEEK
from demandloom.plans.weekly.star import JOIN_KEYS
from demandloom.runtime import run_concurrently, task_count
from demandloom.sources.catalog import MONTH, UNDATED, Catalog, TableLayout
from demandloom.sources.schemas import DEMAND_LINES, DEPT_SALES, STORE_WEEKS, STORES
from demandloom.sources.split_csv import list_files
from demandloom.sources.tables import resolve_table_path, read_table

log = logging.getLogger(__name__)

# Bucket sales by the full store-week join key, which also spreads a skewed store across all buckets.
LAYOUTS = (
    TableLayout(DEMAND_LINES, lambda: parse_date(col("order_date"))),
    TableLayout(DEPT_SALES, lambda: col(WEEK), JOIN_KEYS[STORE_WEEKS.name]),
    TableLayout(STORE_WEEKS, lambda: col(WEEK), JOIN_KEYS[STORE_WEEKS.name]),
    TableLayout(STORES),
)
# Target bytes of sales CSV per bucket. Each bucket is read by a single task.
_BUCKET_BYTES = 2**30


def ingest_sources(
    spark: SparkSession, source_dir: str, catalog: Catalog, buckets: int | None = None
) -> DataFrame:
    """Load the four tables in ``source_dir`` into the catalog and return :func:`control_totals` for it.

    All rows and values are preserved, including invalid ones. Each load overwrites the table. Tables whose source
    files are unchanged since the last load are skipped, so an interrupted job resumes with the unfinished tables.
    """
    paths = [resolve_table_path(spark, source_dir, layout.table) for layout in LAYOUTS]
    fingerprint_expr = F.sum(
        xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    ).cast("string")
    file_stats = run_concurrently(
        spark,
        lambda path: list_files(spark, path)
        .agg(sum_or_zero("length"), fingerprint_expr)
        .first(),
        paths,
    )
    bucketed_bytes = max(
        size_bytes
        for layout, (size_bytes, _) in zip(LAYOUTS, file_stats)
        if layout.bucketed_by
    )
    buckets = buckets or max(
        task_count(spark), math.ceil(bucketed_bytes / _BUCKET_BYTES)
    )

    def load_table(index: int) -> None:
        layout, (size_bytes, fingerprint) = LAYOUTS[index], file_stats[index]
        if catalog.holds(layout, buckets, fingerprint):
            log.info("%s is unchanged since its last load", layout.table.name)
        else:
            catalog.load(
                layout,
                read_table(spark, paths[index], layout.table),
                buckets,
                fingerprint,
            )
            log.info("loaded %d bytes of %s", size_bytes, layout.table.name)

    run_concurrently(spark, load_table, range(len(LAYOUTS)))
    catalog.attach()
    return control_totals(catalog)


def control_totals(catalog: Catalog) -> DataFrame:
    """Compute control totals per table and month for reconciliation with the source system.

    The totals are the row count, null count, total string length and sum of absolute values of all double columns.
    """

    def compute_table_totals(layout: TableLayout) -> DataFrame:
        columns = layout.table.columns
        df = catalog[layout.table.name]

        def sum_columns(dtype: str, metric_fn: Callable[[str], Column]) -> Column:
            return reduce(
                add,
                (
                    sum_or_zero(metric_fn(name))
                    for name in columns
                    if columns[name] == dtype
                ),
                lit(0),
            )

        month = col(MONTH) if layout.dated_by else lit(UNDATED).alias(MONTH)
        return df.groupBy(lit(layout.table.name).alias("table_name"), month).agg(
            count("*").alias("row_cnt"),
            reduce(add, (count_if(isnull(name)) for name in columns)).alias("null_cnt"),
            sum_columns("string", length).cast("long").alias("char_cnt"),
            sum_columns("double", F.abs).cast("double").alias("number_total"),
        )

    return reduce(DataFrame.union, map(compute_table_totals, LAYOUTS))
