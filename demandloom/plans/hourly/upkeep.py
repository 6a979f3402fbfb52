"""Retention and compaction to keep a long-lived forecast table small and fast to read."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from demandloom.runtime import materialize
from demandloom.sources.run_table import RUN_DATE, RUN_STAMP, RunTable

log = logging.getLogger(__name__)


def maintain_forecasts(table: RunTable, today: date, keep_days: int) -> DataFrame:
    """Expire runs older than the last ``keep_days`` days (including ``today``), compact the rest and return a report.

    The report has one row per original run, with an ``expired`` flag, the ``rows_before`` and ``rows_after`` counts,
    and the forecast count and totals of actual and forecast orders over the remaining rows.
    Each step is a single commit and the operation is idempotent, so it is safe to retry after an interruption.
    Storage is reclaimed where :meth:`RunTable.free_storage` allows; ``table.unused_folders()`` lists what remains.
    """
    if keep_days < 1:
        raise ValueError(f"keep_days must be at least 1, not {keep_days}")
    retention_cutoff = today - timedelta(days=keep_days - 1)
    before_df = materialize(
        table.read().groupBy(*RUN_STAMP).agg(count("*").alias("rows_before"))
    )
    table.expire(retention_cutoff)
    compacted_dates = table.compact()
    unused_folders = table.free_storage()
    log.info(
        "expired the runs before %s and compacted %d dates",
        retention_cutoff,
        len(compacted_dates),
    )
    if unused_folders:
        log.warning(
            "%d unused folders of other jobs are left to the retention rules of %s",
            len(unused_folders),
            table.path,
        )

    after_df = (
        table.read()
        .groupBy(*RUN_STAMP)
        .agg(
            count("*").alias("rows_after"),
            count("pred_cnt").alias("forecast_rows"),
            F.sum("ord_cnt").alias("ord_total"),
            F.sum("pred_cnt").alias("pred_total"),
        )
    )
    runs_df = before_df.select(
        *RUN_STAMP, (col(RUN_DATE) < retention_cutoff).alias("expired"), "rows_before"
    )
    return materialize(runs_df.join(after_df, list(RUN_STAMP), "left").fillna(0))
