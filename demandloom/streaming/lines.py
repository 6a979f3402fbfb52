"""Streaming version of the daily warehouse panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from demandloom.operators.panels import to_panel
from demandloom.plans.daily.config import (
    DAY,
    DEFAULTS,
    DEMAND,
    KEY,
    WAREHOUSE,
    DailyConfig,
)
from demandloom.plans.daily.lines import clean_lines
from demandloom.streaming.sink import LiveView


def demand_panel(raw_lines: DataFrame, config: DailyConfig = DEFAULTS) -> LiveView:
    """Aggregate order line counts and demand per warehouse and day, using the batch jobs' cleaning rules."""
    lines = clean_lines(raw_lines, config).withColumns(
        {"line_cnt": lit(1), DEMAND: col("qty")}
    )
    return LiveView(
        to_panel(lines, [WAREHOUSE], DAY, ["line_cnt", DEMAND]), KEY, DAY, "year"
    )
