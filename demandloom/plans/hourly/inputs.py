"""Inputs for the hourly job, each extracted by a stored query in ``extracts/``."""

import logging
from functools import cached_property, reduce
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from demandloom.plans.hourly.config import DAY, DEFAULTS, HourlyConfig
from demandloom.runtime import single_row_df
from demandloom.sources import schemas
from demandloom.sources.stored_queries import run_stored_query
from demandloom.sources.tables import Source, read_table

log = logging.getLogger(__name__)


class ExtractSpec(NamedTuple):
    """A stored query's source table, its date filter column, and whether an empty result is allowed."""

    table: schemas.TableSpec
    dated_by: str = DAY
    optional: bool = False


EXTRACTS = {
    "orders": ExtractSpec(schemas.HOURLY_ORDERS),
    "disruptions": ExtractSpec(schemas.DISRUPTIONS),
    "carryover": ExtractSpec(schemas.DISRUPTIONS, optional=True),
    "uplift": ExtractSpec(schemas.PUSH_CAMPAIGNS),
    "pushes": ExtractSpec(schemas.PUSH_CAMPAIGNS),
    "goals": ExtractSpec(schemas.ORDER_GOALS),
    "holidays": ExtractSpec(schemas.HOLIDAYS),
    "promotions": ExtractSpec(schemas.PROMOTIONS, dated_by="period_to"),
    "marketing": ExtractSpec(schemas.MARKETING_DAYS),
}


class HourlyInputs:
    """Inputs for a single run. Tables are loaded lazily, when a step requests them."""

    def __init__(
        self, spark: SparkSession, source: Source, config: HourlyConfig = DEFAULTS
    ):
        self.spark = spark
        self.source = source
        self.config = config

    @cached_property
    def regions(self) -> DataFrame:
        """Lookup table mapping each region to its centre and delivery type."""
        return read_table(self.spark, self.source, schemas.REGION_MAP)

    def extract(self, name: str) -> DataFrame:
        """Return the result of the stored query ``name`` with this run's parameters."""
        table = EXTRACTS[name].table
        return run_stored_query(
            self.spark,
            files(__package__) / "extracts" / f"{name}.sql",
            {table.name: read_table(self.spark, self.source, table)},
            start_date=self.config.start,
            end_date=self.config.run_day,
            parcel_type=self.config.site.parcel_type,
        )

    def empty_sources(self) -> list[str]:
        """Return the names of required extracts that are empty. Each scan stops at its first row."""
        required = [name for name, spec in EXTRACTS.items() if not spec.optional]
        exists_flags = (
            single_row_df(self.spark)
            .select(*(self.extract(name).exists() for name in required))
            .first()
        )
        return [name for name, has_rows in zip(required, exists_flags) if not has_rows]


def hourly_source_extract(
    spark: SparkSession, source: Source, config: HourlyConfig = DEFAULTS
) -> DataFrame:
    """Return the row count and date range of each of the nine hourly extracts. Warn if a required one is empty."""
    inputs = HourlyInputs(spark, source, config)
    for name in inputs.empty_sources():
        log.warning(
            "source %s is empty between %s and %s", name, config.start, config.run_day
        )

    def summarize_extract(name: str, date_col: str) -> DataFrame:
        return inputs.extract(name).agg(
            lit(name).alias("source_name"),
            count("*").alias("row_cnt"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_extract(name, spec.dated_by) for name, spec in EXTRACTS.items()),
    )
