"""Batch and streaming readers for Parquet and CSV inputs, and the writer for report tables."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from demandloom.runtime import resolve_output_dir, run_concurrently
from demandloom.sources.catalog import Catalog
from demandloom.sources.files import exists
from demandloom.sources.schemas import TableSpec
from demandloom.sources.split_csv import read_split_csv

log = logging.getLogger(__name__)

# A directory of tables, the path of a single table, or a mapping from table name to DataFrame, such as a Catalog.
Source = str | Mapping[str, DataFrame]

SUFFIXES = (".parquet", ".csv", ".csv.gz")
# Set to true if no quoted field contains a line break. This skips the scan for record boundaries.
SPLIT_CSV_KEY = "spark.demandloom.csv.splitAtLineEnds"
# Values that CSV exports use for a missing number, date or boolean.
NULL_MARKERS = ("", "NA", "NaN")


def read_table(
    spark: SparkSession, source: Source, table: TableSpec, **csv_options: str
) -> DataFrame:
    """Read ``table`` with its declared schema.

    ``source`` is the table's ``.parquet`` or ``.csv`` path, or a directory that contains it under its name.
    Tables stored elsewhere, such as in a catalog or a database, are passed as a mapping from name to DataFrame.
    CSV files are read in parallel, even if quoted fields span lines. Only compressed files, or files read with
    ``csv_options`` for Spark's built-in reader, use a single task each.
    """
    if isinstance(source, Mapping):
        return source[table.name].select(
            *(
                col(name).cast(dtype).alias(name)
                for name, dtype in table.columns.items()
            )
        )
    path = resolve_table_path(spark, str(source), table)
    if path.endswith(".parquet"):
        return spark.read.schema(table.schema).parquet(path)
    options = _csv_options(spark)
    reader = spark.read.options(**(options | csv_options))
    raw_df = (
        reader.schema(table.schema).csv(path)
        if table.by_position
        else reader.csv(path, enforceSchema=False)
    )
    if options["multiLine"] and not csv_options:
        split_df = read_split_csv(
            spark, path, raw_df.columns, check_header=not table.by_position
        )
        raw_df = raw_df if split_df is None else split_df
    return _cast_by_header(raw_df, table)


def prune_to_date_range(
    source: Source, start_date: date | None = None, end_date: date | None = None
) -> Source:
    """Prune a catalog to the months covering a date range. Out-of-range rows may remain; other sources are unchanged."""
    return (
        source.months(start_date, end_date) if isinstance(source, Catalog) else source
    )


def are_bucketed_alike(source: Source, *tables: TableSpec) -> bool:
    """Return whether the tables are co-bucketed, so that rows with the same join key are in the same bucket."""
    return isinstance(source, Catalog) and source.are_bucketed_alike(
        *(table.name for table in tables)
    )


def _csv_options(spark: SparkSession) -> dict[str, str | bool]:
    """Return the default CSV options. Quotes are escaped by doubling, and lines may end in LF, CRLF or a bare CR."""
    splittable = spark.conf.get(SPLIT_CSV_KEY, "false").lower() == "true"
    return {"header": True, "escape": '"', "multiLine": not splittable}


def resolve_table_path(spark: SparkSession, source: str, table: TableSpec) -> str:
    """Return the path of a table, given either the path itself or its parent directory."""
    if (source := source.rstrip("/")).endswith(SUFFIXES):
        return source
    for name in (table.name, *table.other_names):
        for suffix in SUFFIXES:
            if exists(spark, path := f"{source}/{name}{suffix}"):
                return path
    raise FileNotFoundError(
        f"{source} holds no Parquet or CSV table named {table.name}"
    )


def _cast_by_header(raw_df: DataFrame, table: TableSpec) -> DataFrame:
    """Match CSV columns to the declared schema by case-insensitive header, in any order, and cast them."""
    headers = {
        table.header_aliases.get(header.lower(), header.lower()): header
        for header in raw_df.columns
    }
    if missing := [name for name in table.columns if name not in headers]:
        raise ValueError(f"the CSV header of {table.name} lacks {', '.join(missing)}")

    def cast_column(name: str, dtype: str):
        value = raw_df[headers[name]]
        return (
            value
            if dtype == "string"
            else when(~value.cast("string").isin(*NULL_MARKERS), value).cast(dtype)
        )

    return raw_df.select(
        *(cast_column(name, dtype).alias(name) for name, dtype in table.columns.items())
    )


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: TableSpec,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet or CSV files that arrive in ``input_dir``. CSV fields are mapped to columns by position."""
    options = _csv_options(spark) if file_format == "csv" else {}
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, **options
    )
    return reader.format(file_format).load(input_dir)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str | None = None
) -> str:
    """Write each table as Parquet to ``output_dir/<name>`` and return the output directory.

    Defaults to a new directory from :func:`resolve_output_dir`. Existing tables are never overwritten.
    """
    output_dir = output_dir or resolve_output_dir(spark, "reports")
    run_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{output_dir}/{name}"), tables
    )
    log.info("wrote %s to %s", ", ".join(tables), output_dir)
    return output_dir
