"""Stored Spark SQL queries: extraction rules that analysts can read and change without touching Python."""

from collections.abc import Mapping
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession


def run_stored_query(
    spark: SparkSession,
    query_file: Traversable,
    tables: Mapping[str, DataFrame],
    **parameters: object
) -> DataFrame:
    """Run the SQL in ``query_file``, which references tables as ``{table}`` and parameters as ``:name``.

    Parameters are bound as typed values, never interpolated into the SQL, and still allow predicate pushdown.
    """
    return spark.sql(query_file.read_text(encoding="utf-8"), args=parameters, **tables)
