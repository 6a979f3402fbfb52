"""Corpus table schemas and the column helpers shared by operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, make_valid_utf8

from demandloom.runtime import repartition_for_compute
from demandloom.sources.schemas import TableSpec
from demandloom.sources.tables import Source, read_table

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
EMBEDDINGS = TableSpec("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})


def read_corpus(spark: SparkSession, source: Source, table: TableSpec) -> DataFrame:
    """Read a table for per-row processing.

    Single-file input may have only one row group, so it is repartitioned across all cores.
    """
    df = read_table(spark, source, table)
    return (
        repartition_for_compute(df, df.columns[:1]) if len(df.inputFiles()) == 1 else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long"), sanitize_text()).filter(
        col("doc_id").isNotNull()
    )


def is_finite_vector(column: str) -> Column:
    """Return whether an array is non-null and contains no null, NaN or infinite components."""
    return coalesce(
        forall(column, lambda component: F.abs(component) < float("inf")), lit(False)
    )
