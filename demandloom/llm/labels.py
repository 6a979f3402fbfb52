"""Fold assignment and sampling of labelled training data for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from demandloom.llm.tables import select_texts_with_id


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows in ``fold``, assigned by the CRC-32 of the string ``doc_id`` modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents, sampled by a hash of their ids.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).filter("label IN (0, 1)")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = select_texts_with_id(docs).join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
