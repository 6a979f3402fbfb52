"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage reads the output of the previous one. The classifiers are fitted on the labelled corpus in ``sf_dir``, so a
document's score does not depend on the other documents in the batch.

Every stage processes texts without truncation, ignores and drops columns outside the documents schema, and
returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from demandloom.llm import recipe
from demandloom.llm.secret_scan import redact_secrets
from demandloom.llm.simhash import drop_near_duplicates
from demandloom.llm.tables import DOCUMENTS, read_corpus
from demandloom.runtime import resolve_output_dir
from demandloom.session import build_session
from demandloom.sources.files import (
    exists,
    write_text_if_absent,
    qualify_path,
    read_text,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts, dropping extra columns.

    Every row, including duplicates, is scored on its full text; null counts as empty. Empty input gives empty output.
    """
    return _select_document_columns(docs).filter(
        recipe.QUALITY_CLASSIFIER.fit_score(spark, sf_dir)
        >= recipe.QUALITY_CLASSIFIER.threshold
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out the documents that the toxicity classifier flags, dropping extra columns.

    Every row, including duplicates, is scored on its full text; null counts as empty. Empty input gives empty output.
    """
    return _select_document_columns(docs).filter(
        recipe.TOXICITY_CLASSIFIER.fit_score(spark, sf_dir)
        < recipe.TOXICITY_CLASSIFIER.threshold
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates by full text, keeping the smallest id in each group and dropping extra columns.

    Blank texts form one group, and rows with a null id are dropped. Empty input gives empty output.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each row's full text and recompute ``n_chars``, dropping extra columns.

    Rows without secrets, including those with null text, are unchanged. Empty input gives empty output.
    """
    redacted_df = redact_secrets(
        _select_document_columns(docs).withColumn("text_hash", xxhash64("text"))
    )
    n_chars = when(xxhash64("text") == col("text_hash"), col("n_chars")).otherwise(
        length("text")
    )
    return _select_document_columns(redacted_df.withColumn("n_chars", n_chars))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ``ids``. Only document ids and full texts are read.

    A blank text yields just the end token, rows with a null id are dropped, and duplicate rows are each packed.
    Empty input gives empty output.
    """
    return recipe.pack_training_sequences(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under its stage name in ``output``.

    If ``output`` holds an interrupted run on the same input, resume after the last completed stage.
    """
    output_dir = output or resolve_output_dir(spark, "corpus")
    input_path = qualify_path(spark, sf_dir)
    if not exists(spark, f"{output_dir}/_input"):
        write_text_if_absent(spark, f"{output_dir}/_input", input_path)
    if (recorded_input_path := read_text(spark, f"{output_dir}/_input")) != input_path:
        raise ValueError(
            f"{output_dir} holds a run on {recorded_input_path}, not on {input_path}"
        )
    docs = read_corpus(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        if not exists(
            spark, path := _resolve_stage_folder(spark, f"{output_dir}/{name}")
        ):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _resolve_stage_folder(spark: SparkSession, first: str) -> str:
    """Return the stage's completed output path, or the next unused attempt path. Partial output is left untouched."""
    attempt_paths = chain(
        [first], (f"{first}-attempt-{attempt}" for attempt in count(2))
    )
    return next(
        path
        for path in attempt_paths
        if exists(spark, f"{path}/_SUCCESS") or not exists(spark, path)
    )


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENTS.columns)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for every stage's result; a stopped run goes on there",
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
