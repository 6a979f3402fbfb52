"""End-to-end tests for the corpus pipeline and edge case tests for each stage."""

import struct
import zlib
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from demandloom.llm.secret_scan import find_secrets
from demandloom.llm.tables import DOCUMENTS
from demandloom.llm.tokenizing import resolve_tokenizer_path
from tests import support
from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_documents,
    load_sample_rows,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    sequences_df = corpus_pipeline.run(
        spark, support.get_sample_dir("sf0.01"), str(tmp_path)
    )
    packed_pdf = support.to_sorted_pandas(sequences_df, "doc_id", "start")
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(DOCUMENTS.columns) for df in stage_dfs)
    raw = {
        row["doc_id"]: row["text"] for row in load_sample_rows("documents", "sf0.01")
    }
    high_quality, non_toxic, deduplicated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    assert all(
        later.items() < earlier.items()
        for earlier, later in pairwise([raw, high_quality, non_toxic, deduplicated])
    )
    clean_ids = [
        row["doc_id"]
        for row in load_sample_rows("labels", "sf0.01")
        if row["quality"] and not row["toxic"]
    ]
    assert sum(doc_id in non_toxic for doc_id in clean_ids) >= 0.98 * len(clean_ids)
    assert len(set(deduplicated.values())) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    assert find_secrets(stage_dfs[-1]).where("size(spans) > 0").isEmpty()
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    ids_by_doc = {
        doc_id: [token for ids in chunks for token in ids]
        for doc_id, chunks in packed_pdf.groupby("doc_id")["ids"]
    }
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in redacted.items()
    }
    assert list(packed_pdf["ids_crc32"]) == [
        zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in packed_pdf["ids"]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample, name, stage):
    null_columns = {
        column: lit(None).cast(DOCUMENTS.columns[column])
        for column in ("lang", "source", "n_chars")
    }
    docs_df = create_documents_df(spark, build_edge_case_documents()).withColumns(
        null_columns
    )
    result_df = stage(spark, docs_df, sample)
    assert name == "packing" or result_df.columns == list(DOCUMENTS.columns)
    assert (
        set()
        < {row["doc_id"] for row in result_df.collect()}
        <= {doc_id for doc_id, _ in build_edge_case_documents()}
    )
    assert stage(spark, docs_df.limit(0), sample).collect() == []


def test_failed_run_resumes_after_completed_stages(
    spark, sample, tmp_path, monkeypatch
):
    def run_pipeline(output_name):
        return support.rows(
            corpus_pipeline.run(spark, sample, f"{tmp_path}/{output_name}").drop(
                "sequence_id"
            )
        )

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", raise_error(lit("stopped")).cast("string"))

    stages = corpus_pipeline.STAGES
    expected = run_pipeline("unbroken")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("resumed")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:3]), *stages[3:]],
    )
    assert run_pipeline("resumed") == expected
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run(
            spark, support.get_sample_dir("sf0.01"), f"{tmp_path}/resumed"
        )
