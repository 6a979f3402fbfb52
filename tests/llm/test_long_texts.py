"""Tests that multi-megabyte texts are processed without truncation."""

import hashlib
import struct
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from demandloom.llm import queries, recipe
from demandloom.llm.bpe import SPLIT_PATTERN, read_ranks
from demandloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import create_documents_df
from tests.support import collect_column, rows

TEXT_PREFIX = " ".join(f"wörd{number % 1009}," for number in range(250_000))
# Synthetic test value, not a real credential.
LONG_TEXT = f"{TEXT_PREFIX} AKIA{'Q7' * 9}"


def create_corpus_tables(spark, *texts):
    docs = create_documents_df(spark, enumerate(texts, start=1))
    docs = docs.selectExpr(
        "*", "'de' AS lang", "'web' AS source", "length(text) AS n_chars"
    )
    return {
        "documents": docs,
        "pages": docs.selectExpr(
            "*", "doc_id AS page_id", "source AS url", "text AS html"
        ),
    }


@pytest.fixture(scope="module")
def tables(spark):
    return create_corpus_tables(spark, LONG_TEXT)


def encode_long_text(name, eos_id):
    return [
        *Tokenizer.from_file(resolve_tokenizer_path(name))
        .encode(LONG_TEXT, add_special_tokens=False)
        .ids,
        eos_id,
    ]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_packing_and_round_trips_preserve_all_tokens(spark, tables):
    ids, segments = (
        encode_long_text("word_bpe_49k.json", 1),
        queries.packed_sequences(spark, tables).collect(),
    )
    assert sum(segment.length for segment in segments) == len(ids)
    assert all(
        segment.ids_crc32 == crc32(ids[segment.start : segment.start + segment.length])
        for segment in segments
    )
    assert queries.token_file_round_trip(spark, tables).first().ids_crc32 == crc32(
        encode_long_text("byte_bpe_50k.json", 2)
    )
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    ids = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode(LONG_TEXT)
    assert rows(queries.bpe_round_trip(spark, tables)) == [
        (1, len(ids), sha256(" ".join(map(str, ids))), sha256(LONG_TEXT))
    ]


def test_detects_trailing_secret_and_archives_full_page(spark, tables):
    assert (
        f"access:{len(TEXT_PREFIX) + 1}:{len(LONG_TEXT)}"
        in queries.secret_findings(spark, tables).first().spans
    )
    assert queries.warc_round_trip(spark, tables).first().payload_digest == sha256(
        LONG_TEXT
    )


def test_fingerprints_and_scores_use_full_text(spark, sample):
    # Synthetic insults to trigger the toxicity classifier.
    suffix = " stupid idiot moron" * 120_000
    corpus = create_corpus_tables(spark, TEXT_PREFIX, TEXT_PREFIX + suffix, suffix)
    prefix_only, combined, suffix_only = collect_column(
        queries.simhash_groups(spark, corpus), "fingerprint", "doc_id"
    )
    assert prefix_only != combined == suffix_only
    for classifier in (recipe.QUALITY_CLASSIFIER, recipe.TOXICITY_CLASSIFIER):
        scored = corpus["documents"].withColumn(
            "score", classifier.fit_score(spark, sample)
        )
        prefix_only, combined, _ = collect_column(scored, "score", "doc_id")
        assert prefix_only != combined and 0 <= combined <= 1
