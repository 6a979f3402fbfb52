"""Tests for tokenization, byte-pair encoding, packing and token files against the tokenizer libraries."""

import hashlib
import re
import struct
import subprocess
import sys
import zlib
from itertools import accumulate, groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.errors import AnalysisException, PythonException
from tokenizers import AddedToken, Tokenizer, normalizers

from demandloom.llm import queries
from demandloom.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    read_ranks,
    expand_split_patterns,
)
from demandloom.llm.elias_fano import EliasFano
from demandloom.llm.packing import pack_documents
from demandloom.llm.token_files import (
    Shard,
    read_token_files,
    list_token_shards,
    write_token_files,
)
from demandloom.llm.tokenizing import LibraryEncoder, WordCache, resolve_tokenizer_path
from demandloom.sources.files import open_file
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    build_edge_case_documents,
    load_sample_rows,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　aZ9.,'!é́àΣ語",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def create_local_encoder(tokenizer: Tokenizer) -> LibraryEncoder:
    return LibraryEncoder(
        SimpleNamespace(value=tokenizer.to_str()), SimpleNamespace(value={}), True
    )


def encode_documents_in_order(name: str, end_id: int) -> list[tuple[int, list[int]]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rows = sorted(
        (doc_id, text or "")
        for doc_id, text in build_edge_case_documents()
        if doc_id is not None
    )
    return [
        (doc_id, [*reference_token_ids(tokenizer, text), end_id])
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = create_local_encoder(tokenizer)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encoder(pa.array(texts)).to_pylist() == [
            reference_token_ids(tokenizer, text) for text in texts
        ]

    assert_matches_reference()
    assert encoder.memory.value["by_words"]


def test_full_word_cache_returns_correct_ids_despite_collisions():
    cache, cache_misses = WordCache(capacity=8), []

    def encode_code_points(words: pa.Array) -> pa.ListArray:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    for texts in (
        ["the"],
        [""],
        *([[text or "" for text in EDGE_CASE_TEXTS] + ["the"]] * 2),
    ):
        assert cache.encode(pa.array(texts), encode_code_points).to_pylist() == [
            list(map(ord, text)) for text in texts
        ]
    assert cache_misses.count("the") == 1


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
    tokenizer.normalizer = normalizers.Prepend("_")
    assert create_local_encoder(tokenizer)(pa.array(["one two"])).to_pylist() == [
        reference_token_ids(tokenizer, "one two")
    ]


@pytest.mark.parametrize(
    "added", ["node.js", "use node", AddedToken("use", rstrip=True), "js"]
)
def test_added_tokens_match_across_word_boundaries(added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
    tokenizer.add_tokens([added])
    assert create_local_encoder(tokenizer)(pa.array(["use node.js"])).to_pylist() == [
        reference_token_ids(tokenizer, "use node.js")
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_matches_tiktoken_and_round_trips(spark, name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = np.random.default_rng(0)
    rows = build_edge_case_documents() + [
        (7, "".join(rng.choice(EDGE_CASE_FRAGMENTS, 30))) for _ in range(300)
    ]
    rows += [
        (8, f"{chr(code)}'s a{chr(code)}1")
        for code in (0x558, 0x323B0, *range(0xE000, 0x110000, 499))
    ]
    codec = BytePairCodec(spark, ranks)
    encoded_df = create_documents_df(spark, rows).withColumn(
        "ids", codec.encode("text")
    )
    actual = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == reference_encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_split_patterns_match_tiktoken_for_every_code_point():
    # With this vocabulary, an adjacent character merges with a byte of the code point only within the same pre-token.
    pairs = [
        bytes(pair)
        for neighbour in b"a1 '"
        for byte in range(256)
        for pair in ((neighbour, byte), (byte, neighbour))
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pairs])
        )
    }
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    presplit_encoding = tiktoken.Encoding(
        "test", pat_str="[^\0]+", mergeable_ranks=ranks, special_tokens={}
    )
    for pattern, limit in zip(expand_split_patterns(), (0x10000, 0x110000)):
        code_points = map(chr, (*range(1, 0xD800), *range(0xE000, limit)))
        text = "".join(f"a{char}1{char} {char}'s\n" for char in code_points)
        actual = presplit_encoding.encode_to_numpy("\0".join(re.findall(pattern, text)))
        assert np.array_equal(actual, reference_encoding.encode_to_numpy(text))


def test_codec_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['demandloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(BytePairCodec),
        check=True,
    )


def test_bpe_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
        b"xyz": 259,
    }
    docs_df = create_documents_df(
        spark, enumerate(["aaa", "abc", "aab", "xyz", "xyzx"])
    )
    encoded_df = docs_df.withColumn("ids", BytePairCodec(spark, ranks).encode("text"))
    assert support.collect_column(encoded_df, "ids", "doc_id") == [
        [257, 97],
        [97, 256],
        [257, 98],
        [259],
        [120, 121, 122, 120],
    ]


def test_decoding_handles_null_and_empty_input_and_rejects_unknown_ids(spark):
    codec = BytePairCodec(spark, {bytes([byte]): byte for byte in range(256)})
    assert (
        create_documents_df(spark, [])
        .select(codec.decode(codec.encode("text")))
        .collect()
        == []
    )
    assert (
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
        .select(codec.decode("ids"))
        .first()[0]
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.sql("SELECT array(97, 999) AS ids").select(codec.decode("ids")).collect()


@pytest.mark.parametrize("layout", [{}, NO_COALESCE_CONF])
def test_packing_splits_documents_into_power_of_two_chunks(spark, layout):
    expected = []
    for doc_id, ids in encode_documents_in_order(WORD_LEVEL, end_id=1):
        start = 0
        while start < len(ids):
            length = min(2048, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length
    expected.sort(key=lambda chunk: -chunk[2])
    with support.settings(spark, layout):
        encoder = LibraryEncoder.load(spark, resolve_tokenizer_path(WORD_LEVEL))
        packed_df = pack_documents(
            create_documents_df(spark, build_edge_case_documents()), encoder, end_id=1
        )
        actual = support.rows(
            packed_df.select(
                "sequence_id", "doc_id", "start", "length", "doc_tokens", "ids"
            )
        )
    assert actual == [
        (sequence_id, *chunk) for sequence_id, chunk in enumerate(expected)
    ]
    assert [length for length, _ in groupby(row[3] for row in actual)] == [
        2**power for power in range(11, -1, -1)
    ]


def test_packing_preserves_mixed_16_bit_and_32_bit_ids(spark):
    def encode_code_points(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [list(map(ord, text)) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    docs_df = create_documents_df(
        spark, enumerate(["abc", "\U00010000", "\uffff", None])
    )
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        packed_df = pack_documents(docs_df, encode_code_points, end_id=1)
    assert support.collect_column(packed_df, "ids", "sequence_id") == [
        [97, 98, 99, 1],
        [65536, 1],
        [65535, 1],
        [1],
    ]


def test_packing_handles_empty_input_and_rejects_invalid_max_length(spark):
    encoder = LibraryEncoder.load(spark, resolve_tokenizer_path(WORD_LEVEL))
    assert (
        pack_documents(create_documents_df(spark, []), encoder, end_id=1).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []), encoder, end_id=1, max_length=1000
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 40), min_size=1),
    st.integers(1, 300),
    st.data(),
)
def test_elias_fano_selects_any_range(values, repeats, data):
    values = np.sort(np.repeat(np.array(values, np.int64), repeats))
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    np.testing.assert_array_equal(encoded.select(start, stop), values[start:stop])


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_offset = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < np.log2(1000) + 2.2


@pytest.mark.parametrize(
    ("id_bytes", "shard_tokens", "layout"),
    [(2, 2**27, {}), (4, 2000, NO_COALESCE_CONF)],
)
def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, id_bytes, shard_tokens, layout
):
    output_dir = str(tmp_path / "token files")
    encoder = LibraryEncoder.load(spark, resolve_tokenizer_path(BYTE_LEVEL))
    with support.settings(spark, layout):
        write_token_files(
            create_documents_df(spark, build_edge_case_documents()),
            output_dir,
            encoder,
            2,
            id_bytes,
            shard_tokens,
        )
    # Simulate a partial shard left by a failed task attempt.
    (tmp_path / "token files" / "abandoned.tokens").write_bytes(b"half a shard")
    encoded = encode_documents_in_order(BYTE_LEVEL, end_id=2)
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids), ids)
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert support.rows(read_token_files(spark, output_dir), "start") == expected
    assert id_bytes == 2 or list_token_shards(spark, output_dir).count() > 8


def test_shard_reads_a_single_document(spark, tmp_path):
    encoder = LibraryEncoder.load(spark, resolve_tokenizer_path(BYTE_LEVEL))
    write_token_files(
        create_documents_df(spark, [(9, "c"), (9, "a b"), (9, None)]),
        str(tmp_path),
        encoder,
        end_id=2,
    )
    with open_file(list_token_shards(spark, str(tmp_path)).first()["path"]) as file:
        assert list(Shard(file).read(1, 2).to_pylist()[0].values()) == [
            9,
            1,
            3,
            crc32([64, 275, 2]),
            [64, 275, 2],
        ]


def test_token_files_tokenize_each_text_once_and_sort_signed_doc_ids(spark, tmp_path):
    encoded_count = spark.sparkContext.accumulator(0)

    def encode_code_points(texts):
        encoded_count.add(len(texts))
        return pa.array(
            [list(map(ord, text)) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    docs = [
        *((i * 7919 % 401 - 200, "ab" * (i % 5)) for i in range(401)),
        (2**40, "Ā"),
        (2**40, "ÿ"),
    ]
    write_token_files(
        create_documents_df(spark, docs), str(tmp_path), encode_code_points, end_id=2
    )
    assert encoded_count.value == len(docs)
    actual = (
        read_token_files(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (doc_id, [*map(ord, text), 2]) for doc_id, text in sorted(docs)
    ]


def test_token_files_handle_empty_input_and_reject_invalid_writes(spark, tmp_path):
    encoder = LibraryEncoder.load(spark, resolve_tokenizer_path(BYTE_LEVEL))
    docs_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS[:4]))
    write_token_files(docs_df.limit(0), str(tmp_path / "empty"), encoder, end_id=2)
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path / "empty"), encoder, end_id=2)
    with pytest.raises(PythonException, match="do not fit"):
        write_token_files(docs_df, str(tmp_path / "narrow"), encoder, end_id=70_000)


def test_sample_document_digests_match_reference(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    byte_tokenizer, word_tokenizer = (
        Tokenizer.from_file(resolve_tokenizer_path(name))
        for name in (BYTE_LEVEL, WORD_LEVEL)
    )
    expected_bpe_rows = []
    expected_file_rows = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = reference_token_ids(byte_tokenizer, text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected_bpe_rows.append((doc_id, len(ids), *digests))
        expected_file_rows.append((doc_id, start, len(ids) + 1, crc32([*ids, 2])))
        start += len(ids) + 1
    round_trip_df = queries.bpe_round_trip(spark, sample)
    assert (
        support.rows(round_trip_df) == expected_bpe_rows
        and support.get_executed_plan(round_trip_df).count("bpe_round_trip(") == 1
    )
    assert (
        support.rows(queries.token_file_round_trip(spark, sample)) == expected_file_rows
    )

    ids_by_doc = {
        doc_id: [*reference_token_ids(word_tokenizer, text), 1]
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, sample).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for doc_id, start, length, checksum, doc_tokens, _, offset in chunks:
        assert (checksum, doc_tokens, offset) == (
            crc32(ids_by_doc[doc_id][start : start + length]),
            len(ids_by_doc[doc_id]),
            0,
        )
