"""Byte-level BPE implemented as SQL queries, run on each partition by an in-memory DuckDB connection."""

import base64
import heapq
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from demandloom.llm.batches import (
    split_by_size,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    positions_within_lists,
    iter_text_slices,
)
from demandloom.llm.tables import sanitize_text
from demandloom.llm.tokenizing import WordCache, create_worker_cache

# The pre-tokenization pattern that the rank files' vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each recursive step rewrites all of a word's rows for one merge, so the total cost is quadratic in word length.
# The rare words longer than this many bytes fall back to a heap-based implementation of the same merge rule.
MAX_RECURSIVE_WORD_LENGTH = 1024
_TOKENS_PER_DECODE = 2**18

# Each row holds a token covering bytes [start, stop) of a word, plus the next token. A merged token's id is its rank.
# Each step finds every word's lowest-rank pair, drops the left row and extends the right row. When a word has no
# mergeable pair, its rows are emitted once more as settled and excluded from further steps.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, stop, token, next_token, false AS settled FROM symbols
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) + (start << 16) + stop) AS pair
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged, ((pair >> 16) & 65535)::INT AS pair_start, pair & 65535 AS seam
            FROM best
        )
        SELECT
            word,
            if(start = seam, pair_start, start),
            stop,
            if(start = seam, merged, token),
            if(stop = pair_start, merged, next_token),
            merged IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

# A token may end in the middle of a multi-byte character, so token bytes are concatenated as hex digits.
DECODE_TOKENS_SQL = """
SELECT doc, unhex(string_agg(digits, '' ORDER BY position)) AS decoded, count(*) AS n_tokens
FROM tokens JOIN vocabulary USING (token)
GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def expand_split_patterns() -> tuple[str, str]:
    """Expand the character classes of ``SPLIT_PATTERN`` to ranges; return a faster BMP-only pattern and a full one.

    Letter and digit classes vary with the regex engine's Unicode version, and the token ids depend on them.
    ``tiktoken`` is therefore queried once for the code points that its engine assigns to each class.
    """
    code_points = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    members = {}
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        matcher = tiktoken.Encoding(
            name,
            pat_str=f"{name}{{1,16}}",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        members[name] = np.frombuffer(
            bytes(matcher.encode_ordinary(code_points)).decode().encode("utf-32-le"),
            "<u4",
        )

    def build_pattern(limit: int) -> str:
        ranges = {}
        for name, codes in members.items():
            runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
            ranges[name] = "".join(
                rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs if run[0] < limit
            )
        pattern = SPLIT_PATTERN.replace(
            r"[^\s\p{L}\p{N}]", f"[^{''.join(ranges.values())}]"
        )
        for name, class_ranges in (*ranges.items(), (r"\S", "^" + ranges[r"\s"])):
            pattern = pattern.replace(name, f"[{class_ranges}]")
        return pattern

    return build_pattern(0x10000), build_pattern(0x110000)


class BytePairCodec:
    """Column functions that encode and decode with one vocabulary, producing the same token ids as ``tiktoken``.

    They run row by row without a shuffle, so row ids, duplicate rows and other columns have no effect. Texts of any
    length are encoded whole, using tens of times their size in memory, or 250 times the size of their longest word.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._memory = create_worker_cache(spark)
        self._patterns = expand_split_patterns()

    def encode(self, column: str) -> Column:
        """Encode text as token ids. Null or empty text gives no ids. Special tokens are treated as ordinary text."""

        @arrow_udf("array<int>")
        def bpe_encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with self._connect() as connection:
                yield from self._encoded(connection, columns)

        return bpe_encode(sanitize_text(column))

    def decode(self, column: str | Column) -> Column:
        """Decode an array of token ids to bytes. A null array gives empty bytes. An unknown id fails the job."""

        @arrow_udf("binary")
        def bpe_decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with self._connect() as connection:
                yield from (_decode(connection, ids) for ids in columns)

        return bpe_decode(column)

    def round_trip(self, column: str) -> Column:
        """Return a struct of a text's ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""

        @arrow_udf("struct<ids: array<int>, decoded: binary>")
        def bpe_round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with self._connect() as connection:
                for ids in self._encoded(connection, columns):
                    yield pa.StructArray.from_arrays(
                        [ids, _decode(connection, ids)], ["ids", "decoded"]
                    )

        return bpe_round_trip(sanitize_text(column))

    def _connect(self) -> duckdb.DuckDBPyConnection:
        """Open a task-local database with the vocabulary loaded. It is single-threaded and never spills to disk."""
        ranks = self._ranks.value
        cache = self._memory.value
        if not cache:
            vocabulary = {
                "token": pa.array(ranks.values(), pa.int32()),
                "digits": [token.hex() for token in ranks],
            }
            cache.update(
                vocabulary=pa.table(vocabulary),
                merges=build_merge_table(ranks),
                words=WordCache(),
            )
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name in ("vocabulary", "merges"):
            connection.from_arrow(cache[name]).create(name)
        return connection

    def _encoded(
        self, connection: duckdb.DuckDBPyConnection, columns: Iterator[pa.Array]
    ) -> Iterator[pa.ListArray]:
        encode_words = partial(_encode, connection, self._ranks.value, self._patterns)
        for texts in iter_text_slices(columns):
            yield self._memory.value["words"].encode(texts, encode_words)


def build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token, with the merged token's id."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        names=["token", "next_token", "merged"],
    )


def _encode(
    connection: duckdb.DuckDBPyConnection,
    ranks: Mapping[bytes, int],
    patterns: tuple[str, str],
    texts: pa.Array,
) -> pa.ListArray:
    """Encode short texts as token ids. A word that is already in the vocabulary is never split."""
    has_four_byte_chars = bool((flatten_bytes(texts)[0] >= 0xF0).any())
    matches = list(
        map(
            re.compile(patterns[has_four_byte_chars]).findall,
            texts.to_numpy(zero_copy_only=False),
        )
    )
    words = [word.encode() for word in chain.from_iterable(matches)]
    word_indices, ids, recursive_indices = [], [], []
    for word_index, word in enumerate(words):
        if word in ranks or len(word) > MAX_RECURSIVE_WORD_LENGTH:
            ids += [ranks[word]] if word in ranks else _merge_long_word(ranks, word)
            word_indices += [word_index] * (len(ids) - len(word_indices))
        else:
            recursive_indices.append(word_index)
    symbols = _build_initial_tokens(
        ranks, np.array(recursive_indices, np.int32), pa.array(words, pa.binary())
    )
    merged = (
        connection.register("symbols", symbols).execute(MERGE_PAIRS_SQL).fetchnumpy()
    )
    word_indices = np.append(merged["word"], np.int32(word_indices))
    ids = np.append(merged["token"], np.int32(ids))
    order = np.argsort(word_indices, kind="stable")
    return build_list_array(
        np.searchsorted(word_indices[order], sizes_to_offsets(list(map(len, matches)))),
        ids[order],
    )


def _build_initial_tokens(
    ranks: Mapping[bytes, int], indices: np.ndarray, words: pa.Array
) -> pa.Table:
    """Build the initial rows of the recursive query: one token per byte of the words at ``indices``."""
    data, offsets = flatten_bytes(words.take(indices))
    tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)[data]
    next_tokens = np.roll(tokens, -1)
    next_tokens[offsets[1:] - 1] = -1
    word = np.repeat(indices, np.diff(offsets))
    starts = positions_within_lists(np.diff(offsets)).astype(np.int32)
    return pa.table(
        {
            "word": word,
            "start": starts,
            "stop": starts + 1,
            "token": tokens,
            "next_token": next_tokens,
        }
    )


def _merge_long_word(ranks: Mapping[bytes, int], word: bytes) -> list[int]:
    """Merge the leftmost lowest-rank pair until no mergeable pair remains, in O(n log n) steps."""
    stop_of = {start: start + 1 for start in range(len(word))}
    start_of = {stop: start for start, stop in stop_of.items()}
    heap = []

    def push_pair(split: int) -> None:
        if (
            split in start_of
            and split in stop_of
            and (merged := word[start_of[split] : stop_of[split]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[merged], start_of[split], split, stop_of[split])
            )

    for split in range(1, len(word)):
        push_pair(split)
    while heap:
        _, start, split, stop = heapq.heappop(heap)
        if stop_of.get(start) == split and stop_of.get(split) == stop:
            del stop_of[split], start_of[split]
            stop_of[start], start_of[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_of.items()]


def _decode(connection: duckdb.DuckDBPyConnection, id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    sizes = np.diff(offsets)
    decoded = [b""] * len(id_lists)
    n_matched = 0
    for chunk in split_by_size(sizes, _TOKENS_PER_DECODE):
        doc_indices = np.repeat(
            np.arange(chunk.start, chunk.stop, dtype=np.int32), sizes[chunk]
        )
        positions = np.arange(offsets[chunk.start], offsets[chunk.stop], dtype=np.int32)
        connection.register(
            "tokens",
            pa.table(
                {"doc": doc_indices, "position": positions, "token": ids[positions]}
            ),
        )
        for doc_index, text, n_tokens in connection.execute(
            DECODE_TOKENS_SQL
        ).fetchall():
            decoded[doc_index] = text
            n_matched += n_tokens
    if n_matched != len(ids):
        raise ValueError(f"{len(ids) - n_matched} ids are not in the vocabulary")
    return pa.array(decoded, pa.binary())
