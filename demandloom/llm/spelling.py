"""Group rare spellings under frequent words at edit distance 1.

The hashes of each word's edits are probed against a broadcast Bloom filter of the words of the resulting length. Only
edits that pass are built as strings and shuffled to an exact join, which removes false positives. Each pair is
generated in one direction only: by deleting a letter from the longer word, or by substituting a higher code point in
the lexicographically smaller word.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from demandloom.llm import bloom
from demandloom.llm.tables import sanitize_text
from demandloom.runtime import BROADCAST_BYTES, materialize, materialize_and_count

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Odd base of the polynomial hash over a word's code points, which lets each edit's hash be derived in constant time.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTERS_PER_BATCH = 2**15


class _WordLengthFilter(NamedTuple):
    """The Bloom filter shard for all words of one length, and the code points that occur in them."""

    shard: bloom.Shard
    alphabet: list[int]


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    All rows are processed regardless of their id. Null texts produce no words. Other columns are not read.
    """
    matches = explode(
        regexp_extract_all(sanitize_text(), lit(f"[{letters}]{{{min_length},}}"), 0)
    ).alias("run")
    is_ascii = octet_length("run") == F.length("run")
    lowercased = translate("run", _CAPITALS, _CAPITALS.lower())
    word = when(is_ascii, lower("run")).otherwise(lowercased).alias("word")
    return docs.select("doc_id", matches).select("doc_id", word)


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Build the vocabulary: each ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    counts = (
        words.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def group_spellings(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: float = 10,
    filter_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each word from :func:`count_words` with its ``form``, ``root`` and counts ``n``, ``n_near``, ``form_n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is the preferred
    spelling: the word's most frequent neighbour (ties broken by code point order) if it is at least ``ratio`` times as
    frequent, otherwise null. ``root`` is the last word in the chain of forms. Null words are ignored, and empty input
    returns no rows. Each word is processed in full, in time proportional to its length times the alphabet size and
    using about 100 bytes per letter.
    """
    if ratio <= 1:
        raise ValueError(
            f"ratio must exceed 1, or forms could lead in a circle; it is {ratio}"
        )
    vocabulary, _ = materialize_and_count(
        count_words(words, min_length, min_count), task_rows=2**18
    )
    pairs = find_near_pairs(vocabulary, filter_bytes)
    directions = (("word", "other", "other_n"), ("other", "word", "n"))
    candidates = (
        struct(
            col(word_col).alias("word"),
            (-col(count_col)).alias("rank"),
            col(form_col).alias("form"),
        )
        for word_col, form_col, count_col in directions
    )
    neighbours = pairs.select(inline(array(*candidates))).groupBy("word")
    best_candidates = neighbours.agg(
        F.count("*").alias("n_near"), F.min(struct("rank", "form")).alias("offer")
    )
    form_n = -col("offer.rank")
    has_form = form_n >= ratio * col("n")
    forms = vocabulary.join(best_candidates, "word", "left").select(
        "word",
        when(has_form, col("offer.form")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(has_form, form_n).alias("form_n"),
    )
    forms, _ = materialize_and_count(forms)
    resolved = forms.withColumn("next", coalesce("form", "word")).join(
        _resolve_root_forms(forms, ratio), "next", "left"
    )
    return resolved.select(
        "word", "form", coalesce("root", "next").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_root_forms(forms: DataFrame, ratio: float) -> DataFrame:
    """Use pointer jumping to find the ``root`` of each form (``next``) that itself maps to another form.

    Counts grow by a factor of at least ``ratio`` per step, which bounds the chain length and the number of iterations.
    """
    edges = forms.filter(isnotnull("form"))
    internal_edges = edges.join(
        edges.select(col("form").alias("word")).distinct(), "word", "left_semi"
    )
    internal_edges, _ = materialize_and_count(internal_edges)
    max_count_ratio = (
        internal_edges.agg(F.max("form_n") / F.min("n")).first()[0] or ratio
    )
    roots = internal_edges.select(col("word").alias("next"), col("form").alias("root"))
    for _ in range((round(math.log(max_count_ratio, ratio)) - 1).bit_length()):
        next_hops = roots.join(roots.toDF("root", "beyond"), "root", "left")
        roots, _ = materialize_and_count(
            next_hops.select("next", coalesce("beyond", "root").alias("root"))
        )
    return roots


def find_near_pairs(
    vocabulary: DataFrame, filter_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word`` and ``other`` with their counts.

    ``vocabulary`` is read several times. At most ``filter_bytes`` of Bloom filter data is broadcast at a time. Larger
    filters are probed one window of blocks at a time, using only the word lengths relevant to that window.
    """
    filters = _size_bloom_filters(vocabulary)
    window_size = max(1, filter_bytes // bloom.BLOCK_BYTES)
    n_blocks = max(
        (word_filter.shard.stop for word_filter in filters.values()), default=1
    )
    windows = (
        range(start, min(start + window_size, n_blocks))
        for start in range(0, n_blocks, window_size)
    )
    candidates = reduce(
        DataFrame.union,
        (_generate_candidate_edits(vocabulary, filters, window) for window in windows),
    )
    return candidates.join(
        vocabulary.select("word", "n").toDF("other", "other_n").hint("merge"), "other"
    )


def _size_bloom_filters(vocabulary: DataFrame) -> dict[int, _WordLengthFilter]:
    """Size one Bloom filter per word length. Longer words have more edits, so get more bits to limit false positives."""

    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, letters in _batch_by_word_length(batches):
            alphabet, counts = np.unique(letters.astype(np.int64), return_counts=True)
            yield pa.record_batch(
                {
                    "length": np.full(len(alphabet), letters.shape[1]),
                    "letter": alphabet,
                    "count": counts,
                }
            )

    letter_counts = vocabulary.select("word").mapInArrow(
        count_letters, "length long, letter long, count long"
    )
    counts_by_length = defaultdict(dict)
    filters = {}
    start = 0
    for length, letter, count in sorted(
        letter_counts.groupBy("length", "letter").sum("count").collect()
    ):
        counts_by_length[length][letter] = count
    for length, counts in counts_by_length.items():
        bytes_per_word = min(bloom.BLOCK_BYTES, 1 + length / 8)
        stop = start + math.ceil(
            sum(counts.values()) / length * bytes_per_word / bloom.BLOCK_BYTES
        )
        filters[length], start = (
            _WordLengthFilter(bloom.Shard(start, stop), list(counts)),
            stop,
        )
    return filters


def _generate_candidate_edits(
    vocabulary: DataFrame, filters: dict[int, _WordLengthFilter], window: range
) -> DataFrame:
    """Pair each word with its edits (``other``) that pass the Bloom filter blocks in ``window``."""
    active_filters = {
        length: word_filter
        for length, word_filter in filters.items()
        if word_filter.shard.overlaps(window)
    }
    words = vocabulary.filter(
        F.length("word").between(
            min(active_filters, default=0), max(active_filters, default=0) + 1
        )
    )

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, letters in _batch_by_word_length(batches):
            if word_filter := active_filters.get(letters.shape[1]):
                yield word_filter.shard.entries(
                    letters @ _hash_base_powers(letters.shape[1])
                )

    entries = words.select("word").mapInArrow(build_entries, bloom.ENTRY_SCHEMA)
    lanes = vocabulary.sparkSession.sparkContext.broadcast(
        bloom.collect_filter_window(entries, window)
    )

    def probe_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, letters in _batch_by_word_length(batches):
            for edit_fn, length in (
                (_deletion_candidates, letters.shape[1] - 1),
                (_substitution_candidates, letters.shape[1]),
            ):
                if word_filter := active_filters.get(length):
                    source_rows, edited = edit_fn(
                        letters, word_filter, lanes.value, window
                    )
                    decoded = edited.astype("<u4").tobytes().decode("utf-32-le")
                    edited_words = [
                        decoded[start : start + length]
                        for start in range(0, len(decoded), length)
                    ]
                    yield batch.take(source_rows).append_column(
                        "other", pa.array(edited_words, pa.string())
                    )

    candidates = materialize(
        words.select("word", "n").mapInArrow(
            probe_edits, "word string, n long, other string"
        )
    )
    lanes.destroy()
    return candidates


def _deletion_candidates(
    letters: np.ndarray,
    word_filter: _WordLengthFilter,
    lanes: np.ndarray,
    window: range,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row indices and edited words for single-letter deletions that pass the Bloom filter.

    In a run of identical letters, only the first is deleted.
    """
    length = letters.shape[1]
    powers = _hash_base_powers(letters.shape[1])
    terms = letters * powers
    shifted_sums = (letters * np.append(np.uint64(0), powers[:-1])).cumsum(axis=1)
    hashes = terms.cumsum(axis=1) - terms + shifted_sums[:, -1:] - shifted_sums
    flat_idx = np.flatnonzero(np.diff(letters.astype(np.int64), prepend=-1))
    rows, positions = np.divmod(
        flat_idx[word_filter.shard.probe(hashes.take(flat_idx), lanes, window)], length
    )
    return rows, letters[rows][np.arange(length) != positions[:, None]]


def _substitution_candidates(
    letters: np.ndarray,
    word_filter: _WordLengthFilter,
    lanes: np.ndarray,
    window: range,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row indices and edited words for single-letter substitutions that pass the Bloom filter.

    A letter is only ever replaced by one with a higher code point.
    """
    length = letters.shape[1]
    powers = _hash_base_powers(letters.shape[1])
    flat_idx = letters.argsort(axis=None)
    partial_hashes = ((letters @ powers)[:, None] - letters * powers).take(flat_idx)
    weights = powers.take(flat_idx % length)
    smaller_letter_counts = letters.take(flat_idx).searchsorted(
        np.array(word_filter.alphabet, letters.dtype)
    )
    hits = [
        word_filter.shard.probe(
            partial_hashes[:count] + weights[:count] * letter, lanes, window
        )
        for letter, count in zip(word_filter.alphabet, smaller_letter_counts)
    ]
    rows, positions = np.divmod(flat_idx[np.concatenate(hits)], length)
    edited = letters[rows]
    edited[np.arange(len(rows)), positions] = np.repeat(
        word_filter.alphabet, list(map(len, hits))
    )
    return rows, edited


def _hash_base_powers(length: int) -> np.ndarray:
    return np.full(length, _HASH_BASE).cumprod()


def _batch_by_word_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited batches of equal-length words, each with a (words, positions) matrix of code points."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            chunk_size = math.ceil(_LETTERS_PER_BATCH / length)
            for start in range(0, len(rows), chunk_size):
                chunk = batch.take(rows[start : start + chunk_size])
                letters = np.frombuffer(
                    "".join(chunk["word"].to_pylist()).encode("utf-32-le"), "<u4"
                )
                yield chunk, letters.reshape(-1, length)
