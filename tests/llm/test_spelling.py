"""Tests for spelling groups against an all-pairs reference, and for the Bloom filters that prune candidate pairs."""

import random
import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from demandloom.llm import bloom
from demandloom.llm.spelling import group_spellings, extract_words
from tests.llm.corpus import create_documents_df, build_edge_case_documents
from tests.support import rows


def runs_of(text):
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [word.encode().lower().decode() for word in words]


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_length = len(commonprefix((left, right)))
    return (
        shorter[prefix_length + (len(left) == len(right)) :]
        == longer[prefix_length + 1 :]
    )


def reference_spelling_groups(
    words,
    min_length=7,
    min_count=2,
    ratio=10,
    candidates=lambda words: combinations(words, 2),
):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    parents = {}
    for left, right in candidates(counts):
        if is_within_one_edit(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    for word, variants in neighbours.items():
        best = min(
            variants, key=lambda variant: (-counts[variant], variant), default=None
        )
        parents[word] = best if best and counts[best] >= ratio * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    sorted_parents = sorted(parents.items())
    return [
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in sorted_parents
    ]


def create_words_df(spark, words):
    return spark.createDataFrame(
        pa.table(
            dict.fromkeys(("word", "n", "other", "form"), pa.array(words, pa.string()))
        )
    )


@pytest.mark.parametrize("filter_bytes", [2**20, 400])
def test_dense_vocabulary_matches_reference_with_one_or_many_filter_windows(
    spark, filter_bytes
):
    rng = random.Random(4)
    spellings = sorted(
        {"".join(rng.choices("abÉ😀", k=rng.randint(1, 6))) for _ in range(1200)}
    )
    words = [
        word
        for word in spellings
        for _ in range(rng.choice((1, 2, 2, 2, 3, 4, 4, 8, 20)))
    ]
    groups_df = group_spellings(
        create_words_df(spark, [*words, None, ""]), 1, 2, 2, filter_bytes
    )
    assert rows(groups_df) == reference_spelling_groups(words, 1, 2, 2)


def test_resolves_long_chains_to_root_and_breaks_ties_lexicographically(spark):
    chain = {"b" * step + "a" * (9 - step): 2 * 2**step for step in range(10)}
    words = list(Counter(chain | {"xxxxxxa": 2, "xxxxxxé": 4, "xxxxxxz": 4}).elements())
    actual = rows(group_spellings(create_words_df(spark, words), ratio=2))
    assert actual == reference_spelling_groups(words, ratio=2)
    assert {root for word, _, root, *_ in actual if word in chain} == {"b" * 9}
    assert ("xxxxxxa", "xxxxxxz", "xxxxxxz", 2, 2, 4) in actual
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(create_words_df(spark, words), ratio=1)


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("abc", k=1_000_000))
    texts = [
        f"{long_word} {long_word[1:]} {long_word[:-1]}z " * 2,
        "ÉCLAIRES éclaires Éclaires1éclaires ×÷×÷×÷× ÿĀabcdefg" * 2,
    ]
    docs = [
        *build_edge_case_documents()[:20],
        *build_edge_case_documents()[-3:],
        *enumerate(texts),
    ]
    expected = reference_spelling_groups(
        word for _, text in docs for word in runs_of(text)
    )
    assert (
        rows(group_spellings(extract_words(create_documents_df(spark, docs))))
        == expected
    )
    assert (long_word, None, long_word, 2, 2, None) in expected


def test_empty_input_yields_no_groups(spark):
    assert rows(group_spellings(extract_words(create_documents_df(spark, [])))) == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    shard = bloom.Shard(5, 305)
    window = range(400)
    keys = np.arange(9600, dtype=np.uint64)
    lanes = bloom.collect_filter_window(
        spark.createDataFrame(pa.Table.from_batches([shard.entries(keys)])), window
    )
    assert len(shard.probe(keys, lanes, window)) == len(keys)
    assert (
        len(shard.probe(np.arange(10_000, 510_000, dtype=np.uint64), lanes, window))
        < 0.002 * 500_000
    )
