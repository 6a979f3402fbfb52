"""Tests for periodic run detection against a brute-force scan of every period."""

import random
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from demandloom import runtime
from demandloom.llm.periodic_runs import (
    RunSettings,
    _build_tiles,
    collapse_runs,
    find_runs,
)
from demandloom.llm.queries import run_digests
from tests import support
from tests.llm.corpus import create_documents_df, build_edge_case_documents
from tests.support import rows


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def runs_of(words, min_words=6, min_repeats=4):
    """Return (start, period, length) for every run, keeping the smallest period for each span."""
    word_ids, period_by_span = {}, {}
    codes = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, stop in matches[
            np.diff(matches)[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            period_by_span.setdefault((start, stop - start + period), period)
    return sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )


def collapsed(words, runs):
    dropped_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_run_summary(doc_id, words):
    runs, top_run = runs_of(words), (None,) * 4
    if runs:
        start, period, length = max(runs, key=lambda run: Fraction(run[2], run[1]))
        top_run = start, length, period, 1000 * length // period
    texts = "".join(
        f"{start},{length},{period}\n" for start, period, length in runs
    ), collapsed(words, runs)
    return (
        doc_id,
        len(runs),
        *top_run,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth):
    """Generate a synthetic word sequence of nested repeats, truncated at random positions."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 8)[: rng.randint(len(unit), 7 * len(unit))] + rng.choices(
        "abcd", k=rng.randint(0, 2)
    )


@pytest.mark.parametrize(
    "settings",
    [
        RunSettings(),
        RunSettings(tile_words=1),
        RunSettings(2, 2, 5),
        RunSettings(20, 3, 16),
    ],
)
def test_runs_match_reference_for_any_tile_size(spark, settings):
    rng = random.Random(settings.tile_words)
    texts = [
        generate_nested_repeats(rng, depth) for depth in (1, 2, 3, 4) for _ in range(40)
    ]
    texts += [rng.choices("ab", k=length) for length in range(0, 400, 7)]
    texts += [
        ["x"] * offset + [*map(str, range(period))] * 4
        for period in range(1, 20)
        for offset in range(0, 26, 5)
    ]
    actual = (
        collapse_runs(
            create_documents_df(spark, enumerate(map(" ".join, texts))), settings
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, words in zip(actual, texts, strict=True):
        runs = runs_of(words, settings.min_words, settings.min_repeats)
        assert list(map(tuple, row.runs)) == runs and row.collapsed == collapsed(
            words, runs
        )


def test_finds_long_periods_dominated_by_a_short_period(spark):
    units = [
        (short * 99)[:length] + ["end"]
        for short in (["a"], ["a", "b"], [*"aab"])
        for length in range(3, 99, 4)
    ]
    texts = [
        (unit * 6)[offset : offset + 4 * len(unit)]
        for unit in units
        for offset in (0, len(unit) // 2, len(unit) - 1)
    ]
    actual = (
        collapse_runs(create_documents_df(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.runs)) for row in actual] == list(map(runs_of, texts))


@pytest.mark.parametrize("period", [1, 2, 7, 100])
@pytest.mark.parametrize("length", [5000, 200_000])
def test_tile_replication_of_a_long_run_is_bounded(period, length):
    text = " ".join(str(i % period) for i in range(length))
    tiles = _build_tiles(
        pa.record_batch({"doc_id": [1], "text_hash": [0], "text": [text]}),
        RunSettings(),
    )
    assert length <= sum(len(batch["words"].values) for batch in tiles) < 2.5 * length


def test_digests_handle_edge_cases_and_ties(spark):
    tied_text = "p q " * 6 + "x " * 6 + "r s t " * 6
    docs = [
        *build_edge_case_documents(),
        (1, tied_text),
        (1, tied_text),
        (1, "y\t" * 7),
        (2, "y y y y y"),
        (3, "é ü\n" * 4 + "é"),
    ]
    expected = Counter(
        reference_run_summary(doc_id, split_words(text))
        for doc_id, text in docs
        if doc_id is not None
    )
    assert (
        Counter(map(tuple, run_digests(create_documents_df(spark, docs)).collect()))
        == expected
    )
    assert reference_run_summary(1, tied_text.split())[1:6] == (3, 0, 12, 2, 6000)
    assert rows(run_digests(create_documents_df(spark, []))) == []


def test_digests_match_reference_without_broadcast_join(spark, monkeypatch):
    docs = [
        (1, "p q " * 6),
        (1, "p q " * 6),
        (1, "y " * 7),
        (2, None),
        (3, "nothing is repeated here"),
    ]
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        digests_df = run_digests(create_documents_df(spark, docs))
        actual = Counter(map(tuple, digests_df.collect()))
        assert "Broadcast" not in support.get_executed_plan(digests_df)
    assert actual == Counter(
        reference_run_summary(doc_id, split_words(text)) for doc_id, text in docs
    )


def test_merges_runs_across_tiles_in_multi_megabyte_text(spark):
    unit = [f"word{i}" for i in range(70_001)]
    words = ["start", *["la", "di"] * 20_000, *unit * 4, *unit[:5], "end"]
    runs_df = find_runs(create_documents_df(spark, [(7, " ".join(words))])).select(
        "start", "length", "period"
    )
    assert rows(runs_df) == [(1, 40_000, 2), (40_001, 280_009, 70_001)]
