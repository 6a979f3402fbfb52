"""Tests for quality counts and the CRF against brute-force references, and for verdicts on held-out documents."""

import re
import tracemalloc
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from demandloom.llm import crf, recipe
from demandloom.llm.quality_rules import (
    DEFAULT_CRF_PARAMS,
    _LineStats,
    fit_line_labeller,
    apply_quality_rules,
    build_spliced_examples,
)
from demandloom.llm.queries import quality_verdicts
from tests import support
from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_documents,
    load_sample_rows,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Synthetic web page lines.
NAVIGATION_LINES = [
    "Home | News | Sport | Contact",
    "SIGN IN",
    "Share",
    ">> Next page >>",
]
PROSE_LINES = [
    " ".join(f"{first}{second}en" for second in "aeiouy" + "lmnr").capitalize() + "."
    for first in "bcdfgh"
]


def reference_quality_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        "a a a a",
        "a b",
        "c a b c",
        "x\n\nx\n \n \nx\r\nx",
        "é#\n" * 3,
        "one two\nthree one\ntwo three",
    ]
    texts += ["\x1c\n\x1f\n\x85\n\xa0\n\x00\n" * 2]
    long_text = "\n".join(f"Line {i % 150_000} of a long text." for i in range(160_000))
    rows = [*build_edge_case_documents(), *enumerate([*texts, long_text])]
    actual = (
        apply_quality_rules(create_documents_df(spark, rows))
        .select(*COUNT_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        reference_quality_counts(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual) and any(
        row.kept for row in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "\n \n")]])
def test_input_without_words_yields_default_params_and_is_rejected(spark, rows):
    docs_df = create_documents_df(spark, rows)
    labels_df = spark.createDataFrame(
        [(1, 1), (None, 0), (2, None)], "doc_id long, label int"
    )
    crf_params = fit_line_labeller(build_spliced_examples(docs_df, labels_df))
    assert all(map(np.array_equal, crf_params, DEFAULT_CRF_PARAMS))
    assert [
        (row.kept, row.content_share)
        for row in apply_quality_rules(docs_df, crf_params).collect()
    ] == [(False, 0)] * len(rows)


@pytest.mark.parametrize(
    "line, most", [("\n", 10), (" \t\r\x0b\x0c\n", 10), ("a\n", 80)]
)
def test_labels_many_short_lines_in_bounded_memory(line, most):
    text = line * 100_000
    texts = pa.array([text])
    tracemalloc.start()
    try:
        line_stats = _LineStats(texts)
        labels = line_stats.with_blanks(line_stats.labels(DEFAULT_CRF_PARAMS))
        assert tracemalloc.get_traced_memory()[1] < most * len(text)
    finally:
        tracemalloc.stop()
    assert labels[0].as_py()[1:] == [False if line.strip() else None] * 99_999 + [None]


def score_label_sequence(labels, scores, transitions):
    return np.dot(labels, scores) + sum(transitions[pair] for pair in pairwise(labels))


@pytest.mark.parametrize("length", range(8))
def test_viterbi_finds_highest_scoring_label_sequence(length):
    rng = np.random.default_rng(length)
    for _ in range(30):
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        expected = max(
            product((0, 1), repeat=length),
            key=lambda labels: score_label_sequence(labels, scores, transitions),
        )
        assert tuple(crf.viterbi(scores.tolist(), transitions.tolist())) == expected
    assert list(crf.viterbi([0.0] * length, [[0, 0], [0, 0]])) == [True] * length


def test_crf_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 4, 4, 5, 11])
    features = rng.normal(size=(11, 3))
    labels = rng.integers(0, 2, 11)
    params = rng.normal(size=7)

    def loss(values):
        scores = features @ values[:3]
        transitions = values[3:].reshape(2, 2)
        total = 0
        for span in map(slice, bounds, bounds[1:]):
            path_scores = [
                score_label_sequence(path, scores[span], transitions)
                for path in product((0, 1), repeat=len(scores[span]))
            ]
            total += np.logaddexp.reduce(path_scores) - score_label_sequence(
                labels[span], scores[span], transitions
            )
        return total

    gradients = crf.gradient(
        crf.CrfParams(params[:3], params[3:].reshape(2, 2)), features, labels, bounds
    )
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(7)
    ]
    np.testing.assert_allclose(
        np.concatenate(gradients, axis=None), expected, atol=1e-6
    )


def test_labels_boilerplate_and_filters_by_content_share(spark):
    links = [
        f"{first}{second} | {second}{first} | ** {first} {second} >"
        for first in "bcdf"
        for second in "aeio"
    ]
    article = [
        *NAVIGATION_LINES,
        "",
        *PROSE_LINES[:3],
        "Part two",
        *PROSE_LINES[3:],
        PROSE_LINES[0],
        NAVIGATION_LINES[0],
    ]
    texts = [
        "\n".join(article),
        "\n".join([*PROSE_LINES, *links[:8], "Part two", *links[8:]]),
    ]
    page, link_farm = (
        apply_quality_rules(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert page.is_content == [False] * 4 + [None] + [True] * 7 + [False] * 2
    assert page.kept and page.content == "\n".join(article[4:-2])
    assert (
        link_farm.is_content == [True] * 6 + [False] * 17
        and not link_farm.base_failed
        and not link_farm.kept
    )


def test_training_on_annotated_lines_overrides_default_rules(spark):
    texts = [
        "\n".join(
            [PROSE_LINES[i % 6], f"{i} 17 42.", f"{i} 99 3.", PROSE_LINES[i % 6 - 1]]
        )
        for i in range(200)
    ]
    labels = [False, True, True, False]
    schema = "text string, is_content array<boolean>"
    crf_params = fit_line_labeller(
        spark.createDataFrame([(text, labels) for text in texts[1:]], schema)
    )
    assert (
        apply_quality_rules(create_documents_df(spark, [(0, texts[0])]), crf_params)
        .first()
        .is_content
        == labels
    )
    with pytest.raises(PySparkException, match="a label for each line"):
        fit_line_labeller(spark.createDataFrame([(texts[0], labels[1:])], schema))


def test_verdicts_match_held_out_quality_labels(spark):
    verdicts_df = quality_verdicts(spark, support.get_sample_dir("sf0.01"))
    verdicts_by_id = {
        row.doc_id: row
        for row in verdicts_df.withColumn(
            "held_out", recipe.QUALITY_CLASSIFIER.held_out()
        ).collect()
    }
    expected = [
        reference_quality_counts(row["doc_id"], row["text"])
        for row in load_sample_rows("documents", "sf0.01")
    ]
    assert sorted(
        row[: len(COUNT_COLUMNS)] for row in verdicts_by_id.values()
    ) == sorted(expected)
    labelled = (
        (label["quality"], verdicts_by_id[label["doc_id"]])
        for label in load_sample_rows("labels", "sf0.01")
    )
    confusion = Counter(
        (quality, row.kept)
        for quality, row in labelled
        if row.held_out and not row.base_failed
    )
    assert (
        confusion[1, True] > 40
        and confusion[0, False] > 2
        and confusion[1, False] == confusion[0, True] == 0
    )
