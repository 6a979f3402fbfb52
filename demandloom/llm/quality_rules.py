"""Rule-based document quality filtering using text statistics and boilerplate detection.

Rules extract features from each line. A conditional random field (CRF) combines them with neighbouring line labels,
and Viterbi decoding labels each line as content or boilerplate. Documents are evaluated map-side, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_repeat,
    array_size,
    arrow_udf,
    assert_true,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from demandloom.llm import crf
from demandloom.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    factorize,
    factorize_words,
    iter_text_slices,
)
from demandloom.llm.labels import sample_labelled_documents
from demandloom.llm.tables import sanitize_text
from demandloom.operators.cleaning import with_columns_no_pushdown

# Initial feature weights (positive favours content), and the transition weight for adjacent lines with the same label.
RULE_WEIGHTS = {
    "any_line": 0.5,
    "log_words": 0.3,
    "few_words": -1.5,
    "ends_a_sentence": 2.0,
    "repeats_a_line": -6.0,
    "symbol_share": -25.0,
    "mark_share": -4.0,
    "capital_share": -6.0,
    "digit_share": -3.0,
    "stutter_share": -10.0,
}
SAME_LABEL_WEIGHT = 1.0
DEFAULT_CRF_PARAMS = crf.CrfParams(
    np.array(list(RULE_WEIGHTS.values())), SAME_LABEL_WEIGHT * np.eye(2)
)

# Byte classes counted by the rules. Unlisted bytes are treated as the start of a lowercase or non-ASCII letter.
_BYTE_CLASSES = {
    "unseen": b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0)),
    "symbol": b"#*$%&|<>",
    "mark": b"!\"'()+,-./:;=?@[\\]^_`{}~",
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
}
_BYTE_CLASS_LOOKUP = np.array(
    [
        [*(byte in members for members in _BYTE_CLASSES.values()), True].index(True)
        for byte in range(256)
    ],
    np.uint8,
)
_SENTENCE_END = r"""[.!?…。！？]["')»”]?\s*$"""
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document limits on word count, percentage of repeated words and fraction of words in content lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


@dataclass(frozen=True)
class CrfTrainingSettings:
    """CRF training hyperparameters. ``max_examples`` and ``max_lines`` bound the data collected to the driver.

    Attributes:
        max_examples: Maximum number of annotated texts to train on, sampled by hash.
        max_lines: Maximum number of lines per annotated text. Longer texts raise an error.
        penalty: Strength of the regularisation towards the default parameters.
        steps: Number of gradient steps.
        rate: Learning rate.
    """

    max_examples: int = 2000
    max_lines: int = 1000
    penalty: float = 1.0
    steps: int = 60
    rate: float = 0.2


class _LineStats:
    """Statistics for each non-blank line in a slice of texts. Blank lines are tracked only in ``has_words``."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        self.all_bounds = sizes_to_offsets(pc.list_value_length(line_lists).to_numpy())
        self.has_words = ~pc.or_(
            pc.ascii_is_space(lines), pc.equal(lines, "")
        ).to_numpy(zero_copy_only=False)
        self.texts = lines.filter(self.has_words)
        self.bounds = np.flatnonzero(self.has_words).searchsorted(self.all_bounds)
        line_to_doc = np.arange(len(texts)).repeat(np.diff(self.bounds))
        word_ids, word_offsets = factorize_words(self.texts)
        self.words = np.diff(word_offsets)

        data, byte_offsets = flatten_bytes(self.texts)
        class_ids = _BYTE_CLASS_LOOKUP[data]
        self.kinds = {
            name: _segment_sums(class_ids == i, byte_offsets)
            for i, name in enumerate(_BYTE_CLASSES)
        }
        self.chars = np.diff(byte_offsets) - self.kinds["unseen"]
        line_ids = factorize(line_to_doc * len(line_to_doc) + factorize(self.texts))
        self.is_repeat = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
        word_to_doc = line_to_doc.repeat(self.words)
        self.stutters = _segment_sums(
            (np.diff(word_ids, prepend=-1) == 0)
            & (np.diff(word_to_doc, prepend=-1) == 0),
            word_offsets,
        )
        self.repeated_words = _segment_sums(
            _repeated_trigram_mask(word_ids, word_to_doc), word_offsets
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return _segment_sums(values, self.bounds)

    def rule_values(self) -> Iterator[np.ndarray]:
        """Yield an array of per-line feature values for each rule."""
        extractors = {
            "any_line": lambda: np.ones(len(self.words)),
            "log_words": lambda: np.log1p(self.words),
            "few_words": lambda: self.words <= 4,
            "ends_a_sentence": lambda: np.asarray(
                pc.match_substring_regex(self.texts, _SENTENCE_END), bool
            ),
            "repeats_a_line": lambda: self.is_repeat,
            "stutter_share": lambda: self.stutters / self.words,
        }
        for rule in RULE_WEIGHTS:
            yield (
                extractors[rule]()
                if rule in extractors
                else self.kinds[rule.removesuffix("_share")] / self.chars
            )

    def labels(self, crf_params: crf.CrfParams) -> np.ndarray:
        """Run Viterbi decoding on each text and return a boolean mask of content lines."""
        scores = memoryview(
            sum(
                weight * values
                for weight, values in zip(crf_params.weights, self.rule_values())
            )
        )
        transitions = crf_params.transitions.tolist()
        spans = pairwise(self.bounds.tolist())
        return np.frombuffer(
            b"".join(
                crf.viterbi(scores[start:stop], transitions) for start, stop in spans
            ),
            bool,
        )

    def with_blanks(self, labels: np.ndarray) -> pa.ListArray:
        """Return the line labels of each text, with nulls inserted for blank lines."""
        all_labels = np.zeros(len(self.has_words), bool)
        all_labels[self.has_words] = labels
        return build_list_array(
            self.all_bounds, pa.array(all_labels, mask=~self.has_words)
        )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(np.append(values, False), offsets[:-1], dtype=np.int64) * (
        np.diff(offsets) > 0
    )


def _repeated_trigram_mask(word_ids: np.ndarray, word_to_doc: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    vocab_size = int(word_ids.max(initial=0)) + 1
    mask = np.zeros(len(word_ids), bool)
    starts = np.flatnonzero(word_to_doc[:-2] == word_to_doc[2:])
    bigram_ids = factorize(
        (word_to_doc[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigram_ids = factorize(
        bigram_ids.astype(np.int64) * vocab_size + word_ids[starts + 2]
    )
    mask[starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)] = True
    return mask


def label_lines(column: str, crf_params: crf.CrfParams = DEFAULT_CRF_PARAMS) -> Column:
    """Return a struct of text-level counts, ``content_words`` and per-line ``is_content`` (null for blank lines)."""
    fields = (*_COUNT_COLUMNS, "content_words")

    @arrow_udf(
        ", ".join([*(f"{name} long" for name in fields), "is_content array<boolean>"])
    )
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for stats in map(_LineStats, iter_text_slices(batches)):
            is_content = stats.labels(crf_params)
            counts = (
                stats.words,
                stats.chars,
                stats.kinds["symbol"],
                stats.is_repeat,
                stats.repeated_words,
            )
            totals = map(stats.per_text, (*counts, stats.words * is_content))
            yield pa.StructArray.from_arrays(
                [*totals, stats.with_blanks(is_content)], [*fields, "is_content"]
            )

    return decode(sanitize_text(column))


def apply_quality_rules(
    docs: DataFrame,
    crf_params: crf.CrfParams = DEFAULT_CRF_PARAMS,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``kept`` flag and ``content`` with boilerplate lines removed.

    Words are split on ASCII whitespace and lines on line feeds. ``word_chars`` counts code points in words,
    ``n_symbols`` counts characters in ``#*$%&|<>``, ``n_dup_lines`` counts non-blank duplicates of an earlier line,
    and ``n_repeat_words`` counts words in repeated trigrams. Documents that fail the count thresholds are flagged
    ``base_failed`` and never kept. The rest are kept based on ``content_share``, the fraction of words in content
    lines. ``is_content`` holds the line labels.

    Rows are evaluated independently, so null and duplicate ids pass through, and other columns are not read. Null
    text is treated as empty: it has zero counts and fails. Texts are never truncated. Memory usage is about 30 times
    the text size for prose, and about 100 times in the worst case of one letter per line.
    """
    labelled = docs.select(
        col("doc_id").cast("long"),
        sanitize_text(),
        label_lines("text", crf_params).alias("lines"),
    )
    num_words = col("n_words")
    content_share = coalesce(try_divide("content_words", "n_words"), lit(0.0))
    base_failed = (num_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * num_words
    )
    content = F.filter(
        split("text", "\n"), lambda _, i: ~col("is_content")[i].eqNullSafe(False)
    )
    return labelled.select("doc_id", "text", "lines.*").select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (content_share >= thresholds.min_content_share)).alias("kept"),
        content_share.alias("content_share"),
        "is_content",
        array_join(content, "\n").alias("content"),
    )


def build_spliced_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    num_examples: int = 1000,
    chunk_size: int = 3,
) -> DataFrame:
    """Build line-annotated examples for :func:`fit_line_labeller` from a document-level ``label`` (1 good, 0 poor).

    Lines inherit their document's label. To expose the CRF to label transitions, each example concatenates about five
    short chunks of lines, sampled by hash from at most ``max_documents`` documents. Duplicates of an earlier line are
    labelled as boilerplate.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    doc_lines = with_columns_no_pushdown(
        sample_labelled_documents(docs, labels, max_documents), {"lines": lines}
    ).filter("size(lines) > 0")
    chunks = doc_lines.select(
        "*", explode(sequence(lit(1), size("lines"), lit(chunk_size))).alias("first")
    ).select(
        xxhash64("doc_id", "first").alias("draw"),
        "label",
        F.slice("lines", col("first"), chunk_size).alias("lines"),
    )
    sample = chunks.orderBy("draw").limit(5 * num_examples)
    chunk = struct(
        "draw", "lines", array_repeat(col("label") == 1, size("lines")).alias("is_good")
    )
    grouped = sample.groupBy(pmod("draw", lit(num_examples))).agg(
        sort_array(collect_list(chunk)).alias("runs")
    )
    flattened = grouped.select(
        flatten("runs.lines").alias("lines"), flatten("runs.is_good").alias("is_good")
    )
    is_first_occurrence = transform(
        "lines", lambda line, i: array_position("lines", line) == i + 1
    )
    is_content = zip_with(
        "is_good", is_first_occurrence, lambda is_good, is_first: is_good & is_first
    )
    return flattened.select(
        array_join("lines", "\n").alias("text"), is_content.alias("is_content")
    )


def fit_line_labeller(
    examples: DataFrame, settings: CrfTrainingSettings = CrfTrainingSettings()
) -> crf.CrfParams:
    """Train the field on a bounded sample of rows with a ``text`` and, in ``is_content``, a label for each line.

    A null label means boilerplate. Without any examples, the result is the untrained rules.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = pc.list_flatten(batch["is_content"]).fill_null(False)
            for stats in map(_LineStats, iter_text_slices([batch["text"]])):
                slice_labels = labels[: len(stats.has_words)].filter(stats.has_words)
                labels = labels[len(stats.has_words) :]
                slice_features = build_list_array(
                    stats.bounds * len(RULE_WEIGHTS),
                    np.column_stack(list(stats.rule_values())).ravel(),
                )
                yield pa.record_batch(
                    {
                        "features": slice_features,
                        "labels": build_list_array(stats.bounds, slice_labels),
                    }
                )

    num_lines = size(split("text", "\n"))
    is_valid = (num_lines == array_size("is_content")) & (
        num_lines <= settings.max_lines
    )
    error_message = f"an example needs a label for each line, and at most {settings.max_lines} lines"
    sample = (
        examples.select(sanitize_text(), "is_content")
        .orderBy(xxhash64("text"))
        .limit(settings.max_examples)
    )
    validated = sample.filter(assert_true(is_valid, error_message).isNull())
    train_table = validated.mapInArrow(
        extract_features, "features array<double>, labels array<boolean>"
    ).toArrow()
    features, (labels, offsets) = flatten_lists(train_table["features"])[
        0
    ], flatten_lists(train_table["labels"])
    feature_matrix = features.reshape(-1, len(RULE_WEIGHTS))
    return crf.train(
        DEFAULT_CRF_PARAMS,
        feature_matrix,
        labels.astype(np.intp),
        offsets,
        settings.penalty,
        settings.steps,
        settings.rate,
    )
