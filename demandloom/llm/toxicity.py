"""A toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

No negative labels are required. Given the toxic class ``prior``, the risk on clean documents is estimated as the loss
of classifying all unlabelled text as clean, minus ``prior`` times the loss of classifying the toxic examples as clean.
The true risk is non-negative, so training corrects the estimate whenever it falls below zero.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from demandloom.llm.batches import (
    flatten_lists,
    build_list_array,
    terms,
    iter_text_slices,
)
from demandloom.llm.labels import sample_labelled_documents
from demandloom.llm.learning import Adam, sigmoid
from demandloom.llm.tables import sanitize_text
from demandloom.runtime import materialize_lookup, materialize, repartition_for_compute

# A cue's strength is its smoothed term frequency: sqrt(_TERM_SPAN * count / (terms in the text + _TERM_SPAN)).
_TERM_SPAN = 50
# Strengths are summed as fixed-point integers. One occurrence in a text of a few hundred terms is about ``_MENTION``.
_STRENGTH_STEPS, _MENTION = 1000, 400
_CUES_TYPE = "struct<cue: array<int>, strength: array<float>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Attributes:
        prior: Fraction of toxic documents in the corpus. Defaults to their fraction among the labelled documents.
        max_positives: Maximum number of confirmed toxic documents to train on. All unlabelled text is used.
        min_evidence: Minimum log-likelihood ratio for a term to be selected as a cue (a classifier feature).
            Every term that occurs in at least two toxic examples is counted over the corpus and tested.
        shard_rows: Approximate rows per corpus shard. Shards are smaller if needed to reach ``min_shards``.
            Each shard trains a classifier against all toxic examples, and the weights are averaged.
        shrinkage: L1 penalty per unit of weight, measured in toxic examples.
        dropout: Fraction of cues masked in each step, so that a text can be classified from a subset of its cues.
    """

    prior: float | None = None
    max_positives: int = 10_000
    min_evidence: float = 3.0
    shard_rows: int = 50_000
    min_shards: int = 4
    steps: int = 400
    learning_rate: float = 0.1
    shrinkage: float = 0.01
    dropout: float = 0.5
    seed: int = 42

    def __post_init__(self) -> None:
        if self.prior is not None and not 0 < self.prior < 1:
            raise ValueError(f"prior must lie between 0 and 1, not {self.prior}")


@dataclass(frozen=True)
class Cues:
    """A sparse feature matrix in COO format, with one row per text and one column per cue."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    strengths: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, vocabulary: pa.Array) -> "Cues":
        """Build the matrix from case-insensitive counts of ``vocabulary`` terms over each full text."""
        tokens = terms(pc.utf8_lower(texts))
        cue_indices = pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
        return cls.of_terms(cue_indices, tokens.offsets.to_numpy())

    @classmethod
    def of_terms(cls, cue_indices: np.ndarray, offsets: np.ndarray) -> "Cues":
        """Build the matrix from each token's cue index (-1 if out of vocabulary) and each text's token offsets."""
        matches = np.flatnonzero(cue_indices >= 0)
        cells = (
            np.searchsorted(offsets, matches, side="right") - 1
        ) << 32 | cue_indices[matches]
        cells, counts = np.unique(cells, return_counts=True)
        strengths = np.sqrt(
            _TERM_SPAN * counts / (np.diff(offsets)[cells >> 32] + _TERM_SPAN)
        )
        return cls(
            len(offsets) - 1,
            cells >> 32,
            cells.astype(np.int32),
            strengths.astype(np.float32),
        )

    @classmethod
    def from_column(cls, column: pa.ChunkedArray) -> "Cues":
        """Rebuild the matrix from the output of :meth:`to_column`."""
        columns, offsets = flatten_lists(pc.struct_field(column, "cue"))
        rows = np.repeat(np.arange(len(column)), np.diff(offsets))
        return cls(
            len(column),
            rows,
            columns,
            flatten_lists(pc.struct_field(column, "strength"))[0],
        )

    def to_column(self) -> pa.StructArray:
        """Return each text's cue indices and strengths as an Arrow struct array."""
        offsets = np.searchsorted(self.rows, np.arange(self.count + 1))
        lists = [
            build_list_array(offsets, self.columns),
            build_list_array(offsets, self.strengths),
        ]
        return pa.StructArray.from_arrays(lists, ["cue", "strength"])

    def totals(self, cue_count: int) -> np.ndarray:
        """Return the total strength of each of ``cue_count`` cues as a fixed-point integer."""
        return np.bincount(
            self.columns, np.ceil(self.strengths * _STRENGTH_STEPS), cue_count
        ).astype(np.int64)

    def only(self, keep_mask: np.ndarray) -> "Cues":
        """Return a copy with the strengths of cues outside ``keep_mask`` set to zero."""
        return replace(self, strengths=self.strengths * keep_mask[self.columns])

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's log odds. ``weights`` holds one weight per cue, followed by the bias."""
        return (
            np.bincount(self.rows, self.strengths * weights[self.columns], self.count)
            + weights[-1]
        )

    def gradient(self, logit_grads: np.ndarray, weight_count: int) -> np.ndarray:
        """Backpropagate loss gradients from the logits to the ``weight_count`` weights, including the bias."""
        return np.append(
            np.bincount(
                self.columns, self.strengths * logit_grads[self.rows], weight_count - 1
            ),
            logit_grads.sum(),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: lower-case cue terms and one weight per cue, followed by the bias."""

    cues: pa.Array
    weights: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return a toxicity score between 0 and 1 for each text.

        The score depends only on the text, so duplicate rows get the same score. Null and empty texts are scored as
        having no cues. Texts are never truncated, and scoring one takes tens of times its size in memory.
        """

        @arrow_udf("double")
        def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                yield pa.array(
                    sigmoid(Cues.find(texts, self.cues).logits(self.weights))
                )

        return toxicity_score(sanitize_text(column))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a classifier with the ``docs`` labelled toxic (``label`` 1) as positives and all ``docs`` as unlabelled data.

    Labels of 0 are only used to estimate the prior. If there are none, set the prior explicitly; otherwise it falls
    back to roughly the confirmed toxic fraction of the corpus. Labels with a null value or id are ignored, and toxic
    examples are deduplicated by text. If there are no toxic examples, every score is 0.
    """
    toxic_docs = sample_labelled_documents(
        docs, labels.filter(col("label") == 1), settings.max_positives
    )
    examples = materialize(toxic_docs.select("text").distinct())
    if not (example_count := examples.count()):
        return ToxicityModel(pa.array([], pa.large_binary()), np.array([-np.inf]))
    prior = settings.prior or _estimate_class_prior(docs, labels)
    corpus = docs.select("doc_id", sanitize_text())
    cues, doc_count = _select_cues(corpus, examples, example_count, prior, settings)

    @arrow_udf(_CUES_TYPE)
    def find_cues(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield Cues.find(texts, cues).to_column()

    positive_features = examples.select(
        xxhash64("text").alias("order"), find_cues("text").alias("cues")
    ).toArrow()
    positives = docs.sparkSession.sparkContext.broadcast(
        positive_features.sort_by("order")["cues"]
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        unlabelled = Cues.from_column(shard.sort_by("order")["cues"])
        weights = minimise_risk(
            Cues.from_column(positives.value),
            unlabelled,
            len(cues) + 1,
            prior,
            settings,
        )
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "weight": weights * len(shard) / doc_count,
            }
        )

    shard_count = max(settings.min_shards, math.ceil(doc_count / settings.shard_rows))
    unlabelled = corpus.select(
        xxhash64("doc_id", "text").alias("order"), find_cues("text").alias("cues")
    )
    sharded = repartition_for_compute(
        unlabelled.withColumn("shard", pmod("order", lit(shard_count))), ["shard"]
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "place long, weight double"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    mean_weight = (
        F.sum(col("weight").cast("decimal(28, 18)")).cast("double").alias("weight")
    )
    return ToxicityModel(
        cues,
        shard_weights.groupBy("place")
        .agg(mean_weight)
        .toArrow()
        .sort_by("place")["weight"]
        .to_numpy(),
    )


def risk_gradient(
    positives: Cues, unlabelled: Cues, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss.

    If the estimated risk on clean documents is negative, return the negated gradient of that estimate instead.
    """
    positive_probs = sigmoid(positives.logits(weights))
    unlabelled_probs = sigmoid(unlabelled.logits(weights))
    toxic_grad = positives.gradient(
        prior * positive_probs * (1 - positive_probs) / positives.count, len(weights)
    )
    clean_grad = (
        unlabelled.gradient(
            unlabelled_probs * (1 - unlabelled_probs) / unlabelled.count, len(weights)
        )
        - toxic_grad
    )
    return (
        clean_grad - toxic_grad
        if unlabelled_probs.mean() >= prior * positive_probs.mean()
        else -clean_grad
    )


def minimise_risk(
    positives: Cues,
    unlabelled: Cues,
    weight_count: int,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Train one classifier and return its ``weight_count`` weights. Cue weights are constrained to be non-negative."""
    weights = np.zeros(weight_count)
    penalty = np.full(weight_count, settings.shrinkage * prior / positives.count)
    weights[-1], penalty[-1] = math.log(prior / (1 - prior)), 0
    optimiser = Adam([weights], settings.learning_rate)
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.steps):
        keep_mask = rng.random(weight_count) >= settings.dropout
        optimiser.step(
            [
                risk_gradient(
                    positives.only(keep_mask),
                    unlabelled.only(keep_mask),
                    weights,
                    prior,
                )
                + penalty
            ]
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _estimate_class_prior(docs: DataFrame, labels: DataFrame) -> float:
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    toxic_count, clean_count = matched_labels.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    return (toxic_count + 1) / (toxic_count + (clean_count or docs.count()) + 2)


def _select_cues(
    corpus: DataFrame,
    examples: DataFrame,
    example_count: int,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[pa.Array, int]:
    """Return the terms that are significantly overrepresented in toxic examples, and the corpus document count.

    Candidates must occur in at least two examples. They are counted and scored in Spark, and only the selected cues
    are collected to the driver.
    """
    aggregates = F.sum("texts").alias("texts"), F.sum("strength").alias("observed")
    candidates = materialize_lookup(
        _aggregate_term_strengths(examples)
        .groupBy("term")
        .agg(*aggregates)
        .filter("texts >= 2")
        .drop("texts")
    )
    doc_count = corpus.count()
    grouped_terms = (
        _aggregate_term_strengths(corpus)
        .join(candidates, "term")
        .groupBy("term", "observed")
    )
    observed = col("observed")
    expected = F.sum("strength") * (example_count / doc_count)
    # Poisson log-likelihood ratio. The true lift cannot exceed 1 / prior, even for a term found only in toxic texts.
    lift = least(greatest(observed / expected, lit(1.0)), lit(1 / prior))
    log_ratio = (observed * log(lift) - expected * (lift - 1)) / _MENTION
    scored_terms = grouped_terms.agg(
        when(lift >= min(2, prior**-0.5), log_ratio).otherwise(0.0).alias("evidence")
    )
    cues = scored_terms.filter(col("evidence") >= settings.min_evidence).toArrow()
    ranked = cues.sort_by(
        [("evidence", "descending"), ("observed", "descending"), ("term", "ascending")]
    )
    return ranked["term"].combine_chunks().cast(pa.large_binary()), doc_count


def _aggregate_term_strengths(docs: DataFrame) -> DataFrame:
    """Return each ``term`` with its document frequency (``texts``) and total ``strength``, per slice of texts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_slices(batch["text"] for batch in batches):
            tokens = terms(pc.utf8_lower(texts))
            encoded = tokens.flatten().dictionary_encode()
            features = Cues.of_terms(
                encoded.indices.to_numpy(), tokens.offsets.to_numpy()
            )
            vocabulary = encoded.dictionary
            columns = [
                vocabulary.cast(pa.string()),
                np.bincount(features.columns),
                features.totals(len(vocabulary)),
            ]
            yield pa.record_batch(columns, names=["term", "texts", "strength"])

    return docs.select("text").mapInArrow(
        count_terms, "term string, texts long, strength long"
    )
