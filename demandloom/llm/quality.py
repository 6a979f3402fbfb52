"""Document quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from demandloom.kernels.arrays import to_list_array, to_matrix
from demandloom.llm.batches import iter_text_slices
from demandloom.llm.labels import sample_labelled_documents
from demandloom.llm.learning import Adam, sigmoid
from demandloom.llm.random_indexing import pool_word_vectors, build_word_vectors
from demandloom.llm.tables import sanitize_text
from demandloom.runtime import repartition_for_compute


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters for the quality classifier.

    Attributes:
        max_examples: Maximum number of labelled documents used to train the network. Word vectors use all documents.
        buckets: Number of hash buckets, each with one word vector.
        dimensions: Word vector dimensionality.
        calibration_folds: Number of cross-validation folds. The temperature is fitted to the out-of-fold logits.
    """

    max_examples: int = 20_000
    buckets: int = 2**15
    dimensions: int = 64
    hidden_units: int = 32
    steps: int = 1500
    batch_rows: int = 128
    learning_rate: float = 0.003
    weight_decay: float = 0.002
    calibration_folds: int = 3
    seed: int = 42


@dataclass(frozen=True)
class QualityNetwork:
    """A network with standardised inputs, one ReLU hidden layer and a single logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, (hidden @ self.weights + self.bias) / self.temperature

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1."""
        return self.forward(features)[-1]

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, weight_decay: float
    ) -> list[np.ndarray]:
        """Return the weight and bias gradients of mean cross-entropy plus weight decay, before calibration."""
        inputs, hidden, logits = self.forward(features)
        logit_grad = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(logit_grad, self.weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + weight_decay * self.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + weight_decay * self.weights,
            logit_grad.sum(keepdims=True),
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``network`` is None if there were no training examples."""

    vectors: Broadcast
    network: QualityNetwork | None

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is of good quality, or 0.5 if there is no network.

        The score depends only on the text, so duplicate rows get the same score. Null text is treated as empty. Texts
        are never truncated, and memory usage is a few tens of times the text size.
        """
        vectors, network = self.vectors, self.network

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                yield pa.array(
                    sigmoid(network.logits(pool_word_vectors(texts, vectors.value)))
                )

        return quality_score(sanitize_text(column)) if network else lit(0.5)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on those in ``labels`` (``label`` 1 is good, 0 is bad).

    Rows with a null label or id are ignored, and duplicate ids count once.
    """
    word_vectors = build_word_vectors(
        docs, settings.buckets, settings.dimensions, settings.seed
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    @arrow_udf("array<double>")
    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield to_list_array(pool_word_vectors(texts, broadcast_vectors.value))

    sample = repartition_for_compute(
        sample_labelled_documents(docs, labels, settings.max_examples), ["doc_id"]
    )
    examples = (
        sample.select("doc_id", "label", embed_texts("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return QualityModel(broadcast_vectors, None)
    network = fit_calibrated(
        to_matrix(examples["features"]), examples["label"].to_numpy(), settings
    )
    return QualityModel(broadcast_vectors, network)


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, settings: QualitySettings
) -> QualityNetwork:
    """Train a network on all examples and calibrate its temperature on out-of-fold logits."""
    network = fit_network(features, labels, settings)
    if len(labels) < settings.calibration_folds:
        return network
    folds = np.arange(len(labels)) % settings.calibration_folds
    oof_logits = np.empty(len(labels))
    for fold in range(settings.calibration_folds):
        held_out = folds == fold
        oof_logits[held_out] = fit_network(
            features[~held_out], labels[~held_out], settings
        ).logits(features[held_out])
    return replace(network, temperature=fit_temperature(oof_logits, labels))


def fit_network(
    features: np.ndarray, labels: np.ndarray, settings: QualitySettings
) -> QualityNetwork:
    """Minimise cross-entropy with weight decay over random mini-batches."""
    rng = np.random.default_rng(settings.seed)
    input_dim = features.shape[1]
    units = settings.hidden_units
    hidden_weights = rng.normal(0, input_dim**-0.5, (input_dim, units))
    weights = rng.normal(0, units**-0.5, units)
    parameters = [hidden_weights, np.zeros(units), weights, np.zeros(1)]
    network = QualityNetwork(
        features.mean(axis=0), np.maximum(features.std(axis=0), 0.05), *parameters
    )
    optimiser = Adam(parameters, settings.learning_rate)
    for _ in range(settings.steps):
        batch_indices = rng.integers(len(labels), size=settings.batch_rows)
        optimiser.step(
            network.gradients(
                features[batch_indices], labels[batch_indices], settings.weight_decay
            )
        )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy (Guo et al., 2017).

    Targets are smoothed as in Platt (1999), since perfectly separable classes would otherwise drive it to zero.
    """
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )

    def loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=loss))
