"""Random-indexing word vectors (Kanerva et al., 2000) and per-document pooling.

Every term has a sparse random *index vector*. Its *context vector* is the sum of the index vectors of its neighbours
over the whole corpus. Terms are hashed into a fixed number of buckets, so model size is independent of vocabulary size.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from demandloom.llm.batches import terms, iter_text_slices
from demandloom.llm.tables import sanitize_text
from demandloom.operators.tallies import aggregate_counts

# Number of equal-width sections in an index vector. Each has exactly one nonzero entry, +1 or -1.
_SECTIONS = 4


def hash_terms(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash terms case-sensitively and return a flat array of bucket ids with the offsets of each text."""
    term_lists = terms(texts)
    encoded = term_lists.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.int64,
    )
    return (hashes % num_buckets)[
        encoded.indices.to_numpy()
    ], term_lists.offsets.to_numpy()


def build_word_vectors(
    docs: DataFrame, num_buckets: int, dimensions: int, seed: int
) -> np.ndarray:
    """Build one unit vector per bucket, equally weighting its index vector and its context vector over ``docs``."""
    if dimensions % _SECTIONS:
        raise ValueError(
            f"dimensions must be a multiple of {_SECTIONS}, not {dimensions}"
        )

    def generate_index_vectors() -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(seed)
        width = dimensions // _SECTIONS
        positions = (
            rng.integers(width, size=(_SECTIONS, num_buckets))
            + width * np.arange(_SECTIONS)[:, None]
        )
        return positions, rng.choice([-1, 1], size=positions.shape)

    def accumulate_contexts(contexts: np.ndarray, batch: pa.RecordBatch) -> None:
        positions, signs = generate_index_vectors()
        for texts in iter_text_slices([batch["text"]]):
            bucket_ids, offsets = hash_terms(texts, num_buckets)
            has_previous = np.ones(len(bucket_ids) + 1, bool)
            has_previous[offsets] = False
            right_indices = np.flatnonzero(has_previous)
            left = bucket_ids[right_indices - 1]
            right = bucket_ids[right_indices]
            for row_offsets, neighbours in (
                (left * dimensions, right),
                (right * dimensions, left),
            ):
                for section in range(_SECTIONS):
                    np.add.at(
                        contexts,
                        row_offsets + positions[section][neighbours],
                        signs[section][neighbours],
                    )

    contexts = aggregate_counts(
        docs.select(sanitize_text()), num_buckets * dimensions, accumulate_contexts
    ).reshape(num_buckets, dimensions)
    positions, signs = generate_index_vectors()
    index_vectors = np.zeros((num_buckets, dimensions), np.float32)
    index_vectors[np.arange(num_buckets), positions] = signs
    return _l2_normalise(
        _l2_normalise(contexts.astype(np.float32)) + _l2_normalise(index_vectors)
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row per text: the mean and standard deviation of its term vectors, plus four repetition features.

    These are the norm of the mean, the ratio of distinct buckets to terms, the fraction of consecutive duplicates,
    and the log term count. A text without terms produces a row of zeros.
    """
    bucket_ids, offsets = hash_terms(texts, len(vectors))
    term_counts = np.diff(offsets)
    means, mean_squares = np.zeros((2, len(texts), vectors.shape[1]), np.float32)
    distinct_ratios, repeat_ratios = np.zeros((2, len(texts)))
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        if stop > start:
            ids = bucket_ids[start:stop]
            unique_ids, counts = np.unique(ids, return_counts=True)
            weights = (counts / len(ids)).astype(np.float32)
            term_vectors = vectors[unique_ids]
            means[row], mean_squares[row] = weights @ term_vectors, weights @ (
                term_vectors * term_vectors
            )
            distinct_ratios[row], repeat_ratios[row] = len(unique_ids) / len(
                ids
            ), np.count_nonzero(ids[1:] == ids[:-1]) / len(ids)
    stds = np.sqrt(np.maximum(mean_squares - means**2, 0))
    repetition_features = [
        np.linalg.norm(means, axis=1),
        distinct_ratios,
        repeat_ratios,
        np.log1p(term_counts),
    ]
    return np.column_stack([means, stds, *repetition_features]).astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
