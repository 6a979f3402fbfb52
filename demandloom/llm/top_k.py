"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, tile by tile, without materializing the scores. Each pass merges the
per-tile score histograms and narrows every query's range to the bin containing its k-th highest score. Once that
range is a single value, a final pass selects the scores at or above it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from demandloom.llm.batches import flatten_lists
from demandloom.llm.tables import is_finite_vector
from demandloom.runtime import materialize, repartition_for_compute

_SCORES_PER_BATCH = 2**20
# Inner products of vectors up to this norm are exactly representable in float64.
_MAX_EXACT_NORM = 2.0**26
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class TileSettings:
    """Tile size (about ``query_rows`` by ``candidate_rows`` per task) and histogram size (2 ** ``bin_bits`` bins)."""

    query_rows: int = 16_384
    candidate_rows: int = 32_768
    bin_bits: int = 10


@dataclass(frozen=True)
class _ScoreBatch:
    """Scores for a batch of a tile's queries. ``in_play`` marks scores >= the query's ``low``, except self-matches."""

    queries: pa.Table
    vec_ids: np.ndarray
    values: np.ndarray
    in_play: np.ndarray

    def __getitem__(self, column: str) -> np.ndarray:
        return self.queries[column].to_numpy()


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Rows are deduplicated by id, keeping the greatest vector.
    """
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & is_finite_vector("embedding")
    )
    vector = transform(
        "embedding", lambda component: floor(scale * component.cast("double"))
    )
    return valid_embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TileSettings = TileSettings(),
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the output format of :func:`quantise`. The score is the inner product, ties are broken by
    smaller id, and self-matches are excluded. Shorter vectors are treated as zero-padded, and scores are clamped to
    the int64 range. Each tile emits at most ``k`` rows per query, regardless of ties.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    # Alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    queries, candidates = (
        materialize(
            df.select(*(col(name).alias(name) for name in ("vec_id", "vector")))
        )
        for df in (queries, candidates)
    )
    (query_count, query_norm), (candidate_count, candidate_norm) = _count_and_max_norm(
        queries
    ), _count_and_max_norm(candidates)
    query_blocks = max(1, math.ceil(query_count / tiling.query_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = math.ceil(
        max(candidate_count / tiling.candidate_rows, parallelism / query_blocks)
    )
    candidate_tiles = _group_by_tile(
        candidates, ("candidate_block", candidate_blocks), ("query_block", query_blocks)
    )

    def scan_tiles(
        ranges: DataFrame,
        process_batch: Callable[[_ScoreBatch], list[np.ndarray]],
        *columns: str,
    ) -> DataFrame:
        def score_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            parts = [
                np.stack(process_batch(scores))
                for scores in _score_tile(tile_queries, tile_candidates)
            ]
            return pa.table(
                list(np.hstack([np.empty((len(columns), 0), np.int64), *parts])),
                names=columns,
            )

        tiles = _group_by_tile(
            ranges, ("query_block", query_blocks), ("candidate_block", candidate_blocks)
        ).cogroup(candidate_tiles)
        return tiles.applyInArrow(
            score_tile, ", ".join(f"{name} long" for name in columns)
        )

    # Invariant: a query's k-th score lies in [low, low + 2 ** bits), and it needs ``wanted`` results from that range.
    bits = min(64, math.ceil(1.001 * query_norm * candidate_norm).bit_length() + 1)
    ranges = queries.withColumns(
        {"low": lit(-(2 ** (bits - 1))).cast("long"), "wanted": lit(k).cast("long")}
    )
    while bits:
        next_bits = max(0, bits - tiling.bin_bits)
        bins = scan_tiles(
            ranges,
            partial(_build_score_histogram, bits, next_bits),
            "vec_id",
            "wanted",
            "low",
            "count",
        )
        ranges, bits = (
            queries.join(materialize(_find_cutoff_bins(bins)), "vec_id"),
            next_bits,
        )

    top_scores = scan_tiles(ranges, _select_top_scores, "query_id", "vec_id", "score")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Yield exact inner products of integer vectors, one batch of ``left`` rows at a time against all of ``right``."""
    right_float = right.astype(np.float64)
    batch_size = max(1, _SCORES_PER_BATCH // max(len(right), 1024))
    large_norm_columns = np.flatnonzero(
        np.linalg.norm(right_float, axis=1) > _MAX_EXACT_NORM
    )
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        large_norm_rows = np.flatnonzero(
            np.linalg.norm(batch, axis=1) > _MAX_EXACT_NORM
        )
        scores = (
            (batch.astype(np.float64) @ right_float.T)
            .clip(-(2.0**62), 2.0**62)
            .astype(np.int64)
        )
        if len(large_norm_rows):
            scores[large_norm_rows] = _bigint_inner_products(
                batch[large_norm_rows], right
            )
        if len(large_norm_columns):
            scores[:, large_norm_columns] = _bigint_inner_products(
                batch, right[large_norm_columns]
            )
        yield scores


def _bigint_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(object) @ right.astype(object).T).clip(
        _INT64_INFO.min, _INT64_INFO.max
    )


def _count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    """Return the number of vectors and their maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    count, max_squared_norm = vectors.agg(F.count("*"), F.max(squared_norm)).first()
    return count, math.sqrt(max_squared_norm or 0)


def _group_by_tile(
    vectors: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
):
    """Hash vectors into blocks on ``hash_axis``, replicate them across ``replica_axis``, and group by tile."""
    keys = ["query_block", "candidate_block"]
    bucketed = vectors.withColumn(
        hash_axis[0], pmod(F.hash("vec_id"), lit(hash_axis[1]))
    )
    return repartition_for_compute(
        bucketed.withColumn(
            replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
        ),
        keys,
    ).groupBy(*keys)


def _score_tile(queries: pa.Table, candidates: pa.Table) -> Iterator[_ScoreBatch]:
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    left = _to_padded_matrix(queries["vector"])
    right = _to_padded_matrix(candidates["vector"])
    vec_ids = candidates["vec_id"].to_numpy()
    shared_dims = min(left.shape[1], right.shape[1])
    for scores in inner_products(left[:, :shared_dims], right[:, :shared_dims]):
        batch = queries[: len(scores)]
        queries = queries[len(scores) :]
        is_eligible = (scores >= batch["low"].to_numpy()[:, None]) & (
            vec_ids != batch["vec_id"].to_numpy()[:, None]
        )
        yield _ScoreBatch(batch, vec_ids, scores, is_eligible)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _build_score_histogram(
    range_bits: int, bin_shift: int, scores: _ScoreBatch
) -> list[np.ndarray]:
    """Count each query's in-range scores in bins of width 2 ** ``bin_shift``, omitting bins below its cutoff."""
    bin_count = 1 << (range_bits - bin_shift)
    first_bin = scores["low"] >> bin_shift
    rows = np.nonzero(scores.in_play)[0]
    bins = (scores.values[scores.in_play] >> bin_shift) - first_bin[rows]
    in_range = (bins >= 0) & (bins < bin_count)
    counts = np.bincount(
        (rows * bin_count + bins)[in_range], minlength=len(first_bin) * bin_count
    ).reshape(-1, bin_count)
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (count_above < scores["wanted"][:, None]))
    return [
        scores["vec_id"][rows],
        scores["wanted"][rows],
        (first_bin[rows] + bins) << bin_shift,
        counts[rows, bins],
    ]


def _find_cutoff_bins(bins: DataFrame) -> DataFrame:
    """Return the global histogram bin containing each query's k-th score, and the number of results needed from it."""
    totals = bins.groupBy("vec_id", "wanted", "low").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("vec_id").orderBy(desc("low"))
    ) - col("count")
    top_bins = totals.withColumn("wanted", col("wanted") - count_above).filter(
        "wanted > 0"
    )
    return top_bins.groupBy("vec_id").agg(
        F.min("low").alias("low"), F.min("wanted").alias("wanted")
    )


def _select_top_scores(scores: _ScoreBatch) -> list[np.ndarray]:
    """Select the scores above each query's k-th score, plus up to ``wanted`` ties in ascending id order."""
    is_tied = scores.in_play & (scores.values == scores["low"][:, None])
    rows, columns = np.nonzero(
        scores.in_play
        & ~(is_tied & (is_tied.cumsum(axis=1) > scores["wanted"][:, None]))
    )
    return [
        scores["vec_id"][rows],
        scores.vec_ids[columns],
        scores.values[rows, columns],
    ]
