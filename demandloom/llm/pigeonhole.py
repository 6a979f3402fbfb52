"""Exact Hamming-distance search using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and assign each a threshold of at least -1, so that the thresholds sum to d - m + 1.
Two fingerprints within distance d are then within the threshold in at least one partition. Any such allocation finds
all neighbours, so each fingerprint uses the one with the fewest estimated candidates, which avoids hot buckets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from demandloom.operators.tallies import aggregate_counts
from demandloom.runtime import materialize_lookup

BITS = 64
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 20
# Maximum bit width of the histograms used to estimate candidate counts.
HISTOGRAM_BITS = 11
# Target number of fingerprints per block of an index bucket.
BLOCK_ROWS = 1024
_PROBES_PER_BATCH = 2**17


def unpack_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def bits_to_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).astype(np.int64))


def hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    """Return the number of ``width``-bit values in a Hamming ball of each radius from 0 to ``distance``."""
    return np.cumsum(
        [float(math.comb(width, radius)) for radius in range(distance + 1)]
    )


def partition_bits(correlation: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Split the bits into evenly sized partitions, greedily adding the most correlated unassigned bit to each."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(correlation)))
    partitions = []
    for remaining_partitions in range(num_partitions, 0, -1):
        partition = []
        for _ in range(len(unassigned) // remaining_partitions):
            scores = abs_correlation[np.ix_(unassigned, partition or unassigned)].sum(
                axis=1
            )
            partition.append(unassigned.pop(int(scores.argmax())))
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's minimum-cost threshold allocation and its cost, using dynamic programming.

    ``costs[f, p, t]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``f``. Threshold ``t`` covers
    ``t + 1`` of the required ``d + 1`` units. A threshold of -1 has zero cost.
    """
    num_rows, num_partitions, num_units = costs.shape
    min_costs = np.full((num_rows, num_units + 1), np.inf)
    min_costs[:, 0] = 0
    choices = np.zeros((num_partitions, num_rows, num_units + 1), np.int64)
    for part in range(num_partitions):
        prev_costs = min_costs.copy()
        part_costs = np.column_stack([np.zeros(num_rows), costs[:, part]])
        for covered in range(1, num_units + 1):
            total_costs = prev_costs[:, covered::-1] + part_costs[:, : covered + 1]
            min_costs[:, covered], choices[part, :, covered] = total_costs.min(
                axis=1
            ), total_costs.argmin(axis=1)
    thresholds = np.empty((num_rows, num_partitions), np.int64)
    remaining_units = np.full(num_rows, num_units)
    for part in reversed(range(num_partitions)):
        thresholds[:, part] = choices[part, np.arange(num_rows), remaining_units] - 1
        remaining_units -= thresholds[:, part] + 1
    return thresholds, min_costs[:, num_units]


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        threshold_costs = hamming_ball_sizes(width, distance) * (
            PROBE_COST + num_fingerprints / 2**width
        )
        return allocate_thresholds(np.tile(threshold_costs, (1, num_partitions, 1)))[1][
            0
        ]

    return min(range(1, distance + 2), key=estimate_cost)


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics used to estimate their candidate counts.

    Each partition is split into slices that are assumed independent. ``shares[s, v, k]`` is the fraction of all
    ``fingerprints`` whose slice ``s`` differs from the value ``v`` in exactly ``k`` bits.
    """

    distance: int
    fingerprints: int
    partitions: list[list[int]]
    shares: np.ndarray

    @classmethod
    def fit(cls, nodes: DataFrame, distance: int) -> "ProbePlan":
        """Build a plan from the bit correlations and slice histograms of the ``fingerprint`` column."""
        fingerprints = nodes.select("fingerprint")
        total, correlation = _compute_bit_correlation(fingerprints)
        partitions = partition_bits(
            correlation, choose_partition_count(total, distance)
        )
        slices = [
            bits for partition in partitions for bits in _split_partition(partition)
        ]

        def count_values(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = unpack_fingerprints(batch["fingerprint"].to_numpy())
            for histogram, positions in zip(counts.reshape(len(slices), -1), slices):
                histogram += np.bincount(
                    _slice_values(bits, positions), minlength=len(histogram)
                )

        histograms = aggregate_counts(
            fingerprints, len(slices) << HISTOGRAM_BITS, count_values
        ).reshape(len(slices), -1)
        values = np.arange(2**HISTOGRAM_BITS)
        shares = np.zeros((*histograms.shape, distance + 1))
        for flip_mask in values[np.bitwise_count(values) <= distance]:
            shares[:, :, flip_mask.bit_count()] += histograms[
                :, values ^ flip_mask
            ] / max(1, total)
        return cls(distance, total, partitions, shares)

    @property
    def indexed(self) -> list[list[int]]:
        """The partitions to index: the bit partitions, followed by one covering the full fingerprint."""
        return [*self.partitions, list(range(BITS))]

    def candidate_counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the number of candidates for each fingerprint, partition and threshold."""
        bits = unpack_fingerprints(fingerprints)
        shares_iter = iter(self.shares)
        counts = []
        for partition in self.partitions:
            cdf = np.ones((len(bits), self.distance + 1))
            for positions in _split_partition(partition):
                slice_pmf = next(shares_iter)[_slice_values(bits, positions)]
                convolved = [
                    (cdf[:, k::-1] * slice_pmf[:, : k + 1]).sum(axis=1)
                    for k in range(self.distance + 1)
                ]
                cdf = np.column_stack(convolved)
            counts.append(self.fingerprints * cdf)
        return np.stack(counts, axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold for each of the ``indexed`` partitions.

        A fingerprint with too many candidates in every partition falls back to an exact lookup of each possible
        neighbour. This bounds the work per fingerprint in very large groups of near duplicates.
        """
        probe_counts = np.array(
            [
                hamming_ball_sizes(len(partition), self.distance)
                for partition in self.partitions
            ]
        )
        thresholds, cost = allocate_thresholds(
            PROBE_COST * probe_counts + self.candidate_counts(fingerprints)
        )
        use_exact_lookup = (
            cost > PROBE_COST * hamming_ball_sizes(BITS, self.distance)[-1]
        )
        thresholds[use_exact_lookup] = -1
        return np.column_stack(
            [thresholds, np.where(use_exact_lookup, self.distance, -1)]
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per fingerprint and bucket to probe, keyed by ``part`` and ``key``."""
        for batch in batches:
            nodes = batch["node"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            for part, (positions, thresholds) in enumerate(
                zip(self.indexed, self.thresholds(fingerprints).T)
            ):
                for radius in range(
                    min(len(positions), thresholds.max(initial=-1)) + 1
                ):
                    flip_masks = np.array(
                        [bits_to_mask(bits) for bits in combinations(positions, radius)]
                    )
                    active = np.flatnonzero(thresholds >= radius)
                    for rows in np.array_split(
                        active,
                        math.ceil(len(active) * len(flip_masks) / _PROBES_PER_BATCH),
                    ):
                        keys = (
                            (fingerprints[rows, None] & bits_to_mask(positions))
                            ^ flip_masks
                        ).ravel()
                        repeated_rows = np.repeat(rows, len(flip_masks))
                        columns = [
                            np.full(len(keys), part),
                            keys,
                            nodes[repeated_rows],
                            fingerprints[repeated_rows],
                        ]
                        yield pa.record_batch(
                            columns, names=["part", "key", "node", "fingerprint"]
                        )


def find_hamming_neighbours(
    nodes: DataFrame, distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each ``node`` with its ``partners``: lower node ids whose ``fingerprint`` is within ``distance`` bits.

    Fingerprints must be distinct. A node may appear in multiple rows, and a partner in more than one of its lists.
    """
    plan = ProbePlan.fit(nodes, distance)
    probes = nodes.select("node", "fingerprint").mapInArrow(
        plan.probes, "part long, key long, node long, fingerprint long"
    )
    keys = array(
        *(
            col("fingerprint").bitwiseAND(bits_to_mask(positions))
            for positions in plan.indexed
        )
    )
    entries = nodes.select(posexplode(keys).alias("part", "key"), "node", "fingerprint")
    bucket_sizes = (
        entries.filter(col("part") < len(plan.partitions))
        .groupBy("part", "key")
        .count()
    )
    required_blocks = ceil(col("count") / block_rows).alias("blocks")
    hot_buckets = materialize_lookup(
        bucket_sizes.select("part", "key", required_blocks).filter("blocks > 1")
    )

    num_blocks = coalesce("blocks", lit(1))
    index = (
        entries.join(hot_buckets, ["part", "key"], "left")
        .groupBy("part", "key", pmod(xxhash64("node"), num_blocks).alias("block"))
        .agg(collect_list(struct("node", "fingerprint")).alias("candidates"))
    )
    block_ids = explode(sequence(lit(0), num_blocks - 1))
    block_probes = probes.join(hot_buckets, ["part", "key"], "left").withColumn(
        "block", block_ids
    )
    verified = F.filter(
        "candidates",
        lambda candidate: (candidate["node"] < col("node"))
        & (
            bit_count(candidate["fingerprint"].bitwiseXOR(col("fingerprint")))
            <= distance
        ),
    )
    matches = block_probes.join(index, ["part", "key", "block"]).select(
        "node", verified["node"].alias("partners")
    )
    return matches.filter(size("partners") > 0)


def _compute_bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the pairwise bit correlation matrix."""

    def count_pairs(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = unpack_fingerprints(batch["fingerprint"].to_numpy()).astype(np.float64)
        counts += np.append(bits.T @ bits, len(bits)).astype(np.int64)

    counts = aggregate_counts(fingerprints, BITS * BITS + 1, count_pairs)
    joint_probs = counts[:-1].reshape(BITS, BITS) / max(1, counts[-1])
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return int(counts[-1]), covariance / np.outer(std, std)


def _split_partition(partition: list[int]) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / HISTOGRAM_BITS))


def _slice_values(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))
