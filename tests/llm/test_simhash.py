"""Tests for SimHash fingerprints, pigeonhole search and connected components against brute-force references."""

import re
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash

from demandloom.llm.components import connected_components
from demandloom.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    partition_bits,
    find_hamming_neighbours,
    bits_to_mask,
    choose_partition_count,
)
from demandloom.llm.queries import simhash_groups
from demandloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests import support
from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_documents,
    load_sample_rows,
    reference_connected_components,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(
    rows: list[tuple[int, str | None]],
) -> list[tuple[int, int, int]]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in product(fingerprints, fingerprints)
        if (left ^ right).bit_count() <= 2
    ]
    roots = reference_connected_components(dict(fingerprints), edges)
    return sorted((doc_id, value, roots[doc_id]) for doc_id, value in fingerprints)


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints with a few neighbours each, plus a dense cluster varying in only 12 bits."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**63), 2**63, 150)
    neighbours = [
        centre ^ bits_to_mask(rng.choice(64, flips, replace=False))
        for centre in centres
        for flips in range(5)
    ]
    dense_cluster = [
        centres[0] ^ bits_to_mask(5 * np.flatnonzero(rng.random(12) < 0.5))
        for _ in range(400)
    ]
    return rng.permutation(np.unique([*neighbours, *dense_cluster]))


def test_sample_groups_match_brute_force(spark, sample):
    expected = reference_simhash_groups(
        [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    )
    expected_hex = [(doc_id, f"{value:016x}", root) for doc_id, value, root in expected]
    assert support.rows(simhash_groups(spark, sample)) == expected_hex
    assert any(doc_id != root for doc_id, _, root in expected)


def test_groups_and_deduplicates_edge_case_documents(spark):
    docs_df = create_documents_df(spark, build_edge_case_documents())
    expected = reference_simhash_groups(
        [row for row in build_edge_case_documents() if row[0] is not None]
    )
    actual = group_near_duplicates(docs_df).collect()
    assert (
        sorted((doc_id, value % 2**64, root) for doc_id, value, root in actual)
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert support.collect_column(deduplicated_df, "doc_id", "doc_id") == sorted(
        {root for _, _, root in expected}
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("distance", "block_rows"), [(0, 1024), (2, 16), (4, 1024)])
def test_hamming_search_finds_exactly_the_pairs_within_distance(
    spark, distance, block_rows
):
    fingerprints = generate_clustered_fingerprints()
    nodes_df = spark.createDataFrame(
        list(enumerate(fingerprints.tolist())), "node long, fingerprint long"
    )
    actual = find_hamming_neighbours(nodes_df, distance, block_rows).collect()
    within_distance = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    pairs = {
        (node, neighbour) for node, neighbours in actual for neighbour in neighbours
    }
    assert pairs == set(zip(*np.nonzero(np.tril(within_distance, -1))))


def test_allocate_thresholds_finds_cheapest_valid_allocation():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(200, 3, 3)) ** 3, axis=2
    )
    thresholds, totals = allocate_thresholds(costs)

    def cost(row_costs: np.ndarray, allocation) -> float:
        return sum(
            row_costs[partition, threshold]
            for partition, threshold in enumerate(allocation)
            if threshold >= 0
        )

    valid_allocations = [
        allocation
        for allocation in product(range(-1, 3), repeat=3)
        if sum(allocation) == 2 - 3 + 1
    ]
    for row_costs, allocation, total in zip(costs, thresholds, totals):
        assert tuple(allocation) in valid_allocations
        assert (
            total
            == pytest.approx(cost(row_costs, allocation))
            == min(cost(row_costs, candidate) for candidate in valid_allocations)
        )


def test_probe_plan_avoids_skewed_bit_partitions():
    partitions = [list(range(21)), list(range(21, 42)), list(range(42, 64))]
    selectivities = np.full((6, 2**11, 3), 2.0**-22)
    selectivities[:, 0, 0] = 0.5
    plan = ProbePlan(2, 10**7, partitions, selectivities)
    unskewed, skewed_in_first, skewed_in_all = plan.thresholds(
        np.array([-1, -1 << 21, 0])
    ).tolist()
    assert unskewed == [0, 0, 0, -1]
    assert skewed_in_first == [-1, 1, 0, -1]
    assert skewed_in_all == [-1, -1, -1, 2]


def test_correlated_bits_share_a_partition_and_large_corpora_use_fewer_partitions():
    correlation = 0.9 * (np.arange(64)[:, None] % 2 == np.arange(64) % 2)
    assert sorted(map(sorted, partition_bits(correlation, 2))) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]
    assert (
        choose_partition_count(10**6, 2),
        choose_partition_count(10**10, 2),
    ) == (3, 2)


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    nodes = np.random.default_rng(5).permutation(3000).tolist()
    edges = [
        *pairwise(nodes[:1500]),
        *((node, nodes[1500]) for node in nodes[1501:2900]),
        (nodes[-1], nodes[-1]),
    ]
    edges_df = spark.createDataFrame(
        [(node, [neighbour]) for node, neighbour in edges],
        "node long, partners array<long>",
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = support.rows(connected_components(edges_df.repartition(8)))
    assert actual == [
        (node, root)
        for node, root in reference_connected_components(range(3000), edges).items()
        if node != root
    ]
