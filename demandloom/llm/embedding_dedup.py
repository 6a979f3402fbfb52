"""Embedding deduplication using per-shard HNSW indexes, recall audits, exact cosine checks and connected components."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from demandloom.kernels.arrays import to_matrix
from demandloom.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    build_list_array,
    positions_within_lists,
)
from demandloom.llm.components import StarForest, connected_components
from demandloom.llm.hnsw import BATCH_ROWS, Graph
from demandloom.llm.salting import join_salted, collect_salts
from demandloom.llm.storage import create_file, unique_file_name
from demandloom.llm.tables import is_finite_vector
from demandloom.runtime import materialize, scratch_folder
from demandloom.sources.files import open_file, qualify_path

_INDEX_SCHEMA = (
    "dimensions int, shard int, path string, beam int, audited_recall double"
)
_COSINES_PER_SCAN = 2**20
_TASKS_PER_SHARD = 16
# Candidates whose float32 cosine is within this margin below the threshold are still verified in float64.
_ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """Settings for the sharded HNSW index.

    Attributes:
        shard_rows: Target number of distinct vectors per shard. Shards are smaller if needed to reach ``min_shards``.
            Each task holds two shards in memory.
        degree: Maximum number of neighbours per node in each layer.
        build_beam: Beam width used to find a new node's neighbours (efConstruction).
        first_beam: Initial search beam width, doubled per shard until the measured recall reaches ``recall``.
        audit_probes: Number of queries used to measure recall.
    """

    shard_rows: int = 50_000
    min_shards: int = 8
    degree: int = 32
    build_beam: int = 48
    first_beam: int = 24
    recall: float = 0.98
    audit_probes: int = 256
    seed: int = 42


@dataclass(frozen=True)
class Shard:
    """One shard's float64 vectors, with their norms, HNSW graph and search beam width."""

    vectors: np.ndarray
    norms: np.ndarray
    graph: Graph
    beam: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, threshold: float, settings: GraphSettings
    ) -> tuple["Shard", float]:
        """Index vectors and double the beam width until recall meets the target. Return the shard and its recall."""
        vectors, norms, unit_vectors = _normalise_vectors(vectors)
        shard = cls(
            vectors,
            norms,
            Graph.build(unit_vectors, settings.degree, settings.build_beam),
            settings.first_beam,
        )
        probes = _build_recall_probes(unit_vectors, threshold, settings)
        while (recall := shard.audit(probes, threshold)) < settings.recall:
            shard = replace(shard, beam=2 * shard.beam)
        return shard, recall

    @classmethod
    def from_rows(cls, table: pa.Table, beam_width: int) -> "Shard":
        """Restore a shard from its stored Arrow table."""
        vectors, norms, unit_vectors = _normalise_vectors(to_matrix(table["vector"]))
        links, offsets = flatten_lists(table["links"])
        degree = offsets[-1] - offsets[-2]
        levels = positions_within_lists(np.diff(offsets) // degree)
        layers = [
            links.reshape(-1, degree)[levels == level]
            for level in range(levels.max() + 1)
        ]
        return cls(vectors, norms, Graph(unit_vectors, layers), beam_width)

    def link_lists(self) -> pa.ListArray:
        """Return each node's adjacency lists, concatenated from the bottom layer up."""
        layers = self.graph.layers
        node_ids = np.concatenate([np.arange(len(layer)) for layer in layers])
        adjacency = np.concatenate(layers)[np.argsort(node_ids, kind="stable")]
        return build_list_array(
            sizes_to_offsets(np.bincount(node_ids)) * adjacency.shape[1],
            adjacency.ravel(),
        )

    def probe(
        self, queries: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the graph and return candidate (query, node) pairs and a mask of saturated queries.

        A query is saturated if its matches fill over half of the beam, so there may be more than the beam can hold,
        or if the beam is at least as wide as the shard. Saturated queries need a brute-force scan of the shard.
        """
        nodes, cosines = self.graph.search(queries, self.beam)
        matches = cosines >= threshold - _ROUNDING_MARGIN
        is_saturated = matches[:, self.beam // 2] | (self.beam >= len(self.vectors))
        return np.nonzero(matches)[0], nodes[matches], is_saturated

    def audit(self, probes: np.ndarray, threshold: float) -> float:
        """Measure mean recall per probe at the current beam width, using brute-force search as ground truth."""
        expected = (probes @ self.graph.vectors.T >= threshold - _ROUNDING_MARGIN).sum(
            axis=1
        )
        query_idx, _, is_saturated = self.probe(probes, threshold)
        missed = np.where(
            is_saturated,
            0,
            np.maximum(0, expected - np.bincount(query_idx, minlength=len(probes))),
        )
        return float(1 - np.mean(missed / np.maximum(expected, 1)))


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group vectors into connected components, linking pairs with float64 cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked to it), ``component_id`` (the smallest id in its
    component) and ``kept`` (whether the row has that id). Every distinct vector queries every shard, so each link can
    be found from either end. Links are counted in the task that finds them and never stored as pairs.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, is never linked, and neither
    are vectors of different dimensions. Rows with a null ``vec_id`` are dropped. Rows are deduplicated by ``vec_id``,
    keeping the maximum valid vector.
    """
    is_valid = is_finite_vector("embedding") & exists("embedding", lambda x: x != 0)
    vector = when(is_valid, col("embedding").cast("array<double>"))
    rows = embeddings.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    digest = when(
        col("vector").isNotNull(),
        struct(xxhash64("vector"), xxhash64(lit(1), "vector")),
    )
    rows = materialize(
        rows.agg(F.max(vector).alias("vector")).withColumn("digest", digest)
    )
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    nodes = materialize(
        by_digest.agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
            collect_salts("vec_id"),
        )
    )

    with scratch_folder(embeddings.sparkSession, "graphs") as folder:
        matches = materialize(
            _search_all_shards(
                *build_index(nodes, folder, threshold, settings), threshold
            )
        )
    link_counts = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
    components = nodes.join(link_counts, "node", "left").join(
        connected_components(matches), "node", "left"
    )
    components = components.select(
        "digest",
        "salts",
        (col("copies") - 1 + coalesce("linked", lit(0))).alias("n_links"),
        coalesce("root", "node").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return join_salted(
        rows.drop("vector"), components, ["digest"], "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def build_index(
    nodes: DataFrame, folder: str, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, int]:
    """Write each shard's vectors and graph to a file in ``folder``. Return per-shard metadata and the shard count."""
    num_shards = max(
        settings.min_shards, math.ceil(nodes.count() / settings.shard_rows)
    )
    folder = qualify_path(nodes.sparkSession, folder)

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").take(
            np.random.default_rng(settings.seed).permutation(len(table))
        )
        shard, recall = Shard.build(to_matrix(table["vector"]), threshold, settings)
        shard_table = table.select(["node", "copies", "vector"]).append_column(
            "links", shard.link_lists()
        )
        with create_file(
            folder, name := unique_file_name(".arrow")
        ) as file, pa.ipc.new_file(file, shard_table.schema) as writer:
            writer.write_table(shard_table)
        metadata = {
            "path": [f"{folder}/{name}"],
            "beam": np.int32([shard.beam]),
            "audited_recall": [recall],
        }
        return pa.table(
            {key: table[key][:1] for key in ("dimensions", "shard")} | metadata
        )

    keys = {
        "dimensions": size("vector"),
        "shard": pmod(F.hash("node"), lit(num_shards)),
    }
    partitioned = (
        nodes.withColumns(keys)
        .select(*keys, "node", "copies", "vector")
        .repartitionById(num_shards, "shard")
    )
    return (
        materialize(
            partitioned.groupBy(*keys).applyInArrow(build_shard, _INDEX_SCHEMA)
        ),
        num_shards,
    )


def _search_all_shards(
    index: DataFrame, num_shards: int, threshold: float
) -> DataFrame:
    """Search every pair of shards. Return each node's ``linked`` row count and at most one partner per shard pair.

    Only shard paths are shuffled. Each task reads the two files of each of its shard pairs from shared storage.
    """

    def search_shard_pair(key: tuple[pa.Scalar, ...], shard_pair: pa.Table) -> pa.Table:
        entries = shard_pair.sort_by("shard").to_pylist()
        tables = [_read_shard(entry["path"]) for entry in entries]
        nodes, copies = (
            pa.concat_tables(tables)[name].to_numpy() for name in ("node", "copies")
        )
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        forest = StarForest()
        if len(tables) == len({shard_id.as_py() for shard_id in key[-2:]}):
            shards = [
                Shard.from_rows(table, entry["beam"])
                for table, entry in zip(tables, entries)
            ]
            for src, dst in _find_similar_pairs(shards, threshold):
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                if (needs_merge := roots[src] != roots[dst]).any():
                    forest.add(src[needs_merge], dst[needs_merge])
                    members, new_roots = forest.links()
                    roots[members] = new_roots
        matched = np.flatnonzero(link_counts)
        partners = build_list_array(np.arange(len(matched) + 1), nodes[roots[matched]])
        return pa.table(
            {
                "node": nodes[matched],
                "linked": link_counts[matched],
                "partners": partners,
            }
        )

    shard_pairs = index.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    ).withColumns({"low": least("shard", "other"), "high": greatest("shard", "other")})
    # Assign shard pairs round-robin, since hash partitioning would give some tasks several pairs and others none.
    num_tasks = min(math.comb(num_shards + 1, 2), _TASKS_PER_SHARD * num_shards)
    pair_id = col("high") / 2 * (col("high") + 1) + col("low")
    partitioned = shard_pairs.withColumn(
        "task", (pair_id % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    by_pair = partitioned.groupBy("task", "dimensions", "low", "high")
    return by_pair.applyInArrow(
        search_shard_pair, "node long, linked long, partners array<long>"
    )


def _read_shard(path: str) -> pa.Table:
    with open_file(path) as file:
        return pa.ipc.open_file(file).read_all()


def _find_similar_pairs(
    shards: list[Shard], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair found within one shard, or between two, exactly once, as indices into the concatenated shards."""
    vectors = np.concatenate([shard.vectors for shard in shards])
    norms = np.concatenate([shard.norms for shard in shards])
    row_ids = np.split(np.arange(len(vectors)), [len(shards[0].vectors)])[: len(shards)]
    directions = list(zip(shards, row_ids, reversed(shards), reversed(row_ids)))

    pairs = []
    is_saturated = np.zeros(len(vectors), bool)
    for query_shard, query_ids, target_shard, target_ids in directions:
        for start in range(0, len(query_ids), BATCH_ROWS):
            batch = slice(start, start + BATCH_ROWS)
            rows, hits, is_saturated[query_ids[batch]] = target_shard.probe(
                query_shard.graph.vectors[batch], threshold
            )
            low, high = np.sort([query_ids[batch][rows], target_ids[hits]], axis=0)
            cosines = np.einsum("ij,ij->i", vectors[low], vectors[high]) / (
                norms[low] * norms[high]
            )
            pairs.append((low << 32 | high)[(cosines >= threshold) & (low != high)])
    low, high = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
    both_unsaturated = ~is_saturated[low] & ~is_saturated[high]
    yield low[both_unsaturated], high[both_unsaturated]

    for _, query_ids, target_shard, target_ids in directions:
        query_ids = query_ids[is_saturated[query_ids]]
        batch_size = max(1, _COSINES_PER_SCAN // len(target_ids))
        for start in range(0, len(query_ids), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            matches = (
                vectors[batch_ids]
                @ target_shard.vectors.T
                / np.outer(norms[batch_ids], target_shard.norms)
                >= threshold
            )
            rows, hits = np.nonzero(
                matches
                & (~is_saturated[target_ids] | (target_ids < batch_ids[:, None]))
            )
            yield batch_ids[rows], target_ids[hits]


def _normalise_vectors(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return scaled vectors, their norms and unit vectors. Scaling by powers of two is exact and prevents overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(scaled, axis=1)
    return scaled, norms, (scaled / norms[:, None]).astype(np.float32)


def _build_recall_probes(
    unit_vectors: np.ndarray, threshold: float, settings: GraphSettings
) -> np.ndarray:
    """Sample vectors and rotate each in a random direction so its cosine with the original equals ``threshold``."""
    rng = np.random.default_rng(settings.seed)
    samples = unit_vectors[rng.integers(len(unit_vectors), size=settings.audit_probes)]
    orthogonal = rng.normal(size=samples.shape)
    orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return (threshold * samples + math.sqrt(1 - threshold**2) * orthogonal).astype(
        np.float32
    )
