"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnotnull, struct

from demandloom.llm.batches import iter_text_slices
from demandloom.llm.components import connected_components
from demandloom.llm.pigeonhole import BITS, unpack_fingerprints, find_hamming_neighbours
from demandloom.llm.salting import join_salted, collect_salts
from demandloom.llm.tables import select_texts_with_id, sanitize_text
from demandloom.runtime import materialize_lookup, materialize_and_count

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Small enough that per-batch bit counts fit in 16-bit counters.
_HASH_BATCH_SIZE = 2**15


def fingerprint(column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    The text is split on ASCII whitespace, with only A-Z lowercased. Every shingle of ``shingle_words`` words, including
    duplicates, is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A fingerprint bit is
    set if it is set in more than half of the hashes. Texts that are null or have no words return 0.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            fingerprint_bits = [
                _majority_bits(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
            yield pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))

    return simhash(sanitize_text(column))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bit_counts += unpack_fingerprints(hashes[start : start + _HASH_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    neighbour search, so each is searched once regardless of how many documents share it.
    """
    fingerprints, _ = materialize_and_count(
        fingerprints.select("doc_id", "fingerprint")
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), collect_salts("doc_id")
    )
    nodes, _ = materialize_and_count(distinct)
    roots = connected_components(find_hamming_neighbours(nodes, max_distance))
    component_id = coalesce("root", "node").alias("component_id")
    groups = nodes.join(roots, "node", "left").select(
        "fingerprint", "salts", component_id
    )
    return join_salted(fingerprints, groups, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, :func:`fingerprint` and ``component_id`` (the smallest id in the group) for every document.

    Null and empty texts have fingerprint 0 and are grouped like any other text. Rows with a null ``doc_id`` are
    dropped. Rows with the same ``doc_id`` each produce an output row and belong to the same group. Each text is
    fingerprinted in full, using about ten times its size in memory. Other columns are not read.
    """
    fingerprints = select_texts_with_id(docs).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by text sort order.

    All columns are preserved. The ids to drop are broadcast if their measured size is small enough, in which case only
    rows with duplicate ids are shuffled.
    """
    ids = (
        group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_kept = col("doc_id") == col("component_id")
    dedup_ids = materialize_lookup(
        ids.filter(~is_kept | (col("count") > 1)).select(
            "doc_id", is_kept.alias("is_kept")
        )
    )
    doc_struct = struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("doc")
    rows = docs.filter(isnotnull("doc_id")).select("doc_id", doc_struct)
    unique_docs = rows.join(dedup_ids, "doc_id", "left_anti").select("doc.*")
    tied_ids = dedup_ids.filter("is_kept")
    if tied_ids.isEmpty():
        return unique_docs
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc.text"))
    ranked = rows.join(tied_ids, "doc_id", "left_semi").withColumn("place", row_number)
    return unique_docs.union(ranked.filter("place = 1").select("doc.*"))
