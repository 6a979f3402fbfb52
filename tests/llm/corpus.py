"""Small test corpora and brute-force reference implementations."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_dir

# Synthetic test data: blank, irregularly spaced, non-Latin and very long texts, with one exact duplicate.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two words",
    "It's 12345 o'clock,  they'll say...   Don't!\n\n\nNext\r\n  line\t \tend  ",
    "It's 12345 o'clock,  they'll say...   Don't!\n\n\nNext\r\n  line\t \tend  ",
    "Ünï ÇA É́ é ́x ΟΔΟΣ. İstanbul straße à la  mode  x  　 y\x85 z\x1c \x1fw",
    "日本語のテキスト、スペースなし。😀😀 👩‍👩‍👧 \x00 nul ﻿ mark",
    "before <|endoftext|> after<|startoftext|>.",
    "a" * 5000 + " " + "=-" * 900 + " " * 1500 + "the" * 300,
    " ".join(f"word{number % 977}," for number in range(30_000)),
]

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "fingerprint",
        "component_id",
        "score",
        "label",
        "salt",
        "block",
        "spans",
        "doc",
        "ids",
        "digest",
        "place",
    ),
    *(
        "lines",
        "kept",
        "n_words",
        "is_content",
        "word",
        "run",
        "n",
        "other",
        "runs",
        "text_hash",
        "period",
    ),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that operators must ignore and that must not cause name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of IDs and texts in up to three partitions, with conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, Sequence | None]]
) -> DataFrame:
    """Create a DataFrame of IDs and vectors in up to three partitions, with conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<double>"
        ).coalesce(3)
    )


def load_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Load all rows of a sample table."""
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()


def build_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case and sample texts with sparse IDs, plus a duplicate row, a duplicate ID and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in load_sample_rows("documents")[:30]),
    ]
    ids = random.Random(1).sample(range(-(10**12), 10**12), len(texts) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    rows = list(zip(ids, texts))
    return [*rows, rows[5], (ids[4], "another text under the same id"), (None, "no id")]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
