"""Record boundary validation: keep the candidate offsets that are reachable from the start of the file."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from demandloom.runtime import materialize


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first non-candidate offset on each candidate's chain. ``offsets`` must be in ascending order."""
    indices = np.arange(len(offsets))
    successor_indices = np.minimum(
        np.searchsorted(offsets, successors), len(offsets) - 1
    )
    pointers = np.where(
        offsets[successor_indices] == successors, successor_indices, indices
    )
    while not np.array_equal(pointers, next_pointers := pointers[pointers]):
        pointers = next_pointers
    return successors[pointers]


def find_reachable_links(links_df: DataFrame, longest_chain: int) -> DataFrame:
    """Return the links (``path``, ``offset``, ``successor``) that are reachable from offset 0 of their file.

    Uses pointer jumping: each round marks the targets of marked links, then doubles every pointer's span. A chain of up
    to ``longest_chain`` links takes log2 of that many rounds, and no task has to hold a whole file's candidates.
    """
    targets_df = links_df.select("path", col("successor").alias("offset")).distinct()
    nodes_df = links_df.filter("offset = 0").unionByName(
        links_df.join(targets_df, ["path", "offset"], "left_semi")
    )
    nodes_df = nodes_df.withColumns(
        {"pointer": col("successor"), "reached": col("offset") == 0}
    )
    for _ in range(max(0, longest_chain - 1).bit_length()):
        nodes_df = materialize(nodes_df)
        marked_df = nodes_df.filter("reached").select(
            "path", col("pointer").alias("offset"), lit(True).alias("marked")
        )
        hops_df = nodes_df.select(
            "path", col("offset").alias("pointer"), col("pointer").alias("further")
        )
        joined_df = nodes_df.join(
            marked_df.distinct(), ["path", "offset"], "left"
        ).join(hops_df, ["path", "pointer"], "left")
        updates = {
            "pointer": coalesce("further", "pointer"),
            "reached": col("reached") | isnotnull("marked"),
        }
        nodes_df = joined_df.withColumns(updates).drop("marked", "further")
    return nodes_df.filter("reached").select(*links_df.columns)
