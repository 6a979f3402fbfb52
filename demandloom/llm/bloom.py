"""Blocked Bloom filters (Putze, Sanders and Singler, 2007). A key sets one bit in each lane of a single cache line."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from demandloom.kernels.sampling import mix_hashes

_LANES = [f"lane{lane}" for lane in range(8)]
BLOCK_BYTES = 8 * len(_LANES)
ENTRY_SCHEMA = ", ".join(f"{name} long" for name in ("block", *_LANES))


class Shard(NamedTuple):
    """The block range of one filter within a sequence of concatenated filters."""

    first: int
    stop: int

    def overlaps(self, window: range) -> bool:
        """Return whether any of the shard's blocks falls within ``window``."""
        return self.first < window.stop and window.start < self.stop

    def entries(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Return each key's block index and per-lane bitmasks, as a batch matching ``ENTRY_SCHEMA``."""
        blocks, bits = self._locate(hashes)
        masks = (np.uint64(1) << (bits >> 6 * lane & 63) for lane in range(len(_LANES)))
        return pa.record_batch(
            [blocks, *(mask.view(np.int64) for mask in masks)], names=["block", *_LANES]
        )

    def probe(self, hashes: np.ndarray, lanes: np.ndarray, window: range) -> np.ndarray:
        """Return the indices of keys that may be present, checking only the block window covered by ``lanes``."""
        blocks, bits = self._locate(hashes)
        hits = np.flatnonzero((window.start <= blocks) & (blocks < window.stop))
        offsets = (blocks - window.start) * len(_LANES)
        for lane in range(len(_LANES)):
            hits = hits[
                lanes.take(offsets.take(hits) + lane)
                >> (bits.take(hits) >> 6 * lane & 63)
                & 1
                == 1
            ]
        return hits

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix_hashes(hashes)
        return (
            self.first
            + ((mixed >> 32) * (self.stop - self.first) >> 32).view(np.int64),
            mix_hashes(mixed) >> 16,
        )


def collect_filter_window(entries_df: DataFrame, window: range) -> np.ndarray:
    """Collect a window of blocks as a flat lane array. Spark aggregates first, so the driver gets one row per block."""
    window_df = entries_df.filter(col("block").between(window.start, window.stop - 1))
    blocks, *masks = (
        window_df.groupBy("block").agg(*map(bit_or, _LANES)).toArrow().columns
    )
    lanes = np.zeros((len(window), len(_LANES)), np.int64)
    lanes[blocks.to_numpy() - window.start] = np.column_stack(masks)
    return lanes.view(np.uint64).ravel()
