"""Distributed aggregation of fixed-size statistics."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from demandloom.runtime import task_count

# Maximum number of partial aggregates that one task merges per key.
FAN_IN = 256
PARTIALS_SCHEMA = "key long, part binary"

_NUM_BLOCKS = 32
# If the arrays of all tasks fit within this size, they are collected and summed locally to avoid a shuffle.
_MAX_DIRECT_BYTES = 64 * 2**20


def to_partials_batch(parts: dict[int, bytes]) -> pa.RecordBatch:
    """Convert keyed partial aggregates to a record batch with ``PARTIALS_SCHEMA``."""
    return pa.record_batch(
        {
            "key": pa.array(parts.keys(), pa.int64()),
            "part": pa.array(parts.values(), pa.binary()),
        }
    )


def tree_merge(
    parts: DataFrame, merge_fn: Callable[[Iterator[pa.Buffer]], bytes], tasks: int
) -> DataFrame:
    """Tree-reduce partial aggregates to one per key, streaming them through ``merge_fn``.

    ``parts`` has ``PARTIALS_SCHEMA``, and ``tasks`` is the approximate number of tasks that produce it. Each level
    divides the number of partials per key by ``FAN_IN``, so the work per task does not grow with the cluster size.
    """

    def merge_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = merge_fn(
            part.as_buffer() for batch in batches for part in batch["part"]
        )
        yield to_partials_batch({group_key[0].as_py(): merged}).append_column(
            "branch", pa.array([group_key[1]])
        )

    parts = parts.withColumn("branch", spark_partition_id())
    while True:
        tasks = math.ceil(tasks / FAN_IN)
        groups = parts.withColumn("branch", col("branch") % tasks).groupBy(
            "key", "branch"
        )
        parts = groups.applyInArrow(merge_group, f"{PARTIALS_SCHEMA}, branch int")
        if tasks == 1:
            return parts.drop("branch")


def aggregate_counts(
    rows: DataFrame,
    size: int,
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    tasks: int | None = None,
) -> np.ndarray:
    """Aggregate ``rows`` into an array of ``size`` integer counts, which ``update_fn`` updates in place for each batch.

    Each task accumulates into its own array. The executors sum these block by block, so the caller receives ``size``
    values regardless of the number of tasks. ``tasks`` is the number of partitions of ``rows``, if known exactly.
    Integer sums do not depend on task order.
    """
    block_size = max(1, math.ceil(size / _NUM_BLOCKS))

    def compress_block(values: np.ndarray) -> bytes:
        return pa.compress(values.tobytes(), "zstd", asbytes=True)

    def decompress_block(part: pa.Buffer) -> np.ndarray:
        return np.frombuffer(pa.decompress(part, 8 * block_size, "zstd"), np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((_NUM_BLOCKS, block_size), np.int64)
        for batch in batches:
            update_fn(totals.ravel()[:size], batch)
        yield to_partials_batch(
            {
                block: compress_block(values)
                for block, values in enumerate(totals)
                if values.any()
            }
        )

    def sum_partials(parts: Iterable[pa.Buffer]) -> bytes:
        return compress_block(sum(map(decompress_block, parts)))

    parts = rows.mapInArrow(count_partition, PARTIALS_SCHEMA)
    if tasks is None or tasks > FAN_IN or 8 * size * tasks > _MAX_DIRECT_BYTES:
        parts = tree_merge(
            parts,
            sum_partials,
            tasks or max(task_count(rows.sparkSession), len(rows.inputFiles())),
        )
    collected = parts.toArrow()
    result = np.zeros((_NUM_BLOCKS, block_size), np.int64)
    for block, part in zip(collected["key"].to_pylist(), collected["part"]):
        result[block] += decompress_block(part.as_buffer())
    return result.ravel()[:size]
