"""Spark execution helpers: shared scratch space, checkpointing, parallelism and concurrent actions."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length

from demandloom.sources.files import OwnedDirectories

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.demandloom.outputDir"
BROADCAST_BYTES = 32 * 2**20

T = TypeVar("T")
R = TypeVar("R")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted at process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="demandloom-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory in shared scratch space and delete it when the context exits."""
    owned_dirs = OwnedDirectories(spark)
    scratch_dir = owned_dirs.create(get_scratch_root(spark), f"{prefix}-")
    try:
        yield scratch_dir
    finally:
        owned_dirs.discard(scratch_dir)


def resolve_output_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """Return the default output directory under ``spark.demandloom.outputDir``, with a unique suffix if ``fresh``.

    If the setting is missing, log a warning and fall back to scratch space, which may not outlive the session.
    """
    if root := spark.conf.get(OUTPUT_DIR_KEY, None):
        return f"{root.rstrip('/')}/{name}" + f"-{uuid.uuid4().hex}" * fresh
    scratch_dir = new_scratch_path(spark, name)
    log.warning(
        "no output folder is given and %s is unset, so results go to scratch space: %s",
        OUTPUT_DIR_KEY,
        scratch_dir,
    )
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(
    df: DataFrame, task_rows: int = 2**21
) -> tuple[DataFrame, int]:
    """Checkpoint a narrow DataFrame with :func:`materialize` and return it with its row count.

    Spark combines small files into fewer tasks on read, but not checkpoint partitions, so they are coalesced here.
    """
    checkpointed = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    row_count = checkpointed.coalesce(parallelism).count()
    return (
        checkpointed.coalesce(max(parallelism, row_count // task_rows + 1)),
        row_count,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` and unpersist it when the context exits. Joins can reuse its partitioning."""
    try:
        df.persist().write.format("noop").mode("overwrite").save()
        yield df
    finally:
        df.unpersist()


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table for a join with a wide table, and broadcast it if its estimated size is small enough.

    Without the hint, Spark would only learn the size after shuffling the wide table. Larger lookups use a shuffle
    join, where adaptive query execution (AQE) splits skewed partitions. Supported column types are scalars, strings,
    and arrays of numbers or numeric structs.
    """
    checkpointed = materialize(df)
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    array_sizes = [
        8 * (1 + dtype.count(":")) * array_size(name)
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in string_sizes + array_sizes),
        lit(8 * len(df.columns)),
    )
    total_bytes = checkpointed.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(checkpointed) if total_bytes <= BROADCAST_BYTES else checkpointed


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the auto-broadcast threshold. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input partition size in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    num_tasks = spark.sparkContext.defaultParallelism * tasks_per_core
    # A cluster may still be scaling up, and its shuffle partition count reflects the data volume.
    return (
        num_tasks
        if _is_local(spark)
        else max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before a stage that is compute-intensive relative to its input size.

    AQE sizes partitions by bytes, so it would coalesce narrow rows into a few tasks even when each row is about to
    gain hundreds of columns or train a model. An explicit partition count prevents that.
    """
    return df.repartition(task_count(df.sparkSession, tasks_per_core), *keys)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-partition DataFrame with one row and no columns, like the input of a SELECT without FROM."""
    return spark.range(0, 1, numPartitions=1).select()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run one Spark action per item, up to ``max_workers`` at a time, and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
