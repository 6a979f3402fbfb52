"""Write binary files directly from tasks, tolerating task retries and executor loss.

Each task attempt writes to unique file names and returns one row per file. Spark commits those rows as the folder's
manifest, so it lists exactly the files from committed attempts. Readers rely only on the manifest.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from demandloom.sources.files import resolve_arrow_path, qualify_path

_MANIFEST_FILE = "manifest.parquet"


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{uuid.uuid4().hex}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing. ``folder`` must be a fully qualified URI."""
    file_system, folder_path = resolve_arrow_path(folder)
    file_system.create_dir(folder_path)
    with file_system.open_output_stream(
        f"{folder_path}/{name}", compression=None, buffer_size=2**20
    ) as stream:
        yield stream


def commit_manifest(files: DataFrame, folder: str) -> None:
    """Run the job that writes the files and commit its rows as the manifest.

    ``files`` must have a ``name`` for each file. Fails if the folder already has a manifest.
    """
    files.write.parquet(f"{folder}/{_MANIFEST_FILE}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's committed files, with ``name`` replaced by the fully qualified ``path``."""
    files = spark.read.parquet(f"{folder}/{_MANIFEST_FILE}")
    return files.withColumn(
        "path", concat(lit(f"{qualify_path(spark, folder)}/"), "name")
    ).drop("name")
