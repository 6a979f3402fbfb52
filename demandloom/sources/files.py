"""File utilities for local, HDFS and object store paths."""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves to the same location on every node."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file atomically. If it already exists, leave it unchanged and return False."""
    file_system, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not file_system.exists(hadoop_path) and file_system.rename(
        temp_path, hadoop_path
    )


class OwnedDirectories:
    """Creates uniquely named directories and deletes only those it owns."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def create(self, parent: str, prefix: str) -> str:
        """Create an empty directory and return its path."""
        directory = f"{parent}/{prefix}{uuid.uuid4().hex}"
        file_system, hadoop_path = _locate(self._spark, directory)
        file_system.mkdirs(hadoop_path)
        self._made.add(directory)
        return directory

    def written_into(self, directory: str) -> list[str]:
        """List the entries a job has just written to an owned directory, and take ownership of them."""
        names = list_names(self._spark, directory) if directory in self._made else []
        self._made.update(f"{directory}/{name}" for name in names)
        return names

    def discard(self, directory: str) -> bool:
        """Delete an owned directory and return True. Return False if it is not owned."""
        if directory not in self._made:
            return False
        file_system, hadoop_path = _locate(self._spark, directory)
        file_system.delete(hadoop_path, True)
        self._made.remove(directory)
        return True


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use in tasks. Only the S3 scheme needs translating."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file by its fully qualified URI for random-access reads."""
    file_system, arrow_path = resolve_arrow_path(path)
    return file_system.open_input_file(arrow_path)
