"""A commit log that atomically publishes data files to readers."""

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from demandloom.sources.files import exists, write_text_if_absent, read_text

_MAX_ATTEMPTS = 10


@dataclass(frozen=True)
class CommitLog:
    """Versioned manifests of a directory's contents. The highest version is the current one.

    A job writes its data to a new path, then commits a manifest that references it. If the job fails before the commit,
    readers never see the data. Concurrent writers require a file system whose renames never overwrite, such as HDFS.
    """

    spark: SparkSession
    folder: str

    def version(self) -> int:
        """Return the latest version (the number of commits), using binary search to avoid a directory listing."""
        upper_bound = 1
        while exists(self.spark, self._path(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda v: not exists(self.spark, self._path(v))
        )

    def read(self, version: int | None = None) -> dict:
        """Return the manifest at ``version`` (the latest by default), or an empty dict before the first commit."""
        version = self.version() if version is None else version
        return json.loads(read_text(self.spark, self._path(version))) if version else {}

    def commit(self, update_fn: Callable[[dict], dict]) -> dict:
        """Apply ``update_fn`` to the latest manifest and commit the result, retrying on concurrent write conflicts."""
        for _ in range(_MAX_ATTEMPTS):
            version = self.version()
            manifest = update_fn(self.read(version))
            if write_text_if_absent(
                self.spark, self._path(version + 1), json.dumps(manifest)
            ):
                return manifest
        raise OSError(f"could not commit to {self.folder} in {_MAX_ATTEMPTS} attempts")

    def _path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012d}.json"
