"""Shared storage and maintenance logic for incrementally written Parquet tables, partitioned by save ID and date."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandloom.sources.commits import CommitLog
from demandloom.sources.files import OwnedDirectories, list_names

SAVE_ID = "save_id"

# Maps each date partition value to the parts holding its rows. A part has a ``save`` ID and optional metadata.
PartsByDate = dict[str, list[dict]]


class DatePartitionedTable:
    """A table stored in ``save_id=<id>/<date column>=<date>`` directories. A :class:`CommitLog` tracks the active ones.

    Data files are immutable. An interrupted save is never committed, so it is invisible to readers and safe to retry.
    A manifest has one entry per date and save, so its size does not depend on the row count.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._date_column = date_column
        self._log = CommitLog(spark, self.path)
        self._own = OwnedDirectories(spark)

    def exists(self) -> bool:
        """Return whether any save has been committed."""
        return self._log.version() > 0

    def unused_folders(self) -> list[str]:
        """List unreferenced directories: replaced, compacted or expired parts, and uncommitted saves."""
        active_dirs = set(self._folders(self._log.read().get("parts", {})))
        unused_dirs = []
        active_save_dirs = {directory.rpartition("/")[0] for directory in active_dirs}
        for save_dir in (
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name.startswith(SAVE_ID)
        ):
            if save_dir in active_save_dirs:
                unused_dirs += sorted(
                    {
                        f"{save_dir}/{name}"
                        for name in self._dated(list_names(self.spark, save_dir))
                    }
                    - active_dirs
                )
            else:
                unused_dirs.append(save_dir)
        return unused_dirs

    def free_storage(self) -> list[str]:
        """Delete the :meth:`unused_folders` written by this instance and return the rest.

        Data written by other jobs is left to the storage retention policy. Readers of deleted parts must restart.
        """
        return [
            directory
            for directory in self.unused_folders()
            if not self._own.discard(directory)
        ]

    def _state(self) -> tuple[StructType, PartsByDate]:
        if not (manifest := self._log.read()):
            raise FileNotFoundError(f"nothing has been saved to {self.path}")
        return StructType.fromJson({"fields": manifest["fields"]}), manifest["parts"]

    def _write(self, df: DataFrame) -> PartsByDate:
        """Write ``df`` as a new, uncommitted save and return its part for each date."""
        save_dir = self._own.create(self.path, f"{SAVE_ID}=")
        df.write.partitionBy(self._date_column).mode("append").parquet(save_dir)
        dates = (
            name.partition("=")[2]
            for name in self._dated(self._own.written_into(save_dir))
        )
        return {day: [{"save": save_dir.rpartition("=")[2]}] for day in dates}

    def _commit(
        self,
        update_fn: Callable[[PartsByDate], PartsByDate],
        schema: StructType | None = None,
    ) -> None:
        """Commit an update to the active parts. Columns added by ``schema`` are null in existing rows."""

        def build_manifest(previous: dict) -> dict:
            new_fields = schema.toNullable().jsonValue()["fields"] if schema else []
            fields = {
                field["name"]: field
                for field in (*previous.get("fields", []), *new_fields)
            }
            parts = {
                day: day_parts
                for day, day_parts in sorted(
                    update_fn(previous.get("parts", {})).items()
                )
                if day_parts
            }
            return {"fields": list(fields.values()), "parts": parts}

        self._log.commit(build_manifest)

    def _scan(self, schema: StructType, parts: PartsByDate) -> DataFrame:
        """Read the given parts, including the ``SAVE_ID`` column. Date filters use partition pruning."""
        schema = StructType(list(schema.toNullable())).add(SAVE_ID, "string")
        if not (paths := self._folders(parts)):
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _rewrite(
        self,
        parts: PartsByDate,
        df: DataFrame,
        *sort_columns: str,
        **metadata: Mapping[str, object],
    ) -> None:
        """Replace ``parts`` with ``df``, written as compacted, sorted files. Skip dates modified concurrently."""
        new_parts = self._write(
            df.hint("rebalance", self._date_column).sortWithinPartitions(
                self._date_column, *sort_columns
            )
        )
        for day, (part,) in new_parts.items():
            part.update(
                {name: by_date[day] for name, by_date in metadata.items()},
                compacted=True,
            )
        self._commit(
            lambda current: current
            | {
                day: day_parts
                for day, day_parts in new_parts.items()
                if current.get(day) == parts[day]
            }
        )

    def _dated(self, names: list[str]) -> list[str]:
        return [name for name in names if name.startswith(f"{self._date_column}=")]

    def _folders(self, parts: PartsByDate) -> list[str]:
        partition_values = (
            (part["save"], day)
            for day, day_parts in parts.items()
            for part in day_parts
        )
        return [
            f"{self.path}/{SAVE_ID}={save_id}/{self._date_column}={day}"
            for save_id, day in partition_values
        ]


def filter_parts_by_date(
    parts: PartsByDate, start_date: date | None, end_date: date | None
) -> PartsByDate:
    """Return the parts within the inclusive date range. Null-date parts are included only if neither bound is set."""
    if not (start_date or end_date):
        return parts
    return {
        day: day_parts
        for day, day_parts in parts.items()
        if str(start_date or date.min) <= day <= str(end_date or date.max)
    }
