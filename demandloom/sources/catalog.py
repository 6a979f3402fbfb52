"""Input tables in the session catalog, partitioned by month and bucketed by join key. Needs no external metastore."""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, when, year

from demandloom.sources.commits import CommitLog
from demandloom.sources.files import OwnedDirectories, list_names, qualify_path
from demandloom.sources.schemas import TableSpec

MONTH, UNDATED = "month_key", "undated"


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout: partitioned by the month of the ``dated_by`` expression and bucketed by join key."""

    table: TableSpec
    dated_by: Callable[[], Column] | None = None
    bucketed_by: tuple[str, ...] = ()


def month_key(date_col: Column) -> Column:
    """Return a date's month key, e.g. ``2014-05``, or ``UNDATED`` for nulls and years outside 1 to 9999."""
    return when(
        year(date_col).between(1, 9999), left(date_col.cast("string"), lit(7))
    ).otherwise(UNDATED)


@dataclass(frozen=True, eq=False)
class Catalog(Mapping[str, DataFrame]):
    """A mapping of names to the tables stored under ``root``. Any job accepts it as a source.

    Each load writes a snapshot to a new directory and commits it atomically, so readers never see a mix of two loads.
    In SQL, the view ``<database>.<name>`` points to the current snapshot; call :meth:`attach` first in a new session.
    Old snapshots are left to the storage retention policy. Partitioned tables have an extra ``MONTH`` column.
    """

    spark: SparkSession
    root: str
    database: str = "demand"
    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"a database is named by letters, digits and underscores, not {self.database!r}"
            )

    def months(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> "Catalog":
        """Return a catalog that limits partitioned tables to the months in this date range. Other months are pruned."""
        return replace(
            self,
            first=_tightest_bound(max, start_date, self.first),
            last=_tightest_bound(min, end_date, self.last),
        )

    def attach(self) -> None:
        """Register every stored table in the session catalog."""
        for name in self:
            self._register(name, self._log(name).read())

    def load(
        self, layout: TableLayout, df: DataFrame, num_buckets: int, origin: str
    ) -> None:
        """Replace a table's contents with ``df``. ``origin`` identifies the source data for :meth:`holds`."""
        name = layout.table.name
        bucket_keys = layout.bucketed_by
        load_dir = OwnedDirectories(self.spark).create(
            f"{self.root}/{name}", f"{name}_"
        )
        manifest = self._describe(layout, num_buckets, origin) | {
            "load": load_dir.rpartition("/")[2]
        }
        partition_columns = [MONTH] if layout.dated_by else []
        df = (
            df.withColumn(MONTH, month_key(layout.dated_by()))
            if partition_columns
            else df
        )
        # Avoid small files: each task writes one bucket or, if unbucketed, a rebalanced slice of a month.
        if bucket_keys:
            writer = (
                df.repartition(num_buckets, *bucket_keys)
                .write.bucketBy(num_buckets, *bucket_keys)
                .sortBy(*bucket_keys)
            )
        else:
            writer = df.hint("rebalance", *partition_columns).write
        self._create_database()
        table = f"{self.database}.{manifest['load']}"
        writer.saveAsTable(
            table,
            "parquet",
            partitionBy=partition_columns,
            path=qualify_path(self.spark, load_dir),
        )
        self._register(name, self._log(name).commit(lambda _: manifest))

    def holds(self, layout: TableLayout, num_buckets: int, origin: str) -> bool:
        """Return whether the table's current snapshot matches the given layout, bucket count and origin."""
        return (
            self._describe(layout, num_buckets, origin).items()
            <= self._log(layout.table.name).read().items()
        )

    def are_bucketed_alike(self, *names: str) -> bool:
        """Return whether these tables can be joined on their bucket columns without a shuffle."""
        first_spec, *other_specs = (
            (manifest["bucketed_by"], manifest["buckets"])
            for manifest in (self._log(name).read() for name in names)
        )
        return bool(first_spec[0]) and all(spec == first_spec for spec in other_specs)

    def __getitem__(self, name: str) -> DataFrame:
        if not (manifest := self._log(name).read()):
            raise KeyError(f"no table {name} has been loaded into {self.root}")
        if not self.spark.catalog.tableExists(
            table := f"{self.database}.{manifest['load']}"
        ):
            self._register(name, manifest)
        df = self.spark.table(table)
        if manifest["is_dated"] and (self.first or self.last):
            return df.filter(
                col(MONTH).between(
                    str(self.first or date.min)[:7], str(self.last or date.max)[:7]
                )
            )
        return df

    def __iter__(self) -> Iterator[str]:
        return (
            name
            for name in list_names(self.spark, self.root)
            if self._log(name).version()
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _log(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{name}")

    @staticmethod
    def _describe(layout: TableLayout, num_buckets: int, origin: str) -> dict:
        return {
            "schema": layout.table.schema,
            "is_dated": layout.dated_by is not None,
            "bucketed_by": list(layout.bucketed_by),
            "buckets": num_buckets if layout.bucketed_by else None,
            "origin": origin,
        }

    def _create_database(self) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :root"
        self.spark.sql(statement, {"root": qualify_path(self.spark, self.root)})

    def _register(self, name: str, manifest: dict) -> None:
        """Register a snapshot as an external table, unless already registered, and point the view ``name`` at it."""
        table = f"{self.database}.{manifest['load']}"
        bucket_keys = ", ".join(manifest["bucketed_by"])
        if not self.spark.catalog.tableExists(table):
            partition_clause = (
                f"PARTITIONED BY ({MONTH} string)" if manifest["is_dated"] else ""
            )
            bucket_clause = (
                f"CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {manifest['buckets']} BUCKETS"
                if bucket_keys
                else ""
            )
            self._create_database()
            self.spark.sql(
                f"CREATE TABLE {table} ({manifest['schema']}) USING parquet {partition_clause} {bucket_clause} LOCATION :folder",
                {
                    "folder": qualify_path(
                        self.spark, f"{self.root}/{name}/{manifest['load']}"
                    )
                },
            )
            if partition_clause:
                self.spark.catalog.recoverPartitions(table)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM {table}"
        )


def _tightest_bound(min_or_max: Callable, *bounds: date | None) -> date | None:
    return min_or_max(filter(None, bounds), default=None)
