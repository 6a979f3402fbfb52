"""Shared test helpers for sample data, DuckDB queries and result comparison."""

import math
import os
import shutil
import tracemalloc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession

from demandloom.kernels.ensembles import Ensemble
from demandloom.sources.commits import CommitLog
from demandloom.sources.schemas import TableSpec

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(
    output_dir: Path, table: TableSpec, data: Sequence[tuple], name: str | None = None
) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    schema = pa.schema(
        [
            (column_name, ARROW_TYPES[dtype])
            for column_name, dtype in table.columns.items()
        ]
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in data]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        output_dir / f"{name or table.name}.parquet",
    )


def export_csv(source_dir: str, output_dir: Path, tables: Iterable[TableSpec]) -> str:
    """Export each table to a CSV file with a header row and all strings quoted."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in tables:
        csv.write_csv(
            pq.read_table(f"{source_dir}/{table.name}.parquet"),
            output_dir / f"{table.name}.csv",
        )
    return str(output_dir)


def copy_with_modified_table(
    source_dir: str,
    output_dir: Path,
    table: TableSpec,
    transform: Callable[[pd.DataFrame], pd.DataFrame],
) -> str:
    """Copy a data directory, transforming one table and shuffling its rows, and return the new path."""
    shutil.copytree(source_dir, output_dir, copy_function=shutil.copyfile)
    output_dir.chmod(0o755)
    original_table = pq.read_table(output_dir / f"{table.name}.parquet")
    modified_pdf = transform(original_table.to_pandas()).sample(frac=1, random_state=1)
    modified_table = pa.Table.from_pandas(
        modified_pdf, original_table.schema, preserve_index=False
    )
    pq.write_table(modified_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits, fail before the next one, and assert that the block raises ``InterruptedError``."""
    original_commit = CommitLog.commit
    commit_counter = count()

    def commit_or_raise(log: CommitLog, update_fn: Callable[[dict], dict]) -> dict:
        if next(commit_counter) >= after:
            raise InterruptedError
        return original_commit(log, update_fn)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", commit_or_raise)
        yield


def list_parquet_files(root_dir: Path, substring: str = "") -> set[Path]:
    """Recursively list the Parquet files whose path contains ``substring``."""
    return {path for path in root_dir.rglob("*.parquet") if substring in str(path)}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(sql))


def rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the given columns (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def collect_column(df: DataFrame, column_name: str, *sort_cols: str) -> list:
    """Collect one column's values, ordered by ``sort_cols``."""
    return [row[column_name] for row in df.orderBy(*sort_cols).collect()]


def reference_tree_predictions(model: Ensemble, features: np.ndarray) -> np.ndarray:
    """Compute reference predictions by traversing the model's nodes. Missing values go to the left child."""
    nodes = {(node.tree, node.node): node for node in model.nodes()}
    predictions = np.zeros(len(features))
    stack = [
        (node, np.arange(len(features))) for node in nodes.values() if node.node == 0
    ]
    while stack:
        node, indices = stack.pop()
        if node.left < 0:
            predictions[indices] += node.value
        else:
            is_right = features[indices, node.feature] > node.threshold
            stack += [
                (nodes[node.tree, node.left], indices[~is_right]),
                (nodes[node.tree, node.right], indices[is_right]),
            ]
    return predictions


def nan_to_none(values) -> list:
    """Replace pandas or NumPy NaN values with None to match Spark nulls."""
    return [None if math.isnan(value) else value for value in values]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert (
        actual.column_names == expected.column_names
    ), f"columns {actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_cols = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    sort_keys = [(name, "ascending") for name in sort_cols]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"{name}: array lengths differ"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} instead of {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name}: nulls differ"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Call ``func`` and return its peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
