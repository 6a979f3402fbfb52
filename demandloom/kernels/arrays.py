"""Convert columns between Arrow and NumPy. Arrow nulls map to NumPy NaNs and vice versa."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a float64 vector."""
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    )


def to_column(vector: np.ndarray) -> pa.Array:
    """Convert a vector to a float64 Arrow array."""
    return pa.array(vector, pa.float64(), from_pandas=True)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one float64 list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, to_column(matrix.ravel())
    )


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= batch_size:
            table = pa.Table.from_batches(buffer)
            yield table[:batch_size]
            buffer = table[batch_size:].to_batches()
            num_rows = num_rows - batch_size
    if num_rows:
        yield pa.Table.from_batches(buffer)
