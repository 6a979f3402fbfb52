"""The input schema shared by all tree models.

*Examples* are rows with ``features`` (an array of inputs, with nulls for missing values), a ``label`` and the key
columns that identify the row.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat
from pyspark.sql.types import ArrayType


def flatten_columns(
    df: DataFrame, columns: Sequence[str], element_type: str = "double"
) -> Column:
    """Concatenate scalar and array columns into one flat array, preserving column order."""
    array_columns = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }
    parts = []
    for is_array, names in groupby(columns, key=array_columns.__contains__):
        if is_array:
            parts += (col(name).cast(f"array<{element_type}>") for name in names)
        else:
            parts.append(array(*(col(name).cast(element_type) for name in names)))
    return concat(*parts) if len(parts) > 1 else parts[0]


def assemble_features(df: DataFrame, columns: Sequence[str]) -> Column:
    """Assemble the columns into a ``features`` array.

    Single precision halves the shuffle size and keeps rounding noise in distributed sums from affecting the trees.
    """
    return flatten_columns(df, columns, "float").alias("features")
