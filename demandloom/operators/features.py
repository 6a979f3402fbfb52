"""Time-series feature engineering for panels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from demandloom.kernels.arrays import to_list_array, to_vector
from demandloom.kernels.smoothing import smooth_lanes


@dataclass(frozen=True)
class FeatureFamily:
    """Related feature columns, computed in three dependent steps.

    Attributes:
        current: Features of the current row and its day or month, such as a running total.
        history: Window expressions over earlier rows of the same seasonal subseries.
        derived: Plain arithmetic on the columns above.
    """

    current: Mapping[str, Column] = field(default_factory=dict)
    history: Mapping[str, Column] = field(default_factory=dict)
    derived: Mapping[str, Column] = field(default_factory=dict)


def add_features(panel: DataFrame, *families: FeatureFamily) -> DataFrame:
    """Add feature columns, batching each step across all families.

    The families then share one sort and one window pass per step, which run while the rows are still narrow.
    """
    steps = zip(
        *((family.current, family.history, family.derived) for family in families)
    )
    for step in steps:
        panel = panel.withColumns(
            {name: value for columns in step for name, value in columns.items()}
        )
    return panel


def trailing_ewma(
    panel: DataFrame,
    series_keys: Sequence[str],
    season_col: str,
    time_col: str,
    value_col: str,
    spans: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: an array with one EWMA per span over the earlier values of the row's seasonal subseries.

    A subseries is the rows that share a series and an integer ``season_col``, such as the hour or weekday. The average
    is initialised to its first value and updated with alpha = 2 / (span + 1). The current row is always excluded.
    Spark has no recursive window functions, so each series, whose size is bounded by the date range, is processed
    in NumPy once for all of its subseries and spans.
    """

    def smooth_series(table: pa.Table) -> pa.Table:
        table = table.sort_by([(season_col, "ascending"), (time_col, "ascending")])
        smoothed = smooth_lanes(
            to_vector(table[value_col]), to_vector(table[season_col]), spans
        )
        return table.append_column(output_col, to_list_array(smoothed))

    schema = StructType(
        [*panel.schema, StructField(output_col, ArrayType(DoubleType()))]
    )
    return panel.groupBy(*series_keys).applyInArrow(smooth_series, schema)
