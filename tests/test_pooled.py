"""Tests for pooled model training on synthetic data with a known pattern."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from demandloom.models.problems import InputSpec, TrainingTask
from demandloom.operators import tallies
from demandloom.runtime import get_scratch_root
from tests.support import to_sorted_pandas
from tests.test_kernels import generate_regression_data

INPUTS, LABELS = generate_regression_data(12_000)
TRAIN_ROWS = 10_000


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(
        pa.table({"row": range(len(LABELS)), "features": list(INPUTS), "label": LABELS})
    )


def make_problem(trials, train_rows=TRAIN_ROWS):
    return TrainingTask(
        col("row") < train_rows, col("row") >= train_rows, InputSpec(range(5)), trials
    )


def test_tree_aggregation_result_is_independent_of_depth(spark, monkeypatch):
    def update_counts(acc, batch):
        acc += np.bincount(batch["id"].to_numpy() % 70, minlength=70)

    ids_df = spark.range(0, 5000, numPartitions=9)
    expected = np.bincount(np.arange(5000) % 70)
    np.testing.assert_array_equal(
        tallies.aggregate_counts(ids_df, 70, update_counts, tasks=9), expected
    )
    monkeypatch.setattr(tallies, "FAN_IN", 3)
    np.testing.assert_array_equal(
        tallies.aggregate_counts(ids_df, 70, update_counts, tasks=9), expected
    )

    def track_max_fan_in(partials):
        fan_ins = [partial.to_pybytes()[0] for partial in partials]
        return bytes([max(len(fan_ins), *fan_ins)])

    partials_df = spark.range(0, 27, numPartitions=27).select(
        lit(0).cast("long").alias("key"), lit(b"\1").alias("part")
    )
    assert [
        tuple(row)
        for row in tallies.tree_merge(partials_df, track_max_fan_in, 27).collect()
    ] == [(0, b"\3")]
