"""Tests for DataFrame operators, using hand-computed examples and brute-force references."""

import random
import re
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from demandloom.operators import (
    cleaning,
    encoding,
    joins,
    panels,
    quantiles,
    ranking,
    scoring,
)
from demandloom.operators.splitting import (
    assign_folds,
    is_after_split,
    totals_by_origin,
)
from tests.support import collect_column, get_executed_plan, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_enrich_deduplicates_lookup_and_keeps_unmatched_rows(spark):
    fact_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "store int")
    lookup_df = spark.createDataFrame(
        [(1, "A"), (1, "A"), (3, "B"), (3, "C"), (None, "D")], "store int, kind string"
    )
    assert rows(joins.enrich(fact_df, lookup_df, ["store"], "stores")) == [
        (None, None),
        (1, "A"),
        (1, "A"),
        (2, None),
    ]


@pytest.mark.parametrize("other", ["B", None])
def test_enrich_raises_on_fan_out_even_when_lookup_columns_are_unused(spark, other):
    fact_df = spark.createDataFrame([(1,)], "store int")
    lookup_df = spark.createDataFrame([(1, "A"), (1, other)], "store int, kind string")
    with pytest.raises(
        SparkRuntimeException, match="adding stores would change the number of rows"
    ):
        joins.enrich(fact_df, lookup_df, ["store"], "stores").count()


def test_join_audit_counts_fan_out_and_unmatched_rows(spark):
    fact_df = spark.createDataFrame([(1,), (1,), (2,), (3,)], "store int")
    lookup_df = spark.createDataFrame([(1,), (1,), (1,), (2,), (9,), (9,)], "store int")
    assert rows(joins.audit_join(fact_df, lookup_df, ["store"])) == [
        (4, 8, 1, 1, False)
    ]


def test_fill_missing_uses_means_fitted_on_subset(spark):
    df = spark.createDataFrame(
        [(1, 2.0, None), (2, None, None), (3, 100.0, None)],
        "id int, a double, b double",
    )
    filled_df = cleaning.fill_missing(
        df, cleaning.column_means(df.filter("id < 3"), ["a", "b"])
    )
    assert rows(filled_df) == [(1, 2.0, None), (2, 2.0, None), (3, 100.0, None)]


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        ("day", {date(2024, 1, 28): 1, date(2024, 1, 31): 2, date(2024, 2, 1): 4}),
        ("week", {date(2024, 1, 22): 1, date(2024, 1, 29): 6}),
        ("month", {date(2024, 1, 1): 3, date(2024, 2, 1): 4}),
    ],
)
def test_to_panel_aggregates_by_grain(spark, grain, expected):
    lines = [
        ("a", date(2024, 1, 28), 1),
        ("a", date(2024, 1, 31), 2),
        ("a", date(2024, 2, 1), 4),
        ("a", None, 8),
    ]
    df = spark.createDataFrame(
        [*lines, (None, date(2024, 2, 1), 16)], "series string, day date, qty long"
    )
    assert {
        day: qty
        for _, day, qty in rows(panels.to_panel(df, ["series"], "day", ["qty"], grain))
    } == expected


def test_spread_forward_distributes_amount_over_remaining_period(spark):
    amounts_by_day = {
        "one": [None, 9.0, None, None],
        "two": [8.0, None, 4.0, None],
        "zero": [None],
    }
    data = [
        (day, hour, amount)
        for day, amounts in amounts_by_day.items()
        for hour, amount in enumerate(amounts)
    ]
    df = spark.createDataFrame(data, "day string, hour int, uplift double")
    result_df = panels.spread_forward(
        df, "uplift", Window.partitionBy("day").orderBy("hour")
    )
    assert collect_column(result_df, "uplift", "day", "hour") == [
        0,
        3,
        3,
        3,
        2,
        2,
        1,
        1,
        0,
    ]


def test_extend_panel_adds_missing_slots_for_target_date_only(spark):
    prior_date = date(2024, 1, 1)
    target_date = date(2024, 1, 2)
    observed = [("a", target_date, 1, 5), ("b", prior_date, 2, 6)]
    panel_df = spark.createDataFrame(
        observed, "series string, day date, slot int, n int"
    )
    assert rows(
        panels.extend_panel(
            panel_df, ["series"], "day", "slot", target_date, lit([1, 2])
        )
    ) == [
        ("a", target_date, 1, 5, False),
        ("a", target_date, 2, None, True),
        ("b", prior_date, 2, 6, False),
        ("b", target_date, 1, None, True),
        ("b", target_date, 2, None, True),
    ]


def test_flagged_row_is_imputed_with_truncated_group_quantile(spark):
    data = [
        ("a", 1, True),
        ("a", 2, False),
        ("a", 3, False),
        ("a", 10, False),
        (None, 99, None),
    ]
    df = spark.createDataFrame(data, "peer string, n long, bad boolean")
    assert collect_column(
        panels.impute_by_quantile(df, "bad", ["peer"], ["n"], 0.9), "n", "n"
    ) == [2, 3, 7, 10, 99]


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(4)
    groups = {
        "single": [3.5],
        "pair": [-1.0, 1.0],
        "one hot value": [7.0] * 900 + rng.normal(7, 1, 300).tolist(),
        "both signs": [0.0, -0.0, *rng.normal(0, 1e3, 999).tolist()],
        "one band": (1e6 + rng.random(500)).tolist(),
        "extremes": [
            5e-324,
            -5e-324,
            1e300,
            -1e300,
            *(10 ** rng.uniform(-200, 200, 77)).tolist(),
        ],
    }
    data = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    levels = {f"at_{percent}": percent / 100 for percent in (0, 25, 50, 90, 100)}
    df = spark.createDataFrame([*data, (None, 1.0)], "name string, value double")
    actual = {
        name: quantile_values
        for name, *quantile_values in quantiles.exact_quantiles(
            df, ["name"], "value", levels
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(levels.values())), rel=1e-12, abs=0
        ), name


def test_top_and_bottom_k_breaks_ties_by_key_and_limits_before_shuffle(spark):
    df = spark.createDataFrame(
        [(3, 0.5), (1, 0.5), (2, 0.9), (4, None)], "store int, score double"
    )
    ranked_df = ranking.top_and_bottom_k(df, "store", "score", best=2, worst=1)
    assert rows(ranked_df) == [
        ("best", 1, 2, 0.9),
        ("best", 2, 1, 0.5),
        ("worst", 1, 1, 0.5),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(ranked_df)


def test_offsets_accumulate_across_range_partitions(spark):
    data = [(group, key, key * 7 % 5) for group in (0, 1) for key in range(300)]
    df = spark.createDataFrame(
        random.Random(5).sample(data, len(data)), "part int, key int, weight int"
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = rows(ranking.with_offsets(df, ["key"], col("weight"), by=["part"]))
    *offsets, total_weight = accumulate(
        (weight for _, _, weight in data[:300]), initial=0
    )
    assert actual == [
        (*row, offset, total_weight) for row, offset in zip(data, offsets * 2)
    ]


@pytest.mark.parametrize("count", [3, 23, 100])
def test_folds_are_contiguous_with_larger_folds_first(spark, count):
    df = spark.range(count).select(
        (col("id") / 7).cast("int").alias("series"), col("id").alias("time")
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = rows(
            assign_folds(df, ["series"], "time", 5).select("time", "row_no", "fold_no")
        )
    folds = np.array_split(range(count), 5)
    assert actual == [
        (time, time + 1, fold_no) for fold_no, fold in enumerate(folds) for time in fold
    ]


def test_fractional_split_uses_exact_arithmetic(spark):
    df = spark.range(100).withColumn(
        "late", is_after_split(Window.partitionBy(col("id") < 0).orderBy("id"), 0.29)
    )
    assert df.filter("not late").count() == 29


def test_totals_by_origin_include_only_prior_rows(spark):
    dates = [date(2024, 1, day) for day in range(1, 6)]
    data = [
        ("a", dates[0], 1),
        ("a", dates[1], 2),
        ("a", dates[2], 4),
        ("b", dates[3], 8),
        ("c", dates[4], 16),
    ]
    panel_df = spark.createDataFrame(data, "key string, time date, y long")
    assert rows(
        totals_by_origin(panel_df, ["key"], "time", "y", dates[2], dates[3])
    ) == [
        (dates[2], "a", 2, 3, True),
        (dates[3], "a", 3, 7, False),
        (dates[3], "b", 0, None, True),
    ]
    with pytest.raises(ValueError, match="lies after"):
        totals_by_origin(panel_df, ["key"], "time", "y", dates[3], dates[2])


def test_encodings_fall_back_for_unseen_categories(spark):
    data = [("b", 10, True), ("b", 20, True), ("c", 60, True), ("a", 999, False)]
    df = spark.createDataFrame(data, "name string, y long, train boolean")
    totals_df = df.groupBy("name").agg(*encoding.training_aggregates("y", col("train")))
    encoded_df = encoding.label_encode(
        encoding.target_encode(totals_df, "mean"), "name", "code"
    )
    assert collect_column(encoded_df, "mean", "name") == pytest.approx(
        [30, 27.872234, 33.903254]
    )
    assert collect_column(encoded_df, "code", "name") == [None, 0, 1]


def test_feature_selection_breaks_ties_by_name_and_ranks_constants_last(spark):
    noisy_col = col("id") + col("id") * 7 % 11
    features = {
        "flat": lit(0.1),
        "scaled": noisy_col * 0.3 - 5,
        "noisy": noisy_col,
        "exact": -col("id"),
    }
    df = spark.range(0, 50, 1, 3).withColumns(features)
    stats_df = encoding.compute_feature_statistics(df, list(features), "id")
    ranked = encoding.select_features(stats_df, 2).orderBy("rank_no").collect()
    assert [(row.feature, row.selected, row.f_score is None) for row in ranked] == [
        ("exact", True, True),
        ("noisy", True, False),
        ("scaled", False, False),
        ("flat", False, True),
    ]
    scaled = np.array(
        df.select(*encoding.standard_scale(stats_df.collect()).values()).collect()
    )
    assert not scaled[:, 0].any()
    assert scaled[:, 1:].mean(axis=0) == pytest.approx(0, abs=1e-12)
    assert scaled[:, 1:].std(axis=0) == pytest.approx(1)


@pytest.mark.parametrize("score", [scoring.score_series, scoring.score_groups])
def test_scores_skip_zero_actuals_and_may_be_negative(spark, score):
    pairs = {
        "mixed": [(100, 90), (100, 250), (50, 50), (0, 5)],
        "shifted": [(1, 2), (2, 3), (3, 4)],
        "zero": [(0, 1)],
    }
    df = spark.createDataFrame(
        [(name, *pair) for name in pairs for pair in pairs[name]],
        "name string, y long, f long",
    )
    mixed, shifted, zero = (
        score(scoring.with_errors(df, "y", "f"), ["name"], "y")
        .orderBy("name")
        .collect()
    )
    assert (mixed.row_cnt, mixed.zero_cnt, mixed.median_accuracy) == (
        4,
        1,
        pytest.approx(0.9),
    )
    assert shifted.r2 == pytest.approx(-0.5)
    assert (zero.median_accuracy, zero.r2) == (None, None)


def test_shuffled_lookup_join_avoids_skew_from_hot_and_null_keys(spark):
    fact_df = spark.range(900).withColumn("key", when(col("id") < 400, 1))
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (1, 'hot'), (NULL, 'none') AS side(key, name)"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = joins.join_lookup(fact_df, lookup_df, "key")
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 200
        )
        assert rows(joined_df.groupBy("name").count()) == [(None, 500), ("hot", 400)]
