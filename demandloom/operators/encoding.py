"""Categorical encoding, feature selection and scaling, with statistics fitted on training rows only."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    covar_pop,
    exp,
    explode,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from demandloom.functions.numbers import is_non_constant
from demandloom.operators.cleaning import append_null_row
from demandloom.operators.correlation import correlation, pearson
from demandloom.operators.joins import attach
from demandloom.operators.ranking import with_offsets

# Correlations that agree to this many decimals differ only by floating-point noise.
_CORRELATION_DECIMALS = 12


def training_aggregates(target_col: str, is_training: Column) -> list[Column]:
    """Return the per-category aggregates that the encoders require: ``train_rows`` and ``train_sum``."""
    value = when(is_training, col(target_col))
    return [count(value).alias("train_rows"), F.sum(value).alias("train_sum")]


def target_encode(
    categories: DataFrame,
    output_col: str,
    by: Sequence[str] = (),
    midpoint: float = 20,
    smoothing: float = 10,
) -> DataFrame:
    """Add ``output_col``: each category's target mean, shrunk toward its ``by`` group's mean (Micci-Barreca, 2001).

    ``categories`` has one row of :func:`training_aggregates` per category. With n training rows, the category mean
    has weight 1 / (1 + exp(-(n - midpoint) / smoothing)). Unseen categories get the group mean.
    """
    priors = categories.groupBy(*by).agg(
        try_divide(F.sum("train_sum"), F.sum("train_rows")).alias("_prior")
    )
    row_cnt = col("train_rows")
    prior = col("_prior")
    weight = 1 / (1 + exp((midpoint - row_cnt) / smoothing))
    encoded = when(
        row_cnt > 0, weight * (col("train_sum") / row_cnt) + (1 - weight) * prior
    ).otherwise(prior)
    return attach(categories, priors, by).select(
        *categories.columns, encoded.alias(output_col)
    )


def label_encode(
    categories: DataFrame, label_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``: each label's zero-based index among the labels seen in training, in code point order.

    ``categories`` has one row per ``by`` group and label. Unseen labels (``train_rows`` of 0) get null.
    """
    is_seen = col("train_rows") > 0
    indexed = with_offsets(categories, [label_col], is_seen.cast("int"), by)
    return indexed.select(
        *categories.columns, when(is_seen, col("offset").cast("int")).alias(output_col)
    )


def compute_feature_statistics(
    train_df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Compute one row of statistics per feature in a single pass over training rows that contain no nulls.

    Columns: ``feature``, its ``position`` in ``feature_cols``, ``row_cnt``, ``mean``, the population standard
    ``deviation`` (1 for a constant feature) and ``pearson_r`` with the target.
    """
    padded = append_null_row(train_df)
    values = padded.select(
        target_col,
        posexplode(array(*feature_cols).cast("array<double>")).alias(
            "position", "value"
        ),
    )
    value = col("value")
    statistics = values.groupBy("position").agg(
        count(value).alias("row_cnt"),
        when(is_non_constant(value), avg(value)).otherwise(F.min(value)).alias("mean"),
        when(is_non_constant(value), stddev_pop(value))
        .otherwise(1.0)
        .alias("deviation"),
        pearson(value, col(target_col)).alias("pearson_r"),
    )
    return statistics.withColumn("feature", lit(list(feature_cols))[col("position")])


def compute_out_of_fold_statistics(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, num_folds: int
) -> DataFrame:
    """Compute the statistics of :func:`compute_feature_statistics` for the rows outside each ``held_out`` fold.

    Rows are aggregated once, by ``fold_no``. Only those partial aggregates are replicated and merged.
    """
    values = posexplode(array(*feature_cols).cast("array<double>")).alias(
        "position", "x"
    )
    pairs = df.select("fold_no", col(target_col).alias("y"), values)
    aggregates = (
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in "xy"
        for agg_fn in (F.min, F.max, avg)
    )
    covariances = (covar_pop(*axes).alias(axes) for axes in ("xx", "xy", "yy"))
    fold_stats = pairs.groupBy("fold_no", "position").agg(
        count("*").alias("rows"), *aggregates, *covariances
    )
    train_stats = fold_stats.withColumn(
        "held_out", explode(array_remove(lit(list(range(num_folds))), col("fold_no")))
    )

    weight = col("rows")
    window = Window.partitionBy("held_out", "position")
    total_weight = F.sum(weight).over(window)
    means = {
        f"mean_{axis}": F.sum(weight * col(f"avg_{axis}")).over(window) / total_weight
        for axis in "xy"
    }

    def covariance(axes: str) -> Column:
        delta_a, delta_b = (col(f"avg_{axis}") - col(f"mean_{axis}") for axis in axes)
        return F.sum(weight * (col(axes) + delta_a * delta_b)) / F.sum(weight)

    x_varies, y_varies = (F.min(f"min_{axis}") < F.max(f"max_{axis}") for axis in "xy")
    statistics = (
        train_stats.withColumns(means)
        .groupBy("held_out", "position")
        .agg(
            F.sum(weight).alias("row_cnt"),
            when(x_varies, F.min("mean_x")).otherwise(F.min("min_x")).alias("mean"),
            when(x_varies, sqrt(covariance("xx"))).otherwise(1.0).alias("deviation"),
            when(
                x_varies & y_varies, correlation(*map(covariance, ("xy", "xx", "yy")))
            ).alias("pearson_r"),
        )
    )
    return statistics.withColumn("feature", lit(list(feature_cols))[col("position")])


def select_features(statistics: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Add ``f_score``, ``rank_no`` and ``selected`` to the output of :func:`compute_feature_statistics`.

    Features are ranked by absolute correlation with the target, with constant features last and ties broken by name.
    """
    r = col("pearson_r")
    abs_r = F.round(F.abs(r), _CORRELATION_DECIMALS)
    rank_no = row_number().over(
        Window.partitionBy(*by).orderBy(abs_r.desc_nulls_last(), "feature")
    )
    f_score = when(abs_r < 1, r * r * (col("row_cnt") - 2) / (1 - r * r))
    ranked = statistics.withColumns({"f_score": f_score, "rank_no": rank_no})
    return ranked.withColumn("selected", col("rank_no") <= k)


def standard_scale(statistics: Iterable[Row]) -> dict[str, Column]:
    """Build z-score expressions from collected :func:`compute_feature_statistics` rows, keyed by name in feature order."""
    sorted_stats = sorted(statistics, key=lambda row: row.position)
    return {
        row.feature: (col(row.feature) - row.mean) / row.deviation
        for row in sorted_stats
    }
