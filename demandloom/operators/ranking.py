"""Top-k rankings and global offsets, computed without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from demandloom.functions.history import cumulative_frame, unbounded_frame
from demandloom.runtime import materialize


def stack_views(
    df: DataFrame, label_col: str, views: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Expand each row into one row per view, with the view's name in ``label_col`` and its column expressions applied.

    This lets several groupings or rankings of a table share a single scan. All views must define the same columns.
    """
    view_structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(column) for column, value in columns.items()),
        )
        for name, columns in views.items()
    ]
    replaced_cols = {column for columns in views.values() for column in columns}
    return df.select(
        *(name for name in df.columns if name not in replaced_cols),
        inline(array(*view_structs)),
    )


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, sorted by ``order_by``, with a one-based ``rank_no``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= k)


def top_and_bottom_k(
    df: DataFrame, key_col: str, metric_col: str, best: int, worst: int
) -> DataFrame:
    """Return the ``best`` (highest metric first) and ``worst`` (lowest first) rankings, labelled by ``list_name``.

    Null metrics are excluded, ties go to the lower key, and a row may appear in both rankings.
    """
    views = {
        "best": {"_sort": -col(metric_col), "_length": lit(best)},
        "worst": {"_sort": col(metric_col), "_length": lit(worst)},
    }
    candidates = stack_views(df.filter(isnotnull(metric_col)), "list_name", views)
    ranked = top_k(candidates, ["list_name"], ["_sort", key_col], max(best, worst))
    return ranked.filter(col("rank_no") <= col("_length")).select(
        "list_name", "rank_no", *df.columns
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[str], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the group's exclusive prefix sum of ``weight`` sorted by ``order_by``, and ``extent``, its total.

    Rows are range-partitioned. Each partition is summed independently and shifted by the totals of the preceding
    partitions, which take one row per task. Range boundaries are sampled, so the partitioned rows are materialized
    before being read twice. ``by`` and ``order_by`` must be non-null and together identify a row.
    """
    partitioned = df.withColumn("_weight", weight).repartitionByRange(*by, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))

    group_window = Window.partitionBy(*by).orderBy("_range")
    partition_totals = partitioned.groupBy(*by, "_range").agg(
        F.sum("_weight").alias("_size")
    )
    partition_offsets = partition_totals.select(
        *by,
        "_range",
        (F.sum("_size").over(cumulative_frame(group_window)) - col("_size")).alias(
            "_start"
        ),
        F.sum("_size").over(unbounded_frame(group_window)).alias("extent"),
    )
    local_offset = F.sum("_weight").over(
        cumulative_frame(Window.partitionBy(*by, "_range").orderBy(*order_by))
    ) - col("_weight")
    offset = (col("_start") + local_offset).alias("offset")
    return partitioned.join(partition_offsets, [*by, "_range"]).select(
        *df.columns, offset, "extent"
    )
