"""Joins that preserve the fact table's row count, and a cardinality audit for plain joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from demandloom.functions.numbers import sum_or_zero
from demandloom.runtime import fits_broadcast

NUM_SALTS = 64


def attach(df: DataFrame, group_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left-join per-group statistics onto every row. Unmatched groups get nulls.

    If ``by`` is empty, ``group_stats`` is a single row and is added as a scalar subquery instead of a join.
    """
    if by:
        return df.join(clear_partitioning(group_stats), list(by), "left")
    return df.withColumn("_figures", group_stats.select(struct("*")).scalar()).select(
        *df.columns, "_figures.*"
    )


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the DataFrame's output partitioning from the planner, without moving any data.

    Adaptive query execution splits a skewed key in a shuffle join only if no upstream or downstream operator relies on
    that key staying in one partition. Unlike ``repartition``, this adds no shuffle to a broadcast join.
    """
    return df.select(inline(array(struct("*"))))


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join batch or streaming facts to a lookup table with one row per ``join_key``, handling key skew.

    If Spark will not broadcast the lookup table, it is replicated across ``NUM_SALTS`` salts to distribute hot keys.
    Facts with a null key never match and are spread across all partitions.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(lookup_df, join_key, how)
    row_hash = F.hash(*fact_df.columns)
    salted = fact_df.withColumn(
        "_salt",
        when(isnull(join_key), row_hash).otherwise(pmod(row_hash, lit(NUM_SALTS))),
    )
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def enrich(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    dim_name: str,
    salted: bool = False,
    bucketed: bool = False,
) -> DataFrame:
    """Left-join a dimension table, and fail the job if that would change the fact row count.

    Identical dimension rows are deduplicated. Conflicting rows for a key that a fact row references raise
    an error. The check is part of the join, so it needs no extra pass and cannot be skipped.
    A small dimension with a single join key may be ``salted``, as in :func:`join_lookup`. If both tables are
    ``bucketed`` by the join key, they are joined bucket by bucket and neither is shuffled.
    """
    attributes = [name for name in dim_df.columns if name not in on]
    row = struct(*attributes)
    per_key = dim_df.groupBy(*on).agg(
        F.min(row).alias("_least"), F.max(row).alias("_greatest")
    )
    lookup_df = per_key.select(
        *on, "_least.*", (col("_least") != col("_greatest")).alias("_ambiguous")
    )
    error_message = concat(
        lit(
            f"adding {dim_name} would change the number of rows: it has different rows for "
        ),
        concat_ws(", ", *(col(name).cast("string") for name in on)),
    )
    uniqueness_check = assert_true(
        ~col("_ambiguous").eqNullSafe(True), error_message
    ).isNull()
    if bucketed:
        joined = fact_df.join(lookup_df, list(on), "left")
    else:
        joined = (
            join_lookup(fact_df, lookup_df, *on)
            if salted
            else attach(fact_df, lookup_df, on)
        )
    return joined.filter(uniqueness_check).select(*fact_df.columns, *attributes)


def audit_join(fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a single row reporting the fan-out and unmatched fact rows that a plain left join would produce.

    Both tables are aggregated to a count per key first, so the audit stays small even when the join would explode.
    """
    fact_counts = fact_df.groupBy(*on).agg(count("*").alias("rows"))
    dim_counts = dim_df.groupBy(*on).agg(count("*").alias("matches"))
    row_cnt = col("rows")
    match_cnt = col("matches")
    audit = fact_counts.join(dim_counts, list(on), "left").agg(
        sum_or_zero(row_cnt).alias("fact_rows"),
        sum_or_zero(row_cnt * coalesce(match_cnt, lit(1))).alias("joined_rows"),
        sum_or_zero(when(match_cnt.isNull(), row_cnt)).alias("unmatched_rows"),
        count_if(match_cnt > 1).alias("repeated_keys"),
    )
    return audit.withColumn("passed", col("joined_rows") == col("fact_rows"))
