"""Salted joins of group aggregates back to their rows, for skewed data where one key may hold a third of the rows.

The aggregation also collects the distinct salts of each group's rows, and the result is replicated for those salts
only. A hot key is spread over up to ``NUM_SALTS`` tasks, while a single-row group is not replicated at all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

NUM_SALTS = 4096


def compute_salt(id_col: str) -> Column:
    """Compute a deterministic salt from the row id."""
    return pmod(xxhash64(id_col), lit(NUM_SALTS)).cast("short")


def collect_salts(id_col: str) -> Column:
    """Return an aggregate expression that collects a group's distinct salts as ``salts``."""
    return collect_set(compute_salt(id_col)).alias("salts")


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups`` on key and salt. ``groups`` must have one row per key, with that key's ``salts``."""
    salted_groups = groups.withColumn("salt", explode("salts")).drop("salts")
    return (
        df.withColumn("salt", compute_salt(id_col))
        .join(salted_groups, [*join_keys, "salt"], how)
        .drop("salt")
    )
