"""Change data capture (CDC) operators for deduplicating change logs and applying them to tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_DELETE = "op = 'D'"
IS_INSERT = "op = 'I'"


def latest_per_key(
    df: DataFrame, key: Sequence[str], sequence_col: str = "change_id"
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key.

    Using an aggregate allows partial aggregation before the shuffle, so a frequently updated key
    does not overload one task. It also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), sequence_col).alias("_latest")
    )
    return latest.select(*key, "_latest.*")


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply one change per key to ``target``: deletes remove the row and all others upsert it."""
    unchanged = target.join(changes.select(*key), list(key), "anti")
    return unchanged.unionByName(
        changes.filter(f"not {IS_DELETE}").select(*target.columns)
    )


def add_deltas(stored: DataFrame, delta: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add each measure in ``delta`` to its stored value, returning only the keys in ``delta``."""
    measures = [name for name in delta.columns if name not in key]
    previous = stored.selectExpr(*key, *[f"{name} as _{name}" for name in measures])
    sum_exprs = [f"{name} + coalesce(_{name}, 0) as {name}" for name in measures]
    return delta.join(previous, list(key), "left").selectExpr(*key, *sum_exprs)


def build_merge_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build the changes that turn ``old_df`` into ``new_df``, flagging deletes as ``dropped``."""
    combined = old_df.withColumn("_fresh", F.lit(0)).unionByName(
        new_df.withColumn("_fresh", F.lit(1))
    )
    latest = latest_per_key(combined, key, "_fresh")
    return latest.withColumn("dropped", F.expr("_fresh = 0")).drop("_fresh")
