"""Separate groups that fit in one task from those that must be distributed across the cluster."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.session import get_group_row_limit
from hydrostar.sources.scratch import materialize

ROWS_PER_TASK = 500_000


def reduce_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, str],
    size: int,
    salt: SaltSpec,
) -> DataFrame:
    """Aggregate columns with 'sum', 'min' or 'max' when there are nearly as many groups as rows.

    Map-side aggregation would not shrink the shuffle and would hold all of a task's rows in memory.
    Instead, rows are repartitioned by the first key, with the partition count derived from
    ``size``, an upper bound on the row count. Only that key's hot values are pre-aggregated.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(f"{func}({name}) as {name}") for name, func in agg_funcs.items()
        ]
        return df.groupBy(*keys).agg(*agg_exprs)

    if size <= ROWS_PER_TASK:
        return aggregate(rows)
    rows = rows.select(*keys, *agg_funcs)
    key_hash_sql = f"xxhash64({keys[0]})"
    if hot_hashes := salt.hot_values(key_hash_sql):
        is_hot = F.expr(key_hash_sql).isin(list(hot_hashes))
        rows = rows.filter(~is_hot).unionByName(aggregate(rows.filter(is_hot)))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return aggregate(
        rows.repartition(max(math.ceil(size / ROWS_PER_TASK), parallelism), keys[0])
    )


def split_by_group_size(
    rows: DataFrame, key: str, salt_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups within the group row limit and larger groups (None if there are none).

    ``rows`` should be materialized, and ``salt_col`` should vary between the rows of a group.
    """
    limit = get_group_row_limit(rows.sparkSession)
    salt = SaltSpec(rows, salt_col)
    large_groups = materialize(
        rows.groupBy(key).count().filter(f"count > {limit}").select(key)
    )
    if large_groups.isEmpty():
        return rows, None
    return lookup(rows, large_groups, key, "anti", salt=salt), lookup(
        rows, large_groups, key, "semi", salt=salt
    )
