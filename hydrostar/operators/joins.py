"""Many-to-one joins that handle key skew on the many side."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hydrostar.session import get_group_row_limit, get_shuffle_partitions

# Each salt bucket of a hot key holds at most 1 / PIECES_PER_TASK of an average task's rows.
PIECES_PER_TASK = 4
# Expected number of sampled rows for a key at the group row limit.
SAMPLES_AT_LIMIT = 50
SAMPLE_WEIGHT = "_weight"
# Maximum stored bytes per task on the build side of a hash join, since hash tables cannot spill.
HASHED_BYTES_PER_TASK = 16 * 2**20

_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys, weighting each by the inverse sampling fraction."""
    fraction = min(SAMPLES_AT_LIMIT / get_group_row_limit(rows.sparkSession), 1.0)
    return rows.sample(fraction, seed=0).withColumn(SAMPLE_WEIGHT, F.lit(1 / fraction))


class SaltSpec(NamedTuple):
    """Configuration for salting the hot keys of a join.

    Hot keys are detected in ``scan``: a cheap DataFrame with the same hot keys as the join input,
    or a callable that returns one. It is sampled unless ``weight`` names a column of row counts.
    The salt is derived from ``by``, a column of the join input that varies within a key.
    """

    scan: DataFrame | Callable[[], DataFrame]
    by: str
    weight: str | None = None

    def hot_values(self, hash_sql: str) -> dict[int, float]:
        """Return row counts for the values of a bigint expression that exceed the row limit.

        Any omitted value has less than one salt bucket's share of the rows. Results are cached per
        DataFrame, so a job that joins a table several times samples it only once.
        """
        df = self.scan if isinstance(self.scan, DataFrame) else self.scan()
        limit = get_group_row_limit(df.sparkSession)
        cache = _hot_key_cache.setdefault(df, {})
        if (cache_key := (hash_sql, self.weight, limit)) not in cache:
            row_count = F.sum(self.weight or SAMPLE_WEIGHT).alias("rows")
            counts = (
                (df if self.weight else sample_for_skew(df))
                .groupBy(F.expr(hash_sql))
                .agg(row_count)
            )
            hot_keys = counts.filter(F.col("rows") > limit).orderBy(F.desc("rows"))
            max_hot_keys = PIECES_PER_TASK * get_shuffle_partitions(df.sparkSession)
            cache[cache_key] = dict(hot_keys.take(max_hot_keys))
        return cache[cache_key]


def fits_broadcast(table: DataFrame, row_bound: DataFrame) -> bool:
    """Return whether ``table``, with no more rows than ``row_bound``, fits the broadcast threshold.

    Spark estimates the size of a join as the product of its sides, so it would shuffle a fact table
    against even a tiny derived lookup table. The stored ``row_bound`` has accurate size statistics.
    The threshold is the session's ``spark.sql.autoBroadcastJoinThreshold``.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _fits(table, row_bound, threshold)


def _fits(table: DataFrame, row_bound: DataFrame, max_bytes: int) -> bool:
    stored_bytes = int(
        str(row_bound._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    row_size, stored_row_size = (
        df._jdf.schema().defaultSize() for df in (table, row_bound)
    )
    return stored_bytes * row_size <= max_bytes * stored_row_size


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    row_bound: DataFrame | None = None,
    salt: SaltSpec | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key.

    The table is broadcast if it is small, based on its own size or that of ``row_bound``. Otherwise
    both sides are shuffled. With ``salt``, each hot key is then spread across partitions and its
    lookup row is replicated to match. Any remaining skew is left to adaptive query execution (AQE).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if row_bound is None and salt is None:
        return _private_join(rows, table, keys, how)
    if fits_broadcast(table, table if row_bound is None else row_bound):
        return _private_join(rows, F.broadcast(table), keys, how)
    if salt:
        return _salted_join(rows, table, keys, how, salt)
    return _private_join(rows, table, keys, how)


def hash_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    row_bound: DataFrame | None = None,
    salt: SaltSpec | None = None,
) -> DataFrame:
    """Run a ``lookup`` where ``rows`` is much larger than ``table``, as in a fact-dimension join.

    Hints a shuffle hash join to avoid sorting when each task can hash its partition of the table.
    """
    bound = table if row_bound is None else row_bound
    max_build_bytes = HASHED_BYTES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    if not fits_broadcast(table, bound) and _fits(table, bound, max_build_bytes):
        table = table.hint("shuffle_hash")
    return lookup(rows, table, keys, how, bound, salt)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, salt: SaltSpec
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    hash_sql = f"xxhash64({', '.join(f'cast({key} as {dtypes[key]})' for key in keys)})"
    hot_counts = salt.hot_values(hash_sql)
    if not hot_counts:
        return _private_join(rows, table, keys, how)
    # Salt each key by its share, in powers of four, so replication grows only with the task count.
    bucket_size = sum(hot_counts.values()) / (
        PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    hashes_by_factor = defaultdict(list)
    for key_hash, row_count in hot_counts.items():
        hashes_by_factor[
            4 ** max(math.ceil(math.log(row_count / bucket_size, 4)), 1)
        ].append(f"{key_hash}L")
    cases = [
        f"when {hash_sql} in ({', '.join(hashes)}) then {n}"
        for n, hashes in hashes_by_factor.items()
    ]
    salt_factor = f"case {' '.join(cases)} else 1 end"
    salted = rows.selectExpr("*", f"pmod(hash({salt.by}), {salt_factor}) as _salt")
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, {salt_factor} - 1)) as _salt"
    )
    return _private_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _private_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run an equi-join whose shuffles cannot be reused by other operators.

    AQE splits a skewed partition only if both shuffles belong to the join and nothing downstream
    depends on their partitioning. An aggregation on the same key, before or after, would prevent
    that, so the join uses a value derived from the first key instead of the key itself.
    """
    first_key = keys[0]
    if isinstance(table.schema[first_key].dataType, IntegralType):
        derived_key = f"~{first_key} as _route"
        keys = keys[1:]
        keyed_table = table.selectExpr(f"* except ({first_key})", derived_key)
    else:
        derived_key = f"xxhash64({first_key}) as _route"
        keyed_table = table.selectExpr("*", derived_key)
    return (
        rows.selectExpr("*", derived_key)
        .join(keyed_table, ["_route", *keys], how)
        .drop("_route")
    )


def flag_existing_keys(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    salt: SaltSpec | None = None,
) -> DataFrame:
    """Add ``flag_col``, which is true where the key exists in ``parent`` and null elsewhere."""
    return lookup(
        rows, parent.selectExpr(key, f"true as {flag_col}"), key, "left", salt=salt
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
