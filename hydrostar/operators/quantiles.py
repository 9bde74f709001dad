"""Exact order statistics of ``hundredths`` for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.operators.groups import split_by_group_size
from hydrostar.operators.joins import SaltSpec, lookup, union_all
from hydrostar.sources.scratch import materialize

# A ten-digit amount has under 2^35 values, so a group has at most 2^23 buckets of 2^12 values.
BAND_BITS = 12

# Each measure is twice the median of its expression.
_MEASURE_EXPRESSIONS = {
    "median_x2": "hundredths",
    "mad_x4": "abs(2 * hundredths - median_x2)",
}


def build_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct value per group, as ``weight``."""
    return df.groupBy(*keys, "hundredths").agg(F.expr("count(*) as weight"))


def get_values_at_ranks(
    histogram: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return the size ``n`` and the value at each named rank for every group in a histogram.

    Ranks are 1-based SQL expressions in terms of ``n``. Each rank is located using counts per value
    bucket, so only the buckets containing a requested rank are sorted.
    """
    keys_sql = ", ".join(keys)
    bucketed = histogram.withColumn("band", F.shiftright("hundredths", BAND_BITS))
    bucket_counts = bucketed.groupBy(*keys, "band").agg(F.expr("sum(weight) as size"))
    bucket_offsets = bucket_counts.selectExpr(
        "*",
        f"sum(size) over (partition by {keys_sql} order by band) - size as below",
        f"sum(size) over (partition by {keys_sql}) as n",
    )
    contains_rank = " or ".join(
        f"({rank}) - below between 1 and size" for rank in ranks.values()
    )
    running_count = F.expr(
        f"below + sum(weight) over (partition by {keys_sql}, band order by hundredths)"
    )
    rank_exprs = [
        F.expr(f"min(if(reached >= {rank}, hundredths, null)) as {name}")
        for name, rank in ranks.items()
    ]
    candidates = bucketed.join(bucket_offsets.filter(contains_rank), [*keys, "band"])
    return (
        candidates.withColumn("reached", running_count)
        .groupBy(*keys, "n")
        .agg(*rank_exprs)
    )


def add_median_and_mad(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add each group's median and median absolute deviation (MAD), scaled to remain integers.

    ``median_x2`` is twice the median and ``mad_x4`` is four times the MAD. A group within the row
    limit is processed in one task. A larger group is first reduced to a histogram, which is
    searched by bucket if it also exceeds the limit. ``df`` is read several times.
    """
    small_groups, large_groups = split_by_group_size(df, key, id_col)
    small_with_stats = _compute_median_mad_in_tasks(small_groups, key, weight="1")
    if large_groups is None:
        return small_with_stats
    histogram = materialize(build_histogram(large_groups, [key]))
    low_cardinality, high_cardinality = split_by_group_size(
        histogram, key, "hundredths"
    )
    stats_dfs = [
        _compute_median_mad_in_tasks(low_cardinality, key, "weight")
        .select(key, *_MEASURE_EXPRESSIONS)
        .distinct()
    ]
    if high_cardinality is not None:
        stats_dfs.append(_compute_median_mad_by_bucket(high_cardinality, key))
    group_stats = materialize(union_all(stats_dfs))
    return small_with_stats.unionByName(
        lookup(df, group_stats, key, salt=SaltSpec(df, id_col))
    )


def _compute_median_mad_in_tasks(df: DataFrame, key: str, weight: str) -> DataFrame:
    for name, expr in _MEASURE_EXPRESSIONS.items():
        median = f"percentile({expr}, 0.5, {weight}) over (partition by {key})"
        df = df.selectExpr("*", f"bigint(2 * {median}) as {name}")
    return df


def _compute_median_mad_by_bucket(histogram: DataFrame, key: str) -> DataFrame:
    median_ranks = {"low": "(n + 1) div 2", "high": "n div 2 + 1"}
    stats_dfs = []
    for name, expr in _MEASURE_EXPRESSIONS.items():
        ranked = get_values_at_ranks(
            histogram.withColumn("hundredths", F.expr(expr)), [key], median_ranks
        )
        stats_dfs.append(materialize(ranked.selectExpr(key, f"low + high as {name}")))
        histogram = lookup(histogram, stats_dfs[-1], key)
    return stats_dfs[0].join(stats_dfs[1], key)
