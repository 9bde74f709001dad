"""Sigma clipping: remove each group's outliers and recompute z-scores until no outliers remain."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.operators import zscore
from hydrostar.operators.joins import SaltSpec, lookup, union_all
from hydrostar.sources.scratch import materialize


class ClippingResult(NamedTuple):
    """The outliers and final group statistics from sigma clipping.

    ``removed`` contains each dropped row with its ``round_number`` and ``z_score``.
    ``settled`` contains the ``mean`` and ``stddev`` of each group's remaining rows.
    """

    removed: DataFrame
    settled: DataFrame


def sigma_clip(
    df: DataFrame, key: str, id_col: str, threshold: float
) -> ClippingResult:
    """Sigma-clip the ``hundredths`` column per group until convergence, with no round limit.

    A group's moments, minimum and maximum determine whether it has outliers. Only groups with
    outliers continue to the next round, so the input shrinks quickly.
    """
    outlier_dfs, converged_dfs = [], []
    moment_aggs = [F.sum(name).alias(name) for name in zscore.MOMENT_COLUMNS]
    min_max_aggs = F.min("hundredths").alias("low"), F.max("hundredths").alias("high")
    for round_number in count(1):
        moments = (
            df.withColumns(zscore.moment_terms())
            .groupBy(key)
            .agg(*moment_aggs, *min_max_aggs)
        )
        group_stats = materialize(
            zscore.add_baseline_columns(moments, threshold).selectExpr(
                key,
                *zscore.BASELINE_COLUMNS,
                "(low <= low_limit or high >= high_limit) is true as _open",
            )
        )
        converged_dfs.append(group_stats.filter("not _open"))
        active_groups = group_stats.filter("_open")
        with_stats = lookup(
            df, active_groups, key, salt=SaltSpec(active_groups, id_col, weight="n")
        )
        z_score = F.when(zscore.is_outlier(), zscore.z_score()).alias("z_score")
        scored = materialize(with_stats.select(*df.columns, z_score))
        outliers = scored.filter("z_score is not null")
        outlier_dfs.append(outliers.withColumn("round_number", F.lit(round_number)))
        df = scored.filter("z_score is null").drop("z_score")
        if df.isEmpty():
            stat_cols = zscore.mean().alias("mean"), zscore.stddev().alias("stddev")
            return ClippingResult(
                union_all(outlier_dfs), union_all(converged_dfs).select(key, *stat_cols)
            )
