"""Unsupervised models: seasonal subscriber segmentation and meter anomaly detection."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.calendar import month_factor_percent
from hydrostar.functions.text import normalize_text
from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.operators.keys import number_in_order
from hydrostar.plans.metering.registers import compute_register_deltas
from hydrostar.plans.metering.schedule import PERIOD_DAYS
from hydrostar.plans.star import LiveStar, open_star
from hydrostar.session import run_concurrently
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Target, open_store

SHARES = ("winter_share", "spring_share", "summer_share", "autumn_share")
KMEANS_STARTS = 3

# Pseudo-count of normal readings, so one error in a short history cannot dominate the ranking.
PRIOR_READINGS = 12


def _event_rate_sql(condition: str) -> str:
    return f"sqrt(count_if({condition}) / (count(*) + {PRIOR_READINGS}))"


def _scaled_covariance_sql(covariate: str) -> str:
    return (
        f"coalesce(try_divide(covar_pop(use, {covariate}), stddev_pop({covariate})), 0)"
    )


def _shrinkage_sql(trait: str) -> str:
    return f"{trait} * count(use) / (count(use) + {PRIOR_READINGS})"


# Per-meter feature aggregates. ``use`` is the log of seasonally adjusted consumption.
METER_TRAITS = {
    "level": "avg(use)",
    "volatility": f"sqrt(greatest(var_pop(use) - pow({_scaled_covariance_sql('season_factor')}, 2), 0))",
    "peak": "max(use) - avg(use)",
    "trend": _shrinkage_sql(_scaled_covariance_sql("unix_date(read_on)")),
    "season": _shrinkage_sql(_scaled_covariance_sql("season_factor")),
    "dial_falls": _event_rate_sql("delta < 0"),
    "standstill": _event_rate_sql("delta = 0 and days_elapsed > 0"),
    "mismatch": _event_rate_sql("delta >= 0 and delta != used and days_elapsed > 0"),
    "gaps": _event_rate_sql(f"days_elapsed >= {PERIOD_DAYS * 3 // 2}"),
}


def cluster_usage_profiles(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    segments: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster subscribers by each season's share of their consumption, regardless of total volume.

    Only subscribers with positive consumption in every season are included. K-means runs with
    several seeds and the lowest-cost model is used. Each segment's mean profile and size are
    published as ``usage_segment``.
    """
    mean_exprs = [
        f"avg(hundredths) filter (where season_index = {season})" for season in range(4)
    ]
    profiles = materialize(
        open_star(spark, source)
        .facts("subscriber_id", "season_index")
        .filter("consumption > 0")
        .groupBy("subscriber_id")
        .agg(*[F.expr(f"{mean} as {share}") for mean, share in zip(mean_exprs, SHARES)])
        .dropna()
        .selectExpr(
            "subscriber_id", *[f"{s} / ({' + '.join(SHARES)}) as {s}" for s in SHARES]
        )
    )
    features = profiles.withColumn("features", array_to_vector(F.array(*SHARES)))
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        make_kmeans = partial(
            KMeans, k=segments, predictionCol="segment", tol=1e-3, solver="row"
        )
        fit_tasks = [
            partial(make_kmeans(seed=seed + run).fit, features)
            for run in range(KMEANS_STARTS)
        ]
        best_model = min(
            run_concurrently(spark, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        assignments = best_model.transform(features).drop("features")
    centroid_cols = [F.avg(share).alias(share) for share in SHARES]
    summary = assignments.groupBy("segment").agg(
        F.expr("count(*) as subscribers"), *centroid_cols
    )
    open_store(spark, target).publish("usage_segment", summary)
    return assignments


def score_unusual_meters(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rank meters that have readings for review, by an anomaly score over their full history.

    The features are consumption level relative to the tariff average, volatility, trend,
    seasonality, and the rates of negative register deltas, zero deltas, mismatches with reported
    usage and missed readings. The score is the Mahalanobis distance from the feature mean, using
    the covariance estimated from the data. ``main_reason`` is the feature with the largest
    absolute z-score.
    """
    with scratch_scope(spark):
        features = materialize(_build_meter_features(open_inputs(spark, source)))
        tariff_means = features.groupBy("tariff_kind").agg(
            F.expr("avg(level) as usual_level")
        )
        meters = materialize(
            lookup(
                features,
                materialize(tariff_means),
                "tariff_kind",
                salt=SaltSpec(features, "meter_id"),
            )
            .withColumn("level", F.expr("level - usual_level"))
            .fillna(0.0, list(METER_TRAITS))
        )
        scored = _add_distance_score(meters).withColumn(
            "order", F.expr("bigint(-score * 1e9)")
        )
        ranked = number_in_order(scored, "position", ["order", "meter_id"]).select(
            "position",
            "meter_id",
            "subscriber_id",
            "district",
            "tariff",
            "reading_count",
            "score",
            "main_reason",
            *METER_TRAITS,
        )
        return open_store(spark, target).publish("unusual_meter", ranked)


def _build_meter_features(tables: Inputs) -> DataFrame:
    """Return one feature row per meter with readings. Orphaned meters get null owner columns."""
    # Use only volumes that match the register delta. The mismatch feature covers misreports.
    log_usage_sql = (
        f"if(used = delta, ln(used / greatest(days_elapsed / {PERIOD_DAYS}, 1)), null)"
    )
    features = (
        compute_register_deltas(tables["reading"])
        .withColumn("season_factor", F.ln(month_factor_percent("read_on")))
        .withColumn("use", F.expr(f"{log_usage_sql} - season_factor"))
        .groupBy("meter_id")
        .agg(
            F.expr("count(*) as reading_count"),
            *[F.expr(f"{sql} as {name}") for name, sql in METER_TRAITS.items()],
        )
    )
    owners = LiveStar(tables).owners("subscriber_id", "district", "tariff")
    with_owners = lookup(
        features, owners, "meter_id", "left", row_bound=tables["meter"]
    )
    return with_owners.withColumn("tariff_kind", normalize_text("coalesce(tariff, '')"))


def _add_distance_score(meters: DataFrame) -> DataFrame:
    names = list(METER_TRAITS)
    means_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in names)
    moments_sql = ", ".join(
        f"coalesce(avg({a} * {b}), 0)" for a in names for b in names
    )
    means, moments = map(
        np.array,
        meters.selectExpr(f"array({means_sql})", f"array({moments_sql})").first(),
    )
    # A small ridge term keeps the covariance matrix invertible when a feature is constant.
    covariance = (
        moments.reshape(len(names), -1)
        - np.outer(means, means)
        + 1e-6 * np.eye(len(names))
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centered = [f"({name} - {mean}d)" for name, mean in zip(names, means)]
    whitened = [
        " + ".join(f"{w}d * {expr}" for w, expr in zip(row, centered))
        for row in whitening
    ]
    stddevs = np.sqrt(covariance.diagonal())
    z_scores = [
        f"struct(abs({expr}) / {stddev}d as size, '{name}' as name)"
        for name, expr, stddev in zip(names, centered, stddevs)
    ]
    return meters.selectExpr(
        "*",
        f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened)}) as score",
        f"greatest({', '.join(z_scores)}).name as main_reason",
    )
