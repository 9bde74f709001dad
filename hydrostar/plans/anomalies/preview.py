"""Read-only queries that expose each step of the detector, for explaining an alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators import zscore
from hydrostar.operators.zscore import DEFAULT_THRESHOLD
from hydrostar.plans.anomalies.detector import RECORD_COLUMNS
from hydrostar.plans.star import open_star
from hydrostar.plans.transform import flag_anomalies
from hydrostar.sources.inputs import Source

_FACT = ("reading_id", "subscriber_id", "consumption")


def _baseline_columns() -> list[Column]:
    return [
        zscore.mean().alias("subscriber_mean"),
        zscore.stddev().alias("subscriber_stddev"),
    ]


def _z_score_column() -> Column:
    return zscore.z_score().alias("z_score")


def subscriber_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each subscriber's mean and sample standard deviation (0 for a single reading)."""
    baselines = open_star(spark, source).baselines()
    return baselines.select(
        "subscriber_id", F.expr("n as reading_count"), *_baseline_columns()
    )


def facts_with_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact with its subscriber's mean and standard deviation."""
    return (
        open_star(spark, source)
        .scored("subscriber_id")
        .select(*_FACT, *_baseline_columns())
    )


def fact_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact with its unrounded z-score (0 for a single-reading or constant series)."""
    return (
        open_star(spark, source)
        .scored("subscriber_id")
        .select(*_FACT, _z_score_column())
    )


def outlying_facts(
    spark: SparkSession, source: Source, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the facts whose absolute unrounded z-score is at least the threshold."""
    scored = open_star(spark, source).scored("subscriber_id", threshold=threshold)
    return scored.filter(zscore.is_outlier()).select(*_FACT, _z_score_column())


def labelled_outliers(
    spark: SparkSession, source: Source, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Label each outlier as high or low consumption."""
    scored = open_star(spark, source).scored("subscriber_id", threshold=threshold)
    label = zscore.direction_label().alias("anomaly_type")
    return scored.filter(zscore.is_outlier()).select(*_FACT, _z_score_column(), label)


def anomaly_records(
    spark: SparkSession, source: Source, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the records a detector run would write, without the id and detection timestamp."""
    scored = open_star(spark, source).scored(*RECORD_COLUMNS, threshold=threshold)
    return flag_anomalies(scored).select(RECORD_COLUMNS)
