"""Alternative detectors that address false negatives and false positives of the all-time z-score."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, divide_half_up_sql
from hydrostar.functions.calendar import month_factor_percent, year_month
from hydrostar.operators import zscore
from hydrostar.operators.clipping import sigma_clip
from hydrostar.operators.joins import hash_lookup
from hydrostar.operators.quantiles import add_median_and_mad
from hydrostar.operators.zscore import DEFAULT_THRESHOLD
from hydrostar.plans.star import open_star
from hydrostar.sources.inputs import Source
from hydrostar.sources.scratch import materialize
from hydrostar.sources.store import Target, open_store

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_TO_STDDEV = Fraction("0.6745")


def anomalies_past_only(
    spark: SparkSession,
    source: Source,
    threshold: float = DEFAULT_THRESHOLD,
    min_history: int = 6,
) -> DataFrame:
    """Flag outliers against the subscriber's prior days only, avoiding look-ahead bias.

    The running baseline uses daily aggregates, so its window has one row per day regardless of
    reading frequency. Only days whose minimum or maximum may be an outlier are joined back.
    """
    day_keys = ["subscriber_id", "read_on"]
    star = open_star(spark, source)
    facts = star.facts(*day_keys)
    agg_inputs = {
        **zscore.moment_terms(),
        "low": F.col("hundredths"),
        "high": F.col("hundredths"),
    }
    agg_funcs = {
        **dict.fromkeys(zscore.MOMENT_COLUMNS, "sum"),
        "low": "min",
        "high": "max",
    }
    daily_stats = star.per_subscriber(
        facts.withColumns(agg_inputs), day_keys, agg_funcs
    )
    prior_days_window = (
        "partition by subscriber_id order by read_on"
        " rows between unbounded preceding and 1 preceding"
    )
    sums = [
        f"sum({name}) over ({prior_days_window}) as {name}"
        for name in zscore.MOMENT_COLUMNS
    ]
    history = daily_stats.selectExpr(*day_keys, "low", "high", *sums).filter(
        F.col("n") >= min_history
    )
    is_candidate = zscore.may_be_outlier(threshold, "low") | zscore.may_be_outlier(
        threshold, "high"
    )
    candidate_days = zscore.add_baseline_columns(
        history.filter(is_candidate), threshold
    )
    baselines = materialize(candidate_days.select(*day_keys, *zscore.BASELINE_COLUMNS))
    return (
        hash_lookup(facts, baselines, day_keys, salt=star.salt(*day_keys))
        .filter(zscore.is_outlier())
        .select(
            "reading_id",
            *day_keys,
            "consumption",
            F.expr("n as history_count"),
            zscore.mean().alias("history_mean"),
            zscore.stddev().alias("history_stddev"),
            zscore.z_score().alias("z_score"),
        )
    )


def anomalies_season_adjusted(
    spark: SparkSession, source: Source, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Flag outliers after dividing by the monthly seasonal factor, so summer peaks do not alert."""

    def deseasonalize(facts: DataFrame) -> DataFrame:
        with_factor = facts.withColumn("percent", month_factor_percent("read_on"))
        adjusted_sql = divide_half_up_sql("hundredths * 100", "percent")
        return with_factor.withColumn("hundredths", F.expr(adjusted_sql))

    star = open_star(spark, source)
    adjusted = deseasonalize(star.facts("subscriber_id", "read_on"))
    baselines = zscore.baselines(adjusted, ["subscriber_id"], threshold)
    return (
        deseasonalize(star.facts_with(baselines, "read_on"))
        .filter(zscore.is_outlier())
        .select(
            "reading_id",
            "subscriber_id",
            "consumption",
            from_hundredths("hundredths", 11).alias("adjusted"),
            zscore.z_score().alias("z_score"),
            zscore.direction_label().alias("anomaly_type"),
        )
    )


def anomalies_robust(
    spark: SparkSession, source: Source, threshold: float = 3.5
) -> DataFrame:
    """Flag outliers against the subscriber's median, which is robust to extreme readings.

    The score is the modified z-score of Iglewicz and Hoaglin. Subscribers whose median absolute
    deviation (MAD) is 0 are excluded because their score is undefined.
    """
    facts = open_star(spark, source).facts("subscriber_id")
    volumes = materialize(facts.select("reading_id", "subscriber_id", "hundredths"))
    with_stats = add_median_and_mad(volumes, "subscriber_id", "reading_id")
    deviation_x4 = "(4 * hundredths - 2 * median_x2)"
    limit = zscore.threshold_to_fraction(threshold) / MAD_TO_STDDEV
    is_outlier = (
        f"abs({deviation_x4}) * {limit.denominator} >= mad_x4 * {limit.numerator}"
    )
    return with_stats.filter(f"mad_x4 > 0 and {is_outlier}").select(
        "reading_id",
        "subscriber_id",
        from_hundredths("hundredths", 10).alias("consumption"),
        F.expr("median_x2 / 200 as subscriber_median"),
        F.expr("mad_x4 / 400 as subscriber_mad"),
        F.expr(f"{float(MAD_TO_STDDEV)}d * {deviation_x4} / mad_x4 as robust_score"),
    )


def anomalies_peer_group(
    spark: SparkSession, source: Source, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Flag subscribers whose monthly total is an outlier for their month, district and tariff.

    No subscriber history is required, so this also covers new accounts.
    """
    peer_keys = ["month_index", "district", "tariff"]
    monthly_totals = materialize(
        open_star(spark, source)
        .totals("subscriber_id", *peer_keys)
        .selectExpr("subscriber_id", *peer_keys, "total as hundredths")
    )
    return (
        zscore.add_group_baseline(
            monthly_totals, peer_keys, threshold, spread_by="subscriber_id"
        )
        .filter(zscore.is_outlier())
        .select(
            "subscriber_id",
            year_month(),
            "district",
            "tariff",
            from_hundredths("hundredths").alias("month_total"),
            F.expr("n as peer_count"),
            zscore.mean().alias("peer_mean"),
            zscore.stddev().alias("peer_stddev"),
            zscore.z_score().alias("z_score"),
        )
    )


def anomalies_iterative_clipping(
    spark: SparkSession, source: Source, target: Target = None, threshold: float = 3.0
) -> DataFrame:
    """Detect masked anomalies by sigma clipping: remove outliers and rescore until none remain.

    Returns the removed facts with the iteration that removed them, and writes each subscriber's
    final mean and standard deviation to ``clipped_baseline``.
    """
    facts = open_star(spark, source).facts("subscriber_id")
    volumes = facts.select("reading_id", "subscriber_id", "hundredths")
    clipped = sigma_clip(volumes, "subscriber_id", "reading_id", threshold)
    final_baselines = clipped.settled.toDF(
        "subscriber_id", "subscriber_mean", "subscriber_stddev"
    )
    open_store(spark, target).publish("clipped_baseline", final_baselines)
    consumption = from_hundredths("hundredths", 10).alias("consumption")
    return clipped.removed.select(
        "reading_id", "subscriber_id", consumption, "round_number", "z_score"
    )
