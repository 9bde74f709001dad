"""Alert triage: threshold tuning, leak detection and correlation with network faults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators import zscore
from hydrostar.operators.joins import lookup, union_all
from hydrostar.operators.ordering import Ordering, running_sum
from hydrostar.operators.pruning import prefilter_by_keys
from hydrostar.plans.star import LiveStar, open_star
from hydrostar.plans.transform import FAULT_DAY
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.scratch import materialize


def anomaly_threshold_sweep(
    spark: SparkSession,
    source: Source,
    thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0),
) -> DataFrame:
    """Count the alerts and affected subscribers at each threshold, per tariff."""
    threshold_tenths = sorted(
        {zscore.threshold_to_fraction(value) * 10 for value in thresholds}
    )
    if any(tenths.denominator != 1 or tenths > 99 for tenths in threshold_tenths):
        raise ValueError("thresholds run from 0.1 to 9.9 in steps of 0.1")
    star = open_star(spark, source)
    limits = {
        f"{name}_{tenths}": limit
        for tenths in threshold_tenths
        for name, limit in zscore.limits(str(tenths), "10").items()
    }
    subscriber_limits = (
        star.baselines().withColumns(limits).select("subscriber_id", *limits)
    )
    alert_counts = [
        F.expr(
            f"count_if(hundredths {comparison} {side}_limit_{tenths}) as {side}_{tenths}"
        )
        for tenths in threshold_tenths
        for side, comparison in (("high", ">="), ("low", "<="))
    ]
    summary_structs = [
        f"struct(cast({tenths} * 0.1 as decimal(2,1)) as threshold, sum(facts) as reading_count,"
        f" sum(high_{tenths}) as high_count, sum(low_{tenths}) as low_count,"
        f" count_if(high_{tenths} + low_{tenths} > 0) as flagged_subscribers)"
        for tenths in threshold_tenths
    ]
    return (
        star.facts_with(subscriber_limits, "tariff")
        .groupBy("subscriber_id", "tariff")
        .agg(F.expr("count(*) as facts"), *alert_counts)
        .groupBy("tariff")
        .agg(F.expr(f"array({', '.join(summary_structs)}) as outcomes"))
        .select("tariff", F.inline("outcomes"))
    )


def leak_episodes(
    spark: SparkSession, source: Source, threshold: float = zscore.DEFAULT_THRESHOLD
) -> DataFrame:
    """Find likely leaks: consecutive high anomalies on one meter spanning at least two days.

    ``excess_volume`` is the episode's consumption above the subscriber's mean. An episode requires
    high anomalies on two distinct days, so other meters' normal readings are pruned before sorting.
    """
    tables = open_inputs(spark, source)
    key_cols = ("meter_id", "read_on", "reading_id")
    high_anomalies = materialize(
        LiveStar(tables)
        .scored(threshold=threshold)
        .filter("hundredths >= high_limit")
        .withColumn("excess", zscore.deviation_from_mean())
        .selectExpr(*key_cols, "subscriber_id", "excess", "1 as high")
    )
    meters = high_anomalies.groupBy("meter_id").agg(
        F.expr("min(read_on) < max(read_on) as recurs")
    )
    facts = (
        tables["reading"]
        .filter("consumption is not null")
        .selectExpr(*key_cols, "0 as high")
    )
    events = materialize(
        union_all(
            [
                prefilter_by_keys(facts, meters.filter("recurs"), "meter_id"),
                high_anomalies,
            ]
        )
    )
    # Gaps and islands: every fact adds 1 and its high-anomaly row subtracts 1, so the running sum
    # counts the preceding non-high facts. Anomalies in the same episode share that count.
    return (
        Ordering.of(events, ["meter_id"], ["read_on", "reading_id", "high"])
        .scan(events, ordinary_before=running_sum("1 - 2 * high"))
        .filter("high = 1")
        .groupBy("meter_id", "subscriber_id", "ordinary_before")
        .agg(
            F.expr("min(struct(read_on, reading_id)) as first"),
            F.expr("max(read_on) as ended_on"),
            F.expr("count(*) as reading_count"),
            F.expr("sum(excess) as excess_volume"),
        )
        .filter("ended_on > first.read_on")
        .selectExpr(
            "first.reading_id as first_reading_id",
            "meter_id",
            "subscriber_id",
            "first.read_on as started_on",
            "ended_on",
            "reading_count",
            "excess_volume",
        )
    )


def anomalies_near_faults(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Enrich each anomaly with the faults that began in its neighborhood in the lookback window.

    Faults are pre-aggregated by neighborhood and day, so each anomaly joins to at most one summary
    row and the join does not fan out.
    """
    tables = open_inputs(spark, source)
    agg_exprs = (
        F.expr("sum(fault_count) as fault_count"),
        F.expr("max(latest) as latest"),
    )
    recent_faults = (
        tables["fault"]
        .selectExpr(
            "neighborhood_id",
            f"{FAULT_DAY} as day",
            "1L as fault_count",
            "struct(started_at, fault_id, fault_type) as latest",
        )
        .groupBy("neighborhood_id", "day")
        .agg(*agg_exprs)
        .withColumn("read_on", F.explode(F.sequence("day", F.date_add("day", days))))
        .groupBy("neighborhood_id", "read_on")
        .agg(*agg_exprs)
    )
    star = LiveStar(tables)
    join_keys = ["neighborhood_id", "read_on"]
    return lookup(
        star.anomalies(*join_keys),
        recent_faults,
        join_keys,
        "left",
        salt=star.salt(*join_keys),
    ).selectExpr(
        "reading_id",
        "read_on",
        "neighborhood_id",
        "anomaly_type",
        "coalesce(fault_count, 0) as fault_count",
        "latest.fault_id as latest_fault_id",
        "latest.fault_type as latest_fault_type",
    )
