"""Repair time and fault recurrence metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.calendar import MICROS_PER_HOUR, to_micros
from hydrostar.operators.ordering import (
    Ordering,
    group_sum,
    row_number,
    previous_non_null,
    running_sum,
)
from hydrostar.sources.inputs import Source, open_inputs


def repeat_faults(
    spark: SparkSession, source: Source, within_hours: int = 720
) -> DataFrame:
    """Find recurring faults of the same type and neighborhood, which indicate failed repairs.

    Each fault emits a marker event at the start of its lookback window. Its predecessors lie
    between the marker and the fault, so a running count gives their number without a self-join.
    """
    group_keys = ("neighborhood_id", "fault_type")
    lookback = within_hours * MICROS_PER_HOUR
    events = (
        open_inputs(spark, source)["fault"]
        .filter("fault_type is not null")
        .withColumn("start", to_micros("started_at"))
        .selectExpr(
            *group_keys,
            "fault_id",
            f"stack(2, start - {lookback}, 0, start, 1) as (instant, is_fault)",
        )
    )
    running_stats = Ordering.of(
        events, group_keys, ["instant", "is_fault", "fault_id"]
    ).scan(
        events,
        faults_so_far=running_sum("is_fault"),
        last_id=previous_non_null("if(is_fault = 1, fault_id, null)"),
        last_start=previous_non_null("if(is_fault = 1, instant, null)"),
    )
    fault_filter = "filter (where is_fault = 1)"
    gap_hours_sql = f"max(instant - last_start) {fault_filter} / {MICROS_PER_HOUR}"
    return (
        running_stats.groupBy("fault_id", *group_keys)
        .agg(
            F.expr(
                "sum(if(is_fault = 1, 1, -1) * faults_so_far) - 1 as predecessor_count"
            ),
            F.expr(f"max(last_id) {fault_filter} as previous_fault_id"),
            F.expr(f"{gap_hours_sql} as hours_since_previous"),
        )
        .filter("predecessor_count > 0")
    )


def repair_time_survival(
    spark: SparkSession,
    source: Source,
    as_of: datetime = datetime(2025, 1, 1),
    horizons: Sequence[int] = (1, 6, 12, 24, 48, 168),
) -> DataFrame:
    """Estimate the share of faults still unrepaired at each horizon (in hours), per fault type.

    Uses the Kaplan-Meier estimator, with open faults right-censored at ``as_of``. Processing tied
    repair times sequentially gives the same product as grouping them, so each repair contributes
    its own factor.
    """
    observation_end_sql = f"coalesce(ended_at, timestamp_ntz'{as_of.isoformat()}')"
    faults = (
        open_inputs(spark, source)["fault"]
        .withColumn("lasted", to_micros(observation_end_sql) - to_micros("started_at"))
        .filter("lasted >= 0")
        .selectExpr(
            "fault_type", "fault_id", "lasted", "int(ended_at is null) as is_open"
        )
    )
    ranked = Ordering.of(
        faults, ["fault_type"], ["lasted", "is_open", "fault_id"]
    ).scan(faults, place=row_number(), size=group_sum("1L"))
    is_repaired = f"is_open = 0 and lasted <= horizon_hours * {MICROS_PER_HOUR}"
    # Sum the logarithms as decimals so the result does not depend on summation order.
    log_factor_sql = "cast(log1p(-1 / (size - place + 1)) as decimal(28,25))"
    survival_sql = f"exp(coalesce(sum(log_factor) filter (where {is_repaired}), 0))"
    return (
        ranked.withColumn("log_factor", F.expr(log_factor_sql))
        .withColumn("horizon_hours", F.explode(F.lit(sorted(set(horizons)))))
        .groupBy("fault_type", "horizon_hours")
        .agg(
            F.expr("count(*) as fault_count"),
            F.expr(f"count_if({is_repaired}) as repaired_count"),
            F.expr(
                f"if(any({is_repaired} and place = size), 0d, {survival_sql}) as unrepaired_share"
            ),
        )
    )
