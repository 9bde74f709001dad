"""Outage duration and fault backlog metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import safe_divide
from hydrostar.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    from_micros,
    to_micros,
    year_month,
)
from hydrostar.operators.intervals import merge_intervals, split_by_month
from hydrostar.operators.ordering import Ordering, running_sum
from hydrostar.plans.star import LiveStar
from hydrostar.sources.inputs import Source, open_inputs


def _merge_outage_intervals(fault: DataFrame) -> DataFrame:
    """Return each neighborhood's merged outage intervals, with bounds in microseconds."""
    intervals = fault.filter("ended_at > started_at").select(
        "neighborhood_id",
        "fault_id",
        to_micros("started_at").alias("start"),
        to_micros("ended_at").alias("stop"),
    )
    return merge_intervals(intervals, ["neighborhood_id"], "fault_id")


def outage_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each neighborhood's overlapping or adjacent faults into continuous outage windows.

    Faults that are still open or have a non-positive duration are excluded.
    """
    return _merge_outage_intervals(open_inputs(spark, source)["fault"]).select(
        "neighborhood_id",
        from_micros("start").alias("window_start"),
        from_micros("stop").alias("window_end"),
        F.expr("members as fault_count"),
        F.expr(f"(stop - start) / {MICROS_PER_HOUR} as window_hours"),
    )


def service_interruption_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average outage hours per subscriber, by district and month.

    Overlapping faults count once, and outage windows are split at month boundaries.
    """
    tables = open_inputs(spark, source)
    counts = (
        tables["subscriber"]
        .groupBy("neighborhood_id")
        .agg(F.expr("count(*) as residents"))
    )
    neighborhoods = (
        tables["neighborhood"]
        .join(counts, "neighborhood_id", "left")
        .fillna(0, "residents")
    )
    districts = neighborhoods.groupBy("district").agg(
        F.expr("sum(residents) as district_subscribers")
    )
    return (
        split_by_month(_merge_outage_intervals(tables["fault"]), MICROS_PER_DAY)
        .groupBy("neighborhood_id", "month_index")
        .agg(F.expr(f"sum(overlap) / {MICROS_PER_HOUR} as hours"))
        .join(neighborhoods, "neighborhood_id")
        .groupBy("district", "month_index")
        .agg(
            F.expr("sum(hours) as neighborhood_hours"),
            F.expr("sum(hours * residents) as subscriber_hours"),
        )
        .join(districts, "district")
        .select(
            "district",
            year_month(),
            "neighborhood_hours",
            "subscriber_hours",
            "district_subscribers",
            safe_divide("subscriber_hours", "district_subscribers").alias(
                "hours_per_subscriber"
            ),
        )
    )


def fault_backlog_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count opened, closed, outstanding and peak concurrent faults per district and day.

    A fault is active over the half-open interval [start, end), with the end clamped to no earlier
    than the start. Days without events are included, so every district has the same date spine.
    """
    faults = LiveStar(open_inputs(spark, source)).faults("district")
    closed_at_sql = "if(ended_at is null, null, greatest(started_at, ended_at))"
    events = (
        faults.selectExpr(
            "district",
            "fault_id",
            f"stack(2, started_at, 1, {closed_at_sql}, -1) as (time, step)",
        )
        .filter("time is not null")
        .withColumns({"instant": to_micros("time"), "date": F.expr("date(time)")})
    )
    # Close events sort first on timestamp ties, so the running count never overstates the peak.
    ordering = Ordering.of(events, ["district"], ["instant", "step", "fault_id"])
    daily_counts = (
        ordering.scan(events, active=running_sum("step"))
        .groupBy("district", "date")
        .agg(
            F.expr("count_if(step > 0) as opened"),
            F.expr("count_if(step < 0) as closed"),
            F.expr(
                f"count_if(step < 0 and instant % {MICROS_PER_DAY} = 0) as closed_at_midnight"
            ),
            F.expr("max(if(step > 0, active, 0)) as peak_at_opening"),
        )
    )
    date_range = events.selectExpr("sequence(min(date), max(date))").scalar()
    date_spine = faults.select("district").distinct().withColumn("days", date_range)
    backlog_sql = "sum(opened - closed) over (partition by district order by date)"
    return (
        date_spine.selectExpr("district", "explode(days) as date")
        .join(daily_counts, ["district", "date"], "left")
        .fillna(0)
        .withColumn("backlog", F.expr(backlog_sql))
        .withColumn(
            "carried_over", F.expr("backlog - opened + closed - closed_at_midnight")
        )
        .withColumn("peak_active", F.greatest("carried_over", "peak_at_opening"))
        .select("district", "date", "opened", "closed", "backlog", "peak_active")
    )
