"""Generate the 30-day reading schedule and detect missed readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators.ordering import next_value
from hydrostar.plans.metering.registers import build_meter_ordering
from hydrostar.sources.inputs import Source, open_inputs

# Meters are read every 30 days, not once per calendar month.
PERIOD_DAYS = 30


def reading_schedule(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2025, 3, 15),
    periods: int = 12,
    step_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Generate due dates for each meter, counting back from the first day of the as-of month."""
    if periods < 1:
        raise ValueError(f"periods must be at least 1: {periods}")
    due_on = F.date_sub(F.lit(as_of.replace(day=1)), F.col("periods_back") * step_days)
    return (
        open_inputs(spark, source)["meter"]
        .selectExpr("meter_id", f"explode(sequence(1, {periods:d})) as periods_back")
        .withColumn("due_on", due_on)
    )


def missed_readings(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2025, 1, 1),
    grace_days: int = 15,
) -> DataFrame:
    """Find gaps in which a known meter's scheduled reading was at least ``grace_days`` late.

    A gap's kind is 'between' (two consecutive reading dates), 'overdue' (last reading to the as-of
    date) or 'never_read' (installation to the as-of date).
    """
    tables = open_inputs(spark, source)
    readings_df = tables["reading"].select("meter_id", "read_on", "reading_id")
    min_gap_days = PERIOD_DAYS + grace_days
    # Always keep each meter's last reading so the meter is not classified as never read.
    gaps_df = (
        build_meter_ordering(readings_df)
        .scan(readings_df, next_on=next_value("read_on"))
        .filter(f"next_on is null or datediff(next_on, read_on) >= {min_gap_days}")
    )
    gap_kind_expr = (
        "if(read_on is null, 'never_read', if(next_on is null, 'overdue', 'between'))"
    )
    return (
        tables["meter"]
        .join(gaps_df, "meter_id", "left")
        .select(
            "meter_id",
            F.expr("coalesce(read_on, installed_on) as gap_start"),
            F.coalesce("next_on", F.lit(as_of)).alias("gap_end"),
            F.expr(f"{gap_kind_expr} as kind"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start"))
        .filter(f"gap_days >= {min_gap_days}")
        .withColumn(
            "missed_rounds", F.expr(f"int((gap_days - {grace_days}) div {PERIOD_DAYS})")
        )
    )
