"""Backtest the anomaly detector against field inspection findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import to_hundredths
from hydrostar.operators.joins import SaltSpec, lookup, union_all
from hydrostar.operators.zscore import DEFAULT_THRESHOLD
from hydrostar.plans.star import LiveStar
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.scratch import materialize

SIGNALS = ("high", "low", "normal", "unread")


def backtest_detector(
    spark: SparkSession, source: Source, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count inspections by finding and by the signal of the meter's latest fact as of that day.

    ``share_of_finding`` is the fraction of a finding's inspections with that signal (recall), and
    ``share_of_signal`` is the fraction of a signal's inspections with that finding (precision).
    """
    tables = open_inputs(spark, source)
    star, meter = LiveStar(tables), tables["meter"]
    owners = star.owners("subscriber_id")
    baselines = star.baselines(threshold)
    limits = lookup(
        owners, baselines, "subscriber_id", "inner", meter, SaltSpec(meter, "meter_id")
    )
    signal_sql = (
        "case when hundredths is null or n is null then 'unread'"
        " when hundredths >= high_limit then 'high'"
        " when hundredths <= low_limit then 'low' else 'normal' end as signal"
    )
    counts = materialize(
        lookup(_join_inspections_to_signals(tables), limits, "meter_id", "left", meter)
        .selectExpr("finding", "visits", signal_sql)
        .groupBy("finding")
        .pivot("signal", list(SIGNALS))
        .sum("visits")
        .fillna(0)
    )
    totals = counts.select(
        F.struct(*[F.sum(name).alias(name) for name in SIGNALS])
    ).scalar()
    signal_structs = [
        f"struct('{name}' as signal, {name} as inspection_count,"
        f" {name} / ({' + '.join(SIGNALS)}) as share_of_finding,"
        f" try_divide({name}, totals.{name}) as share_of_signal)"
        for name in SIGNALS
    ]
    return counts.withColumn("totals", totals).selectExpr(
        "finding", f"inline(array({', '.join(signal_structs)}))"
    )


def _join_inspections_to_signals(tables: Inputs) -> DataFrame:
    """As-of join inspections to readings, deduplicated per meter and day to limit skew."""
    inspection_counts = (
        tables["inspection"]
        .filter("finding is not null")
        .groupBy("meter_id", F.expr("inspected_on as read_on"), "finding")
        .agg(F.expr("count(*) as visits"))
    )
    reading = tables["reading"]
    inspection = tables["inspection"]
    inspected_meters = inspection.select("meter_id").distinct()
    daily_readings = (
        lookup(
            reading,
            inspected_meters,
            "meter_id",
            "semi",
            inspection,
            SaltSpec(reading, "reading_id"),
        )
        .filter("consumption is not null")
        .groupBy("meter_id", "read_on")
        .agg(F.max_by(to_hundredths("consumption"), "reading_id").alias("hundredths"))
    )
    forward_fill = (
        "last(hundredths, true) over (partition by meter_id order by read_on)"
    )
    timeline = union_all([daily_readings, inspection_counts]).withColumn(
        "hundredths", F.expr(forward_fill)
    )
    return timeline.filter("visits is not null")
