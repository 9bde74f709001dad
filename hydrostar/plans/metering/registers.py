"""Reconcile meter register values with reported consumption.

These jobs process all readings, including those with unknown meters. Each meter's readings are
ordered by date and then id, because readings often arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, to_hundredths
from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.operators.ordering import Ordering, first, previous_non_null, running_sum
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import AMOUNT, COUNT, ID, READING, TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Target, open_store

CLEAN_READING = TableSpec(
    "clean_reading",
    {**READING.columns, "origin": "string", "copy_count": COUNT},
    READING.key,
)
DROPPED_COPY = TableSpec(
    "dropped_reading", {**READING.columns, "kept_reading_id": ID}, READING.key
)


def build_meter_ordering(reading: DataFrame) -> Ordering:
    """Build a per-meter ordering by date and id that splits skewed meters across tasks."""
    return Ordering.of(reading, ["meter_id"], ["read_on", "reading_id"])


def _convert_to_hundredths(reading: DataFrame) -> DataFrame:
    return reading.select(
        "reading_id",
        "meter_id",
        "read_on",
        to_hundredths("register_value").alias("dial"),
        to_hundredths("consumption").alias("used"),
    )


def compute_register_deltas(reading: DataFrame) -> DataFrame:
    """Compute the register ``delta`` and ``days_elapsed`` since each meter's previous reading.

    Both ``delta`` and the reported consumption (``used``) are in hundredths.
    """
    lagged_df = build_meter_ordering(reading).scan(
        _convert_to_hundredths(reading),
        dial_before=previous_non_null("dial"),
        day_before=previous_non_null("read_on"),
    )
    return lagged_df.selectExpr(
        "*",
        "dial - dial_before as delta",
        "datediff(read_on, day_before) as days_elapsed",
    )


def running_register(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each register from its opening value and cumulative consumption, and report drift.

    Null consumption counts as 0, and the rebuilt register never rolls over.
    """
    readings_df = open_inputs(spark, source)["reading"]
    cumulative_df = build_meter_ordering(readings_df).scan(
        _convert_to_hundredths(readings_df).fillna(0, "used"),
        opening=first("dial - used"),
        so_far=running_sum("used"),
    )
    return cumulative_df.select(
        "reading_id",
        "meter_id",
        "read_on",
        from_hundredths("opening + so_far").alias("rebuilt_register"),
        from_hundredths("dial - opening - so_far").alias("drift"),
    )


def register_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each reading's consumption as its register value minus the previous one."""
    delta = from_hundredths("delta", 11).alias("delta")
    deltas_df = compute_register_deltas(open_inputs(spark, source)["reading"])
    return deltas_df.select("reading_id", "meter_id", "read_on", delta, "days_elapsed")


def register_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile reported consumption with register deltas for each meter.

    Every reading after a meter's first is counted in one category: register decrease, missing
    consumption, mismatch or match. ``unreported_volume`` sums the delta minus the reported
    consumption over readings where the register did not decrease.
    """
    unreported_expr = (
        "coalesce(sum(delta - coalesce(used, 0)) filter (where delta >= 0), 0)"
    )
    return (
        compute_register_deltas(open_inputs(spark, source)["reading"])
        .groupBy("meter_id")
        .agg(
            F.expr("count(*) as reading_count"),
            F.expr("count_if(delta < 0) as fell_count"),
            F.expr("count_if(delta >= 0 and used is null) as missing_count"),
            F.expr("count_if(delta >= 0 and used != delta) as mismatch_count"),
            F.expr("count_if(delta >= 0 and used = delta) as agreed_count"),
            from_hundredths(unreported_expr).alias("unreported_volume"),
        )
    )


def stuck_meters(spark: SparkSession, source: Source, min_days: int = 60) -> DataFrame:
    """Find periods in which a meter's register value was unchanged for at least ``min_days``."""
    readings_df = open_inputs(spark, source)["reading"]
    return (
        build_meter_ordering(readings_df)
        .runs(readings_df, "register_value")
        .filter(F.datediff("last.read_on", "first.read_on") >= min_days)
        .selectExpr(
            "first.reading_id as first_reading_id",
            "meter_id",
            "register_value",
            "first.read_on as started_on",
            "last.read_on as ended_on",
            "length as reading_count",
            "ends_group as ongoing",
        )
    )


def clean_readings(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Deduplicate readings, impute missing consumption, and store the cleaned and dropped rows.

    Duplicates share a meter, date and register value; the lowest id is kept. Missing consumption is
    'derived' from the register delta since the previous kept reading if that delta is non-negative,
    and stays 'unknown' otherwise. Dropped duplicates are stored with the id of the kept reading.
    """
    readings_df = open_inputs(spark, source)["reading"]
    store = open_store(spark, target)
    dedup_keys = ["meter_id", "read_on", "register_value"]
    deduplicated_df = readings_df.groupBy(*dedup_keys).agg(
        F.expr("min_by(consumption, reading_id) as reported"),
        F.expr("min(reading_id) as reading_id"),
        F.expr("count(*) as copy_count"),
    )
    delta_expr = f"try_cast(if(register_value >= before, register_value - before, null) as {AMOUNT})"
    origin_expr = "if(reported is not null, 'reported', if(rise is not null, 'derived', 'unknown'))"
    store[CLEAN_READING].replace(
        build_meter_ordering(readings_df)
        .scan(deduplicated_df, before=previous_non_null("register_value"))
        .withColumn("rise", F.expr(delta_expr))
        .selectExpr(
            "*", "coalesce(reported, rise) as consumption", f"{origin_expr} as origin"
        )
    )
    cleaned_df = store[CLEAN_READING].read()
    duplicate_keys_df = cleaned_df.filter("copy_count > 1").selectExpr(
        *dedup_keys, "reading_id as kept_reading_id"
    )
    with scratch_scope(spark):
        duplicates_df = lookup(
            readings_df,
            materialize(duplicate_keys_df),
            dedup_keys,
            salt=SaltSpec(readings_df, "reading_id"),
        )
        store[DROPPED_COPY].replace(
            duplicates_df.filter("reading_id != kept_reading_id")
        )
    return cleaned_df
