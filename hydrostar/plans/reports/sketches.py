"""Approximate reports that use bounded-size sketches where exact results would be expensive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, to_hundredths
from hydrostar.functions.calendar import year_month
from hydrostar.plans.star import open_star
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.scratch import materialize
from hydrostar.sources.store import Target, open_store

# 2^13 retained hashes give a standard error of 1.1% and use at most 64 KB per sketch.
DISTINCT_SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_active_subscribers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate distinct subscribers with positive consumption by district, month, both and overall.

    Stores one theta sketch per district and month, then unions them for all four grouping sets.
    A theta sketch depends only on the set of subscribers, not on input order or duplicates.
    """
    sketches = (
        open_star(spark, source)
        .facts("district", "month_index", "subscriber_id")
        .filter("consumption > 0")
        .groupBy("district", "month_index")
        .agg(
            F.expr("count(*) as reading_count"),
            F.expr(
                f"theta_sketch_agg(subscriber_id, {DISTINCT_SKETCH_BITS}) as sketch"
            ),
        )
        .select("district", year_month(), "reading_count", "sketch")
    )
    stored_sketches = open_store(spark, target).publish(
        "active_subscriber_sketch", sketches
    )
    sketch_union_sql = f"theta_union_agg(sketch, {DISTINCT_SKETCH_BITS})"
    return stored_sketches.cube("district", "year_month").agg(
        F.expr("sum(reading_count) as reading_count"),
        F.expr(f"theta_sketch_estimate({sketch_union_sql}) as active_subscribers"),
    )


def approx_consumption_quantiles(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate consumption quantiles per district and year. Each is a value from its group."""
    fractions = [percent / 100 for percent in percents]
    return (
        open_star(spark, source)
        .facts("district", "year")
        .groupBy("district", "year")
        .agg(
            F.expr("count(*) as reading_count"),
            F.percentile_approx("hundredths", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("index", "hundredths"))
        .select(
            "district",
            "year",
            F.get(F.lit(list(percents)), "index").alias("percentile"),
            "reading_count",
            from_hundredths("hundredths", 10).alias("estimate"),
        )
    )


def approx_heavy_consumers(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find meters with at least ``share`` of total consumption, without aggregating every meter.

    Each task reduces its readings to a few thousand counters, and only those are shuffled. Volumes
    are never overestimated, and are underestimated by less than ``share / 4`` of the total. Every
    meter at or above ``share`` is therefore returned, and none below ``0.75 * share``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1: {share}")
    positive_readings = open_inputs(spark, source)["reading"].filter("consumption > 0")
    summaries = positive_readings.select(
        "meter_id", to_hundredths("consumption").alias("volume")
    ).mapInArrow(
        partial(_summarize_heavy_hitters, counters=int(np.ceil(4 / share))),
        "meter_id bigint, volume bigint",
    )
    volumes = materialize(
        summaries.groupBy("meter_id").agg(F.expr("sum(volume) as volume"))
    )
    return (
        volumes.withColumn("network", volumes.selectExpr("sum(volume)").scalar())
        .filter(f"meter_id is not null and volume >= network * {0.75 * share}d")
        .select(
            "meter_id",
            F.expr("volume / 100 as estimated_volume"),
            from_hundredths("network").alias("network_volume"),
        )
    )


def _summarize_heavy_hitters(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a weighted Misra-Gries summary, with the discarded volume under a null ``meter_id``."""
    meter_ids = np.empty(0, np.int64)
    volumes = np.empty(0, np.int64)
    total_volume = 0
    for batch in batches:
        batch_volumes = batch["volume"].to_numpy()
        total_volume += int(batch_volumes.sum())
        weights = np.concatenate([volumes, batch_volumes])
        meter_ids, inverse_indices = np.unique(
            np.concatenate([meter_ids, batch["meter_id"]]), return_inverse=True
        )
        volumes = np.zeros(len(meter_ids), np.int64)
        np.add.at(volumes, inverse_indices, weights)
        if len(meter_ids) > counters:
            volumes -= np.partition(volumes, -counters - 1)[-counters - 1]
            meter_ids = meter_ids[volumes > 0]
            volumes = volumes[volumes > 0]
    columns = [[*meter_ids, None], [*volumes, total_volume - int(volumes.sum())]]
    yield pa.record_batch(
        [pa.array(c, pa.int64()) for c in columns], names=["meter_id", "volume"]
    )
