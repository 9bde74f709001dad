"""Detect change points in each meter's mean consumption."""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import to_hundredths
from hydrostar.operators.ordering import next_value, group_sum, row_number, running_sum
from hydrostar.plans.metering.registers import build_meter_ordering
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.scratch import materialize


def consumption_level_shifts(
    spark: SparkSession, source: Source, min_side: int = 6
) -> DataFrame:
    """Find the date that best splits each meter's readings into two consumption levels.

    A split's gain is the reduction in squared error from fitting two means instead of one. Each
    segment needs at least ``min_side`` readings, exact ties resolve to the earliest date, and a
    constant series produces no row.
    """
    readings_df = (
        open_inputs(spark, source)["reading"]
        .filter("consumption is not null")
        .select(
            "meter_id",
            "read_on",
            "reading_id",
            to_hundredths("consumption").alias("used"),
        )
    )
    cumulative_df = build_meter_ordering(readings_df).scan(
        readings_df,
        shift_on=next_value("read_on"),
        count_before=row_number(),
        sum_before=running_sum("used"),
        count_all=group_sum("1L"),
        sum_all=group_sum("used"),
    )
    # Products of counts and sums overflow bigint only for very large meters; fall back to decimal.
    bigint_products = (
        "try_multiply(sum_before, count_after), try_multiply(sum_after, count_before)"
    )
    decimal_contrast = (
        "cast(sum_before as decimal(38,0)) * count_after"
        " - cast(sum_after as decimal(38,0)) * count_before"
    )
    contrast_expr = (
        f"coalesce(double(try_subtract({bigint_products})), double({decimal_contrast}))"
    )
    splits_df = (
        cumulative_df.filter("shift_on > read_on")
        .selectExpr(
            "*",
            "count_all - count_before as count_after",
            "sum_all - sum_before as sum_after",
        )
        .filter(F.least("count_before", "count_after") >= min_side)
        .withColumn(
            "gain",
            F.expr(f"pow({contrast_expr}, 2) / count_all / count_before / count_after"),
        )
        .filter("gain > 0")
    )
    # One split per date remains. Gains within rounding error of the maximum are compared exactly.
    split_fields = "shift_on, count_before, count_after, sum_before, sum_after, gain"
    candidates_df = materialize(
        splits_df.withColumn("best", F.expr("max(gain) over (partition by meter_id)"))
        .filter("gain >= best * (1 - 1e-12)")
        .groupBy("meter_id")
        .agg(F.expr(f"sort_array(collect_list(struct({split_fields}))) as splits"))
    )
    single_candidate_df = candidates_df.filter("size(splits) = 1").withColumn(
        "best", F.lit(0)
    )
    tied_df = candidates_df.filter("size(splits) > 1").withColumn(
        "best", _best_split_index("splits")
    )
    return (
        single_candidate_df.union(tied_df)
        .select("meter_id", F.get("splits", F.col("best")).alias("split"))
        .select("meter_id", "split.*")
        .selectExpr(
            "meter_id",
            "shift_on",
            "count_before",
            "count_after",
            "sum_before / count_before / 100 as mean_before",
            "sum_after / count_after / 100 as mean_after",
            "gain / 10000 as gain",
        )
    )


def _exact_gain(split: dict) -> Fraction:
    """Return a split's exact gain times the meter's reading count; this can need about 70 digits."""
    count_before = split["count_before"]
    count_after = split["count_after"]
    contrast = split["sum_before"] * count_after - split["sum_after"] * count_before
    return Fraction(contrast**2, count_before * count_after)


def _best_split_index(splits_col: str) -> Column:
    @F.arrow_udf("int")
    def argmax_exact_gain(candidates: pa.Array) -> pa.Array:
        gains_per_meter = (
            [_exact_gain(split) for split in splits]
            for splits in candidates.to_pylist()
        )
        return pa.array(
            [gains.index(max(gains)) for gains in gains_per_meter], pa.int32()
        )

    return argmax_exact_gain(splits_col)
