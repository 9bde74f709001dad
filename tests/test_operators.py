"""Tests for the generic operators, using synthetic data."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hydrostar.operators import integrity, ordering, zscore
from hydrostar.operators.joins import SaltSpec, fits_broadcast, lookup
from hydrostar.operators.keys import stage_for_numbering
from hydrostar.operators.ordering import Ordering
from hydrostar.session import create_literal_df
from hydrostar.sources import schema
from tests.compare import assert_rows, collect_rows
from tests.conftest import settings


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows share one key and day; a sixth have a null key."""
    return spark.range(0, 3000, 1, 6).selectExpr(
        "id",
        "case when id % 3 = 0 then -7 when id % 6 = 1 then null else id % 200 end as key",
        "if(id % 3 = 0, 0, pmod(xxhash64(id), 5) - 2) as day",
        "id div 700 - int(id % 53 = 0) as value",
    )


def test_blockwise_scan_matches_plain_window(skewed, at_scale):
    order = Ordering.of(skewed, ["key"], ["day", "id"])
    assert len(order.cuts) > 8
    actual = order.scan(
        skewed,
        a=ordering.running_sum("value"),
        b=ordering.row_number(),
        c=ordering.group_sum("value"),
        d=ordering.max_before("-value"),
        e=ordering.previous_non_null("if(id % 500 = 0, id, null)"),
        f=ordering.next_value("id"),
        g=ordering.first("id"),
    )
    over = "over (partition by key order by day, id"
    over_preceding = f"{over} rows between unbounded preceding and 1 preceding)"
    expected = skewed.selectExpr(
        "*",
        f"sum(value) {over})",
        f"row_number() {over})",
        "sum(value) over (partition by key)",
        f"max(-value) {over_preceding}",
        f"last(if(id % 500 = 0, id, null), true) {over_preceding}",
        f"lead(id) {over})",
        f"first(id) {over})",
    )
    assert_rows(actual, collect_rows(expected))


def test_block_size_is_bounded_under_skew(skewed, at_scale):
    blocks = Ordering.of(skewed, ["key"], ["day", "id"])._with_blocks(skewed)
    max_block_size = (
        blocks.groupBy("key", "_block").count().agg(F.max("count")).first()[0]
    )
    assert max_block_size < 2.5 * 3000 / ordering.MIN_BLOCKS


def test_runs_match_with_and_without_block_splits(skewed, at_scale):
    columns = ("key", "value", "first.id", "last.id as last_id", "length", "ends_group")
    expected = collect_rows(
        Ordering(("key",), ("day", "id")).runs(skewed, "value").selectExpr(*columns)
    )
    actual = Ordering.of(skewed, ["key"], ["day", "id"]).runs(skewed, "value")
    assert_rows(actual.selectExpr(*columns), expected)


def test_lookup_allows_skew_join_between_aggregations_on_join_key(
    spark, skewed, at_scale
):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    means = skewed.groupBy("key").agg(F.avg("id").alias("mean"))
    with settings(spark, skew_conf):
        for join, expect_skew_join in ((lookup, True), (type(skewed).join, False)):
            joined = join(skewed, means, "key")
            plan = get_final_plan(joined.groupBy("key").agg(F.expr("max(id - mean)")))
            assert ("skew=true" in plan) == expect_skew_join


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(
    spark, skewed, at_scale, how
):
    table = spark.range(0 if how == "anti" else -7, 100).selectExpr(
        "id as key", "-id as mirror"
    )
    salted = lookup(skewed, table, "key", how, salt=SaltSpec(skewed, "id"))
    assert_rows(
        salted, collect_rows(skewed.join(table, "key", how).select(salted.columns))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            salted.filter("key = -7").select(F.spark_partition_id()).distinct()
        )
        assert partition_ids.count() >= 6


def test_derived_lookup_is_broadcast_only_if_row_bound_is_small(spark):
    derived = spark.range(1000).join(spark.range(10**6), "id")
    assert fits_broadcast(derived, row_bound=spark.range(1000))
    assert not fits_broadcast(derived, row_bound=spark.range(10**9))


def test_staged_rows_get_stable_gapless_ids(spark, skewed):
    staged = stage_for_numbering(skewed.repartition(5), where="key is not null")
    numbered = collect_rows(
        staged.numbered("number", start=2**40).select("number", "id")
    )
    assert sorted(number for number, _ in numbered) == list(range(2**40, 2**40 + 2500))
    assert staged.others.count() == 500
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert_rows(
            staged.numbered("number", start=2**40).select("number", "id"), numbered
        )


def sqrt_half_even(square):
    floor_root = math.isqrt(square.numerator // square.denominator)
    midpoint_diff = square - Fraction(2 * floor_root + 1, 2) ** 2
    return floor_root + (midpoint_diff > 0 or (midpoint_diff == 0 and floor_root % 2))


def test_zscores_are_exact_at_boundaries_and_for_a_trillion_rows(spark):
    rng = random.Random(3)
    max_value, large_count = 10**10 - 1, 10**11
    histograms = [
        {14: 1, 6: 1, 10: 7},
        {max_value: 1, max_value - 8: 1, max_value - 4: 7},
        {-2: large_count, 2: large_count, 0: 6 * large_count + 1},
        {-2: large_count, 2: large_count, 0: 6 * large_count},
        {-max_value: large_count, max_value: large_count, 0: 6 * large_count + 1},
        {-max_value: large_count, max_value: large_count, 0: 6 * large_count},
        {0: 3, 1: 1},
        {0: 3, 3: 1},
        {0: 63, 4: 1},
        {0: 1599, -20: 1},
        *(
            {rng.randrange(-9, 9): rng.randrange(1, 9) for _ in range(3)}
            for _ in range(1500)
        ),
    ]
    rows, expected = [], []
    for group, weights in enumerate(histograms):
        n = sum(weights.values())
        mean = Fraction(sum(value * weight for value, weight in weights.items()), n)
        variance = sum(w * (value - mean) ** 2 for value, w in weights.items()) / max(
            n - 1, 1
        )
        sum_of_squares = sum(value**2 * weight for value, weight in weights.items())
        moments = {"n": n, "total": int(mean * n), "squares": sum_of_squares}
        for value in weights:
            z_squared = (value - mean) ** 2 / variance if variance else Fraction(0)
            z = sqrt_half_even(z_squared * 10_000) * (1 if value > mean else -1)
            measures = [
                Decimal(h) / 100 for h in (round(mean), sqrt_half_even(variance), z)
            ]
            expected.append((group, value, z_squared >= 4, *measures))
            rows.append({"key": group, "hundredths": value, **moments})
    columns = {**dict.fromkeys(rows[0], "bigint"), "squares": "decimal(38,0)"}
    scored = zscore.add_baseline_columns(create_literal_df(spark, rows, columns))
    measures = zscore.rounded_measures()
    flagged = scored.withColumns({"flagged": zscore.is_outlier(), **measures})
    assert_rows(flagged.select("key", "hundredths", "flagged", *measures), expected)


@pytest.mark.parametrize("threshold", [0, -1, 2.00001])
def test_invalid_thresholds_are_rejected(threshold):
    with pytest.raises(ValueError):
        zscore.threshold_to_fraction(threshold)


def test_defaults_apply_only_to_missing_columns(spark):
    df = spark.sql("select 1 as fault_id, string(null) as status")
    assert collect_rows(integrity.apply_defaults(df, schema.FAULT)) == [(1, None)]
    assert collect_rows(integrity.apply_defaults(df.drop("status"), schema.FAULT)) == [
        (1, "Açık")
    ]


def test_overlong_string_violates_length_constraint(spark):
    df = spark.sql(
        "select repeat('ş', 100) as neighborhood_name, repeat('x', 101) as district"
    )
    conformed = integrity.conform_types(df, schema.NEIGHBORHOOD)
    assert collect_rows(conformed) == [("ş" * 100, None, "district")]
