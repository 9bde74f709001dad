"""Detailed consumption reports that go beyond the dashboard. All results are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, safe_divide
from hydrostar.functions.calendar import season_name, year_month
from hydrostar.operators import zscore
from hydrostar.operators.intervals import split_by_month
from hydrostar.operators.joins import union_all
from hydrostar.operators.ordering import (
    Ordering,
    group_sum,
    row_number,
    previous_non_null,
    running_sum,
)
from hydrostar.operators.quantiles import build_histogram, get_values_at_ranks
from hydrostar.plans.metering.registers import build_meter_ordering
from hydrostar.plans.star import LiveStar, open_star
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.scratch import materialize
from hydrostar.sources.store import Target, open_store


def consumption_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate facts at every level of location, tariff and year. Rolled-up columns are null.

    Each subscriber has one location and one tariff, so distinct subscriber counts are additive
    across both. They are not additive across years, so years are rolled up per subscriber first.
    """
    dimension_cols = ["district", "neighborhood_id", "tariff"]
    sum_exprs = [F.expr("sum(n) as n"), F.expr("sum(total) as total")]
    subscriber_cols = [*dimension_cols, "subscriber_id"]
    base_totals = (
        open_star(spark, source)
        .totals(*subscriber_cols, "year")
        .groupingSets(
            [[*subscriber_cols, "year"], subscriber_cols], *subscriber_cols, "year"
        )
        .agg(*sum_exprs)
        .groupBy(*dimension_cols, "year")
        .agg(*sum_exprs, F.expr("count(*) as subscribers"))
    )
    grouping_sets = [
        [*location_cols, *tariff_cols, "year"]
        for location_cols in (["district", "neighborhood_id"], ["district"], [])
        for tariff_cols in (["tariff"], [])
    ]
    return base_totals.groupingSets(grouping_sets, *dimension_cols, "year").agg(
        F.expr("sum(n) as reading_count"),
        F.expr("sum(subscribers) as subscriber_count"),
        from_hundredths("sum(total)").alias("total_consumption"),
    )


def district_consumption_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly district totals with prior-month, year-ago and trailing 12-month totals.

    Windows use range frames over calendar months rather than row frames, so a missing month is
    never replaced by an earlier one.
    """

    def window_sum_sql(start_offset: int, end_offset: int) -> str:
        frame = f"range between {start_offset} preceding and {end_offset} preceding"
        return f"sum(total) over (partition by district order by month_index {frame})"

    previous_year_sql = window_sum_sql(12, 12)
    return (
        open_star(spark, source)
        .totals("district", "month_index")
        .select(
            "district",
            year_month(),
            from_hundredths("total").alias("total_consumption"),
            from_hundredths(window_sum_sql(1, 1)).alias("previous_month_total"),
            from_hundredths(previous_year_sql).alias("previous_year_total"),
            safe_divide(f"total - {previous_year_sql}", previous_year_sql).alias(
                "year_growth"
            ),
            from_hundredths(window_sum_sql(11, 0)).alias("trailing_year_total"),
        )
    )


def prorated_monthly_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate each fact over the days since its meter's previous reading, then sum by month.

    Meters are read about every 30 days rather than at month end, so prorating assigns consumption
    to the month it occurred in. A first or same-day reading covers only its own date.
    """
    tables = open_inputs(spark, source)
    readings = build_meter_ordering(tables["reading"]).scan(
        tables["reading"], before=previous_non_null("read_on")
    )
    intervals = (
        LiveStar(tables, reading=readings)
        .facts("district")
        .groupBy(
            "district",
            F.expr("least(unix_date(before) + 1, unix_date(read_on)) as start"),
            F.expr("unix_date(read_on) + 1 as stop"),
        )
        .agg(F.expr("count(*) as n"), F.expr("sum(hundredths) as total"))
    )
    return (
        split_by_month(intervals, units_per_day=1)
        .groupBy("district", "month_index")
        .agg(
            F.expr(
                "sum(double(total) * overlap / (stop - start)) / 100 as prorated_consumption"
            ),
            F.expr("sum(n) as reading_count"),
        )
        .select("district", year_month(), "prorated_consumption", "reading_count")
    )


def top_consumers_by_district(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top consumers per district and year, with their share of the district total."""
    yearly_totals = open_star(spark, source).totals(
        "district", "year", "subscriber_id", "tariff"
    )
    district_totals = yearly_totals.groupBy("district", "year").agg(
        F.expr("sum(total) as district_total")
    )
    # Spark pushes the rank limit below the shuffle, so even a large district shuffles few rows.
    rank_sql = "row_number() over (partition by district, year order by total desc, subscriber_id)"
    top_consumers = yearly_totals.withColumn("position", F.expr(rank_sql)).filter(
        F.col("position") <= count
    )
    return top_consumers.join(district_totals, ["district", "year"]).select(
        "district",
        "year",
        "position",
        "subscriber_id",
        "tariff",
        from_hundredths("total").alias("total_consumption"),
        safe_divide("total", "district_total").alias("district_share"),
    )


def consumption_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank subscribers by descending consumption, with their cumulative share of the total."""
    totals = open_star(spark, source).totals("subscriber_id")
    volumes = materialize(totals.select("subscriber_id", "total")).withColumn(
        "largest_first", F.expr("-total")
    )
    ranked_df = Ordering.of(volumes, (), ["largest_first", "subscriber_id"]).scan(
        volumes,
        position=row_number(),
        so_far=running_sum("total"),
        overall=group_sum("total"),
    )
    return ranked_df.select(
        "subscriber_id",
        "position",
        from_hundredths("total").alias("total_consumption"),
        from_hundredths("so_far").alias("cumulative_consumption"),
        safe_divide("so_far", "overall").alias("cumulative_share"),
    )


def consumption_percentiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact consumption percentiles per tariff and season.

    Uses the nearest-rank method: each percentile is the smallest value with at least that
    percentage of facts at or below it.
    """
    group_cols = ["tariff", "season_index"]
    rank_exprs = {
        f"p{percent:d}": f"(n * {percent} + 99) div 100" for percent in percents
    }
    histogram = materialize(
        build_histogram(open_star(spark, source).facts(*group_cols), group_cols)
    )
    return get_values_at_ranks(histogram, group_cols, rank_exprs).select(
        "tariff",
        season_name(F.col("season_index")),
        F.expr("n as reading_count"),
        *[from_hundredths(name, 10).alias(name) for name in rank_exprs],
    )


def cohort_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly active subscriber counts and consumption for each subscription-year cohort."""
    star = open_star(spark, source)
    cohorts = star.subscribers("subscription_year").groupBy("subscription_year")
    return (
        star.totals("subscription_year", "year", "subscriber_id")
        .groupBy("subscription_year", "year")
        .agg(F.expr("count(*) as active_subscribers"), F.expr("sum(total) as total"))
        .join(cohorts.agg(F.expr("count(*) as cohort_size")), "subscription_year")
        .select(
            "subscription_year",
            F.expr("year as reading_year"),
            "cohort_size",
            "active_subscribers",
            from_hundredths("total").alias("total_consumption"),
            safe_divide("total", "100 * active_subscribers").alias(
                "consumption_per_subscriber"
            ),
        )
    )


def neighborhood_monthly_scorecard(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish consumption, anomaly rate and fault count per neighborhood and month."""
    star = open_star(spark, source)
    group_cols = ("neighborhood_id", "month_index", "district")
    outlier_flag = zscore.is_outlier().cast("int")
    measures = {"n": F.lit(1), "total": F.col("hundredths"), "flagged": outlier_flag}
    scored_facts = star.scored("subscriber_id", *group_cols).withColumns(measures)
    subscriber_totals = star.per_subscriber(
        scored_facts, group_cols, dict.fromkeys(measures, "sum")
    )
    faults = star.faults(*group_cols).select("fault_id", *group_cols)
    scorecard = (
        union_all([subscriber_totals, faults])
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(n), 0) as reading_count"),
            F.expr("count(subscriber_id) as active_subscribers"),
            from_hundredths("coalesce(sum(total), 0)").alias("total_consumption"),
            F.expr("coalesce(sum(flagged), 0) as anomaly_count"),
            F.expr("count(fault_id) as fault_count"),
            safe_divide("1000 * sum(flagged)", "sum(n)").alias(
                "anomalies_per_thousand"
            ),
        )
    )
    output_df = scorecard.select(
        "neighborhood_id", year_month(), *scorecard.columns[2:]
    )
    return open_store(spark, target).publish("neighborhood_scorecard", output_df)
