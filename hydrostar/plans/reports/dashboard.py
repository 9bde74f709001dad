"""The seven dashboard reports, built from a loaded warehouse or the operational tables.

Reports group by exact label, without normalization, and omit empty groups. The two anomaly reports
cover a single detector run: ``run_number`` if given, otherwise the latest completed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, rounded_mean, to_hundredths
from hydrostar.functions.calendar import season_name, year_month
from hydrostar.plans.star import open_star
from hydrostar.sources.inputs import Source


def consumption_by_neighborhood(spark: SparkSession, source: Source) -> DataFrame:
    """Return total consumption per neighborhood name and district, highest first."""
    location_cols = ("neighborhood_name", "district")
    return (
        open_star(spark, source)
        .totals(*location_cols)
        .select(*location_cols, from_hundredths("total").alias("total_consumption"))
        .orderBy(F.desc("total_consumption"), *location_cols)
    )


def monthly_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Return total consumption per calendar month of the reading date, in chronological order."""
    return (
        open_star(spark, source)
        .totals("month_index")
        .select(year_month(), from_hundredths("total").alias("total_consumption"))
        .orderBy("year_month")
    )


def faults_by_district(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fault count and average fault duration per district, highest count first.

    Faults with no end time are counted but excluded from the average.
    """
    avg_duration = rounded_mean("total", "ended").alias("avg_duration_hours")
    return (
        open_star(spark, source)
        .faults("district")
        .groupBy("district")
        .agg(
            F.expr("count(*) as fault_count"),
            F.expr("count(duration_hours) as ended"),
            F.sum(to_hundredths("duration_hours")).alias("total"),
        )
        .select("district", "fault_count", avg_duration)
        .orderBy(F.desc("fault_count"), "district")
    )


def consumption_by_tariff(spark: SparkSession, source: Source) -> DataFrame:
    """Return average consumption per reading for each tariff, highest first."""
    avg_consumption = rounded_mean("total", "n").alias("avg_consumption")
    return (
        open_star(spark, source)
        .totals("tariff")
        .select("tariff", avg_consumption, F.expr("n as reading_count"))
        .orderBy(F.desc("avg_consumption"), "tariff")
    )


def consumption_by_season(spark: SparkSession, source: Source) -> DataFrame:
    """Return average consumption per reading for each season across all years, highest first."""
    avg_consumption = rounded_mean("total", "n").alias("avg_consumption")
    return (
        open_star(spark, source)
        .totals("season_index")
        .select(season_name(F.col("season_index")), avg_consumption)
        .orderBy(F.desc("avg_consumption"), "season")
    )


def anomaly_detail(
    spark: SparkSession, source: Source, run_number: int | None = None
) -> DataFrame:
    """Return every anomaly with its location, date and subscriber, highest z-score first."""
    return (
        open_star(spark, source, run_number)
        .anomalies(
            "anomaly_id", "neighborhood_name", "district", "read_on", "full_name"
        )
        .selectExpr(
            "anomaly_id",
            "reading_id",
            "neighborhood_name",
            "district",
            "read_on as date",
            "full_name",
            "consumption",
            "subscriber_mean",
            "z_score",
            "anomaly_type",
        )
        .orderBy(F.desc("z_score"), "reading_id")
    )


def anomalies_by_neighborhood(
    spark: SparkSession, source: Source, run_number: int | None = None
) -> DataFrame:
    """Return the anomaly count per neighborhood name, across districts, highest first."""
    return (
        open_star(spark, source, run_number)
        .anomalies("neighborhood_name")
        .groupBy("neighborhood_name")
        .agg(F.expr("count(*) as anomaly_count"))
        .orderBy(F.desc("anomaly_count"), "neighborhood_name")
    )
