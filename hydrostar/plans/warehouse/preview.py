"""Read-only queries that preview each load step, for inspecting a source before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrostar.operators.keys import number_in_order
from hydrostar.plans import transform
from hydrostar.plans.star import LiveStar, open_star
from hydrostar.plans.warehouse import load
from hydrostar.sources import schema
from hydrostar.sources.inputs import Inputs, Source, open_inputs


def dim_neighborhood(spark: SparkSession, source: Source) -> DataFrame:
    """Return the neighborhood dimension that a load would write."""
    return schema.DIM_NEIGHBORHOOD.select(open_inputs(spark, source)["neighborhood"])


def dim_subscriber(spark: SparkSession, source: Source) -> DataFrame:
    """Return the subscriber dimension that a load would write."""
    subscribers = LiveStar(open_inputs(spark, source)).subscribers(
        *schema.DIM_SUBSCRIBER.columns
    )
    return schema.DIM_SUBSCRIBER.select(subscribers)


def observed_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the meter reading dates and fault start dates, in ascending order."""
    tables = open_inputs(spark, source)
    return transform.get_event_dates(tables["reading"], tables["fault"]).orderBy("date")


def dim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension that an initial load would write."""
    return LiveStar(open_inputs(spark, source)).dates()


def reading_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each reading's subscriber and neighborhood, null where there is no match."""
    tables = open_inputs(spark, source)
    return transform.with_owner(
        tables["reading"], tables["meter"], tables["subscriber"]
    )


def reading_date_key(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the date dimension key for each reading."""
    tables = open_inputs(spark, source)
    readings = tables["reading"].select("reading_id", "read_on")
    return transform.with_date_key(
        readings, LiveStar(tables).dates(), transform.READING_DAY
    )


def fault_date_key(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the date dimension key for each fault's start date."""
    tables = open_inputs(spark, source)
    faults = tables["fault"].select("fault_id", "started_at")
    return transform.with_date_key(
        faults, LiveStar(tables).dates(), transform.FAULT_DAY
    )


def fault_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each fault's duration in hours, null if it has no end time."""
    faults = open_inputs(spark, source)["fault"]
    return transform.with_duration(faults.select("fault_id", "started_at", "ended_at"))


def fact_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Return the consumption facts, with surrogate keys assigned in reading ID order."""
    return _facts_in_source_order(open_inputs(spark, source), load.CONSUMPTION)


def fact_fault(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fault facts, with surrogate keys assigned in fault ID order."""
    return _facts_in_source_order(open_inputs(spark, source), load.FAULTS)


def star_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join facts to the date, subscriber and neighborhood dimensions for ad hoc queries."""
    columns = (
        "read_on",
        "subscriber_id",
        "full_name",
        "tariff",
        "neighborhood_name",
        "district",
    )
    return (
        open_star(spark, source)
        .facts(*columns)
        .select("reading_id", *columns, "consumption")
    )


def load_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that a load and an anomaly detection run would write to each table."""
    star = LiveStar(open_inputs(spark, source))
    return load.count_rows(
        {
            "dim_neighborhood": star.tables["neighborhood"],
            "dim_subscriber": star.subscribers(),
            "dim_date": star.dates(),
            "fact_consumption": star.facts(),
            "fact_fault": star.faults(),
            "anomaly": star.anomalies(),
        }
    )


def _facts_in_source_order(tables: Inputs, kind: load.FactLoadSpec) -> DataFrame:
    accepted = kind.screen(tables).filter(load.ACCEPTED)
    source = tables[kind.source.name]
    numbered = number_in_order(accepted, "fact_id", kind.source.key, sample_from=source)
    return kind.spec.select(
        transform.with_date_key(numbered, LiveStar(tables).dates(), kind.day)
    )
