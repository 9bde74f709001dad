"""Transformations from operational tables to warehouse tables. None triggers a Spark action.

The ``validate_*`` and ``screen_*`` functions keep every row and add a ``reason``: null for a valid
row, otherwise the first rule it violates. Full loads, merges and streams all share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.functions.calendar import calendar_columns, duration_hours
from hydrostar.functions.labels import TURKISH, Labels
from hydrostar.operators import zscore
from hydrostar.operators.integrity import first_violated_rule, length_violation_sql
from hydrostar.operators.joins import SaltSpec, hash_lookup, lookup
from hydrostar.sources.schema import (
    DIM_NEIGHBORHOOD,
    DIM_SUBSCRIBER,
    FACT_FAULT,
    TableSpec,
)

READING_DAY = "read_on"
FAULT_DAY = "date(started_at)"

_NEIGHBORHOOD_RULES = {
    "unknown_neighborhood": "_place_fits is null",
    "rejected_parent": "not _place_fits",
}
_READING_RULES = {
    "unknown_meter": "subscriber_id is null",
    "unknown_subscriber": "neighborhood_id is null",
    **_NEIGHBORHOOD_RULES,
    "null_consumption": "consumption is null",
}


def select_dates(df: DataFrame, date_expr: str) -> DataFrame:
    """Select ``date_expr`` as a column named ``date``."""
    return df.selectExpr(f"{date_expr} as date")


def get_event_dates(reading: DataFrame, fault: DataFrame) -> DataFrame:
    """Return the distinct dates on which a meter was read or a fault started."""
    return (
        select_dates(reading, READING_DAY)
        .union(select_dates(fault, FAULT_DAY))
        .distinct()
    )


def build_date_dimension(
    dates: DataFrame, first_id: int = 1, labels: Labels = TURKISH
) -> DataFrame:
    """Add surrogate keys and calendar attributes to distinct dates.

    There is at most one row per calendar day, so ranking them in a single partition is safe.
    """
    date_id = F.expr(f"row_number() over (order by date) + {first_id - 1}L as date_id")
    return dates.select(date_id, "date").withColumns(calendar_columns("date", labels))


def with_date_key(df: DataFrame, dim_date: DataFrame, date_expr: str) -> DataFrame:
    """Add each row's ``date_id``, null if its date is not in the dimension.

    The dimension has at most one row per calendar day, however large the data, and is broadcast.
    """
    date_keys = F.broadcast(dim_date.selectExpr("date as _day", "date_id"))
    return (
        df.withColumn("_day", F.expr(date_expr))
        .join(date_keys, "_day", "left")
        .drop("_day")
    )


def build_subscriber_dimension(subscriber: DataFrame) -> DataFrame:
    """Drop the contact details and reduce the subscription date to its year."""
    return subscriber.withColumn("subscription_year", F.year("subscribed_on")).drop(
        "address", "phone", "subscribed_on"
    )


def with_duration(fault: DataFrame) -> DataFrame:
    """Add ``duration_hours``, null for a fault with no end time regardless of its status."""
    return fault.withColumn("duration_hours", duration_hours("started_at", "ended_at"))


def get_meter_owners(
    meter: DataFrame, subscriber: DataFrame, *attributes: str
) -> DataFrame:
    """Left join meters to their subscribers, adding ``neighborhood_id`` and ``attributes``."""
    owners = subscriber.select("subscriber_id", "neighborhood_id", *attributes)
    meters = meter.select("meter_id", "subscriber_id")
    return hash_lookup(
        meters, owners, "subscriber_id", "left", salt=SaltSpec(meter, "meter_id")
    )


def with_owner(
    reading: DataFrame, meter: DataFrame, subscriber: DataFrame
) -> DataFrame:
    """Add ``subscriber_id`` and ``neighborhood_id``, each null if its lookup finds no match.

    Meters are joined to subscribers first, so the readings take part in one join instead of two.
    """
    owners = get_meter_owners(meter, subscriber)
    return lookup(
        reading, owners, "meter_id", "left", meter, SaltSpec(reading, "reading_id")
    )


def _with_neighborhood(
    df: DataFrame, neighborhood: DataFrame, salt: SaltSpec
) -> DataFrame:
    is_valid_expr = f"{length_violation_sql(DIM_NEIGHBORHOOD)} is null as _place_fits"
    neighborhood_validity = neighborhood.selectExpr("neighborhood_id", is_valid_expr)
    return hash_lookup(df, neighborhood_validity, "neighborhood_id", "left", salt=salt)


def _build_length_rule(spec: TableSpec) -> dict[str, str]:
    return {"too_long": f"{length_violation_sql(spec)} is not null"}


def _validate_with_neighborhood(
    df: DataFrame, spec: TableSpec, neighborhood: DataFrame
) -> DataFrame:
    joined = _with_neighborhood(df, neighborhood, SaltSpec(df, spec.key[0]))
    reason = first_violated_rule(_build_length_rule(spec) | _NEIGHBORHOOD_RULES)
    return joined.withColumn("reason", reason).drop("_place_fits")


def validate_neighborhoods(neighborhood: DataFrame) -> DataFrame:
    """Dimension rows; like those of every table, their texts must fit the declared lengths."""
    return neighborhood.withColumn(
        "reason", first_violated_rule(_build_length_rule(DIM_NEIGHBORHOOD))
    )


def validate_subscribers(subscriber: DataFrame, neighborhood: DataFrame) -> DataFrame:
    """Build and validate subscriber dimension rows; each must reference a valid neighborhood."""
    return _validate_with_neighborhood(
        build_subscriber_dimension(subscriber), DIM_SUBSCRIBER, neighborhood
    )


def screen_faults(fault: DataFrame, neighborhood: DataFrame) -> DataFrame:
    """Add durations to faults and validate them; each must reference a valid neighborhood."""
    faults_with_duration = with_duration(fault.drop("status", "description"))
    return _validate_with_neighborhood(faults_with_duration, FACT_FAULT, neighborhood)


def screen_readings(
    reading: DataFrame, meter: DataFrame, subscriber: DataFrame, neighborhood: DataFrame
) -> DataFrame:
    """Add owners to readings and validate them; each needs a consumption value and a valid owner."""
    flagged_subscribers = subscriber.withColumn(
        "_fits", F.expr(f"{length_violation_sql(DIM_SUBSCRIBER)} is null")
    )
    owners = get_meter_owners(meter, flagged_subscribers, "_fits")
    flagged_owners = _with_neighborhood(
        owners, neighborhood, SaltSpec(subscriber, "meter_id")
    )
    parents_valid = F.expr("if(_place_fits, _fits, _place_fits)")
    parents = flagged_owners.withColumn("_place_fits", parents_valid).drop("_fits")
    joined = hash_lookup(
        reading, parents, "meter_id", "left", meter, SaltSpec(reading, "reading_id")
    )
    return joined.withColumn("reason", first_violated_rule(_READING_RULES)).drop(
        "_place_fits"
    )


def flag_anomalies(scored: DataFrame, labels: Labels = TURKISH) -> DataFrame:
    """Filter facts with baseline statistics to outliers, adding rounded measures and a label."""
    anomaly_columns = {
        **zscore.rounded_measures(),
        "anomaly_type": zscore.direction_label(labels),
    }
    return scored.filter(zscore.is_outlier()).withColumns(anomaly_columns)
