"""Point-in-time join of readings to subscriber attributes as of the reading date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators.changes import IS_DELETE, apply_changes, latest_per_key
from hydrostar.operators.joins import (
    SAMPLE_WEIGHT,
    SaltSpec,
    lookup,
    sample_for_skew,
    union_all,
)
from hydrostar.plans.transform import get_meter_owners
from hydrostar.sources.inputs import Source, open_inputs


def attribute_readings_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each current reading with its subscriber's tariff and neighborhood as of that date.

    Values come from the subscriber's latest change up to the end of the day, falling back to the
    stored row. Both are null for a subscriber who was deleted or unknown at the time.
    """
    tables = open_inputs(spark, source)
    latest_changes = latest_per_key(tables["reading_change"], ["reading_id"])
    current_readings = apply_changes(tables["reading"], latest_changes, ["reading_id"])
    owners = get_meter_owners(tables["meter"], tables["subscriber"], "tariff")

    def join_owners(df: DataFrame) -> DataFrame:
        salt = SaltSpec(tables["reading"], "reading_id")
        return lookup(df, owners, "meter_id", row_bound=tables["meter"], salt=salt)

    readings = join_owners(current_readings).select(
        "reading_id",
        "read_on",
        "subscriber_id",
        "tariff",
        "neighborhood_id",
        "consumption",
    )
    changes = tables["subscriber_change"].selectExpr(
        "subscriber_id",
        "date(changed_at) as read_on",
        f"struct(change_id, {IS_DELETE} as gone, tariff, neighborhood_id) as state",
    )
    first_change_date = changes.selectExpr("min(read_on)").first()[0]
    if first_change_date is None:
        return readings
    # Most readings predate the change log and can skip the as-of join.
    is_recent = F.col("read_on") >= first_change_date
    sample = sample_for_skew(
        union_all([tables["reading"], tables["reading_change"]]).filter(is_recent)
    )
    as_of_salt = SaltSpec(lambda: join_owners(sample), "reading_id", SAMPLE_WEIGHT)
    return readings.filter(~is_recent).unionByName(
        _join_subscriber_as_of(readings.filter(is_recent), changes, as_of_salt)
    )


def _join_subscriber_as_of(
    readings: DataFrame, changes: DataFrame, salt: SaltSpec
) -> DataFrame:
    """As-of join readings to a timeline deduplicated to one row per subscriber and day."""
    join_keys = ["subscriber_id", "read_on"]
    forward_fill_sql = "max(state) over (partition by subscriber_id order by read_on)"
    timeline = (
        union_all([changes, readings.select(*join_keys)])
        .groupBy(*join_keys)
        .agg(F.expr("max(state) as state"))
        .withColumn("state", F.expr(forward_fill_sql))
        .filter("state is not null")
    )
    as_of_cols = {
        name: F.expr(f"if(state is null, {name}, if(state.gone, null, state.{name}))")
        for name in ("tariff", "neighborhood_id")
    }
    return (
        lookup(readings, timeline, join_keys, "left", salt=salt)
        .withColumns(as_of_cols)
        .drop("state")
    )
