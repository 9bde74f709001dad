"""Row-level reconciliation of a warehouse against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators.joins import union_all
from hydrostar.plans import transform
from hydrostar.plans.warehouse import load
from hydrostar.sources import schema
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import TableSpec
from hydrostar.sources.store import Store, Target, open_store

# Columns to compare, in the order differences are reported. Surrogate keys are excluded.
COMPARED = {
    schema.DIM_SUBSCRIBER: (
        "full_name",
        "tariff",
        "neighborhood_id",
        "subscription_year",
    ),
    schema.FACT_CONSUMPTION: (
        "date",
        "subscriber_id",
        "neighborhood_id",
        "consumption",
    ),
    schema.FACT_FAULT: ("date", "neighborhood_id", "fault_type", "duration_hours"),
}


def reconcile_warehouse(
    spark: SparkSession, source: Source, warehouse: str | Store, target: Target = None
) -> DataFrame:
    """Return the rows that differ between a warehouse and a fresh load of the source.

    Each row is 'missing' (source only), 'surplus' (warehouse only) or 'stale' (values differ in
    ``changed_columns``). The audited tables are not modified. The result is written to the target
    as ``warehouse_difference``.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, warehouse)
    subscribers = transform.validate_subscribers(
        tables["subscriber"], tables["neighborhood"]
    )
    diffs = [
        _diff_table(
            schema.DIM_SUBSCRIBER, store.read(schema.DIM_SUBSCRIBER), subscribers
        )
    ]
    # Small enough to broadcast: at most one row per calendar day.
    dim_date = F.broadcast(store.read(schema.DIM_DATE).select("date_id", "date"))
    for fact in (load.CONSUMPTION, load.FAULTS):
        stored_df = store.read(fact.spec).join(dim_date, "date_id", "left")
        validated_df = fact.screen(tables).withColumn("date", F.expr(fact.day))
        diffs.append(_diff_table(fact.spec, stored_df, validated_df))
    return open_store(spark, target).publish("warehouse_difference", union_all(diffs))


def _diff_table(
    spec: TableSpec, stored_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    (key,), cols = spec.key, COMPARED[spec]
    actual_df = stored_df.select(key, F.struct(*cols).alias("has"))
    expected_df = validated_df.filter(load.ACCEPTED).select(
        key, F.struct(*cols).alias("wants")
    )
    changed = ", ".join(
        f"if(has.{name} <=> wants.{name}, null, '{name}')" for name in cols
    )
    return (
        actual_df.join(expected_df, key, "full")
        .filter("not has <=> wants")
        .selectExpr(
            f"'{spec.name}' as table_name",
            f"{key} as source_id",
            "if(has is null, 'missing', if(wants is null, 'surplus', 'stale')) as difference",
            f"if(has is null or wants is null, null, concat_ws(',', {changed})) as changed_columns",
        )
    )
