"""Incremental merges into the stored fact tables. Only changed rows are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators.changes import apply_changes, latest_per_key
from hydrostar.operators.joins import union_all
from hydrostar.operators.pruning import semi_join
from hydrostar.plans import transform
from hydrostar.plans.incremental.journal import ChangeJournal
from hydrostar.plans.incremental.merging import (
    DELETE_CONDITION,
    merge_facts,
    merge_quarantine,
    merge_validated_changes,
)
from hydrostar.plans.star import StoredStar
from hydrostar.plans.warehouse import load
from hydrostar.sources import schema
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Store, Target, open_store


def follow_log(tables: Inputs, warehouse: Store, kind: load.FactLoadSpec) -> None:
    """Apply pending change log batches to a fact table and its quarantine table."""
    log_spec = schema.INPUTS[f"{kind.source.name}_change"]
    changes = tables[log_spec.name]
    load.load_facts_once(tables, warehouse, kind)
    journal = ChangeJournal(warehouse[kind.spec], log_spec)
    journal.record(changes)
    for batch in journal.pending(warehouse[kind.spec], warehouse[kind.quarantine]):
        with scratch_scope(tables.spark):
            validated = materialize(
                kind.screen_stored(tables, warehouse, batch.changes)
            )
            merge_validated_changes(warehouse, kind, validated, batch.label)


def merge_fact_consumption(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge new, late-arriving, corrected and deleted readings into the consumption fact table.

    Returns the stored facts with their ``origin`` since the last full load: 'untouched', 'updated'
    or 'inserted'. A reading is quarantined if its change fails validation.
    """
    warehouse = open_store(spark, target)
    follow_log(open_inputs(spark, source), warehouse, load.CONSUMPTION)
    facts = warehouse[schema.FACT_CONSUMPTION]
    last_loaded_id = facts.read_loaded().selectExpr("count(*)").scalar()
    origin = (
        F.when(~F.col("was_merged"), "untouched")
        .when(F.col("fact_id") <= last_loaded_id, "updated")
        .otherwise("inserted")
    )
    facts_with_date = StoredStar(warehouse.read).described(
        facts.read_with_history(), ["read_on"]
    )
    return facts_with_date.select(
        "fact_id",
        "reading_id",
        "read_on",
        "subscriber_id",
        "neighborhood_id",
        "consumption",
        origin.alias("origin"),
    )


def merge_fact_fault(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge opened, closed, reopened and deleted faults into the fault fact table and return it."""
    warehouse = open_store(spark, target)
    follow_log(open_inputs(spark, source), warehouse, load.FAULTS)
    faults = StoredStar(warehouse.read).faults("read_on")
    return faults.selectExpr(
        "fault_id",
        "read_on as started_on",
        "neighborhood_id",
        "fault_type",
        "duration_hours",
    )


def replay_quarantine(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Revalidate quarantined readings against corrections and late-arriving subscribers.

    Readings that now pass are merged into the fact table, after their subscribers are upserted into
    the dimension. Returns the outcome of each reading rejected by the full load: 'loaded',
    'deleted' or 'held' (still quarantined).
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    load.load_facts_once(tables, warehouse, load.CONSUMPTION)
    quarantine = warehouse[schema.READING_QUARANTINE]
    latest_changes = latest_per_key(tables["subscriber_change"], ["subscriber_id"])
    subscribers = apply_changes(tables["subscriber"], latest_changes, ["subscriber_id"])
    with scratch_scope(spark):
        revalidated = materialize(
            _revalidate_quarantined(tables, quarantine.read(), subscribers)
        )
        valid_readings = revalidated.filter(f"not ({DELETE_CONDITION})")
        if not valid_readings.isEmpty():
            subscriber_ids = valid_readings.select("subscriber_id").distinct()
            referenced_subscribers = semi_join(
                subscribers, subscriber_ids, "subscriber_id"
            )
            warehouse[schema.DIM_SUBSCRIBER].merge(
                transform.build_subscriber_dimension(referenced_subscribers)
            )
            merge_facts(warehouse, load.CONSUMPTION, valid_readings)
        # Update the quarantine last, so a retry after a failure reprocesses the same readings.
        merge_quarantine(quarantine, revalidated)
    return _get_quarantine_outcomes(warehouse)


def _revalidate_quarantined(
    tables: Inputs, quarantined: DataFrame, subscribers: DataFrame
) -> DataFrame:
    latest_changes = semi_join(
        latest_per_key(tables["reading_change"], ["reading_id"]),
        quarantined,
        "reading_id",
    )
    unchanged = quarantined.join(latest_changes, "reading_id", "anti").withColumn(
        "op", F.lit("U")
    )
    current = union_all(
        schema.READING.select(df, "op") for df in (unchanged, latest_changes)
    )
    return transform.screen_readings(
        current, tables["meter"], subscribers, tables["neighborhood"]
    )


def _get_quarantine_outcomes(warehouse: Store) -> DataFrame:
    quarantine = warehouse[schema.READING_QUARANTINE]
    initial_rejects = quarantine.read_loaded().selectExpr(
        "reading_id", "reason as first_reason"
    )
    quarantined = quarantine.read().selectExpr("reading_id", "reason as current_reason")
    facts = warehouse[schema.FACT_CONSUMPTION].read().select("reading_id", "fact_id")
    outcome = "if(current_reason is not null, 'held', if(fact_id is null, 'deleted', 'loaded'))"
    return (
        initial_rejects.join(quarantined, "reading_id", "left")
        .join(semi_join(facts, initial_rejects, "reading_id"), "reading_id", "left")
        .selectExpr(
            "reading_id", "first_reason", f"{outcome} as outcome", "current_reason"
        )
    )
