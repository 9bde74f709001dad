"""Incremental updates to the date and subscriber dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators.changes import IS_DELETE
from hydrostar.operators.joins import SaltSpec, lookup, union_all
from hydrostar.operators.ordering import (
    Ordering,
    next_value,
    previous_non_null,
    running_sum,
)
from hydrostar.operators.pruning import prune_for_join
from hydrostar.plans import transform
from hydrostar.plans.incremental.journal import ChangeJournal
from hydrostar.plans.incremental.merging import (
    DELETE_CONDITION,
    merge_quarantine,
    merge_validated_changes,
)
from hydrostar.plans.star import StoredStar
from hydrostar.plans.warehouse import load
from hydrostar.session import run_concurrently
from hydrostar.sources import schema
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.schema import ID, TIME, TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Store, Target, open_store

SUBSCRIBER_HISTORY = TableSpec(
    "dim_subscriber_history",
    {
        "subscriber_id": ID,
        "version": "int",
        "tariff": "string",
        "neighborhood_id": ID,
        "valid_from": TIME,
        "valid_to": TIME,
        "is_current": "boolean",
    },
    key=("subscriber_id", "version"),
)


def extend_dim_date(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Add the dates in the change logs to the date dimension, preserving existing keys.

    ``is_new`` flags the dates that were not in the dimension's initial load.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    if not load.is_loaded(warehouse, schema.DIM_DATE):
        load.store_dates(
            warehouse, transform.get_event_dates(tables["reading"], tables["fault"])
        )
    upserts = [
        tables[name].filter(f"not {IS_DELETE}")
        for name in ("reading_change", "fault_change")
    ]
    load.store_dates(warehouse, transform.get_event_dates(*upserts))
    dim_date = warehouse[schema.DIM_DATE]
    initial_count = dim_date.read_loaded().selectExpr("count(*)").scalar()
    return dim_date.read().withColumn("is_new", F.col("date_id") > initial_count)


def upsert_dim_subscriber(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge subscriber changes into the dimension, keeping only the current state (SCD Type 1).

    A subscriber who moves to an unknown neighborhood is removed from the dimension and quarantined.
    Changes cascade to stored facts in the same batch, which are reassigned to the new neighborhood,
    quarantined, or released from quarantine.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    dimension = warehouse[schema.DIM_SUBSCRIBER]
    quarantine = warehouse[schema.SUBSCRIBER_QUARANTINE]
    changes = tables["subscriber_change"]
    if not load.is_loaded(warehouse, schema.DIM_SUBSCRIBER):
        load.store_subscribers(tables, warehouse)
    journal = ChangeJournal(dimension, schema.SUBSCRIBER_CHANGE)
    journal.record(changes)
    reading_tables = [
        warehouse[schema.FACT_CONSUMPTION],
        warehouse[schema.READING_QUARANTINE],
    ]
    dependent_tables = (
        reading_tables if all(table.exists() for table in reading_tables) else []
    )
    for batch in journal.pending(dimension, quarantine, *dependent_tables):
        validated = transform.validate_subscribers(
            batch.changes, tables["neighborhood"]
        )
        merges = [
            partial(
                dimension.merge, validated, batch.label, delete_where=DELETE_CONDITION
            ),
            partial(merge_quarantine, quarantine, validated, batch.label),
        ]
        if dependent_tables:
            merges.append(
                partial(_reassign_readings, tables, warehouse, validated, batch.label)
            )
        run_concurrently(spark, *merges)
    return dimension.read()


def _reassign_readings(
    tables: Inputs, warehouse: Store, subscribers: DataFrame, label: str
) -> None:
    """Update the neighborhood and rejection reason of changed subscribers' stored readings."""
    facts = warehouse[schema.FACT_CONSUMPTION]
    quarantine = warehouse[schema.READING_QUARANTINE]
    # A previous run may have failed between the two merges, so read both tables' pre-batch state.
    previous_facts = StoredStar(warehouse.read).described(
        facts.read_before(label), ["read_on"]
    )
    readings = union_all(
        [previous_facts.drop("fact_id", "date_id"), quarantine.read_before(label)]
    )
    subscriber_reason_expr = (
        f"case when {IS_DELETE} then 'unknown_subscriber'"
        f" when reason = 'unknown_neighborhood' then reason"
        f" when {load.REJECTED} then 'rejected_parent' end as _barred"
    )
    reason_expr = "coalesce(_barred, if(consumption is null, 'null_consumption', null))"
    with scratch_scope(warehouse.spark):
        neighborhood_expr = f"if({IS_DELETE}, null, neighborhood_id) as _home"
        assignments = materialize(
            subscribers.selectExpr(
                "subscriber_id", neighborhood_expr, subscriber_reason_expr
            )
        )
        salt = SaltSpec(
            union_all([facts.read_written(), quarantine.read_written()]), "reading_id"
        )
        reassigned = materialize(
            lookup(
                prune_for_join(readings, assignments, "subscriber_id"),
                assignments,
                "subscriber_id",
                salt=salt,
            )
            .filter(f"not (neighborhood_id <=> _home and reason <=> {reason_expr})")
            .withColumns(
                {"neighborhood_id": F.col("_home"), "reason": F.expr(reason_expr)}
            )
        )
        # The quarantine table needs the meter and dial columns, which facts do not store.
        source_rows = ChangeJournal(facts, schema.READING_CHANGE).current_rows(
            tables["reading"], reassigned
        )
        quarantine_columns = load.CONSUMPTION.quarantine_only
        details = source_rows.select(
            "reading_id", F.struct(*quarantine_columns).alias("_source")
        )
        backfill_exprs = {
            name: F.coalesce(name, f"_source.{name}") for name in quarantine_columns
        }
        changes = reassigned.join(details, "reading_id", "left").withColumns(
            backfill_exprs
        )
        validated = materialize(schema.READING_QUARANTINE.select(changes, "'U' as op"))
        merge_validated_changes(warehouse, load.CONSUMPTION, validated, label)


def subscriber_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the SCD Type 2 history of each subscriber's tariff and neighborhood.

    A version starts when either changes or a deleted subscriber is reinserted, and ends at the next
    such change or a delete. A late-arriving change can renumber all later versions, so the history
    is rebuilt from the subscriber snapshot and the full change log, and written only if it differs.
    """
    tables = open_inputs(spark, source)
    tracked_columns = ("subscriber_id", "tariff", "neighborhood_id")
    snapshot = tables["subscriber"].selectExpr(
        *tracked_columns, "0 as logged", "0L as change_id", "true as present"
    )
    changes = tables["subscriber_change"].selectExpr(
        *tracked_columns,
        "1 as logged",
        "change_id",
        f"not {IS_DELETE} as present",
        "changed_at",
    )
    events = union_all([snapshot, changes])
    ordering = Ordering.of(events, ["subscriber_id"], ["logged", "change_id"])
    # A redelivered change repeats the previous state, so it is filtered out like any other no-op.
    state = "struct(present, tariff, neighborhood_id)"
    transitions = ordering.scan(events, before=previous_non_null(state)).filter(
        f"not before <=> {state}"
    )
    versions = (
        ordering.scan(
            transitions.drop("before"),
            version=running_sum("int(present)"),
            valid_to=next_value("changed_at"),
        )
        .filter("present")
        .selectExpr(
            "subscriber_id",
            "int(version) as version",
            "tariff",
            "neighborhood_id",
            "changed_at as valid_from",
            "valid_to",
            "valid_to is null as is_current",
        )
    )
    history = open_store(spark, target)[SUBSCRIBER_HISTORY]
    if not history.holds(versions):
        history.replace(versions)
    return history.read()
