"""Incremental refresh of every warehouse table from all three change logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import to_hundredths
from hydrostar.operators.integrity import IntegrityError
from hydrostar.operators.joins import SaltSpec, lookup, union_all
from hydrostar.operators.keys import next_id, stage_for_numbering
from hydrostar.operators.pruning import semi_join_skewed, semi_join
from hydrostar.operators.zscore import DEFAULT_THRESHOLD, add_group_baseline
from hydrostar.plans.anomalies.detector import RECORD_COLUMNS, run_detector
from hydrostar.plans.incremental.dimensions import upsert_dim_subscriber
from hydrostar.plans.incremental.facts import follow_log
from hydrostar.plans.transform import flag_anomalies
from hydrostar.plans.warehouse import load
from hydrostar.session import run_concurrently, create_literal_df
from hydrostar.sources import schema
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Store, Target, open_store

LOGS = (schema.SUBSCRIBER_CHANGE, schema.READING_CHANGE, schema.FAULT_CHANGE)
_COUNTS = (
    "subscriber_count",
    "reading_count",
    "anomaly_count",
    "fault_count",
    "open_fault_count",
)


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Merge the source's change logs into the dimension, fact, quarantine and anomaly tables.

    An empty target gets a full load first. Redelivered changes are ignored, and an interrupted run
    is completed by the next one. Returns the resulting totals per neighborhood, with quarantine
    totals under a null ``neighborhood_id``.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    tables.open_all((*schema.OPERATIONAL_TABLES, *LOGS))
    load.load_star_once(tables, warehouse)
    upsert_dim_subscriber(spark, tables, warehouse)
    follow_log(tables, warehouse, load.CONSUMPTION)
    run_concurrently(
        spark,
        partial(follow_log, tables, warehouse, load.FAULTS),
        partial(_refresh_anomaly_table, warehouse, threshold),
    )
    check_referential_integrity(warehouse)
    return _compute_warehouse_totals(warehouse)


def refresh_in_batches(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cuts: Sequence[date] = (date(2025, 2, 1), date(2025, 3, 1)),
) -> DataFrame:
    """Process a backlog of changes in batches, recording the warehouse totals after each.

    Batch 0 is the initial load. Each date in ``cuts`` is the ``changed_at`` start of another batch.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    tables.open_all((*schema.OPERATIONAL_TABLES, *LOGS))
    snapshots = {spec.name: tables[spec.name] for spec in schema.OPERATIONAL_TABLES}
    batch_expr = sum(
        ((F.expr("date(changed_at)") >= cutoff).cast("int") for cutoff in cuts),
        F.lit(1),
    )
    columns = {
        "batch": "int",
        "neighborhood_id": schema.ID,
        **dict.fromkeys(_COUNTS, schema.COUNT),
    }
    totals_table = warehouse[
        schema.TableSpec("holdings", {**columns, "total_consumption": schema.TOTAL})
    ]
    for batch in range(len(cuts) + 2):
        if batch:
            batch_changes = {
                log.name: tables[log.name].filter(batch_expr == batch) for log in LOGS
            }
            refresh_warehouse(spark, snapshots | batch_changes, warehouse)
        else:
            load.load_star_once(tables, warehouse)
            _refresh_anomaly_table(warehouse, DEFAULT_THRESHOLD)
        totals_table.append(
            _compute_warehouse_totals(warehouse).withColumn("batch", F.lit(batch)),
            f"batch_{batch}",
        )
    return totals_table.read()


def check_referential_integrity(warehouse: Store) -> None:
    """Raise ``IntegrityError`` if any stored foreign key has no matching dimension row."""
    dimensions = {spec.name: warehouse.read(spec) for spec in schema.DIMENSIONS}
    violations = union_all(
        df.select(column)
        .distinct()
        .join(dimensions[parent], column, "anti")
        .selectExpr(
            f"concat('{spec.name}.{column} ', {column}, ' is not in {parent}') as problem"
        )
        for spec in (schema.DIM_SUBSCRIBER, *schema.FACTS, schema.ANOMALY)
        for df in [warehouse.read(spec)]
        for column, parent in spec.references.items()
    )
    if message := violations.agg(F.min("problem")).first()[0]:
        raise IntegrityError(message)


def _refresh_anomaly_table(warehouse: Store, threshold: float) -> None:
    """Sync anomalies with the current facts. Each merge label names the fact write it reflects."""
    facts = warehouse[schema.FACT_CONSUMPTION]
    anomalies = warehouse[schema.ANOMALY]
    writes = facts.writes()
    labels = [f"facts_{write.number}_at_{float(threshold)}" for write in writes]
    applied_labels = [
        write.label for write in anomalies.writes()[-1:] if write.label in labels
    ]
    if not applied_labels:
        run_detector(warehouse.spark, warehouse, threshold)
        anomalies.merge(schema.ANOMALY.empty(warehouse.spark), labels[-1])
    elif pending_writes := writes[labels.index(applied_labels[0]) + 1 :]:
        with scratch_scope(warehouse.spark):
            changed = union_all(
                facts.read_written(write.label) for write in pending_writes
            )
            replaced = semi_join(
                facts.read(before=pending_writes[0]), changed, "reading_id"
            )
            affected_ids = materialize(
                changed.union(replaced).select("subscriber_id").distinct()
            )
            _rescore_subscribers(warehouse, affected_ids, threshold, labels[-1])


def _rescore_subscribers(
    warehouse: Store, subscribers: DataFrame, threshold: float, label: str
) -> None:
    """Recompute the subscribers' anomalies. Readings still flagged keep their ``anomaly_id``."""
    anomalies = warehouse[schema.ANOMALY]
    facts, old_anomalies = (
        semi_join_skewed(table.read(), subscribers, "subscriber_id", salt)
        for table in (warehouse[schema.FACT_CONSUMPTION], anomalies)
        for salt in [SaltSpec(table.read_written, "reading_id")]
    )
    scaled_facts = facts.withColumn("hundredths", to_hundredths("consumption"))
    new_anomalies = flag_anomalies(
        add_group_baseline(
            scaled_facts, ["subscriber_id"], threshold, "reading_id", only_suspects=True
        )
    )
    existing_ids = old_anomalies.select("reading_id", "anomaly_id")
    joined = new_anomalies.select(RECORD_COLUMNS).join(
        existing_ids, "reading_id", "full"
    )
    staged = stage_for_numbering(joined, where="anomaly_id is null")
    inserts = staged.numbered(
        "anomaly_id", next_id(anomalies.read_written(), "anomaly_id")
    )
    anomalies.merge(
        inserts.unionByName(staged.others), label, delete_where="z_score is null"
    )


def _compute_warehouse_totals(warehouse: Store) -> DataFrame:
    subscriber_exprs = ["1 as subscriber_count"]
    reading_exprs = ["1 as reading_count", "consumption"]
    fault_expr = "1 as fault_count"
    star_exprs = {
        schema.DIM_NEIGHBORHOOD: [],
        schema.DIM_SUBSCRIBER: subscriber_exprs,
        schema.FACT_CONSUMPTION: reading_exprs,
        schema.ANOMALY: ["1 as anomaly_count"],
        schema.FACT_FAULT: [
            fault_expr,
            "int(duration_hours is null) as open_fault_count",
        ],
    }
    quarantine_exprs = {
        schema.SUBSCRIBER_QUARANTINE: subscriber_exprs,
        schema.READING_QUARANTINE: reading_exprs,
        schema.FAULT_QUARANTINE: [
            fault_expr,
            "int(ended_at is null) as open_fault_count",
        ],
    }
    measures = union_all(
        [
            create_literal_df(warehouse.spark, [{}], {"neighborhood_id": schema.ID}),
            *(
                warehouse.read(spec).selectExpr("neighborhood_id", *star_exprs[spec])
                for spec in star_exprs
            ),
            *(
                warehouse.read(spec).selectExpr(*quarantine_exprs[spec])
                for spec in quarantine_exprs
            ),
        ]
    )
    total = F.expr(
        f"cast(coalesce(sum(consumption), 0) as {schema.TOTAL}) as total_consumption"
    )
    counts = [F.expr(f"coalesce(sum({name}), 0) as {name}") for name in _COUNTS]
    return measures.groupBy("neighborhood_id").agg(*counts, total)
