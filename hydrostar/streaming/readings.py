"""Streaming jobs for readings, reading changes and raw uploads."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, to_hundredths
from hydrostar.operators import zscore
from hydrostar.operators.changes import IS_INSERT, add_deltas
from hydrostar.operators.joins import SaltSpec, lookup, flag_existing_keys, union_all
from hydrostar.operators.keys import next_id
from hydrostar.operators.pruning import filter_by_key_ranges
from hydrostar.plans import transform
from hydrostar.plans.incremental.totals import BASELINES, CURRENT_ANOMALY, MONTH_TOTALS
from hydrostar.plans.star import StoredStar
from hydrostar.plans.warehouse import load
from hydrostar.session import run_concurrently
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import AMOUNT, COUNT, ID, TIME, TOTAL, TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Table, Target, open_store
from hydrostar.streaming.runner import CATCH_UP, Pace, merge_stateful, run_stream

# Alerts are scored against separate, static baselines that change events never update.
ALERT_BASELINES = BASELINES._replace(
    spec=replace(BASELINES.spec, name="alert_baseline")
)
ALERT = TableSpec(
    "anomaly_alert", {"change_id": ID, **CURRENT_ANOMALY.columns}, ("change_id",)
)
METER_STATE = TableSpec(
    "meter_state",
    {
        "meter_id": ID,
        "last_reading_id": ID,
        "last_read_on": "date",
        "last_register": AMOUNT,
        "last_consumption": AMOUNT,
        "reading_count": COUNT,
        "total_consumption": TOTAL,
    },
    key=("meter_id",),
)
UPLOAD_RATE = TableSpec(
    "upload_rate",
    {
        "window_start": TIME,
        "window_end": TIME,
        "delivery_count": COUNT,
        "upload_count": COUNT,
        "unknown_meter_count": COUNT,
    },
    key=("window_start", "window_end"),
)


def stream_fact_consumption(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Stream readings into the consumption fact table, as an alternative to its batch load.

    Readings that fail validation go to the quarantine table. Returns every stored reading from
    both tables, with ``verdict`` set to 'loaded' or the rejection reason.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    fact_def = load.CONSUMPTION
    facts = warehouse[fact_def.spec]
    quarantine = warehouse[fact_def.quarantine]
    if facts.has(load.LOADED):
        raise ValueError(
            f"{facts.path} was loaded in batch; the stream would add its rows again"
        )
    run_concurrently(
        spark, *load.get_pending_dimension_loads(tables, warehouse, fact_def)
    )

    def process_batch(readings: DataFrame, label: str) -> None:
        staged, first_id, _ = run_concurrently(
            spark,
            partial(
                load.stage_facts,
                fact_def,
                fact_def.screen_stored(tables, warehouse, readings),
            ),
            partial(_next_fact_id, facts),
            partial(
                load.store_dates,
                warehouse,
                transform.select_dates(readings, fact_def.day),
            ),
        )
        load.append_facts(warehouse, fact_def, staged, first_id, label)

    run_stream(
        pace.read(tables, "reading"), warehouse, "fact_stream", pace, process_batch
    )
    stored = union_all([StoredStar(warehouse.read).facts("read_on"), quarantine.read()])
    return stored.selectExpr(
        "reading_id",
        "read_on",
        "subscriber_id",
        "neighborhood_id",
        "consumption",
        "coalesce(reason, 'loaded') as verdict",
    )


def _next_fact_id(facts: Table) -> int:
    """Return the next fact ID from the last non-empty batch, since IDs increase across batches."""
    next_ids = (
        next_id(facts.read_written(write.label), "fact_id")
        for write in facts.writes()[::-1]
    )
    return next((fact_id for fact_id in next_ids if fact_id > 1), 1)


def stream_monthly_consumption(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally maintain monthly totals as readings are inserted, updated and deleted."""
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    MONTH_TOTALS.build_once(tables, store)

    def process_batch(changes: DataFrame, _label: str) -> None:
        MONTH_TOTALS.journal(store).record(changes)
        MONTH_TOTALS.catch_up(tables, store)

    run_stream(
        pace.read(tables, "reading_change"), store, "month_stream", pace, process_batch
    )
    monthly_totals = store[MONTH_TOTALS.spec].read()
    return monthly_totals.selectExpr(
        "year_month", "n as reading_count", "total_consumption"
    )


def stream_anomaly_alerts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: Pace = CATCH_UP,
    threshold: float = zscore.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score newly inserted readings against stored baselines and emit deduplicated alerts.

    Baselines are computed from stored readings. Later updates and deletes do not retract alerts.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    ALERT_BASELINES.build_once(tables, store)
    baselines = zscore.add_baseline_columns(
        store[ALERT_BASELINES.spec].read(), threshold
    )
    meter = tables["meter"]
    enriched = lookup(
        meter, baselines, "subscriber_id", salt=SaltSpec(meter, "meter_id")
    )

    def process_batch(
        meter_baselines: DataFrame, inserts: DataFrame, label: str
    ) -> None:
        outliers = (
            lookup(
                inserts,
                meter_baselines,
                "meter_id",
                salt=SaltSpec(inserts, "change_id"),
            )
            .filter(zscore.is_outlier())
            .withColumns(
                {"z_score": zscore.z_score(), "anomaly_type": zscore.direction_label()}
            )
        )
        alerts = materialize(ALERT.select(outliers).distinct())
        existing_alerts = filter_by_key_ranges(store[ALERT].read(), alerts, "change_id")
        store[ALERT].append(alerts.join(existing_alerts, "change_id", "anti"), label)

    new_readings = (
        pace.read(tables, "reading_change")
        .filter(f"{IS_INSERT} and consumption is not null")
        .withColumn("hundredths", to_hundredths("consumption"))
    )
    with scratch_scope(spark):
        meter_baselines = materialize(
            enriched.select("meter_id", "subscriber_id", *zscore.BASELINE_COLUMNS)
        )
        run_stream(
            new_readings,
            store,
            "alert_stream",
            pace,
            partial(process_batch, meter_baselines),
        )
    return store[ALERT].read()


def stream_meter_state(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain each meter's latest reading and totals. Out-of-order readings only affect totals."""
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    reading_struct = (
        "struct(read_on as last_read_on, reading_id as last_reading_id,"
        " register_value as last_register, consumption as last_consumption)"
    )
    states = (
        pace.read(tables, "reading")
        .groupBy("meter_id")
        .agg(
            F.expr(f"max({reading_struct}) as latest"),
            F.expr("count(*) as reading_count"),
            F.sum(to_hundredths("consumption")).alias("total"),
        )
        .select(
            "*",
            "latest.*",
            from_hundredths("coalesce(total, 0)").alias("total_consumption"),
        )
    )
    run_stream(
        states, store, "meter_stream", pace, partial(merge_stateful, store[METER_STATE])
    )
    return store[METER_STATE].read()


def stream_upload_rates(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Count deliveries, distinct uploads and unknown meters in 24-hour windows sliding by 6 hours.

    Previously seen upload IDs are kept in the on-disk state store to distinguish first deliveries
    from duplicates.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    rates = store[UPLOAD_RATE]
    uploads = pace.read(tables, "reading_upload").select(
        "upload_id", "sent_at", "meter_id"
    )
    deduplicated = uploads.dropDuplicates(["upload_id"]).withColumn(
        "is_first", F.lit(True)
    )
    events = uploads.withColumn("is_first", F.lit(False)).unionByName(deduplicated)

    def process_batch(batch: DataFrame, label: str) -> None:
        slot = F.window("sent_at", "6 hours")["start"].alias("slot")
        per_meter = batch.groupBy(slot, "meter_id").agg(
            F.expr("count_if(not is_first) as deliveries"),
            F.expr("count_if(is_first) as uploads"),
        )
        deltas = (
            flag_existing_keys(per_meter, tables["meter"], "meter_id", "known")
            .groupBy(F.window("slot", "24 hours", "6 hours"))
            .agg(
                F.expr("sum(deliveries) as delivery_count"),
                F.expr("sum(uploads) as upload_count"),
                F.expr("sum(if(known, 0, uploads)) as unknown_meter_count"),
            )
            .selectExpr("*", "window.start as window_start", "window.end as window_end")
            .drop("window")
        )
        merge_stateful(rates, add_deltas(rates.read(), deltas, UPLOAD_RATE.key), label)

    run_stream(events, store, "upload_stream", pace, process_batch)
    return rates.read()
