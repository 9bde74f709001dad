"""Streaming jobs for faults and fault changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, to_hundredths
from hydrostar.functions.calendar import MICROS_PER_HOUR, from_micros, to_micros
from hydrostar.operators.changes import (
    IS_DELETE,
    add_deltas,
    latest_per_key,
    build_merge_changes,
)
from hydrostar.operators.joins import SaltSpec, lookup, union_all
from hydrostar.operators.pruning import filter_by_key_ranges
from hydrostar.plans.transform import FAULT_DAY, with_owner
from hydrostar.plans.warehouse.load import LOADED
from hydrostar.session import run_concurrently
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.schema import COUNT, ID, TIME, TOTAL, TableSpec
from hydrostar.sources.scratch import materialize
from hydrostar.sources.store import Table, Target, open_store
from hydrostar.streaming.runner import CATCH_UP, Pace, merge_stateful, run_stream

# Session gap: the maximum time between consecutive fault starts in a district's burst.
BURST_GAP_MICROS = 2 * MICROS_PER_HOUR
MIN_BURST_FAULTS = 3
# Readings are attributed to a fault on its start date and for this many days afterward.
DAYS_AFTER_FAULT = 2

OPEN_FAULT = TableSpec(
    "open_fault",
    {
        "fault_id": ID,
        "neighborhood_id": ID,
        "district": "string",
        "fault_type": "string",
        "started_at": TIME,
        "status": "string",
        "last_change_id": ID,
    },
    key=("fault_id",),
)
FAULT_SLOT = TableSpec(
    "fault_slot",
    {
        "district": "string",
        "slot": "bigint",
        "neighborhood_id": ID,
        "earliest": "bigint",
        "latest": "bigint",
        "faults": COUNT,
    },
    key=("slot", "neighborhood_id"),
)
FAULT_BURST = TableSpec(
    "fault_burst",
    {
        "district": "string",
        "first_start": TIME,
        "last_start": TIME,
        "fault_count": COUNT,
        "neighborhood_count": COUNT,
    },
    key=("first_start", "last_start", "district"),
)
# Day is the leading key column, to enable data skipping on compacted files.
_PLACE_DAY = ["day", "neighborhood_id"]
_READ = {"reading_count": COUNT, "zero_count": COUNT, "total_consumption": TOTAL}
FAULT_START = TableSpec(
    "fault_start",
    {"fault_id": ID, "neighborhood_id": ID, "day": "date"},
    key=("day", "fault_id"),
)
DAYS_AHEAD = TableSpec(
    "readings_ahead",
    {"neighborhood_id": ID, "day": "date", **_READ},
    key=tuple(_PLACE_DAY),
)
AFTER_FAULT = TableSpec(
    "readings_after_fault",
    {"fault_id": ID, "neighborhood_id": ID, **_READ},
    key=("fault_id",),
)


def stream_open_faults(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain a table of faults with no end time, regardless of their status.

    The state holds the latest change per fault, so a stale change cannot reopen or restore it.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    open_faults = store[OPEN_FAULT]

    def with_district(faults: DataFrame) -> DataFrame:
        return lookup(faults, tables["neighborhood"], "neighborhood_id", "left")

    def process_batch(latest_changes: DataFrame, label: str) -> None:
        rows = with_district(
            latest_changes.withColumnRenamed("change_id", "last_change_id")
        )
        merge_stateful(
            open_faults,
            rows,
            label,
            delete_where=f"{IS_DELETE} or ended_at is not null",
        )

    if not open_faults.has(LOADED):
        initial_faults = with_district(tables["fault"].filter("ended_at is null"))
        open_faults.replace(
            initial_faults.withColumn("last_change_id", F.lit(None)), LOADED
        )
    changes = pace.read(tables, "fault_change").drop("description", "changed_at")
    run_stream(
        latest_per_key(changes, ["fault_id"]),
        store,
        "board_stream",
        pace,
        process_batch,
    )
    return open_faults.read()


def stream_fault_bursts(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Detect bursts: three or more faults in a district, each within two hours of the previous one.

    Incoming faults are aggregated into two-hour slots, which never span sessions. Only bursts at or
    adjacent to those slots are rebuilt, so a late fault can merge two bursts cheaply.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    slots = store[FAULT_SLOT]
    bursts = store[FAULT_BURST]

    def process_batch(faults: DataFrame, label: str) -> None:
        salt = SaltSpec(faults, "fault_id")
        enriched = lookup(faults, tables["neighborhood"], "neighborhood_id", salt=salt)
        slots.append(_aggregate_by_slot(enriched), label)
        _rebuild_bursts(slots, bursts, label)

    run_stream(pace.read(tables, "fault"), store, "burst_stream", pace, process_batch)
    return bursts.read()


def _rebuild_bursts(slots: Table, bursts: Table, label: str) -> None:
    """Rebuild every session that overlaps or is adjacent to a slot in this batch.

    Each is either a stored burst with known slots, or short enough to fit in the search radius.
    """
    slot_key = ["district", "slot"]
    radius = MIN_BURST_FAULTS - 1
    nearby = materialize(
        slots.read_written(label)
        .selectExpr(*slot_key, f"explode(sequence(-{radius}, {radius})) as step")
        .groupBy("district", F.expr(f"slot + step * {BURST_GAP_MICROS} as slot"))
        .agg(F.expr("min(abs(step)) <= 1 as beside"))
    )
    min_slot, max_slot = nearby.selectExpr("min(slot)", "max(slot)").first()
    if min_slot is None:
        return
    bounds = [_floor_to_slot(to_micros(name)) for name in ("first_start", "last_start")]
    burst_slots = F.explode(F.sequence(*bounds, F.lit(BURST_GAP_MICROS))).alias("slot")
    candidates = (
        bursts.read()
        .filter(F.col("last_start") >= from_micros(f"{min_slot}L"))
        .filter(F.col("first_start") <= from_micros(f"{max_slot + BURST_GAP_MICROS}L"))
    )
    affected = candidates.select("*", burst_slots).join(
        nearby.filter("beside"), slot_key, "semi"
    )
    stale = materialize(affected.drop("slot").distinct())
    required_slots = union_all([nearby, stale.select("district", burst_slots)])
    scope = materialize(
        required_slots.groupBy(*slot_key).agg(F.max("beside").alias("beside"))
    )
    rebuilt = _merge_slots_into_bursts(
        filter_by_key_ranges(slots.read(), scope, "slot").join(scope, slot_key)
    )
    bursts.merge(
        build_merge_changes(stale, rebuilt, FAULT_BURST.key),
        label,
        delete_where="dropped",
    )


def _floor_to_slot(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(BURST_GAP_MICROS))


def _aggregate_by_slot(faults: DataFrame) -> DataFrame:
    slot = _floor_to_slot(F.col("start")).alias("slot")
    return (
        faults.withColumn("start", to_micros("started_at"))
        .groupBy("district", slot, "neighborhood_id")
        .agg(
            F.expr("min(start) as earliest"),
            F.expr("max(start) as latest"),
            F.expr("count(*) as faults"),
        )
    )


def _merge_slots_into_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize slots by district. A window has at most 12 rows per day at any fault volume."""
    window = "over (partition by district order by slot)"
    is_new_session = (
        f"(earliest - lag(latest) {window} <= {BURST_GAP_MICROS}) is not true"
    )
    sessions = (
        slots.groupBy("district", "slot")
        .agg(F.expr("min(earliest) as earliest"), F.expr("max(latest) as latest"))
        .withColumn("opens", F.expr(is_new_session))
        .selectExpr("district", "slot", f"count_if(opens) {window} as chain")
    )
    return (
        slots.join(sessions, ["district", "slot"])
        .groupBy("district", "chain")
        .agg(
            from_micros("min(earliest)").alias("first_start"),
            from_micros("max(latest)").alias("last_start"),
            F.expr("sum(faults) as fault_count"),
            F.expr("count(distinct neighborhood_id) as neighborhood_count"),
            F.expr("max(beside) as beside"),
        )
        .filter(f"beside and fault_count >= {MIN_BURST_FAULTS}")
        .drop("chain", "beside")
    )


def stream_readings_after_faults(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Aggregate readings in each fault's neighborhood over its start date and the next two days.

    Faults are never joined to individual readings. Readings are pre-aggregated by neighborhood and
    window start date, and each fault looks up its matching total, regardless of arrival order.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    starts = store[FAULT_START]
    lookahead = store[DAYS_AHEAD]
    metrics = store[AFTER_FAULT]

    def process_batch(batch: DataFrame, label: str) -> None:
        readings = batch.filter("consumption is not null").drop("neighborhood_id")
        deltas = materialize(_compute_lookahead_totals(tables, readings))
        totals = add_deltas(
            filter_by_key_ranges(lookahead.read(), deltas, "day"), deltas, _PLACE_DAY
        )
        run_concurrently(
            spark,
            partial(starts.append, batch.filter("fault_id is not null"), label),
            partial(lookahead.merge, totals, label),
        )
        changed_keys = union_all(
            table.read_written(label).select(_PLACE_DAY)
            for table in (starts, lookahead)
        )
        candidates, sums = (
            filter_by_key_ranges(table.read(), changed_keys, "day")
            for table in (starts, lookahead)
        )
        salt = SaltSpec(candidates, "fault_id")
        affected = lookup(
            candidates, changed_keys.distinct(), _PLACE_DAY, "semi", salt=salt
        )
        metrics.merge(
            lookup(affected, sums, _PLACE_DAY, "left", salt=salt).fillna(0), label
        )

    faults = pace.read(tables, "fault").withColumn("day", F.expr(FAULT_DAY))
    events = union_all([FAULT_START.select(faults), pace.read(tables, "reading")])
    run_stream(events, store, "aftermath_stream", pace, process_batch)
    return metrics.read()


def _compute_lookahead_totals(tables: Inputs, readings: DataFrame) -> DataFrame:
    """Aggregate readings by neighborhood and each possible fault start date they count toward."""
    days_back = F.expr(f"explode(sequence(0, {DAYS_AFTER_FAULT}))")
    return (
        with_owner(readings, tables["meter"], tables["subscriber"])
        .filter("neighborhood_id is not null")
        .groupBy("neighborhood_id", "read_on")
        .agg(
            F.expr("count(*) as readings"),
            F.expr("count_if(consumption = 0) as zeros"),
            F.sum(to_hundredths("consumption")).alias("total"),
        )
        .withColumn("days_back", days_back)
        .groupBy("neighborhood_id", F.expr("date_sub(read_on, days_back) as day"))
        .agg(
            F.expr("sum(readings) as reading_count"),
            F.expr("sum(zeros) as zero_count"),
            from_hundredths("sum(total)").alias("total_consumption"),
        )
    )
