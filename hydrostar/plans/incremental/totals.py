"""Aggregate and alert tables maintained incrementally from the reading change log.

Aggregates are updated with deltas: each change subtracts its old row and adds its new row. The old
row comes from the journal, falling back to the ``reading`` table, so the source must retain the
snapshot that the stored table was first built from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths
from hydrostar.functions.calendar import year_month
from hydrostar.operators import zscore
from hydrostar.operators.changes import add_deltas, build_merge_changes
from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.plans.incremental.journal import ChangeBatch, ChangeJournal
from hydrostar.plans.star import LiveStar
from hydrostar.plans.warehouse.load import LOADED
from hydrostar.session import run_concurrently
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.schema import AMOUNT, COUNT, ID, READING_CHANGE, TOTAL, TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Store, Table, Target, open_store


class MomentsAggregate(NamedTuple):
    """A stored table of moments per key, plus the reporting columns derived by ``describe``."""

    spec: TableSpec
    describe: Callable[[DataFrame], DataFrame]

    def build_once(self, tables: Inputs, store: Store) -> None:
        """Build the table from the snapshot unless it is already loaded."""
        if not store[self.spec].has(LOADED):
            store[self.spec].replace(
                self.describe(LiveStar(tables).totals(*self.spec.key)), LOADED
            )

    def journal(self, store: Store) -> ChangeJournal:
        """Return the journal of reading changes for this table."""
        return ChangeJournal(store[self.spec], READING_CHANGE, once=True)

    def catch_up(self, tables: Inputs, store: Store) -> None:
        """Apply pending journal batches. Unchanged groups are not rewritten."""
        table, key = store[self.spec], self.spec.key
        moment_columns = [
            name for name in zscore.MOMENT_COLUMNS if name in self.spec.columns
        ]
        for batch in self.journal(store).pending(table):
            star = LiveStar(tables, reading=_build_signed_deltas(tables, batch))
            deltas = star.totals(*key, weight="sign").select(*key, *moment_columns)
            nonzero_deltas = deltas.filter(
                " or ".join(f"{name} != 0" for name in moment_columns)
            )
            updated = self.describe(add_deltas(table.read(), nonzero_deltas, key))
            table.merge(updated, batch.label, delete_where="n = 0")

    def follow(self, tables: Inputs, store: Store) -> Table:
        """Sync the table with the full change log and return it."""
        record_changes = partial(self.journal(store).record, tables["reading_change"])
        run_concurrently(
            tables.spark, partial(self.build_once, tables, store), record_changes
        )
        self.catch_up(tables, store)
        return store[self.spec]


def _build_signed_deltas(tables: Inputs, batch: ChangeBatch) -> DataFrame:
    retractions = batch.old_rows(tables["reading"]).withColumn("sign", F.lit(-1))
    return retractions.unionByName(
        batch.new_rows(tables["reading"]).withColumn("sign", F.lit(1))
    )


def _add_monthly_columns(moments: DataFrame) -> DataFrame:
    return moments.select(
        "*", year_month(), from_hundredths("total").alias("total_consumption")
    )


def _add_baseline_stats(moments: DataFrame) -> DataFrame:
    stats = {"subscriber_mean": zscore.mean(), "subscriber_stddev": zscore.stddev()}
    return zscore.add_baseline_columns(moments).withColumns(stats)


_MONTH = {
    "month_index": "int",
    "year_month": "string",
    "n": COUNT,
    "total": "bigint",
    "total_consumption": TOTAL,
}
MONTH_TOTALS = MomentsAggregate(
    TableSpec("month_total", _MONTH, ("month_index",)), _add_monthly_columns
)
DISTRICT_TOTALS = MomentsAggregate(
    TableSpec(
        "district_month_total",
        {"district": "string", **_MONTH},
        ("district", "month_index"),
    ),
    _add_monthly_columns,
)
BASELINES = MomentsAggregate(
    TableSpec(
        "subscriber_baseline",
        {
            "subscriber_id": ID,
            "n": COUNT,
            "total": "bigint",
            "squares": "decimal(38,0)",
            "subscriber_mean": "double",
            "subscriber_stddev": "double",
        },
        key=("subscriber_id",),
    ),
    _add_baseline_stats,
)
CURRENT_ANOMALY = TableSpec(
    "current_anomaly",
    {
        "reading_id": ID,
        "subscriber_id": ID,
        "read_on": "date",
        "consumption": AMOUNT,
        "z_score": "double",
        "anomaly_type": "string",
    },
    key=("reading_id",),
)


def restate_monthly_consumption(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Restate the stored monthly district totals and compare them with the initial load."""
    table = DISTRICT_TOTALS.follow(
        open_inputs(spark, source), open_store(spark, target)
    )
    join_keys = ["district", "year_month"]
    before, after = (
        df.selectExpr(*join_keys, f"n as count_{side}", f"total as {side}")
        for side, df in (("before", table.read_loaded()), ("after", table.read()))
    )
    return (
        before.join(after, join_keys, "full")
        .fillna(0)
        .select(
            *join_keys,
            "count_before",
            from_hundredths("before").alias("total_before"),
            "count_after",
            from_hundredths("after").alias("total_after"),
            from_hundredths("after - before").alias("difference"),
        )
    )


def refresh_baselines(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Incrementally update each subscriber's stored mean and standard deviation.

    Moments are stored as exact integers, so repeated corrections do not accumulate rounding error.
    """
    table = BASELINES.follow(open_inputs(spark, source), open_store(spark, target))
    return table.read().selectExpr(
        "subscriber_id", "n as reading_count", "subscriber_mean", "subscriber_stddev"
    )


def refresh_anomalies(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rescore the subscribers whose readings changed, and report each alert's transition.

    Relative to the initial load, an alert is 'raised', 'cleared' or 'kept'. An alert can also be
    raised or cleared for an unchanged reading when its subscriber's baseline changes.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    alerts = store[CURRENT_ANOMALY]
    journal = ChangeJournal(alerts, READING_CHANGE, once=True)
    setup_tasks = [partial(journal.record, tables["reading_change"])]
    if not alerts.has(LOADED):
        setup_tasks.append(
            partial(alerts.replace, _build_alerts(LiveStar(tables).scored()), LOADED)
        )
    run_concurrently(spark, *setup_tasks)
    for batch in journal.pending(alerts):
        with scratch_scope(spark):
            _rescore_subscribers(tables, alerts, batch)
    before = alerts.read_loaded().selectExpr("reading_id", "z_score as z_before")
    after = alerts.read().selectExpr("reading_id", "z_score as z_after")
    transition = (
        "if(z_before is null, 'raised', if(z_after is null, 'cleared', 'kept'))"
    )
    return before.join(after, "reading_id", "full").selectExpr(
        "reading_id", f"{transition} as transition", "z_before", "z_after"
    )


def _build_alerts(scored: DataFrame) -> DataFrame:
    alert_columns = {
        "z_score": zscore.z_score(),
        "anomaly_type": zscore.direction_label(),
    }
    return scored.filter(zscore.is_outlier()).withColumns(alert_columns)


def _rescore_subscribers(tables: Inputs, alerts: Table, batch: ChangeBatch) -> None:
    """Rescore the affected subscribers using the union of the snapshot and signed deltas.

    A row and its retraction cancel out in both the moments and the outliers, which avoids
    shuffling the snapshot by reading id.
    """
    batch_deltas = cumulative_deltas = materialize(_build_signed_deltas(tables, batch))
    if batch.earlier is not None:
        cumulative_deltas = materialize(
            _build_signed_deltas(tables, batch.with_earlier())
        )
    meters = tables["meter"]
    stored_alerts = alerts.read()
    batch_meters = meters.join(batch_deltas.select("meter_id").distinct(), "meter_id")
    affected_ids = materialize(batch_meters.select("subscriber_id").distinct())
    affected_meters = materialize(
        lookup(meters, affected_ids, "subscriber_id", salt=SaltSpec(meters, "meter_id"))
    )
    signed_readings = (
        tables["reading"].withColumn("sign", F.lit(1)).unionByName(cumulative_deltas)
    )
    star = LiveStar(tables, reading=signed_readings, meter=affected_meters)
    baselines = zscore.add_baseline_columns(star.totals("subscriber_id", weight="sign"))
    grouped_alerts = _build_alerts(star.facts_with(baselines)).groupBy(
        *CURRENT_ANOMALY.columns
    )
    new_alerts = (
        grouped_alerts.agg(F.sum("sign").alias("net")).filter("net > 0").drop("net")
    )
    old_alerts = lookup(
        stored_alerts,
        affected_ids,
        "subscriber_id",
        "semi",
        salt=SaltSpec(stored_alerts, "reading_id"),
    )
    alerts.merge(
        build_merge_changes(old_alerts, new_alerts, ["reading_id"]),
        batch.label,
        delete_where="dropped",
    )
