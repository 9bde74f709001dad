"""The nightly job: load, detect, publish, with a log that lets it resume."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators.zscore import DEFAULT_THRESHOLD
from hydrostar.plans.anomalies.detector import run_detector
from hydrostar.plans.reports import dashboard
from hydrostar.plans.warehouse.load import load_warehouse
from hydrostar.session import run_concurrently, create_literal_df
from hydrostar.sources import schema
from hydrostar.sources.inputs import Source
from hydrostar.sources.schema import COUNT, TIME, TableSpec
from hydrostar.sources.store import Store, Target, open_store

log = logging.getLogger(__name__)

_COUNTS = {"table_name": "string", "row_count": COUNT, "source_rows": COUNT}
RUN_LOG = TableSpec(
    "run_log",
    {"run_id": "string", "stage": "string", **_COUNTS, "finished_at": TIME},
    defaults={"finished_at": "localtimestamp()"},
)

# Each report, with the stored table whose rows it sums up.
REPORTS = {
    dashboard.consumption_by_neighborhood: schema.FACT_CONSUMPTION,
    dashboard.monthly_consumption: schema.FACT_CONSUMPTION,
    dashboard.faults_by_district: schema.FACT_FAULT,
    dashboard.consumption_by_tariff: schema.FACT_CONSUMPTION,
    dashboard.consumption_by_season: schema.FACT_CONSUMPTION,
    dashboard.anomaly_detail: schema.ANOMALY,
    dashboard.anomalies_by_neighborhood: schema.ANOMALY,
}


def run_stages(
    spark: SparkSession,
    source: Source,
    target: Target,
    run_id: str,
    threshold: float = DEFAULT_THRESHOLD,
    stop_after: str = "publish",
) -> None:
    """Run those of the stages load, detect and publish that a run has not finished yet."""
    warehouse = open_store(spark, target)
    stages = {
        "load": partial(_load, spark, source, warehouse),
        "detect": partial(_detect, spark, warehouse, threshold),
        "publish": partial(publish_reports, spark, warehouse),
    }
    if stop_after not in stages:
        raise ValueError(f"the stages are {', '.join(stages)}, not {stop_after!r}")
    for stage, run in stages.items():
        label = f"{run_id}.{stage}"
        if warehouse[RUN_LOG].has(label):
            log.info("run %s: %s is already finished", run_id, stage)
        else:
            counts = run().withColumns({"run_id": F.lit(run_id), "stage": F.lit(stage)})
            warehouse[RUN_LOG].append(counts, label)
            log.info("run %s: %s finished", run_id, stage)
        if stage == stop_after:
            return


def nightly_run(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    threshold: float = DEFAULT_THRESHOLD,
    run_id: str | None = None,
) -> DataFrame:
    """Load the warehouse, detect anomalies and publish the seven reports; return their sizes.

    Without a ``run_id`` it resumes the last run if that was stopped, and starts the next one
    otherwise. The job itself stops after the load and starts again from the log alone, so the path
    that recovers from a failure is the one that runs every night.
    """
    warehouse = open_store(spark, target)
    run_id = run_id or _resolve_run_id(warehouse)
    run_stages(spark, source, warehouse, run_id, threshold, stop_after="load")
    run_stages(spark, source, warehouse, run_id, threshold)
    logged = warehouse[RUN_LOG].read_written(f"{run_id}.publish")
    return logged.selectExpr("table_name as report", "row_count", "source_rows")


def publish_reports(spark: SparkSession, target: Target) -> DataFrame:
    """Store the seven dashboard reports of a loaded warehouse as ``report_<name>`` tables."""
    warehouse = open_store(spark, target)

    def publish(report: Callable[..., DataFrame], behind: TableSpec) -> dict:
        stored = warehouse.publish(
            f"report_{report.__name__}", report(spark, warehouse)
        )
        counts = (report.__name__, stored.count(), warehouse[behind].read().count())
        return dict(zip(_COUNTS, counts))

    published = run_concurrently(
        spark, *[partial(publish, *entry) for entry in REPORTS.items()]
    )
    return create_literal_df(spark, published, _COUNTS)


def _resolve_run_id(warehouse: Store) -> str:
    stages = [write.label.rpartition(".") for write in warehouse[RUN_LOG].writes()]
    if stages and stages[-1][2] != "publish":
        return stages[-1][0]
    return f"night_{len({run_id for run_id, _, _ in stages}) + 1}"


def _load(spark: SparkSession, source: Source, warehouse: Store) -> DataFrame:
    return load_warehouse(spark, source, warehouse).selectExpr(
        "table_name",
        "loaded_rows as row_count",
        "loaded_rows + rejected_rows as source_rows",
    )


def _detect(spark: SparkSession, warehouse: Store, threshold: float) -> DataFrame:
    return run_detector(spark, warehouse, threshold).selectExpr(
        "'anomaly' as table_name",
        "rows_appended as row_count",
        "facts_read as source_rows",
    )
