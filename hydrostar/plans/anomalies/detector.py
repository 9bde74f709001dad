"""Z-score anomaly detection against each subscriber's all-time consumption baseline.

The baseline covers every meter of the subscriber and includes the scored reading and later ones.
The threshold is applied before rounding. A series of five readings or fewer can never reach two
standard deviations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.labels import TURKISH, Labels
from hydrostar.operators.keys import StagedRows, next_id, stage_for_numbering
from hydrostar.operators.zscore import DEFAULT_THRESHOLD
from hydrostar.plans.star import LiveStar, Star, StoredStar, open_star, run_label
from hydrostar.plans.transform import get_event_dates, flag_anomalies
from hydrostar.plans.warehouse.load import CONSUMPTION, load_facts, store_dates
from hydrostar.session import run_concurrently
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import ANOMALY, DETECTOR_RUN, DIM_DATE, FACT_CONSUMPTION
from hydrostar.sources.scratch import scratch_scope
from hydrostar.sources.store import Store, Target, open_store

# Columns computed by the detector; the anomaly table adds a surrogate key and a timestamp.
RECORD_COLUMNS = [
    name for name in ANOMALY.columns if name not in ("anomaly_id", "detected_at")
]


def run_detector(
    spark: SparkSession,
    target: Target,
    threshold: float = DEFAULT_THRESHOLD,
    run_number: int | None = None,
    detected_at: datetime | None = None,
    labels: Labels = TURKISH,
) -> DataFrame:
    """Score the facts of a loaded warehouse, write the anomalies, and return the run's metrics.

    Without a ``run_number`` the anomaly table is overwritten. With one, anomalies are appended
    with new ids, and rerunning a completed run number is a no-op.
    """
    warehouse = open_store(spark, target)
    if not warehouse[FACT_CONSUMPTION].exists():
        raise FileNotFoundError(
            f"no consumption fact has been loaded in {warehouse.path}"
        )
    star = StoredStar(warehouse.read)
    _run(star, warehouse, {run_number: threshold}, detected_at, labels)
    return warehouse[DETECTOR_RUN].read_written(run_label(run_number))


def _run(
    star: Star,
    warehouse: Store,
    runs: Mapping[int | None, float],
    detected_at: datetime | None = None,
    labels: Labels = TURKISH,
) -> None:
    """Execute the pending ``runs`` (run number to threshold), scoring each threshold once."""
    is_completed = warehouse[DETECTOR_RUN].has
    pending = {
        run: runs[run]
        for run in runs
        if run is None or not is_completed(run_label(run))
    }

    def stage_anomalies(
        threshold: float, scored: DataFrame
    ) -> tuple[float, StagedRows]:
        records = flag_anomalies(scored, labels).select(RECORD_COLUMNS)
        if detected_at:
            records = records.withColumn("detected_at", F.lit(detected_at.isoformat()))
        return threshold, stage_for_numbering(records)

    with scratch_scope(warehouse.spark):
        scoring_tasks = [
            partial(
                stage_anomalies,
                threshold,
                star.suspects(*RECORD_COLUMNS, threshold=threshold),
            )
            for threshold in set(pending.values())
        ]
        staged_by_threshold = dict(run_concurrently(warehouse.spark, *scoring_tasks))
        for run_number, threshold in pending.items():
            _store_run(
                star, warehouse, run_number, threshold, staged_by_threshold[threshold]
            )


def _store_run(
    star: Star,
    warehouse: Store,
    run_number: int | None,
    threshold: float,
    staged: StagedRows,
) -> None:
    anomaly_table = warehouse[ANOMALY]
    run_table = warehouse[DETECTOR_RUN]
    overwrite = run_number is None
    label = run_label(run_number)
    if overwrite:
        anomaly_table.replace(staged.numbered("anomaly_id"), label)
    else:
        first_id = next_id(anomaly_table.read(), "anomaly_id")
        anomaly_table.append_if_any(staged.numbered("anomaly_id", first_id), label)
    metrics = anomaly_table.read_written(label).selectExpr(
        "count(*) as rows_appended",
        "min(anomaly_id) as first_anomaly_id",
        "max(anomaly_id) as last_anomaly_id",
    )
    run_metadata = {
        "run_number": F.lit(run_number),
        "threshold": F.lit(threshold),
        "facts_read": star.subscriber_totals()
        .selectExpr("coalesce(sum(n), 0)")
        .scalar(),
    }
    (run_table.replace if overwrite else run_table.append)(
        metrics.withColumns(run_metadata), label
    )


def detect_anomalies(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    threshold: float = DEFAULT_THRESHOLD,
    detected_at: datetime | None = None,
) -> DataFrame:
    """Load the consumption fact table, run the detector on it, and return the stored anomalies."""
    warehouse = open_store(spark, target)
    load_facts(
        open_inputs(spark, source), warehouse, [CONSUMPTION], replacing=[ANOMALY]
    )
    run_detector(spark, warehouse, threshold, detected_at=detected_at)
    return warehouse[ANOMALY].read()


def append_anomaly_runs(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    thresholds: Sequence[int] = (2, 2, 3),
) -> DataFrame:
    """Load the fact table, append one numbered run per threshold, and return the run metrics."""
    warehouse = open_store(spark, target)
    load_facts(open_inputs(spark, source), warehouse, [CONSUMPTION])
    _run(StoredStar(warehouse.read), warehouse, dict(enumerate(thresholds, start=1)))
    runs = (
        warehouse[DETECTOR_RUN]
        .read()
        .filter(F.col("run_number").between(1, len(thresholds)))
    )
    return runs.withColumn("threshold", F.expr("int(threshold)"))


def append_anomalies_if_any(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    threshold: float = DEFAULT_THRESHOLD,
    run_number: int = 1,
) -> DataFrame:
    """Append anomalies from the operational tables to the anomaly history, without loading facts.

    Date keys come from the target's date dimension, which is extended first. A run that finds no
    anomalies writes no anomaly file. Returns all records in the history.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    store_dates(store, get_event_dates(tables["reading"], tables["fault"]))
    _run(
        LiveStar(tables, dim_date=store.read(DIM_DATE)), store, {run_number: threshold}
    )
    return store[ANOMALY].read().select(RECORD_COLUMNS)


def top_anomalies(
    spark: SparkSession, source: Source, count: int = 5, run_number: int | None = None
) -> DataFrame:
    """Return the top ``count`` anomalies, ranked by absolute rounded z-score.

    For a warehouse source, reads run ``run_number``, defaulting to the latest completed run.
    """
    star = open_star(spark, source, run_number)
    anomalies = star.anomalies(*RECORD_COLUMNS).select(RECORD_COLUMNS)
    top_n = anomalies.orderBy(F.abs("z_score").desc(), "reading_id").limit(count)
    return top_n.selectExpr(
        "row_number() over (order by abs(z_score) desc, reading_id) as position", "*"
    )
