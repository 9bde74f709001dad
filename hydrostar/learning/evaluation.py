"""Model persistence and evaluation metrics."""

from __future__ import annotations

from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.operators.ordering import Ordering, running_sum
from hydrostar.sources.scratch import materialize
from hydrostar.sources.store import Store

# Train/test split date: models are trained on earlier data and evaluated on the rest.
DEFAULT_CUTOFF = date(2024, 7, 1)


def save_model(store: Store, name: str, model: MLWritable) -> str:
    """Save a new model version, keeping earlier versions, and return its path."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    path = f"{store.path}/models/{name}/{version}"
    model.save(path)
    return path


def report_quality(
    store: Store,
    name: str,
    metric_name: str,
    metrics: DataFrame,
    model_path: str | None = None,
) -> None:
    """Publish a row of ``scored_rows``, ``model`` and ``baseline`` values to ``<name>_quality``."""
    report = metrics.select(
        F.lit(metric_name).alias("metric"),
        F.expr("bigint(scored_rows) as scored_rows"),
        F.expr("double(model) as model"),
        F.expr("double(baseline) as baseline"),
        F.lit(model_path).cast("string").alias("model_path"),
    )
    store.publish(f"{name}_quality", report)


def compute_roc_auc(df: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Compute the area under the ROC curve, alongside the random-classifier baseline of 0.5."""
    # Two 60-bit sort keys represent any probability above 1e-20 losslessly, so the order is exact.
    scaled = f"{probability_col} * {2**60}d"
    sort_keys = f"floor({scaled}) as high", f"floor({scaled} % 1 * {2**60}d) as low"
    counts = materialize(
        df.filter(f"{label_col} is not null")
        .groupBy(*map(F.expr, sort_keys))
        .agg(
            F.expr(f"count_if({label_col}) as hits"),
            F.expr(f"count_if(not {label_col}) as misses"),
        )
    )
    cumulative = Ordering.of(counts, (), ("high", "low")).scan(
        counts, so_far=running_sum("misses")
    )
    ranked = cumulative.withColumn("beaten", F.expr("so_far - misses / 2"))
    return ranked.selectExpr(
        "coalesce(sum(hits + misses), 0) as scored_rows",
        "try_divide(sum(hits * beaten), double(sum(hits)) * sum(misses)) as model",
        "0.5 as baseline",
    )
