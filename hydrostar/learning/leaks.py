"""Meter leak classifier trained on historical inspections."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.calendar import month_factor_percent
from hydrostar.learning.evaluation import (
    DEFAULT_CUTOFF,
    compute_roc_auc,
    report_quality,
    save_model,
)
from hydrostar.operators.joins import SaltSpec, lookup, union_all
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.scratch import materialize
from hydrostar.sources.store import Target, open_store

_BY_DAY = "partition by meter_id order by day"

# Features per meter and day, in log seasonally adjusted usage. A leak is a recent, sustained rise.
_SIGNALS = {
    "rise": f"use - avg(use) over ({_BY_DAY} rows between unbounded preceding and 1 preceding)",
    "over_last": f"use - lag(use, 1) over ({_BY_DAY})",
    "over_quarter": f"use - lag(use, 3) over ({_BY_DAY})",
    "over_half_year": f"use - lag(use, 6) over ({_BY_DAY})",
}
# Piecewise-linear features let the model distinguish a 100x reading error from a leak.
_KNOTS = (-0.5, 0.0, 0.3, 0.7, 1.5, 2.5)
# Training raises an error if it has not converged before this iteration limit.
MAX_FIT_STEPS = 200


def predict_leak_findings(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that each inspection on or after the cutoff finds a leak.

    Trains a logistic regression on earlier labeled inspections, using only readings dated on or
    before each inspection. If the training set is empty or has a single class, every prediction
    falls back to the Laplace-smoothed leak rate.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    dataset = materialize(
        _build_inspection_features(tables["inspection"], tables["reading"])
    )
    terms = [
        f"least(greatest(coalesce({feature}, 0), {low}d), {high}d)"
        for feature in _SIGNALS
        for low, high in zip(_KNOTS, _KNOTS[1:])
    ]
    dataset = dataset.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(terms)})"))
    )
    is_training = F.col("day") < cutoff
    train_df = (
        dataset.filter(is_training)
        .selectExpr("features", "double(is_leak) as label")
        .dropna()
    )
    n_samples, n_leaks = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if n_leaks in (0, n_samples):
        leak_rate = F.lit((n_leaks + 1) / (n_samples + 2))
        path = None
        scored = dataset.filter(~is_training).withColumn("leak_probability", leak_rate)
    else:
        model = LogisticRegression(regParam=0.01, maxIter=MAX_FIT_STEPS).fit(train_df)
        if model.summary.totalIterations >= MAX_FIT_STEPS:
            raise RuntimeError(
                f"the leak model did not converge in {MAX_FIT_STEPS} steps"
            )
        path = save_model(store, "leak_finding", model)
        scored = LogisticRegressionModel.load(path).transform(
            dataset.filter(~is_training)
        )
        scored = scored.withColumn(
            "leak_probability", vector_to_array("probability")[1]
        )
    metrics = compute_roc_auc(scored, "is_leak", "leak_probability")
    report_quality(store, "leak_finding", "area under the ROC curve", metrics, path)
    return scored.select("inspection_id", "meter_id", "is_leak", "leak_probability")


def _build_inspection_features(inspection: DataFrame, reading: DataFrame) -> DataFrame:
    """Join each inspection to its meter's latest reading features as of the inspection date.

    Both inputs are reduced to one row per meter and day to bound window partition sizes.
    """
    labels = inspection.selectExpr(
        "inspection_id",
        "meter_id",
        "inspected_on as day",
        "finding = 'leak' as is_leak",
    )
    adjusted = F.expr("greatest(double(consumption), 0) * 100") / month_factor_percent(
        "read_on"
    )
    meter_ids = inspection.select("meter_id").distinct()
    features_sql = ", ".join(f"{sql} as {name}" for name, sql in _SIGNALS.items())
    daily_features = (
        lookup(
            reading,
            meter_ids,
            "meter_id",
            "semi",
            inspection,
            SaltSpec(reading, "reading_id"),
        )
        .filter("consumption is not null")
        .groupBy("meter_id", F.expr("read_on as day"))
        .agg(F.avg(F.log1p(adjusted)).alias("use"))
        .selectExpr("meter_id", "day", f"struct({features_sql}) as signals")
    )
    as_of_features = (
        union_all([daily_features, labels.select("meter_id", "day").distinct()])
        .withColumn("is_visit", F.isnull("signals"))
        .withColumn(
            "signals", F.expr(f"last(signals, true) over ({_BY_DAY}, is_visit)")
        )
        .filter("is_visit")
        .select("meter_id", "day", "signals.*")
    )
    return lookup(labels, as_of_features, ["meter_id", "day"])
