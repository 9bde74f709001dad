"""Consumption models: monthly district forecasts and per-reading estimates."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths
from hydrostar.functions.calendar import month_index, month_index_of, year_month
from hydrostar.learning.evaluation import DEFAULT_CUTOFF, report_quality
from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.plans.star import open_star
from hydrostar.session import create_literal_df
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import ID, TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Store, Target, open_store

# The city curve and district levels are fitted on all months. Weights decay with these half-lives
# (in months) and are also halved when a month's relative residual equals the tolerance.
CURVE_HALF_LIFE = 24
LEVEL_HALF_LIFE = 6
CURVE_TOLERANCE = 0.05
LEVEL_TOLERANCE = 0.1
# Ridge penalty: shrinks trend and seasonality to zero when history is too short to separate them.
CURVE_RIDGE = 0.02
# In log space: the clipping threshold for a meter's monthly residuals, and the prior strength that
# shrinks meters with little history towards the citywide seasonal amplitude.
LARGEST_PULL = 0.7
SWING_PRIOR = 0.1

METER_MODEL = TableSpec(
    "expected_use_by_meter",
    {"meter_id": ID, "level": "double", "swing": "double", "meter_mean": "double"},
)
MONTH_MODEL = TableSpec(
    "expected_use_by_month",
    {
        "month": "int",
        "season": "double",
        "usual_level": "double",
        "overall_mean": "double",
    },
)


def forecast_district_demand(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = DEFAULT_CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Forecast each district's consumption from the cutoff month onward, alongside actuals.

    Trend and seasonality are fitted citywide, where bad readings have the least influence. Each
    district's forecast is its typical share of that curve. Both fits use all earlier months,
    weighted by recency. The stored metrics use the district's trailing 12-month mean as a baseline.
    """
    store = open_store(spark, target)
    start = month_index_of(cutoff)
    totals = open_star(spark, source).totals("district", "month_index")
    with scratch_scope(spark):
        monthly_totals = materialize(totals.select("district", "month_index", "total"))
        history = monthly_totals.filter(f"month_index < {start}")
        city_curve = _fit_city_curve(history, start)
        forecasts = (
            _fit_district_levels(history, start, city_curve)
            .selectExpr(
                "*", f"explode(sequence({start}, {start + months - 1})) as month_index"
            )
            .join(monthly_totals, ["district", "month_index"], "left")
            .select(
                "district",
                year_month(),
                (F.expr("greatest(level, 0) / 100") * city_curve).alias("forecast"),
                from_hundredths("coalesce(total, 0)").alias("actual"),
                "flat",
            )
        )
        published = store.publish("demand_forecast", forecasts)
    metrics = published.selectExpr(
        "count(*) as scored_rows",
        "sum(abs(forecast - actual)) as model",
        "sum(abs(flat - actual)) as baseline",
    )
    report_quality(store, "demand_forecast", "summed absolute error", metrics)
    return published.drop("flat")


def _fit_district_levels(
    history: DataFrame, start: int, city_curve: Column
) -> DataFrame:
    """Fit each district's ``level`` against the city curve, plus a ``flat`` trailing 12-month mean.

    Missing months after a district's first observed month are filled with 0.
    """
    recency = f"pow(0.5, ({start - 1} - month_index) / {LEVEL_HALF_LIFE})"
    weighted_median = (
        "percentile(share, 0.5, ceil(recency * 1e6)) over (partition by district)"
    )
    scaled_residual = (
        f"coalesce(try_divide(share - middle, {LEVEL_TOLERANCE}d * middle), 0)"
    )
    return (
        history.groupBy("district")
        .agg(F.expr(f"explode(sequence(min(month_index), {start - 1})) as month_index"))
        .join(history, ["district", "month_index"], "left")
        .fillna(0, "total")
        .withColumns(
            {"share": F.try_divide("total", city_curve), "recency": F.expr(recency)}
        )
        .withColumn("middle", F.expr(weighted_median))
        .withColumn("weight", F.expr(f"recency / (1 + pow({scaled_residual}, 2))"))
        .groupBy("district")
        .agg(
            F.expr("try_divide(sum(weight * share), sum(weight)) as level"),
            F.expr(
                f"sum(if(month_index >= {start - 12}, total, 0)) / 100 / 12 as flat"
            ),
        )
    )


def _fit_city_curve(history: DataFrame, start: int) -> Column:
    """Return trend times seasonality by ``month_index``, positive and near 1 around ``start``.

    Fits a robust linear trend with twelve month effects to the log of the citywide monthly totals,
    using iteratively reweighted least squares.
    """
    totals = (
        history.groupBy("month_index")
        .agg(F.sum("total").alias("total"))
        .filter("total > 0")
    )
    months, volumes = np.array(sorted(totals.collect()), np.int64).reshape(-1, 2).T
    if not len(months):
        return F.lit(1.0)
    log_volumes = np.log(volumes)
    recency = 0.5 ** ((months[-1] - months) / CURVE_HALF_LIFE)
    design = np.column_stack(
        (np.ones(len(months)), (months - start) / 12, np.eye(12)[months % 12])
    )
    ridge = np.diag([0, *[CURVE_RIDGE] * 13])
    weights = recency
    coefs = np.zeros(14)
    max_delta = np.inf
    while max_delta > 1e-8:
        weighted_design = design.T * weights
        new_coefs = np.linalg.solve(
            weighted_design @ design + ridge, weighted_design @ log_volumes
        )
        coefs, max_delta = new_coefs, np.abs(new_coefs - coefs).max()
        weights = recency / np.sqrt(
            1 + 3 * ((log_volumes - design @ coefs) / CURVE_TOLERANCE) ** 2
        )
    season = F.lit(coefs[2:].tolist())[F.expr("month_index % 12")]
    return F.exp(F.expr(f"{coefs[1]}d * (month_index - {start}) / 12") + season)


def estimate_reading_consumption(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate consumption for each reading on or after the cutoff from its meter's history.

    The stored metrics compare mean absolute error against a per-meter mean baseline.
    """
    reading = open_inputs(spark, source)["reading"]
    store = open_store(spark, target)
    is_training = F.col("read_on") < cutoff
    fit_expected_consumption(reading.filter(is_training), store)
    scored = score_expected_consumption(reading.filter(~is_training), store)
    metrics = scored.selectExpr(
        "count(consumption) as scored_rows",
        "avg(abs(expected_consumption - consumption)) as model",
        "avg(abs(coalesce(meter_mean, overall_mean) - consumption)) as baseline",
    )
    report_quality(store, "expected_use", "mean absolute error", metrics)
    return scored.select(
        "reading_id", "meter_id", "read_on", "consumption", "expected_consumption"
    )


def fit_expected_consumption(reading: DataFrame, store: Store) -> None:
    """Fit and store the model ``log(1 + consumption) = level + swing * season``.

    Seasonal effects are citywide. Each meter has its own level and seasonal amplitude (``swing``),
    which is negative if usage peaks in winter. Levels are medians, so they are robust to outliers.
    Readings are first aggregated to one row per meter and month to bound window partition sizes.
    """
    with scratch_scope(store.spark):
        meter_months = materialize(
            reading.filter("consumption is not null")
            .groupBy("meter_id", month_index("read_on").alias("month_index"))
            .agg(
                F.expr("count(*) as n"),
                F.expr("sum(double(consumption)) as total"),
                F.expr("avg(log1p(greatest(double(consumption), 0))) as use"),
            )
        )
        seasonality = _fit_monthly_seasonality(meter_months)
        season = F.lit([row["season"] for row in seasonality])[
            F.expr("month_index % 12")
        ]
        clipped_residual = (
            f"greatest(least(use - season - level, {LARGEST_PULL}d), -{LARGEST_PULL}d)"
        )
        slope = f"covar_pop({clipped_residual}, season) / (var_pop(season) + {SWING_PRIOR}d / count(*))"
        meter_params = (
            meter_months.withColumn("season", season)
            .withColumn(
                "level", F.expr("median(use - season) over (partition by meter_id)")
            )
            .groupBy("meter_id", "level")
            .agg(
                F.expr(f"1 + {slope} as swing"),
                F.expr("avg(season) as seasons_seen"),
                F.expr("sum(total) / sum(n) as meter_mean"),
            )
            .withColumn("level", F.expr("level - (swing - 1) * seasons_seen"))
        )
        store[METER_MODEL].replace(meter_params)
        store[MONTH_MODEL].replace(
            create_literal_df(store.spark, seasonality, MONTH_MODEL.columns)
        )


def _fit_monthly_seasonality(meter_months: DataFrame) -> list[dict]:
    """Compute each calendar month's mean log usage across meters, relative to the overall mean."""
    sums = np.zeros((12, 4))
    agg_exprs = ("sum(use)", "count(*)", "sum(total)", "sum(n)")
    by_month = meter_months.groupBy(F.expr("month_index % 12")).agg(
        *map(F.expr, agg_exprs)
    )
    for month, *values in by_month.collect():
        sums[month] = values
    log_sums, row_counts, totals, n_readings = sums.T
    log_mean = log_sums.sum() / max(row_counts.sum(), 1)
    stats = {
        "usual_level": log_mean,
        "overall_mean": totals.sum() / max(n_readings.sum(), 1),
    }
    effects = (log_sums - row_counts * log_mean) / np.maximum(row_counts, 1)
    return [
        {"month": month, "season": effect, **stats}
        for month, effect in enumerate(effects, 1)
    ]


def score_expected_consumption(reading: DataFrame, store: Store) -> DataFrame:
    """Add ``expected_consumption`` from the stored model. Unseen meters use the citywide level."""
    with_month = reading.withColumn("month", F.month("read_on"))
    with_season = lookup(with_month, store[MONTH_MODEL].read(), "month")
    expected = (
        "greatest(expm1(coalesce(level + swing * season, usual_level + season)), 0)"
    )
    salt = SaltSpec(reading, "reading_id")
    with_params = lookup(
        with_season, store[METER_MODEL].read(), "meter_id", "left", salt=salt
    )
    return with_params.withColumn("expected_consumption", F.expr(expected))
