"""Apply monthly seasonal factors and estimate them from readings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import (
    from_hundredths,
    divide_half_even_sql,
    to_hundredths,
)
from hydrostar.functions.calendar import MONTH_FACTORS, month_factor_percent
from hydrostar.session import run_concurrently, create_literal_df
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Target, open_store

MAX_NEWTON_STEPS = 200
_COUNTS = [f"read_in_{month}" for month in range(1, 13)]
_FIT = {
    "month": "int",
    "reading_count": "bigint",
    "total": "bigint",
    "factor": "double",
}


def seasonal_scale(
    spark: SparkSession, source: Source, factors: Sequence[float] = MONTH_FACTORS
) -> DataFrame:
    """Multiply each reading's consumption by its monthly factor, using half-even rounding."""
    operand_cols = {
        "hundredths": to_hundredths("consumption"),
        "percent": month_factor_percent("read_on", factors),
    }
    return (
        open_inputs(spark, source)["reading"]
        .withColumns(operand_cols)
        .select(
            "reading_id",
            "consumption",
            from_hundredths("percent", 3).alias("factor"),
            from_hundredths(
                divide_half_even_sql("hundredths * percent", "100"), 11
            ).alias("scaled"),
        )
    )


def fit_seasonal_factors(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate monthly seasonal factors, controlling for which meters were read in each month.

    Positive consumption is modelled as meter level times monthly factor, so that fitted and
    observed totals match for every meter and month. Factors are normalized to a mean of 1 within
    each set of months connected by shared meters. Meter levels are stored as ``meter_level``.
    """
    consumption_df = (
        open_inputs(spark, source)["reading"]
        .filter("consumption > 0")
        .withColumns(
            {"month": F.month("read_on"), "used": to_hundredths("consumption")}
        )
    )
    total_agg = F.expr("sum(used) as total")
    count_aggs = [
        F.expr(f"count_if(month = {month}) as {name}")
        for month, name in enumerate(_COUNTS, 1)
    ]
    with scratch_scope(spark):
        meters_df, monthly_rows = run_concurrently(
            spark,
            partial(
                materialize,
                consumption_df.groupBy("meter_id").agg(total_agg, *count_aggs),
            ),
            consumption_df.groupBy("month")
            .agg(F.expr("count(*) as reading_count"), total_agg)
            .collect,
        )
        monthly_totals = np.zeros(12)
        monthly_totals[[row.month - 1 for row in monthly_rows]] = [
            row.total for row in monthly_rows
        ]
        factors = _solve_seasonal_factors(
            monthly_totals, partial(_compute_overlap_matrix, meters_df)
        )
        exposure_expr = " + ".join(
            f"{name} * {factor}d" for name, factor in zip(_COUNTS, factors)
        )
        levels_df = meters_df.selectExpr(
            "meter_id", f"total / ({exposure_expr}) / 100 as level"
        )
        open_store(spark, target).publish("meter_level", levels_df)
    fitted_rows = [
        {**row.asDict(), "factor": factors[row.month - 1]}
        for row in sorted(monthly_rows)
    ]
    return create_literal_df(spark, fitted_rows, _FIT).select(
        "month",
        "reading_count",
        from_hundredths("total").alias("total_consumption"),
        "factor",
    )


def _compute_overlap_matrix(meters: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Sum the volume-weighted outer products of each meter's monthly shares into a 12 x 12 matrix.

    The shares are derived from ``factors``, so the row sums are the fitted monthly totals.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((12, 12))
        for batch in batches:
            shares = np.column_stack([batch[name] for name in _COUNTS]) * factors
            shares /= shares.sum(axis=1, keepdims=True)
            partial_sum += shares.T @ (shares * batch["total"].to_numpy()[:, None])
        yield pa.record_batch({"cell": np.arange(144), "value": partial_sum.ravel()})

    grouped_cells = meters.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    ).groupBy("cell")
    overlap = np.zeros(144)
    for cell, value in grouped_cells.sum("value").collect():
        overlap[cell] = value
    return overlap.reshape(12, 12)


def _solve_seasonal_factors(
    monthly_totals: np.ndarray, compute_overlap: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Solve for the factors by Newton's method in log space, with one pass over meters per step.

    This converges in a few steps, whereas alternating between levels and factors can take thousands
    when few meters link two months. Steps are damped so that no ratio between factors changes by
    more than a factor of e, which ensures that every step improves the fit.
    """
    factors = np.ones(12)
    overlap = compute_overlap(factors)
    reachability = np.linalg.matrix_power(np.eye(12) + (overlap > 0), 12) > 0
    # Factors are identifiable only up to scale, so fix the highest-volume month of each component.
    free_mask = np.argmax(reachability * (monthly_totals + 1), axis=1) != np.arange(12)
    for _ in range(MAX_NEWTON_STEPS):
        residuals = monthly_totals - overlap.sum(axis=1)
        off_diagonal = overlap - np.diag(overlap.diagonal())
        hessian = np.diag(off_diagonal.sum(axis=1)) - off_diagonal
        step = np.zeros(12)
        step[free_mask] = np.linalg.solve(
            hessian[np.ix_(free_mask, free_mask)], residuals[free_mask]
        )
        factors *= np.exp(step / max(np.ptp(step), 1))
        if np.ptp(step) < 1e-6 or np.all(np.abs(residuals) <= monthly_totals * 1e-13):
            return factors * reachability.sum(axis=1) / (reachability @ factors)
        overlap = compute_overlap(factors)
    raise ArithmeticError(
        f"the month factors did not settle in {MAX_NEWTON_STEPS} steps"
    )
