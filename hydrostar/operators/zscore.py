"""Z-scores with exact threshold comparison and rounding.

Floating-point means depend on row order, so a value exactly two standard deviations from the mean
would be flagged nondeterministically. Instead, each group is summarised by three integer moments:
the count ``n``, the ``total`` and the sum of ``squares`` of the column ``hundredths``. Moments
support partial aggregation before the shuffle and can be subtracted when a row is retracted.

A baseline centres the moments on the rounded mean, which keeps the numbers small:

* ``centre``: the mean, rounded half-even to an integer
* ``residual``: the sum of ``hundredths - centre``
* ``scatter``: the sum of the squares of those differences
* ``sigma``: the sample standard deviation as a double, 0 for a single-value or constant series
* ``low_limit`` and ``high_limit``: the nearest integers that are outliers, null if none can be

Testing a row therefore takes two integer comparisons. Limits and rounding are computed with
doubles, falling back to high-precision integer arithmetic only for values on a boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, divide_half_even_sql
from hydrostar.functions.labels import TURKISH, Labels
from hydrostar.operators import bitmaps
from hydrostar.operators.joins import SaltSpec, fits_broadcast, hash_lookup
from hydrostar.sources.scratch import materialize

# Standard deviations from the mean at which a reading becomes an anomaly.
DEFAULT_THRESHOLD = 2.0

MOMENT_COLUMNS = ("n", "total", "squares")
BASELINE_COLUMNS = (
    "n",
    "centre",
    "residual",
    "scatter",
    "sigma",
    "low_limit",
    "high_limit",
)

# Number of value buckets used to prefilter rows before the shuffle join with their baselines.
NUM_BUCKETS = 32

_Z_SCORE_SQL = "if(sigma > 0, (hundredths - centre - residual / n) / sigma, 0d)"


def _cast_to_decimal38(expr: str) -> str:
    return f"cast({expr} as decimal(38,0))"


def moment_terms(weight: str = "1L") -> dict[str, Column]:
    """Return a row's contribution to each moment. A weight of -1 retracts the row."""
    return {
        "n": F.expr(f"bigint({weight})"),
        "total": F.expr(f"{weight} * hundredths"),
        "squares": F.expr(
            f"{_cast_to_decimal38(f'{weight} * hundredths')} * hundredths"
        ),
    }


def sum_moments(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial moments or per-row terms by key."""
    return terms.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) as {name}") for name in MOMENT_COLUMNS]
    )


def compute_moments(
    df: DataFrame, keys: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Compute the moments of ``hundredths`` per key."""
    return sum_moments(df.withColumns(moment_terms(weight)), keys)


def add_baseline_columns(
    moments: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the baseline columns to aggregated moments. They are null where ``n`` is 0."""
    variance = "(double(scatter) - double(residual) * residual / n) / (n - 1)"
    return (
        moments.withColumn(
            "centre", F.expr(divide_half_even_sql("total", "nullif(n, 0)"))
        )
        .withColumn("residual", F.expr("total - n * centre"))
        .withColumn(
            "scatter",
            F.expr(f"squares - {_cast_to_decimal38('centre')} * (total + residual)"),
        )
        .withColumn("sigma", F.expr(f"if(n > 1, sqrt({variance}), 0d)"))
        .withColumns(
            limits(*map(str, threshold_to_fraction(threshold).as_integer_ratio()))
        )
    )


def baselines(
    df: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    weight: str = "1L",
) -> DataFrame:
    """Compute one baseline per key."""
    return add_baseline_columns(compute_moments(df, keys, weight), threshold).select(
        *keys, *BASELINE_COLUMNS
    )


def add_group_baseline(
    df: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    spread_by: str = "hundredths",
    only_suspects: bool = False,
) -> DataFrame:
    """Join each row to the baseline of its whole group, including itself and later rows.

    The baselines are materialized first so they can be broadcast if their actual size allows.
    Otherwise their counts identify the groups to salt by ``spread_by``, which must vary within a
    group. With ``only_suspects`` (single integer key only), non-outliers may be filtered out.
    """
    group_baselines = materialize(baselines(df, keys, threshold))
    if only_suspects and not fits_broadcast(group_baselines, group_baselines):
        df = suspects(df, group_baselines, *keys)
    return hash_lookup(
        df, group_baselines, keys, salt=SaltSpec(group_baselines, spread_by, weight="n")
    )


def suspects(df: DataFrame, group_baselines: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a superset of its outliers without shuffling it. Requires an integer key.

    Values are assigned to ascending buckets. Buckets strictly between those of a group's two limits
    cannot contain outliers and are broadcast as a bitmap. If it is too large, all rows are kept.
    """
    log_scale = "ln(greatest({}, 1))".format
    low, high = group_baselines.selectExpr(
        f"coalesce(percentile_approx({log_scale('centre')}, 0.02), 0d) - 1",
        f"coalesce(percentile_approx({log_scale('centre')}, 0.98), 0d) + 1",
    ).first()

    def bucket_id_sql(value: str) -> str:
        bucket = f"width_bucket({log_scale(value)}, {low}d, {high}d, {NUM_BUCKETS - 2})"
        return f"try_multiply(bigint({key}), {NUM_BUCKETS}) + {bucket}"

    bounds = group_baselines.selectExpr(
        f"{bucket_id_sql('low_limit')} as _low",
        f"{bucket_id_sql('high_limit')} as _high",
    )
    interior_ids = "if(_high - _low > 1, sequence(_low + 1, _high - 1), null)"
    inlier_buckets = bounds.selectExpr(f"explode({interior_ids}) as _cell")
    if not bitmaps.can_broadcast(inlier_buckets, "_cell"):
        return df
    bucketed = df.withColumn("_cell", F.expr(bucket_id_sql("hundredths")))
    return bitmaps.filter_by_bitmap(bucketed, inlier_buckets, "_cell", "anti").drop(
        "_cell"
    )


def mean() -> Column:
    """Return the baseline's unrounded mean, in original units."""
    return F.expr("(centre + residual / n) / 100")


def stddev() -> Column:
    """Return the baseline's unrounded sample standard deviation, in original units."""
    return F.expr("sigma / 100")


def deviation_from_mean() -> Column:
    """Return the row's signed deviation from the mean, in original units."""
    return F.expr("(hundredths - centre - residual / n) / 100")


def z_score() -> Column:
    """Return the row's unrounded z-score, or 0 for a single-value or constant series."""
    return F.expr(_Z_SCORE_SQL)


def is_outlier() -> Column:
    """Return whether the row meets or exceeds its baseline's threshold, before rounding."""
    return F.expr("(hundredths <= low_limit or hundredths >= high_limit) is true")


def direction_label(labels: Labels = TURKISH) -> Column:
    """Return the high label for rows above the mean and the low label otherwise."""
    return F.when(F.expr(f"{_Z_SCORE_SQL} > 0"), labels.high).otherwise(labels.low)


def _sign_of_polynomial(*coefficients: str) -> str:
    """Build SQL for the exact sign of a polynomial in ``n``, highest-degree coefficient first.

    Direct evaluation would overflow 38 digits for large groups. A partial result beyond 10^25
    dominates all lower-order terms, so clamping it there cannot change the sign.
    """
    acc, *remaining = coefficients
    for coefficient in remaining:
        acc = f"n * least(greatest({acc}, -{10**25}), {10**25}) + ({coefficient})"
    return f"sign({acc})"


def _without_codegen(argument: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``_k`` bound to ``argument``.

    Spark interprets the body of a lambda instead of compiling it. That keeps a long, rarely
    evaluated expression from making the generated code too large for the JVM to optimise.
    """
    return f"transform(array({argument}), _k -> {body})[0]"


def _compare_z(offset: str, numerator: str, denominator: str) -> str:
    """Build SQL for the exact sign of ``|z| - numerator / denominator``.

    With d = the integer ``offset`` from the centre and r = residual, this is the sign of
    denominator^2 (n - 1) (n d - r)^2 - numerator^2 n (n scatter - r^2).
    """
    d = _cast_to_decimal38(offset)
    r = _cast_to_decimal38("residual")
    num_sq = f"{_cast_to_decimal38(numerator)} * ({numerator})"
    denom_sq = f"{_cast_to_decimal38(denominator)} * ({denominator})"
    return _sign_of_polynomial(
        f"{denom_sq} * {d} * ((n - 1) * {d} - 2 * residual) - {num_sq} * scatter",
        f"{r} * ({denom_sq} * (2 * {d} + residual) + {num_sq} * residual)",
        f"-{denom_sq} * {r} * residual",
    )


def limits(numerator: str, denominator: str) -> dict[str, Column]:
    """Return a baseline's outlier limits for a threshold given as a ratio of SQL integers."""

    def build_limit(sign: int) -> Column:
        offset = f"({sign} * residual / n + sigma * ({numerator}) / ({denominator}))"
        meets_threshold = f"_k > {sign} * residual / n and {_compare_z(f'{sign} * _k', numerator, denominator)} >= 0"
        exact = _without_codegen(
            f"bigint(rint({offset}))", f"if({meets_threshold}, _k, _k + 1)"
        )
        is_unambiguous = f"abs({offset} - rint({offset})) > 1e-6 + 1e-13 * {offset}"
        return F.expr(
            f"if(sigma > 0, centre + {sign} * if({is_unambiguous}, ceil({offset}), {exact}), null)"
        )

    return {"low_limit": build_limit(-1), "high_limit": build_limit(1)}


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to an exact fraction using its decimal representation."""
    fraction = Fraction(str(threshold))
    if fraction <= 0 or 10_000 % fraction.denominator:
        raise ValueError(
            f"a threshold is positive and has at most four places: {threshold}"
        )
    return fraction


def may_be_outlier(threshold: float, value: str) -> Column:
    """Build a cheap prefilter on raw moments with no false negatives and few false positives."""
    scaled_variance = "(n * double(squares) * (1 - 1e-12) - double(total) * total)"
    distance = f"(abs(n * double({value}) - total) + abs(total) * 1e-12)"
    threshold_sq = float(threshold_to_fraction(threshold) ** 2) * (1 - 1e-9)
    return F.expr(
        f"{distance} * {distance} * (n - 1) >= {threshold_sq}d * n * {scaled_variance}"
    )


def _round_half_even(estimate: str, midpoint_sign: str) -> str:
    """Build SQL that rounds a non-negative estimate half-even.

    Near a tie, ``midpoint_sign`` supplies the exact sign of the true value minus ``_k / 2``.
    """
    exact = _without_codegen(
        f"2 * floor({estimate}) + 1", f"_k / 2 + {midpoint_sign} / 4"
    )
    return f"bigint(rint(if(abs({estimate} % 1 - 0.5d) > 1e-4, {estimate}, {exact})))"


def rounded_measures() -> dict[str, Column]:
    """The mean, deviation and z-score as ``decimal(10,2)``, halves to even."""
    sigma_midpoint_sign = _sign_of_polynomial(
        f"4 * scatter - {_cast_to_decimal38('_k')} * _k * (n - 1)",
        f"-4 * {_cast_to_decimal38('residual')} * residual",
    )
    abs_z = _round_half_even(
        f"(abs({_Z_SCORE_SQL}) * 100)", _compare_z("hundredths - centre", "_k", "200")
    )
    signed_z = f"if({_Z_SCORE_SQL} < 0, -1, 1) * {abs_z}"
    return {
        "subscriber_mean": from_hundredths("centre", 10),
        "subscriber_stddev": from_hundredths(
            _round_half_even("sigma", sigma_midpoint_sign), 10
        ),
        "z_score": from_hundredths(signed_z, 10),
    }
