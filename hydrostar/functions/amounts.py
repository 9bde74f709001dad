"""Exact fixed-point arithmetic on amounts with two decimal places.

Volumes are summed as integer hundredths in a bigint. This is as exact as decimal arithmetic, is
independent of row order, and keeps aggregation on Spark's primitive fast path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hundredths(amount: str) -> Column:
    """Convert a decimal with scale 2 and up to 15 digits to integer hundredths."""
    return F.expr(f"cast(rint(cast({amount} as double) * 100) as bigint)")


def from_hundredths(hundredths: str, precision: int = 20) -> Column:
    """Convert integer hundredths to ``decimal(precision, 2)``."""
    return F.expr(
        f"cast(cast({hundredths} as decimal(19,0)) * 0.01 as decimal({precision},2))"
    )


def divide_half_up_sql(dividend: str, divisor: str) -> str:
    """Build SQL for integer division by a positive divisor, rounding ties away from zero."""
    num, den = f"({dividend})", f"({divisor})"
    return f"({num} div {den} + (2 * ({num} % {den})) div {den})"


def divide_half_even_sql(dividend: str, divisor: str) -> str:
    """Build SQL for integer division by a positive divisor, rounding ties to even."""
    num, den = f"({dividend})", f"({divisor})"
    quotient = f"({num} div {den})"
    twice_rem = f"(2 * ({num} % {den}))"
    return f"({quotient} + if(abs({twice_rem}) = {den}, {quotient} % 2, {twice_rem} div {den}))"


def rounded_mean(total: str, count: str) -> Column:
    """Compute the mean of ``count`` amounts that sum to ``total`` hundredths, rounding only once.

    Spark's decimal ``avg`` rounds to six places first, which can cause double-rounding errors.
    """
    return from_hundredths(
        divide_half_up_sql(total, f"nullif({count}, 0)"), precision=10
    )


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide without rounding, returning null if the divisor is null or zero."""
    return F.expr(f"try_divide(cast({dividend} as double), cast({divisor} as double))")
