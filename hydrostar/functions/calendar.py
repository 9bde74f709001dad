"""Calendar attributes and timestamp arithmetic that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrostar.functions.amounts import from_hundredths, divide_half_up_sql
from hydrostar.functions.labels import TURKISH, Labels

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

# Seasonal water demand factors relative to a baseline of 1.0, starting with January.
MONTH_FACTORS = (0.8, 0.8, 0.9, 1.0, 1.1, 1.4, 1.6, 1.5, 1.2, 1.0, 0.9, 0.85)


def month_index(day: str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.expr(f"year({day}) * 12 + month({day}) - 1")


def month_index_of(day: date) -> int:
    """Return the ``month_index`` of a Python date."""
    return day.year * 12 + day.month - 1


def year_month(index: str = "month_index") -> Column:
    """Format a month index as yyyy-mm."""
    year = F.expr(f"{index} div 12")
    month = F.expr(f"{index} % 12 + 1")
    return F.format_string("%04d-%02d", year, month).alias("year_month")


def season_index(day: str) -> Column:
    """Return the season index, from 0 (December to February) to 3 (September to November)."""
    return F.expr(f"cast(month({day}) % 12 div 3 as int)")


def season_name(index: Column, labels: Labels = TURKISH) -> Column:
    """Return the label for a season index."""
    return F.lit(list(labels.seasons))[index].alias("season")


def calendar_columns(day: str, labels: Labels = TURKISH) -> dict[str, Column]:
    """Build the attribute columns of the date dimension."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "month_name": F.element_at(F.lit(list(labels.months)), F.month(day)),
        "quarter": F.quarter(day),
        "season": season_name(season_index(day), labels),
    }


def month_factor_percent(day: str, factors: Sequence[float] = MONTH_FACTORS) -> Column:
    """Return the seasonal factor for a date's month as an integer percentage."""
    percents = [Decimal(str(factor)) * 100 for factor in factors]
    if len(percents) != 12 or any(not 0 < p < 1000 or p % 1 for p in percents):
        raise ValueError(
            "expected twelve factors from 0.01 to 9.99 with at most two places"
        )
    percents_sql = ", ".join(str(int(percent)) for percent in percents)
    return F.expr(f"element_at(array({percents_sql}), month({day}))")


def to_micros(timestamp: str) -> Column:
    """Convert a timezone-naive timestamp to microseconds since the Unix epoch.

    ``timestampdiff`` and ``unix_micros`` use the session time zone and shift timestamps that fall
    in a daylight-saving gap. Subtracting two ``timestamp_ntz`` values avoids this.
    """
    seconds = f"cast(cast({timestamp} as timestamp_ntz) - {_EPOCH} as decimal(18,6))"
    return F.expr(f"cast({seconds} * 1000000 as bigint)")


def from_micros(micros: str) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. This is the inverse of ``to_micros``."""
    return F.expr(f"{_EPOCH} + interval '0.000001' second * ({micros})")


def duration_hours(start: str, end: str) -> Column:
    """Hours from ``start`` to ``end`` as ``decimal(10,2)``, halves away from zero."""
    micros = f"cast(cast({end} - {start} as decimal(18,6)) * 1000000 as bigint)"
    return from_hundredths(
        divide_half_up_sql(micros, str(MICROS_PER_HOUR // 100)), precision=10
    )
