"""Operators on intervals represented by the integer columns ``start`` and ``stop``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.functions.calendar import month_index
from hydrostar.operators.ordering import (
    Ordering,
    next_value,
    max_before,
    row_number,
    previous_non_null,
)


def merge_intervals(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Merge each group's overlapping or adjacent intervals, and count their ``members``.

    A single sweep ordered by ``start`` finds the first and last row of each merged interval,
    avoiding pairwise comparisons.
    """
    ordering = Ordering.of(df, keys, ["start", id_col])
    scanned = ordering.scan(
        df, reach=max_before("stop"), next_start=next_value("start"), place=row_number()
    )
    boundaries = scanned.selectExpr(
        *keys,
        id_col,
        "start",
        "place",
        "greatest(reach, stop) as stop",
        "(start <= reach) is not true as opens",
        "(next_start <= greatest(reach, stop)) is not true as closes",
    ).filter("opens or closes")
    paired = ordering.scan(
        boundaries,
        opened_at=previous_non_null("start"),
        opener=previous_non_null("place"),
    )
    return paired.filter("closes").selectExpr(
        *keys,
        "if(opens, start, opened_at) as start",
        "stop",
        "if(opens, 1, place - opener + 1) as members",
    )


def split_by_month(df: DataFrame, units_per_day: int) -> DataFrame:
    """Explode each interval into one row per month it spans, with ``month_index`` and ``overlap``.

    Intervals must be non-empty, exclude ``stop``, and be measured in units since 1970-01-01.
    """

    def to_month_index(time_sql: str):
        epoch_days_sql = (
            f"({time_sql} - pmod({time_sql}, {units_per_day})) div {units_per_day}"
        )
        return month_index(f"date_from_unix_date(int({epoch_days_sql}))")

    def month_start_sql(index_sql: str) -> str:
        return (
            f"bigint(unix_date(add_months(date'1970-01-01', {index_sql} - 1970 * 12)))"
        )

    months = F.explode(
        F.sequence(to_month_index("start"), to_month_index("(stop - 1)"))
    )
    overlap_sql = (
        f"least(stop, {month_start_sql('month_index + 1')} * {units_per_day})"
        f" - greatest(start, {month_start_sql('month_index')} * {units_per_day})"
    )
    return df.withColumn("month_index", months).withColumn(
        "overlap", F.expr(overlap_sql)
    )
