"""Sequential ID generation that avoids single-partition windows and is stable on task retry."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostar.operators.ordering import Ordering, row_number
from hydrostar.sources.scratch import materialize

# There is one offset per staged file. At 128 MB per file, this covers 500 TB.
MAX_BROADCAST_OFFSETS = 4_000_000
# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
ROW_BITS = 33


def next_id(rows: DataFrame, column: str) -> int:
    """Return the maximum existing ID plus one, or 1 if there are no IDs."""
    return rows.selectExpr(f"coalesce(max({column}), 0) + 1").first()[0]


def number_in_order(
    rows: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    start: int = 1,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Assign sequential IDs from ``start``, ascending by ``order_by``, regardless of partitioning.

    ``sample_from`` is a cheaper DataFrame to sample, with similarly distributed sort columns.
    """
    ordering = Ordering.of(rows if sample_from is None else sample_from, (), order_by)
    numbered = ordering.scan(rows, **{id_col: row_number()})
    return numbered.withColumn(id_col, F.expr(f"{id_col} + {start - 1}"))


def count_in_task(where: str) -> Column:
    """Encode the partition ID and a gapless row index for rows matching ``where``, else null.

    The counter advances only when its branch is evaluated, so no sort is needed.
    """
    return F.when(F.expr(where), F.monotonically_increasing_id())


class StagedRows(NamedTuple):
    """Materialized rows, split into those that need an ID and those that do not."""

    chosen: DataFrame
    others: DataFrame

    def numbered(self, id_col: str, start: int = 1) -> DataFrame:
        """Assign gapless IDs from ``start`` to the ``chosen`` rows, in no particular order."""
        rows_per_file = self.chosen.groupBy("_file").count()
        offsets = rows_per_file.selectExpr(
            "_file", "sum(count) over (order by _file) - count as _offset"
        )
        if len(self.chosen.inputFiles()) <= MAX_BROADCAST_OFFSETS:
            offsets = F.broadcast(offsets)
        return (
            self.chosen.join(offsets, "_file")
            .withColumn(id_col, F.expr(f"{start} + _offset + _row_in_file"))
            .drop("_file", "_offset", "_row_in_file")
        )


def stage_for_numbering(rows: DataFrame, where: str = "true") -> StagedRows:
    """Stage the rows matching ``where`` for ID assignment without a shuffle.

    Once written, a row's index among the matching rows of its file is fixed, so its ID is that
    index plus the number of matching rows in all earlier files.
    """
    staged = materialize(rows.withColumn("_count", count_in_task(where)))
    matching = staged.filter("_count is not null").selectExpr(
        "* except (_count)",
        f"shiftright(_count, {ROW_BITS}) as _file",
        f"_count & {2**ROW_BITS - 1} as _row_in_file",
    )
    return StagedRows(matching, staged.filter("_count is null").drop("_count"))
