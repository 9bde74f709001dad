"""Window functions for skewed data, where one group may hold much of the table.

A standard window processes each group in one task. An ``Ordering`` samples the rows,
range-partitions each oversized group into blocks, and evaluates the window per block. State carried
between blocks (a running sum, the previous value) comes from one summary row per block. The range
boundaries only affect load balancing: results are exact for any sample. Since the boundaries are
literals in the plan, a retried task sees the same blocks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.session import get_group_row_limit, get_shuffle_partitions

MIN_BLOCKS = 64
SAMPLES_PER_BLOCK = 20

_CUMULATIVE_FRAME = "rows between unbounded preceding and current row"
_PRECEDING_FRAME = "rows between unbounded preceding and 1 preceding"
_UNBOUNDED_FRAME = "rows between unbounded preceding and unbounded following"


class WindowMeasure(NamedTuple):
    """A window calculation on a SQL expression, defined by templates for its three steps.

    ``window`` runs over the rows of a block and, unless ``carry`` overrides it, over the blocks of
    a group too. ``summary`` aggregates a block to one value. ``combine`` merges the within-block
    and cross-block results.
    """

    value: str
    window: str
    summary: str
    combine: str
    carry: str | None = None


def running_sum(value: str) -> WindowMeasure:
    """Return the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        value,
        window=f"sum({{value}}) over ({{over}} {_CUMULATIVE_FRAME})",
        summary="sum({value})",
        carry=f"sum({{value}}) over ({{over}} {_PRECEDING_FRAME})",
        combine="{local} + coalesce({carried}, 0)",
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum("1L")


def group_sum(value: str) -> WindowMeasure:
    """Return the sum over the whole group."""
    window = f"sum({{value}}) over ({{over}} {_UNBOUNDED_FRAME})"
    return WindowMeasure(value, window, "sum({value})", "coalesce({carried}, {local})")


def max_before(value: str) -> WindowMeasure:
    """Return the maximum value over the preceding rows."""
    window = f"max({{value}}) over ({{over}} {_PRECEDING_FRAME})"
    return WindowMeasure(value, window, "max({value})", "greatest({local}, {carried})")


def previous_non_null(value: str) -> WindowMeasure:
    """Return the last non-null value before the current row."""
    window = f"last({{value}}, true) over ({{over}} {_PRECEDING_FRAME})"
    summary = "max_by({value}, if({value} is null, null, {order}))"
    return WindowMeasure(value, window, summary, "coalesce({local}, {carried})")


def next_value(value: str) -> WindowMeasure:
    """Return the next row's value, or null on the group's last row. Values must be non-null."""
    window = "lead({value}) over ({over})"
    return WindowMeasure(
        value, window, "min_by({value}, {order})", "coalesce({local}, {carried})"
    )


def first(value: str) -> WindowMeasure:
    """Return the value in the group's first row, which must be non-null."""
    window = f"first({{value}}) over ({{over}} {_CUMULATIVE_FRAME})"
    return WindowMeasure(
        value, window, "min_by({value}, {order})", "coalesce({carried}, {local})"
    )


def _window_spec_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = (
        f"partition by {', '.join(partition_by)} " if partition_by else ""
    )
    return f"{partition_clause}order by {', '.join(order_by)}"


def _range_keys_sql(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Build SQL for the bigint range partitioning keys: the group hash, then the sort columns."""
    dtypes = dict(rows.dtypes)
    sort_exprs = [
        f"unix_date({name})" if dtypes[name] == "date" else name for name in order_by
    ]
    group_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
    return [group_hash, *[f"bigint({expr})" for expr in sort_exprs]]


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys``, sorted by ``order`` and split at the boundaries ``cuts``.

    The sort is ascending, on non-null integer or date columns. Tied rows stay in one block, so
    ``order`` should end with a unique ID.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Ordering:
        """Choose range boundaries from a sample whose size depends on the cluster, not the data.

        ``rows`` is read twice, so pass a plain scan. The ordering can be reused for DataFrames
        filtered or aggregated from it. Without keys, the whole table is one group and always split.
        """
        spark = rows.sparkSession
        num_blocks = max(4 * get_shuffle_partitions(spark), MIN_BLOCKS)
        row_count = rows.count()
        rows_per_block = max(
            row_count / num_blocks, get_group_row_limit(spark) if keys else 1
        )
        if row_count <= rows_per_block:
            return cls(tuple(keys), tuple(order_by))
        fraction = min(SAMPLES_PER_BLOCK / rows_per_block, 1.0)
        sample = rows.sample(fraction, seed=0).selectExpr(
            *_range_keys_sql(rows, keys, order_by)
        )
        stride = round(rows_per_block * fraction)
        boundaries = []
        for _, points in groupby(
            sorted(map(tuple, sample.collect())), key=lambda point: point[0]
        ):
            boundaries += list(points)[stride::stride]
        return cls(tuple(keys), tuple(order_by), tuple(boundaries))

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure, with a single shuffle of ``rows``."""
        with_blocks = self._with_blocks(rows)
        window_spec = _window_spec_sql([*self.keys, "_block"], self.order)
        window_exprs = [
            f"{measure.window.format(value=f'({measure.value})', over=window_spec)} as {name}"
            for name, measure in measures.items()
        ]
        windowed = with_blocks.selectExpr("*", *window_exprs)
        if not self.cuts:
            return windowed.drop("_block")
        join_conditions = [f"{key} <=> _of_{key}" for key in ("_block", *self.keys)]
        combine_exprs = [
            f"{measure.combine.format(local=name, carried=f'_carried_{name}')} as {name}"
            for name, measure in measures.items()
        ]
        # A boundary adds at most two blocks, so this broadcasts a few rows per shuffle partition.
        carries = F.broadcast(self._carries(with_blocks, measures))
        return windowed.join(
            carries, F.expr(" and ".join(join_conditions)), "left"
        ).selectExpr(*rows.columns, *combine_exprs)

    def runs(self, rows: DataFrame, value_col: str) -> DataFrame:
        """Find maximal runs of two or more consecutive rows with the same non-null ``value_col``.

        Returns the keys, the value, the sort columns of the ``first`` and ``last`` row as structs,
        the run's ``length``, and an ``ends_group`` flag.
        """
        partial_runs = self._run_pieces(rows, value_col)
        if not self.cuts:
            complete_runs = partial_runs.withColumnRenamed("_closes", "ends_group")
        else:
            complete_runs = self._stitch(partial_runs, value_col)
        return complete_runs.filter("length > 1").select(
            *self.keys, value_col, "first", "last", "length", "ends_group"
        )

    def _is_cut(self, rows: DataFrame) -> str:
        group_hash = _range_keys_sql(rows, self.keys, ())[0]
        return f"{group_hash} in ({', '.join(sorted({f'{boundary[0]}L' for boundary in self.cuts}))})"

    def _with_blocks(self, rows: DataFrame) -> DataFrame:
        """Add ``_block``: the number of boundaries at or before the row, or 0 in unsplit groups."""
        if not self.cuts:
            return rows.withColumn("_block", F.lit(0))
        range_keys = _range_keys_sql(rows, self.keys, self.order)
        key_exprs = [f"{sql} as _at{i}" for i, sql in enumerate(range_keys)]
        df = rows.selectExpr(
            "*", *key_exprs, f"{self._is_cut(rows)} as _cut", "0 as _node0"
        )
        depth = len(self.cuts).bit_length()
        padded = [*self.cuts, *[self.cuts[-1]] * (2**depth - 1 - len(self.cuts))]
        # Binary search in generated code. Each level is a single-row explode, because Spark would
        # collapse a chain of plain projections into one expression of exponential size.
        for level in range(depth):
            node = f"_node{level}"
            stride = 2 ** (depth - level)
            at_or_after = "true"
            for i, key_values in reversed(
                list(enumerate(zip(*padded[stride // 2 - 1 :: stride])))
            ):
                boundary = (
                    f"from_json('{json.dumps(key_values)}', 'array<bigint>')[{node}]"
                )
                at_or_after = (
                    f"if(_at{i} = {boundary}, {at_or_after}, _at{i} > {boundary})"
                )
            child = f"2 * {node} + if(_cut and {at_or_after}, 1, 0)"
            df = df.selectExpr("*", f"explode(array({child})) as _node{level + 1}")
        return df.selectExpr(*rows.columns, f"_node{depth} as _block")

    def _carries(
        self, with_blocks: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the other blocks' contribution to each measure, per block of a split group."""
        sort_key = f"struct({', '.join(self.order)})"
        window_spec = _window_spec_sql(self.keys, ["_block"])
        summary_exprs, carry_exprs = [], []
        for name, measure in measures.items():
            summary = measure.summary.format(value=f"({measure.value})", order=sort_key)
            summary_exprs.append(F.expr(f"{summary} as {name}"))
            carry = (measure.carry or measure.window).format(
                value=name, over=window_spec
            )
            carry_exprs.append(f"{carry} as _carried_{name}")
        summaries = (
            with_blocks.filter(self._is_cut(with_blocks))
            .groupBy("_block", *self.keys)
            .agg(*summary_exprs)
        )
        key_exprs = [f"{key} as _of_{key}" for key in ("_block", *self.keys)]
        return summaries.selectExpr(*key_exprs, *carry_exprs)

    def _run_pieces(self, rows: DataFrame, value_col: str) -> DataFrame:
        """Find the runs within each block, keeping single-row runs only at block edges."""
        window_spec = _window_spec_sql([*self.keys, "_block"], self.order)
        flagged = self._with_blocks(
            rows.select(*self.keys, *self.order, value_col)
        ).selectExpr(
            "*",
            f"row_number() over ({window_spec}) as _row",
            f"lag({value_col}) over ({window_spec}) = {value_col} as _repeats",
            f"lead({value_col}) over ({window_spec}) = {value_col} as _goes_on",
        )
        endpoints = flagged.filter("(_repeats != _goes_on) is not false").selectExpr(
            "*", f"struct({', '.join(self.order)}) as last"
        )
        paired = endpoints.selectExpr(
            "*",
            f"if(_repeats, lag(last) over ({window_spec}), last) as first",
            f"if(_repeats, lag(_row) over ({window_spec}), _row) as _first_row",
        )
        return paired.filter("_goes_on is not true").selectExpr(
            *self.keys,
            value_col,
            "first",
            "last",
            "_block",
            "_row",
            "bigint(_row - _first_row + 1) as length",
            "_first_row = 1 as _opens",
            "_goes_on is null as _closes",
        )

    def _stitch(self, partial_runs: DataFrame, value_col: str) -> DataFrame:
        """Merge runs that span block boundaries. Only runs at block edges leave their block."""
        partitioned = partial_runs.withColumn(
            "_lane", F.expr("if(_opens or _closes, -1, _block)")
        )
        window_spec = _window_spec_sql([*self.keys, "_lane"], ["_block", "_row"])
        flagged = partitioned.selectExpr(
            "*",
            f"_opens and lag({value_col}) over ({window_spec}) <=> {value_col} as _continues",
            f"_closes and lead(_row) over ({window_spec}) is null as ends_group",
        )
        run_id = F.expr(
            f"count_if(not _continues) over ({window_spec} {_CUMULATIVE_FRAME})"
        )
        return (
            flagged.withColumn("_run", run_id)
            .groupBy(*self.keys, "_lane", "_run", value_col)
            .agg(
                F.expr("min(first) as first"),
                F.expr("max(last) as last"),
                F.expr("sum(length) as length"),
                F.expr("max(ends_group) as ends_group"),
            )
        )
