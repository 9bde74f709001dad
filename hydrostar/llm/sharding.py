"""Shard documents by Hilbert curve clustering on their metadata.

Each dimension is quantised at its exact quantiles, rows are sorted by the Hilbert index of their
cell, and the sorted rows are split into ranges of equal weight. Cells that are close on the curve
are close in every dimension, so each shard has a small bounding box and a filter on any dimension
can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hydrostar.llm.corpus import hash_join_on_doc_id, pack_row_struct, write_and_reload
from hydrostar.llm.expressions import literal_array, rank_among
from hydrostar.session import get_shuffle_partitions


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell, given one row of coordinates per dimension.

    Based on Skilling, "Programming the Hilbert curve", AIP Conference Proceedings 707, 2004.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_bits)
            axis ^= swap_bits
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it one bit at a time.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: str | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add zero-based ``curve_index``, ``shard`` and ``slot`` (contiguous within a shard) columns.

    Shard sizes differ by at most one row. If ``weight`` names a size column, each shard is instead
    within one row's weight of an equal share. ``ties`` lists the tie-breaker columns within a cell,
    so even a heavily skewed cell is split. All columns of ``df`` are shuffled, so omit the text and
    let ``write_shards`` join it back.

    Nulls sort first in every dimension, and weights that are null or below 1 count as 1. Duplicate
    rows each get their own slot. Existing columns with the three output names are overwritten. With
    fewer rows than shards, some shards are empty. Empty input returns no rows.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError("needs at least one shard, and a curve index of 1 to 63 bits")
    numeric_flags = [
        isinstance(df.schema[name].dataType, NumericType) for name in dimensions
    ]
    dtypes = ["double" if is_numeric else "string" for is_numeric in numeric_flags]
    row_weight = F.greatest(F.col(weight), F.lit(1)) if weight else F.lit(1)
    table = write_and_reload(
        df.select(F.struct("*").alias("row"), row_weight.cast("bigint").alias("weight"))
    )
    columns = [
        F.col("row")[name].cast(dtype) for name, dtype in zip(dimensions, dtypes)
    ]
    boundaries = _quantiles(table, columns, dtypes, 2**bits)

    @F.arrow_udf("bigint")
    def compute_curve_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(cells.flatten().to_numpy().reshape(-1, len(dtypes)).T, bits)
        )

    quantised_df = write_and_reload(
        table.withColumn("cell", F.array(*map(rank_among, columns, boundaries, dtypes)))
    )
    indexed_df = quantised_df.select(
        "row", "weight", compute_curve_index("cell").alias("curve")
    )
    sort_keys = [F.col("curve"), *[F.col("row")[name] for name in ties]]
    return _assign_shards_by_weight(
        *_add_cumulative_weights(indexed_df, sort_keys), num_shards
    )


def shard_bounds(assignments: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension min/max statistics for data skipping."""
    bounds = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    ]
    return assignments.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def write_shards(
    documents: DataFrame,
    assignments: DataFrame,
    path: str,
    rows_per_file: int = 100_000,
) -> None:
    """Write one new partition directory per shard, with a contiguous slot range in each file.

    Each shard is written by multiple tasks, and per-file Parquet statistics allow finer skipping.
    """
    deduplicated_df = (
        pack_row_struct(documents).repartition("doc_id").dropDuplicates(["doc_id"])
    )
    assigned_df = hash_join_on_doc_id(
        deduplicated_df, assignments.select("doc_id", "shard", "slot")
    )
    file_groups_df = assigned_df.withColumn(
        "run", F.floor(F.col("slot") / rows_per_file)
    )
    sorted_df = file_groups_df.repartition("shard", "run").sortWithinPartitions(
        "shard", "slot"
    )
    writer = _unpack_row_struct(
        sorted_df, shard=F.col("shard"), slot=F.col("slot")
    ).write
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path, partitionBy="shard")


def _unpack_row_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    row = F.col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def _add_cumulative_weights(
    df: DataFrame, sort_keys: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Add a row index (``place``) and prefix sum (``weight_before``); also return the total weight.

    Range partitions are materialised before aggregation so that retried tasks see the same ranges.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *sort_keys)
    staged_df = write_and_reload(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    partition_stats = (
        staged_df.groupBy("range").agg(F.count("*"), F.sum("weight")).collect()
    )
    totals = np.zeros(
        (max((partition_id for partition_id, *_ in partition_stats), default=0) + 2, 2),
        np.int64,
    )
    for partition_id, *stats in partition_stats:
        totals[partition_id + 1] = stats
    row_offsets, weight_offsets = totals.cumsum(axis=0).T.tolist()
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_preceding(value: Column, partition_offsets: list[int]) -> Column:
        offset = literal_array(partition_offsets, "bigint")[F.col("range")]
        return offset + F.sum(value).over(window) - value

    prefix_sums = {
        "place": sum_preceding(F.lit(1), row_offsets),
        "weight_before": sum_preceding(F.col("weight"), weight_offsets),
    }
    return (
        staged_df.repartitionById(len(row_offsets) - 1, "range").withColumns(
            prefix_sums
        ),
        weight_offsets[-1],
    )


def _quantiles(
    table: DataFrame, columns: Sequence[Column], dtypes: Sequence[str], num_bins: int
) -> list[list]:
    """Return the ``num_bins - 1`` boundaries of equal-frequency bins for each dimension."""
    entries = [
        F.struct(
            F.lit(axis).alias("axis"),
            (column if dtype == "double" else F.lit(None).cast("double")).alias(
                "double"
            ),
            (column if dtype == "string" else F.lit(None).cast("string")).alias(
                "string"
            ),
        )
        for axis, (column, dtype) in enumerate(zip(columns, dtypes))
    ]
    sort_keys = [F.col("axis"), F.col("double"), F.col("string")]
    counts_df = table.select(F.inline(F.array(*entries))).groupBy(*sort_keys).count()
    histogram_df, total = _add_cumulative_weights(
        counts_df.withColumnRenamed("count", "weight"), sort_keys
    )
    num_rows = max(total // len(columns), 1)
    bin_sql = f"least(((weight_before + {{}} - axis * {num_rows}L) * {num_bins}) div {num_rows}, {num_bins - 1})"
    boundary_counts_df = histogram_df.selectExpr(
        "*", f"{bin_sql.format('weight')} - {bin_sql.format(0)} as cuts"
    )
    boundaries: list[list] = [[] for _ in columns]
    for entry in sorted(
        boundary_counts_df.filter("cuts > 0").collect(), key=lambda entry: entry.place
    ):
        if (value := entry[dtypes[entry.axis]]) is not None:
            boundaries[entry.axis] += [value] * entry.cuts
    return boundaries


def _assign_shards_by_weight(
    df: DataFrame, total_weight: int, num_shards: int
) -> DataFrame:
    """Assign each row to the shard containing the midpoint of its cumulative weight interval."""
    doubled_midpoint = "cast(2 * weight_before + weight as decimal(20))"
    shard = F.expr(
        f"int(({doubled_midpoint} * {num_shards}) div {2 * max(total_weight, 1)})"
    )
    sharded_df = write_and_reload(
        df.select("row", "curve", "place", shard.alias("shard"))
    )
    # Small enough to broadcast: one row per shard.
    offsets_df = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("place").alias("start"))
    )
    return _unpack_row_struct(
        sharded_df.join(offsets_df, "shard"),
        curve_index=F.col("curve"),
        shard=F.col("shard"),
        slot=F.col("place") - F.col("start"),
    )
