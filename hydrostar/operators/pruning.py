"""Prune a large table to a batch's keys without scanning or shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.operators import bitmaps
from hydrostar.operators.joins import SaltSpec, fits_broadcast, lookup

KEY_CELLS = 4096
KEY_RANGES = 32
# The Bloom filter is broadcast as 64-bit words, so it has at most 2^20 rows.
FILTER_BITS = 2**26


def key_ranges(batch: DataFrame, key: str) -> str:
    """Build a SQL predicate of a few ranges covering each integer or date key of a stored batch.

    The predicate is pushed down to the Parquet scan, which skips row groups outside those ranges.
    """
    is_date = dict(batch.dtypes)[key] == "date"
    values = batch.selectExpr(
        f"{'unix_date' if is_date else 'bigint'}({key}) as value"
    ).dropna()
    min_key, max_key = values.selectExpr("min(value)", "max(value)").first()
    if min_key is None:
        return "false"
    bucket = F.shiftright("value", ((max_key - min_key) // KEY_CELLS).bit_length())
    bucket_bounds = values.groupBy(bucket).agg(F.min("value"), F.max("value"))
    bounds = sorted(row[1:] for row in bucket_bounds.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: KEY_RANGES - 1])]
    literal = "date_from_unix_date({})" if is_date else "{}L"
    return " or ".join(
        f"({key} >= {literal} and {key} <= {literal})".format(
            bounds[start][0], bounds[end - 1][1]
        )
        for start, end in zip(starts, [*starts[1:], len(bounds)])
    )


def filter_by_key_ranges(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the key ranges of ``batch``, unless ``df`` is small enough to broadcast."""
    return df if fits_broadcast(df, df) else df.filter(key_ranges(batch, key))


def prefilter_by_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Apply a Bloom filter of ``batch`` keys without shuffling ``df``. May keep false positives."""
    bit_index = f"(xxhash64({key}) & {FILTER_BITS - 1})"
    word = f"shiftright({bit_index}, 6)"
    mask = f"shiftleft(1L, int({bit_index} & 63))"
    words = batch.groupBy(F.expr(f"{word} as _word")).agg(
        F.expr(f"bit_or({mask}) as _bits")
    )
    return df.join(
        F.broadcast(words), F.expr(f"{word} = _word and _bits & {mask} != 0"), "semi"
    )


def _should_use_bitmap(df: DataFrame, batch: DataFrame, key: str) -> bool:
    """Return whether ``batch`` is too large to broadcast but a bitmap of its keys is not."""
    is_bigint = all(dict(side.dtypes)[key] == "bigint" for side in (df, batch))
    return (
        is_bigint
        and not fits_broadcast(batch, batch)
        and bitmaps.can_broadcast(batch, key)
    )


def prune_for_join(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop rows that a shuffle join with ``batch`` would discard, if a bitmap filter applies."""
    return (
        bitmaps.filter_by_bitmap(df, batch, key, "semi")
        if _should_use_bitmap(df, batch, key)
        else df
    )


def semi_join_skewed(
    df: DataFrame, batch: DataFrame, key: str, salt: SaltSpec
) -> DataFrame:
    """Semi-join ``df`` to the stored distinct keys in ``batch``, handling key skew."""
    if _should_use_bitmap(df, batch, key):
        return bitmaps.filter_by_bitmap(df, batch, key, "semi")
    return lookup(df, batch, key, "semi", salt=salt)


def semi_join(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to a stored ``batch`` on a key with few duplicates.

    A batch that is too large to broadcast is encoded as a bitmap. If its keys are too sparse for
    that, a fixed-size Bloom filter is applied before the shuffle.
    """
    keys = batch.select(key)
    candidates = filter_by_key_ranges(df, batch, key)
    if _should_use_bitmap(df, batch, key):
        return bitmaps.filter_by_bitmap(candidates, keys, key, "semi")
    if not fits_broadcast(keys, batch):
        candidates = prefilter_by_keys(candidates, keys, key)
    return candidates.join(keys, key, "semi").select(*df.columns)
