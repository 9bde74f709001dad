"""Exact bitmap sets of bigint keys, using about one bit per key when the keys are dense.

A bitmap has one row per non-empty block of consecutive keys. It can often be broadcast when the
raw keys cannot, which avoids shuffling the table being filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 9
WORDS = 2**BLOCK_BITS // 64
# Enough for half a billion consecutive keys in a 64 MB bitmap.
MAX_BLOCKS = 2**20


def _block(key: str) -> str:
    return f"shiftright({key}, {BLOCK_BITS})"


def _word_index_sql(key: str) -> str:
    return f"int(shiftright({key}, 6) & {WORDS - 1})"


def _bit_mask_sql(key: str) -> str:
    return f"shiftleft(1L, int({key} & 63))"


def _word_aggregates_sql(key: str) -> list[str]:
    return [
        f"bit_or(if({_word_index_sql(key)} = {i}, {_bit_mask_sql(key)}, 0L))"
        for i in range(WORDS)
    ]


def _packed_words_sql(key: str) -> str:
    return f"array({', '.join(_word_aggregates_sql(key))}) as _words"


def _is_member_sql(key: str) -> str:
    return f"{_block(key)} = _key_block and _words[{_word_index_sql(key)}] & {_bit_mask_sql(key)} != 0"


def can_broadcast(keys_df: DataFrame, key: str) -> bool:
    """Return whether the bitmap of these keys is small enough to broadcast."""
    return (
        keys_df.selectExpr(f"approx_count_distinct({_block(key)})").first()[0]
        <= MAX_BLOCKS
    )


def filter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Semi- or anti-join ``rows`` to a bitmap of ``keys_df``, which must fit in a broadcast."""
    bitmap = keys_df.groupBy(F.expr(f"{_block(key)} as _key_block")).agg(
        F.expr(_packed_words_sql(key))
    )
    return rows.join(F.broadcast(bitmap), F.expr(_is_member_sql(key)), how)


def bitmap_sql(rows: str, key: str) -> str:
    """Build SQL for a bitmap of the keys returned by the query ``rows``."""
    block_sql = _block(key)
    return f"select {block_sql} as _key_block, {_packed_words_sql(key)} from ({rows}) group by {block_sql}"


def duplicate_keys_sql(rows: str, key: str, partition_by: str) -> str:
    """Build SQL for a bitmap of the keys found in multiple ``partition_by`` groups of a query.

    If a key is duplicated within a single group, its entire block is included in the bitmap.
    """
    distinct_count_sql = " + ".join(
        f"bit_count({word})" for word in _word_aggregates_sql(key)
    )
    partials_sql = (
        f"select {_block(key)} as _key_block, {_packed_words_sql(key)}, count(*) > {distinct_count_sql} as _repeats"
        f" from ({rows}) group by {_block(key)}, {partition_by}"
    )
    duplicate_bits_sql = (
        "aggregate(_parts, array(0L, 0L), (_seen, _next) ->"
        " array(_seen[0] | _next[_i], _seen[1] | (_seen[0] & _next[_i])))[1]"
    )
    words_sql = f"transform(sequence(0, {WORDS - 1}), _i -> if(_repeats, -1L, {duplicate_bits_sql}))"
    return (
        f"select _key_block, {words_sql} as _words from (select _key_block, collect_list(_words)"
        f" as _parts, bool_or(_repeats) as _repeats from ({partials_sql}) group by _key_block)"
    )


def filter_by_bitmap_sql(rows: str, bitmap_query: str, key: str, how: str) -> str:
    """Build SQL for a 'semi' or 'anti' join of the query ``rows`` against a bitmap."""
    return (
        f"select /*+ broadcast(blocks) */ * from ({rows})"
        f" {how} join ({bitmap_query}) blocks on {_is_member_sql(key)}"
    )
