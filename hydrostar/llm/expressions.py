"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DRAWS = 2**53


def literal_array(values: Sequence, kind: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{kind}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def rank_among(value: Column, bounds: Sequence, kind: str) -> Column:
    """Count the ascending ``bounds`` that are <= ``value`` using binary search. Null returns 0."""
    bounds_array = literal_array(bounds, kind)
    strides = literal_array(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def binary_search(target: Column) -> Column:
        def advance(rank: Column, stride: Column) -> Column:
            can_advance = F.get(bounds_array, rank + stride - 1) <= target
            return F.when(can_advance, rank + stride).otherwise(rank)

        return F.aggregate(strides, F.lit(0), advance)

    return let(value, binary_search)


def uniform_draw(key: Column | str, seed: int = 0) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so task retries are deterministic."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_DRAWS)) / _DRAWS
