"""Strict parsers for raw text, and normalization for matching manually entered labels.

Spark's casts accept far more than the ingestion formats allow (exponents, partial dates, trailing
text), so each parser validates the format first and returns null for invalid input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE = rf"\A{_DAY}\z"
_TIME = rf"\A{_DAY}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_NUMBER = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"
# Captures the sign, the integer part without leading zeros, and up to three decimals for rounding.
_NUMBER_IN_RANGE = r"\A([+-]?)(?=[0-9])0*+([0-9]{0,8})(?:(\.[0-9]{1,3})[0-9]*+)?\z"

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def blank_to_null(text: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim({text}), '')")


def parse_date(text: str) -> Column:
    """Parse a yyyy-mm-dd date, returning null if invalid."""
    return F.when(F.expr(text).rlike(_DATE), F.expr(f"try_cast({text} as date)"))


def parse_timestamp(text: str) -> Column:
    """Parse yyyy-mm-ddThh:mm:ss as ``timestamp_ntz``, returning null if invalid."""
    return F.when(
        F.expr(text).rlike(_TIME), F.expr(f"try_cast({text} as timestamp_ntz)")
    )


def is_number(text: str) -> Column:
    """Check whether the text is a plain decimal number of any length."""
    return F.expr(text).rlike(_NUMBER)


def parse_volume(text: str) -> Column:
    """A plain decimal number rounded to ``decimal(10,2)``; null if malformed or too large."""
    value = F.expr(text)
    truncated = F.regexp_replace(value, _NUMBER_IN_RANGE, r"$1\0$2$3")
    return F.when(value.rlike(_NUMBER_IN_RANGE), truncated.try_cast("decimal(10,2)"))


def parse_json_strings(text: str, keys: Sequence[str]) -> Column:
    """Parse the given ``keys`` of a JSON object into a map of strings, omitting missing keys.

    Returns null unless the text is exactly one object whose selected values are strings or nulls.
    Spark ignores content after the first JSON value, so the text is wrapped in an array with its
    own digest as a sentinel second element. Any trailing content makes the sentinel check fail.
    """
    value = F.expr(text)
    digest = F.md5(value)
    wrapped = F.concat(F.lit("["), value, F.lit(',{"_digest":"'), digest, F.lit('"}]'))
    fields = ", ".join(f"{key}: variant" for key in keys)
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _digest: string>>", _STANDARD_JSON
    )
    # A nested object with duplicate keys yields a null variant and would look like a missing key.
    object_keys = F.when(value.like("%{%{%"), F.json_object_keys(value))

    def to_string_map(values: Column) -> Column:
        sentinel_ok = (F.size(values) == 2) & (F.get(values, 1)["_digest"] == digest)
        variants = F.array(*[F.get(values, 0)[key] for key in keys])
        present_fields = F.map_filter(
            F.map_from_arrays(F.lit(list(keys)), variants),
            lambda key, variant: variant.isNotNull()
            | F.array_contains(object_keys, key),
        )
        types_ok = F.forall(
            F.map_values(present_fields),
            lambda v: F.schema_of_variant(v).isin("STRING", "VOID"),
        )
        string_map = F.transform_values(
            present_fields, lambda _, variant: variant.cast("string")
        )
        return F.when(sentinel_ok & F.get(values, 0).isNotNull() & types_ok, string_map)

    return F.transform(F.array(parsed), to_string_map)[0]


def normalize_text(text: str) -> Column:
    """Trim, lowercase and strip accents, mapping Turkish İ, I and ı to i."""
    normalized = F.translate(F.lower(F.trim(F.expr(text))), "ıçğöşüâîû", "icgosuaiu")
    return F.regexp_replace(normalized, r"\p{M}", "")
