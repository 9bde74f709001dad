"""Bulk validation of relational integrity constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.sources.schema import TableSpec

# Spark's casts accept partial dates like "2025" and ignore trailing text. Typed inserts do neither.
_FULL_MATCH_PATTERNS = {
    "date": r"^\s*\d{4}-\d\d?-\d\d?\s*$",
    "timestamp_ntz": r"^\s*\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d(:\d\d(\.\d{1,6})?)?\s*$",
}


class IntegrityError(ValueError):
    """Raised for violations that quarantining rows cannot fix, such as a primary key violation."""


def first_violated_rule(
    rules: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose SQL condition is true for the row."""
    cases = " ".join(
        f"when {condition} then '{name}'" for name, condition in rules.items()
    )
    else_clause = f"else '{otherwise}'" if otherwise else ""
    return F.expr(f"case {cases} {else_clause} end")


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add columns missing from ``df`` with their default values. Explicit nulls are preserved."""
    defaults = {
        name: F.expr(sql)
        for name, sql in spec.defaults.items()
        if name not in df.columns
    }
    return df.withColumns(defaults) if defaults else df


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns of ``df`` to their declared types, as an insert into a typed table would.

    Decimals are rounded to their declared scale. A value becomes null if it cannot be cast,
    overflows, exceeds its length limit, or is a date or timestamp with missing or extra parts.
    ``violations`` holds a comma-separated list of the affected columns.
    """
    col_exprs, source_types = {}, dict(df.dtypes)
    for name in (name for name in spec.columns if name in df.columns):
        cast_sql, limit = (
            f"try_cast(`{name}` as {spec.columns[name]})",
            spec.max_length.get(name),
        )
        if source_types[name] == "string" and (
            pattern := _FULL_MATCH_PATTERNS.get(spec.columns[name])
        ):
            cast_sql = f"if(`{name}` rlike r'{pattern}', {cast_sql}, null)"
        col_exprs[name] = (
            f"if(length({cast_sql}) <= {limit}, {cast_sql}, null)"
            if limit
            else cast_sql
        )
    violation_exprs = [
        f"if(`{name}` is not null and {cast_sql} is null, '{name}', null)"
        for name, cast_sql in col_exprs.items()
    ]
    col_exprs["violations"] = (
        f"nullif(concat_ws(',', {', '.join(violation_exprs)}), '')"
    )
    return df.withColumns({name: F.expr(sql) for name, sql in col_exprs.items()})


def length_violation_sql(spec: TableSpec) -> str:
    """Build SQL for the first length violation's ``column_name`` and ``text_length``, or null."""
    cases = [
        f"when length({name}) > {limit}"
        f" then struct('{name}' as column_name, length({name}) as text_length)"
        for name, limit in spec.max_length.items()
    ]
    return f"(case {' '.join(cases)} end)"


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in one pass, returning ``checked_rows`` and ``violations`` for each column."""
    count_exprs = [
        f"struct('{name}' as column_name, count(*) as checked_rows,"
        f" count(*) - count(`{name}`) as violations)"
        for name in columns
    ]
    return df.selectExpr(f"array({', '.join(count_exprs)}) as counts").select(
        F.inline("counts")
    )


def find_duplicate_keys(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the incoming keys that would be duplicated after appending to ``stored``."""
    incoming_counts = incoming.groupBy(key).agg(F.expr("count(*) as incoming_rows"))
    # Filter the stored side first to avoid aggregating the whole of a large table.
    matched_keys = lookup(
        stored.select(key), incoming_counts.select(key), key, "semi", row_bound=incoming
    )
    stored_counts = matched_keys.groupBy(key).agg(F.expr("count(*) as stored_rows"))
    return (
        incoming_counts.join(stored_counts, key, "left")
        .fillna(0, "stored_rows")
        .selectExpr(
            f"{key} as key_value",
            "stored_rows",
            "incoming_rows",
            "stored_rows + incoming_rows as occurrences",
        )
        .filter("occurrences > 1")
    )


def find_orphans(
    child: DataFrame, child_id: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign ``key`` has no matching parent."""
    non_null_rows = child.filter(f"{key} is not null")
    return lookup(
        non_null_rows, parent.select(key), key, "anti", salt=SaltSpec(child, child_id)
    )


def find_violations_and_dates(
    df: DataFrame, spec: TableSpec, date_col: str | None = None
) -> DataFrame:
    """Return key and NOT NULL violations as ``problem``, and ``date_col``'s dates as ``date``.

    Runs in a single pass. Keys are packed into 64-bit bitmaps before the shuffle, so checking a
    dense key for uniqueness shuffles only a small fraction of the rows.
    """
    (key,) = spec.key
    null_cases = " ".join(
        f"when `{name}` is null then {i}" for i, name in enumerate(spec.required)
    )
    encoded = df.selectExpr(
        f"shiftright({key}, 6) * 64 as low",
        f"shiftleft(1L, int({key} & 63)) as bit",
        f"date({date_col or 'null'}) as date",
        f"case {null_cases} end as gap",
    )
    grouped = encoded.groupBy("low", "date")
    if date_col:
        grouped = encoded.groupingSets([["low"], ["date"]], "low", "date")
    has_duplicates = F.expr("count(*) > bit_count(bit_or(bit)) as repeated")
    null_error_sql = (
        f"get(array({', '.join(map(repr, spec.required))}), gap) || ' is null'"
    )
    duplicate_error_sql = (
        f"if(repeated, concat('{key} repeats between ', low, ' and ', low + 63), null)"
    )
    results = grouped.agg(has_duplicates, F.min("gap").alias("gap")).selectExpr(
        "date",
        f"'{spec.name}.' || coalesce({null_error_sql}, {duplicate_error_sql}) as problem",
    )
    return results.dropna("all")
