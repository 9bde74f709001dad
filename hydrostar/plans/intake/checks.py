"""Pre-load data quality checks that report what would violate database constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.text import parse_json_strings
from hydrostar.operators import integrity
from hydrostar.operators.changes import IS_INSERT
from hydrostar.operators.joins import union_all
from hydrostar.plans.transform import with_owner
from hydrostar.sources import schema
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import TableSpec

# 2^14 HyperLogLog registers: a standard error of 0.8%.
PROFILE_SKETCH_BITS = 14


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in the required columns of candidate facts, uploads and fault reports."""
    tables = open_inputs(spark, source)
    facts = with_owner(tables["reading"], tables["meter"], tables["subscriber"])
    checks = {
        "fact_consumption": (facts, ("subscriber_id", "neighborhood_id", "consumption"))
    }
    for feed in (schema.READING_UPLOAD, schema.FAULT_REPORT):
        checks[feed.name] = (tables[feed.name], feed.required)
    return union_all(
        integrity.count_nulls(df, columns).selectExpr(f"'{name}' as table_name", "*")
        for name, (df, columns) in checks.items()
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find the keys that would be duplicated by appending the change logs' inserts as is."""
    tables = open_inputs(spark, source)

    def find_duplicates(spec: TableSpec) -> DataFrame:
        inserts = tables[f"{spec.name}_change"].filter(IS_INSERT)
        duplicates = integrity.find_duplicate_keys(
            inserts, tables[spec.name], spec.key[0]
        )
        return duplicates.selectExpr(f"'{spec.name}' as table_name", "*")

    return union_all(
        map(find_duplicates, (schema.SUBSCRIBER, schema.READING, schema.FAULT))
    )


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct input rows whose declared foreign key has no matching parent row."""
    tables = open_inputs(spark, source)
    child_specs = [spec for spec in schema.INPUTS.values() if spec.references]
    tables.open_all([*child_specs, schema.NEIGHBORHOOD])
    return union_all(
        integrity.find_orphans(
            tables[child.name], child.key[0], tables[parent], column
        ).selectExpr(
            f"'{child.name}' as child_table",
            f"{child.key[0]} as child_id",
            f"'{parent}' as parent_table",
            f"{column} as missing_id",
        )
        for child in child_specs
        for column, parent in child.references.items()
    ).distinct()


def check_upload_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast uploads to the reading table's schema as a plain insert would, and report violations.

    Casts are more permissive than the intake rules, so this shows what would be stored without
    those rules.
    """
    uploads = open_inputs(spark, source)["reading_upload"].drop("sent_at").distinct()
    return integrity.conform_types(uploads, schema.READING)


def check_report_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the fault reports' JSON fields to the fault table's schema, and report violations.

    A payload that cannot be parsed as a JSON object of strings is a single 'payload' violation.
    """
    fields = [name for name in schema.FAULT.columns if not name.endswith("_id")]
    reports = open_inputs(spark, source)["fault_report"].distinct()
    parsed = reports.withColumn("_json", parse_json_strings("payload", fields))
    flattened = parsed.withColumns({name: F.col("_json")[name] for name in fields})
    typed = integrity.conform_types(flattened, schema.FAULT)
    violations = (
        "if(_json is null and payload is not null, 'payload', violations) as violations"
    )
    return typed.selectExpr("report_id", "neighborhood_id", *fields, violations)


def check_intake_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast and union both raw feeds, listing columns that are uncastable, too long or incomplete."""
    tables = open_inputs(spark, source)
    checks = {
        schema.READING_UPLOAD: check_upload_types,
        schema.FAULT_REPORT: check_report_types,
    }
    return union_all(
        check(spark, tables)
        .withColumnRenamed(feed.key[0], "message_id")
        .selectExpr(f"'{feed.name}' as feed", "*")
        for feed, check in checks.items()
    )


def approx_source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every operational column in one pass: null count, max length and distinct count.

    Only ``distinct_estimate`` is approximate.
    """
    tables = open_inputs(spark, source)
    return union_all(
        _profile_columns(tables[spec.name], spec) for spec in schema.OPERATIONAL_TABLES
    )


def _profile_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    def build_profile_expr(name: str, data_type: str) -> str:
        # Hash first so the sketch supports every data type and also counts empty strings.
        hash_expr = f"if({name} is null, null, xxhash64({name}))"
        max_length_expr = (
            f"max(length({name}))" if data_type == "string" else "int(null)"
        )
        return (
            f"struct('{spec.name}' as table_name, '{name}' as column_name, count(*) as row_count,"
            f" count(*) - count({name}) as null_count, {max_length_expr} as max_length,"
            f" hll_sketch_estimate(hll_sketch_agg({hash_expr}, {PROFILE_SKETCH_BITS}))"
            " as distinct_estimate)"
        )

    profile_exprs = ", ".join(
        build_profile_expr(name, data_type) for name, data_type in spec.columns.items()
    )
    return rows.selectExpr(f"array({profile_exprs}) as columns").select(
        F.inline("columns")
    )
