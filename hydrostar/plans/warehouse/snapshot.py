"""Snapshot extraction of the operational tables into a landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators.integrity import IntegrityError
from hydrostar.plans.warehouse.load import create_tables, count_rows
from hydrostar.session import run_concurrently, create_literal_df
from hydrostar.sources import schema
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.schema import COUNT, ID, TableSpec
from hydrostar.sources.store import Store, Target, open_store

MANIFEST = TableSpec(
    "manifest",
    {
        "table_name": "string",
        "row_count": COUNT,
        "min_id": ID,
        "max_id": ID,
        "null_cells": COUNT,
        "text_chars": COUNT,
    },
)


def extract_table(
    spark: SparkSession, source: Source, table: str = "reading"
) -> DataFrame:
    """Read one input table in full, after validating it against the declared schema."""
    return open_inputs(spark, source)[table]


def scan_columns(
    spark: SparkSession,
    source: Source,
    table: str = "reading",
    columns: Sequence[str] = ("reading_id", "meter_id", "consumption"),
) -> DataFrame:
    """Read the given columns of one input table. Other columns are pruned from the scan."""
    return open_inputs(spark, source)[table].select(*columns)


def append_table(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    table: str = "fault",
    batch: str = "",
) -> DataFrame:
    """Append one input table to the matching target table and return the updated table.

    A ``batch`` name makes the append idempotent: the same batch is never appended twice.
    """
    target_table = open_store(spark, target)[schema.INPUTS[table]]
    target_table.append(extract_table(spark, source, table), batch)
    return target_table.read()


def provision_tables(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Set up a new environment: create all eleven tables and seed the operational ones once.

    Returns the resulting row count of each table.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    create_tables(spark, store)
    seed = partial(append_table, spark, tables, store, batch="seed")
    run_concurrently(
        spark, *[partial(seed, table=spec.name) for spec in schema.OPERATIONAL_TABLES]
    )
    return count_rows(
        {spec.name: store[spec].read() for spec in schema.DECLARED_TABLES}
    )


def extract_snapshot(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Copy the five operational tables unchanged and return the snapshot manifest.

    The source is read once. Metrics observed during each write must match those computed by
    reading the copy back, and the manifest is written only if all five tables pass. The landing
    zone can then be used as the source of any other job.
    """
    tables = open_inputs(spark, source)
    landing = open_store(spark, target)
    tables.open_all(schema.OPERATIONAL_TABLES)
    manifest = landing[MANIFEST]
    if manifest.exists():
        # Clear the old manifest so that a partially overwritten snapshot does not look complete.
        manifest.replace(manifest.read().limit(0))
    actions = [
        partial(_copy_table, tables, landing, spec)
        for spec in schema.OPERATIONAL_TABLES
    ]
    manifest.replace(
        create_literal_df(spark, run_concurrently(spark, *actions), MANIFEST.columns)
    )
    return manifest.read()


def _copy_table(tables: Inputs, landing: Store, spec: TableSpec) -> dict:
    observation = Observation()
    landing[spec].replace(
        tables[spec.name].observe(observation, *_manifest_metrics(spec))
    )
    metrics = landing[spec].read().agg(*_manifest_metrics(spec)).first().asDict()
    if metrics != observation.get:
        raise IntegrityError(
            f"the copy of {spec.name} has {metrics}, its source {observation.get}"
        )
    return {"table_name": spec.name, **metrics}


def _manifest_metrics(spec: TableSpec) -> list[Column]:
    null_count = " + ".join(f"count(*) - count({name})" for name in spec.columns)
    string_cols = [name for name, dtype in spec.columns.items() if dtype == "string"]
    char_count = " + ".join(
        ["0L", *[f"coalesce(sum(length({name})), 0)" for name in string_cols]]
    )
    return [
        F.expr("count(*) as row_count"),
        F.expr(f"min({spec.key[0]}) as min_id"),
        F.expr(f"max({spec.key[0]}) as max_id"),
        F.expr(f"{null_count} as null_cells"),
        F.expr(f"{char_count} as text_chars"),
    ]
