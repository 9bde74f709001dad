"""Strict warehouse load that stops on invalid rows instead of quarantining them."""

from __future__ import annotations

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from hydrostar.operators.joins import union_all
from hydrostar.plans import transform
from hydrostar.plans.warehouse import load
from hydrostar.session import run_concurrently, create_literal_df
from hydrostar.sources import schema
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.schema import COUNT, TableSpec
from hydrostar.sources.store import Store, Target, open_store

_FACT_KINDS = {fact.spec: fact for fact in (load.CONSUMPTION, load.FAULTS)}
_OUTCOME_COLUMNS = {
    "table_name": "string",
    "load_order": "int",
    "source_rows": COUNT,
    "bad_rows": COUNT,
    "outcome": "string",
}


def load_warehouse_strict(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the five tables in order, each all-or-nothing, until one fails validation.

    That table is reported as 'refused' and later ones as 'skipped', and all of them are left
    empty. Their invalid rows are still counted, so one run shows everything that needs fixing.
    A rerun leaves up-to-date tables unchanged and resumes at the refused table.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    candidates = _validate_source_tables(tables)
    _, _, results = run_concurrently(
        spark,
        partial(load.check_sources, tables, schema.OPERATIONAL_TABLES),
        partial(load.create_tables, spark, warehouse, schema.STAR_TABLES),
        partial(_count_bad_rows, candidates),
    )
    loadable = list(
        takewhile(lambda spec: not results[spec.name]["bad_rows"], candidates)
    )
    if schema.DIM_DATE not in loadable and warehouse[schema.ANOMALY].exists():
        # Clearing dim_date below would orphan the anomalies' date keys.
        warehouse[schema.ANOMALY].clear()
    for index, spec in reversed(list(enumerate(candidates))):
        outcome = (
            "loaded"
            if spec in loadable
            else "refused" if index == len(loadable) else "skipped"
        )
        results[spec.name].update(load_order=index + 1, outcome=outcome)
        if spec not in loadable and not warehouse.read(spec).isEmpty():
            warehouse[spec].clear()
    for spec in loadable:
        if not _is_current(warehouse, spec, candidates[spec]):
            _store_table(tables, warehouse, spec, candidates[spec])
    stored_tables = {spec.name: warehouse[spec].read() for spec in candidates}
    outcomes_df = create_literal_df(spark, results.values(), _OUTCOME_COLUMNS)
    return outcomes_df.join(load.count_rows(stored_tables, "loaded_rows"), "table_name")


def _validate_source_tables(tables: Inputs) -> dict[TableSpec, DataFrame]:
    """Return the source rows of each table in load order, with ``reason`` set on invalid rows."""
    dates = transform.get_event_dates(tables["reading"], tables["fault"])
    neighborhood = tables["neighborhood"]
    return {
        schema.DIM_NEIGHBORHOOD: transform.validate_neighborhoods(neighborhood),
        schema.DIM_SUBSCRIBER: transform.validate_subscribers(
            tables["subscriber"], neighborhood
        ),
        schema.DIM_DATE: dates.selectExpr("*", "null as reason"),
        schema.FACT_CONSUMPTION: load.CONSUMPTION.screen(tables),
        schema.FACT_FAULT: load.FAULTS.screen(tables),
    }


def _count_bad_rows(candidates: dict[TableSpec, DataFrame]) -> dict[str, dict]:
    counts_df = union_all(
        df.selectExpr(
            f"'{spec.name}' as table_name",
            "count(*) as source_rows",
            "count(reason) as bad_rows",
        )
        for spec, df in candidates.items()
    )
    return {row.table_name: row.asDict() for row in counts_df.collect()}


def _is_current(warehouse: Store, spec: TableSpec, rows: DataFrame) -> bool:
    """Return whether a previous run already loaded exactly these rows."""
    if not load.is_loaded(warehouse, spec):
        return False
    if spec in _FACT_KINDS:
        dim_date = warehouse[schema.DIM_DATE].read()
        rows = transform.with_date_key(rows, dim_date, _FACT_KINDS[spec].day)
    return warehouse[spec].holds(rows)


def _store_table(
    tables: Inputs, warehouse: Store, spec: TableSpec, rows: DataFrame
) -> None:
    if spec is schema.DIM_NEIGHBORHOOD:
        load.store_neighborhoods(tables, warehouse)
    elif spec is schema.DIM_SUBSCRIBER:
        load.store_subscribers(tables, warehouse)
    elif spec is schema.DIM_DATE:
        load.rebuild_dates(warehouse, rows.select("date"), replacing=schema.FACTS)
    else:
        load.store_facts(warehouse, _FACT_KINDS[spec], rows)
