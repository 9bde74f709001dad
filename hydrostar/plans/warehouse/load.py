"""Load the star schema and quarantine rows that fail validation.

A load first checks the source's primary key and not-null constraints, and writes no rows if they
fail. It then writes the dimensions, followed by the facts. Each table is replaced atomically, so a
load is idempotent: it can be rerun, or restarted after an interruption, without duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.labels import TURKISH, Labels
from hydrostar.operators.integrity import (
    IntegrityError,
    length_violation_sql,
    find_violations_and_dates,
)
from hydrostar.operators.joins import union_all
from hydrostar.operators.keys import StagedRows, next_id, stage_for_numbering
from hydrostar.plans import transform
from hydrostar.session import run_concurrently, create_literal_df
from hydrostar.sources import schema
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.schema import TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Store, Target, open_store

# Write label that distinguishes a fully loaded table from one that was only created.
LOADED = "load"
ACCEPTED = "reason is null"
REJECTED = "reason is not null"


class FactLoadSpec(NamedTuple):
    """Configuration for loading one of the two fact tables."""

    spec: TableSpec
    quarantine: TableSpec
    source: TableSpec
    parents: tuple[TableSpec, ...]
    day: str
    rules: Callable[..., DataFrame]
    quarantine_only: tuple[str, ...]

    def screen(self, tables: Inputs, rows: DataFrame | None = None) -> DataFrame:
        """Validate the source table, or ``rows`` with its schema, against the parent tables."""
        candidates = tables[self.source.name] if rows is None else rows
        return self.rules(candidates, *[tables[parent.name] for parent in self.parents])

    def screen_stored(
        self, tables: Inputs, warehouse: Store, rows: DataFrame
    ) -> DataFrame:
        """Validate rows against the stored dimensions, which merges may have updated."""

        def read_parent(parent: TableSpec) -> DataFrame:
            if dimension := _DIMENSION_OF.get(parent):
                quarantined = warehouse.read(QUARANTINES[dimension]).drop("reason")
                return warehouse.read(dimension).unionByName(quarantined)
            return tables[parent.name]

        return self.rules(rows, *map(read_parent, self.parents))

    def slimmed(self, screened: DataFrame) -> DataFrame:
        """Set the quarantine-only columns to null on accepted rows."""
        masked_columns = {
            name: F.expr(f"if({REJECTED}, {name}, null)")
            for name in self.quarantine_only
        }
        return screened.withColumns(masked_columns)


CONSUMPTION = FactLoadSpec(
    schema.FACT_CONSUMPTION,
    schema.READING_QUARANTINE,
    schema.READING,
    (schema.METER, schema.SUBSCRIBER, schema.NEIGHBORHOOD),
    transform.READING_DAY,
    transform.screen_readings,
    quarantine_only=("meter_id", "register_value"),
)
FAULTS = FactLoadSpec(
    schema.FACT_FAULT,
    schema.FAULT_QUARANTINE,
    schema.FAULT,
    (schema.NEIGHBORHOOD,),
    transform.FAULT_DAY,
    transform.screen_faults,
    quarantine_only=("ended_at",),
)
QUARANTINES = {
    schema.DIM_NEIGHBORHOOD: schema.NEIGHBORHOOD_QUARANTINE,
    schema.DIM_SUBSCRIBER: schema.SUBSCRIBER_QUARANTINE,
    schema.FACT_CONSUMPTION: schema.READING_QUARANTINE,
    schema.FACT_FAULT: schema.FAULT_QUARANTINE,
}
_DIMENSION_OF = {
    schema.NEIGHBORHOOD: schema.DIM_NEIGHBORHOOD,
    schema.SUBSCRIBER: schema.DIM_SUBSCRIBER,
}
_DATED = (*schema.FACTS, schema.ANOMALY)


def check_sources(
    tables: Inputs, specs: Sequence[TableSpec], dated: Sequence[FactLoadSpec] = ()
) -> DataFrame:
    """Raise ``IntegrityError`` if a table has a duplicate key or a null in a required column.

    Return the distinct dates of the ``dated`` sources, collected in the same pass.
    """
    date_exprs = {kind.source: kind.day for kind in dated}
    tables.open_all({*specs, *date_exprs})
    scans = [
        find_violations_and_dates(tables[spec.name], spec, date_exprs.pop(spec, None))
        for spec in specs
    ]
    scans += [
        transform.select_dates(tables[spec.name], date_expr)
        for spec, date_expr in date_exprs.items()
    ]
    # Safe to collect: at most one row per calendar day.
    results = (
        union_all(scans)
        .groupBy("date")
        .agg(F.min("problem").alias("problem"))
        .collect()
    )
    if violations := sorted({row.problem for row in results if row.problem}):
        raise IntegrityError("; ".join(violations))
    return create_literal_df(
        tables.spark, [{"date": row.date} for row in results], {"date": "date"}
    )


def _store_validated(warehouse: Store, spec: TableSpec, screened: DataFrame) -> None:
    run_concurrently(
        warehouse.spark,
        partial(warehouse[spec].replace, screened.filter(ACCEPTED), LOADED),
        partial(
            warehouse[QUARANTINES[spec]].replace, screened.filter(REJECTED), LOADED
        ),
    )


def store_neighborhoods(tables: Inputs, warehouse: Store) -> None:
    """Replace the neighborhood dimension and its quarantine table."""
    validated = transform.validate_neighborhoods(tables["neighborhood"])
    _store_validated(warehouse, schema.DIM_NEIGHBORHOOD, validated)


def store_subscribers(tables: Inputs, warehouse: Store) -> None:
    """Replace the subscriber dimension and its quarantine table."""
    validated = transform.validate_subscribers(
        tables["subscriber"], tables["neighborhood"]
    )
    _store_validated(warehouse, schema.DIM_SUBSCRIBER, validated)


def store_dates(warehouse: Store, days: DataFrame, labels: Labels = TURKISH) -> None:
    """Add missing dates to the date dimension without changing existing surrogate keys.

    The initial load assigns keys in date order. Dates added later get the next available keys,
    even if they precede the stored dates.
    """
    dim_date = warehouse[schema.DIM_DATE]
    if not dim_date.has(LOADED):
        dim_date.replace(
            transform.build_date_dimension(days.distinct(), labels=labels), LOADED
        )
        return
    existing_dates = dim_date.read()
    with scratch_scope(warehouse.spark):
        new_dates = materialize(days.join(existing_dates, "date", "anti").distinct())
        if not new_dates.isEmpty():
            dim_date.append(
                transform.build_date_dimension(
                    new_dates, next_id(existing_dates, "date_id"), labels
                )
            )


def rebuild_dates(
    warehouse: Store,
    days: DataFrame,
    labels: Labels = TURKISH,
    replacing: Sequence[TableSpec] = (),
) -> None:
    """Rebuild the date dimension from the given distinct dates, reassigning surrogate keys.

    If a table outside ``replacing`` references the old keys, the dimension is only extended. If
    keys do change, the ``replacing`` tables are truncated first, so no row joins to the wrong date.
    """
    dim_date = warehouse[schema.DIM_DATE]
    dependent_specs = _DATED if dim_date.has(LOADED) else ()
    nonempty_specs = [
        spec for spec in dependent_specs if not warehouse.read(spec).isEmpty()
    ]
    if not set(nonempty_specs) <= set(replacing):
        store_dates(warehouse, days, labels)
        return
    new_dimension = transform.build_date_dimension(days, labels=labels)
    if (
        nonempty_specs
        and not dim_date.read()
        .join(new_dimension, ["date_id", "date"], "anti")
        .isEmpty()
    ):
        run_concurrently(
            warehouse.spark, *[warehouse[spec].clear for spec in nonempty_specs]
        )
    dim_date.replace(new_dimension, LOADED)


def stage_facts(kind: FactLoadSpec, screened: DataFrame) -> StagedRows:
    """Materialize validated rows once, for reuse by the fact and quarantine writes."""
    return stage_for_numbering(kind.slimmed(screened), where=ACCEPTED)


def append_facts(
    warehouse: Store, kind: FactLoadSpec, staged: StagedRows, first_id: int, label: str
) -> None:
    """Append rows to a fact table and its quarantine. Their dates must exist in ``dim_date``."""
    numbered = staged.numbered("fact_id", first_id)
    keyed = transform.with_date_key(numbered, warehouse.read(schema.DIM_DATE), kind.day)
    run_concurrently(
        warehouse.spark,
        partial(warehouse[kind.spec].append, keyed, label),
        partial(warehouse[kind.quarantine].append, staged.others, label),
    )


def store_facts(warehouse: Store, kind: FactLoadSpec, screened: DataFrame) -> None:
    """Replace a fact table, in one write, and its quarantine. Dates must exist in ``dim_date``."""
    keyed = transform.with_date_key(screened, warehouse.read(schema.DIM_DATE), kind.day)
    rejected = warehouse[kind.spec].replace_numbered(
        kind.slimmed(keyed), LOADED, where=ACCEPTED
    )
    warehouse[kind.quarantine].replace(rejected, LOADED)


def load_facts(
    tables: Inputs,
    warehouse: Store,
    kinds: Sequence[FactLoadSpec],
    labels: Labels = TURKISH,
    replacing: Sequence[TableSpec] = (),
) -> None:
    """Check the sources, then load the dimensions that the given facts reference, then the facts.

    ``replacing`` lists additional tables with date keys that the caller will replace afterwards.
    """
    dates = check_sources(tables, _get_source_specs(kinds), dated=(CONSUMPTION, FAULTS))
    replaced_specs = [*replacing, *[kind.spec for kind in kinds]]
    dimension_loads = [
        partial(rebuild_dates, warehouse, dates, labels, replaced_specs),
        partial(store_neighborhoods, tables, warehouse),
    ]
    if CONSUMPTION in kinds:
        dimension_loads.append(partial(store_subscribers, tables, warehouse))
    validations = [partial(kind.screen, tables) for kind in kinds]
    validated = run_concurrently(tables.spark, *validations, *dimension_loads)
    writes = [partial(store_facts, warehouse, *args) for args in zip(kinds, validated)]
    run_concurrently(tables.spark, *writes)


def load_facts_once(tables: Inputs, warehouse: Store, kind: FactLoadSpec) -> None:
    """Bootstrap an incremental job by loading a fact table, unless it is already loaded."""
    if is_loaded(warehouse, kind.spec):
        return
    dates = check_sources(tables, _get_source_specs([kind]), dated=[kind])
    dimension_loads = get_pending_dimension_loads(tables, warehouse, kind)
    run_concurrently(
        tables.spark, partial(store_dates, warehouse, dates), *dimension_loads
    )
    store_facts(
        warehouse, kind, kind.screen_stored(tables, warehouse, tables[kind.source.name])
    )


def load_star_once(tables: Inputs, warehouse: Store) -> None:
    """Load whichever parts of the star schema have not been loaded yet."""
    if not any(is_loaded(warehouse, spec) for spec in schema.FACTS):
        store_dates(
            warehouse, transform.get_event_dates(tables["reading"], tables["fault"])
        )
    for kind in (CONSUMPTION, FAULTS):
        load_facts_once(tables, warehouse, kind)


def _get_source_specs(kinds: Sequence[FactLoadSpec]) -> list[TableSpec]:
    return list(
        dict.fromkeys(spec for kind in kinds for spec in (kind.source, *kind.parents))
    )


def get_pending_dimension_loads(
    tables: Inputs, warehouse: Store, kind: FactLoadSpec
) -> list[Callable]:
    """Return the subscriber and neighborhood dimension loads that a fact table still needs."""
    loaders = {
        schema.DIM_NEIGHBORHOOD: store_neighborhoods,
        schema.DIM_SUBSCRIBER: store_subscribers,
    }
    return [
        partial(loader, tables, warehouse)
        for spec, loader in loaders.items()
        if spec.name in kind.spec.references.values() and not is_loaded(warehouse, spec)
    ]


def is_loaded(warehouse: Store, spec: TableSpec) -> bool:
    """Return whether a full load of the table, and of its quarantine if any, has finished."""
    return all(
        warehouse[table_spec].has(LOADED)
        for table_spec in {spec, QUARANTINES.get(spec, spec)}
    )


def count_rows(dfs: Mapping[str, DataFrame], column: str = "row_count") -> DataFrame:
    """Return the ``table_name`` and row count of each DataFrame, including empty ones."""
    return union_all(
        df.selectExpr(f"'{name}' as table_name", f"count(*) as {column}")
        for name, df in dfs.items()
    )


def summarize_load(warehouse: Store) -> DataFrame:
    """Return the loaded and quarantined row counts of each table in the star schema."""
    loaded_counts = count_rows(
        {spec.name: warehouse[spec].read() for spec in schema.STAR_TABLES}, "loaded"
    )
    quarantined = {
        spec.name: warehouse[quarantine].read()
        for spec, quarantine in QUARANTINES.items()
    }
    return (
        union_all([loaded_counts, count_rows(quarantined, "rejected")])
        .groupBy("table_name")
        .agg(
            F.expr("sum(loaded) as loaded_rows"),
            F.expr("coalesce(sum(rejected), 0) as rejected_rows"),
        )
    )


def rejected_rows(spark: SparkSession, target: Target) -> DataFrame:
    """List every quarantined row with its source table, source ID and rejection reason.

    The reason is 'too_long', with the column and its length, 'missing_parent', 'rejected_parent' or
    'null_consumption'. A reading's parent is its meter's owner.
    """
    warehouse = open_store(spark, target)

    def read_quarantine(source: TableSpec, spec: TableSpec) -> DataFrame:
        unknown_neighborhood_reason = (
            "rejected_parent" if source is schema.READING else "missing_parent"
        )
        reason = (
            f"case when reason = 'unknown_neighborhood' then '{unknown_neighborhood_reason}'"
            " when startswith(reason, 'unknown_') then 'missing_parent' else reason end as reason"
        )
        detail_fields = ("column_name", "text_length") if spec.max_length else ()
        return warehouse.read(QUARANTINES[spec]).selectExpr(
            f"'{source.name}' as source_table",
            f"{source.key[0]} as source_id",
            reason,
            *[
                f"{length_violation_sql(spec)}.{field} as {field}"
                for field in detail_fields
            ],
        )

    source_to_target = _DIMENSION_OF | {
        kind.source: kind.spec for kind in (CONSUMPTION, FAULTS)
    }
    return union_all(read_quarantine(*pair) for pair in source_to_target.items())


def create_tables(
    spark: SparkSession,
    target: Target,
    specs: Sequence[TableSpec] = schema.DECLARED_TABLES,
) -> None:
    """Create any tables missing from the target, empty and with their declared schemas."""
    store = open_store(spark, target)
    run_concurrently(spark, *[store[spec].create for spec in specs])


def load_warehouse(
    spark: SparkSession, source: Source, target: Target = None, labels: Labels = TURKISH
) -> DataFrame:
    """Load the three dimensions and two facts, and return the loaded and rejected row counts.

    No cleansing is applied: duplicate entries, negative volumes and open faults are all loaded.
    Subscribers and faults without a neighborhood, and readings without a consumption or an owner,
    are quarantined. Rows with a string over its declared length are quarantined without
    truncation, along with every row that depends on them.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    tables.open_all(schema.OPERATIONAL_TABLES)
    create_tables(spark, warehouse, schema.STAR_TABLES)
    load_facts(tables, warehouse, [CONSUMPTION, FAULTS], labels)
    return summarize_load(warehouse)


def load_dim_neighborhood(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the neighborhoods with their source keys, and return the stored dimension."""
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    check_sources(tables, [schema.NEIGHBORHOOD])
    store_neighborhoods(tables, warehouse)
    return warehouse[schema.DIM_NEIGHBORHOOD].read()


def load_dim_subscriber(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the subscribers without their contact details, and return the stored dimension."""
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    check_sources(tables, [schema.NEIGHBORHOOD, schema.SUBSCRIBER])
    store_subscribers(tables, warehouse)
    return warehouse[schema.DIM_SUBSCRIBER].read()


def load_dim_date(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the distinct reading and fault start dates, and return the stored dimension.

    Surrogate keys follow date order, unless stored facts or anomalies reference the existing keys.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    rebuild_dates(
        warehouse, transform.get_event_dates(tables["reading"], tables["fault"])
    )
    return warehouse[schema.DIM_DATE].read()


def load_fact_consumption(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the consumption fact after its three dimensions, and return the stored table."""
    warehouse = open_store(spark, target)
    load_facts(open_inputs(spark, source), warehouse, [CONSUMPTION])
    return warehouse[schema.FACT_CONSUMPTION].read()


def load_fact_fault(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the fault fact after its two dimensions, and return the stored table."""
    warehouse = open_store(spark, target)
    load_facts(open_inputs(spark, source), warehouse, [FAULTS])
    return warehouse[schema.FACT_FAULT].read()
