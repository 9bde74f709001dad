"""Publish the warehouse under stable names in the session catalog, for SQL clients."""

from __future__ import annotations

import re
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hydrostar.plans.incremental.facts import follow_log
from hydrostar.plans.warehouse import load
from hydrostar.plans.warehouse.export import CONSUMPTION_WIDE, export_consumption_wide
from hydrostar.session import run_concurrently, create_literal_df
from hydrostar.sources import schema
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import COUNT, TOTAL, TableSpec
from hydrostar.sources.store import Target, open_store

PUBLISHED = (*schema.STAR_TABLES, schema.ANOMALY, CONSUMPTION_WIDE)
CATALOG_AUDIT = TableSpec(
    "catalog_audit",
    {
        "stage": "int",
        "year_month": "string",
        "fact_count": COUNT,
        "fact_total": TOTAL,
        "fault_count": COUNT,
        "export_count": COUNT,
        "export_total": TOTAL,
    },
)
# Each distinct subscriber key in the facts is looked up in the dimension once. Only orphan keys
# are broadcast, and a consistent warehouse has none, so the facts themselves are not shuffled.
_MONTHS_BY_NAME = """
with strangers as (
    select subscriber_id from (select distinct subscriber_id from {names}.fact_consumption)
    left join (select subscriber_id, 1 as known from {names}.dim_subscriber) using (subscriber_id)
    where known is null
)
select {stage} as stage, format_string('%04d-%02d', year, month) as year_month,
    count(fact) as fact_count, coalesce(sum(fact), 0) as fact_total, count(fault) as fault_count,
    count(exported) as export_count, coalesce(sum(exported), 0) as export_total
from (
    select /*+ broadcast(strangers) */
        year, month, consumption as fact, null as fault, null as exported
    from {names}.fact_consumption join {names}.dim_date using (date_id)
    join {names}.dim_neighborhood using (neighborhood_id)
    anti join strangers using (subscriber_id)
    union all
    select year, month, null, fault_id, null
    from {names}.fact_fault join {names}.dim_date using (date_id)
    join {names}.dim_neighborhood using (neighborhood_id)
    union all
    select year, month, null, null, consumption from {names}.consumption_wide
)
group by year, month"""


def publish_catalog(spark: SparkSession, target: Target, namespace: str) -> DataFrame:
    """Publish the star schema, anomalies and wide export as views, and return the view names.

    The warehouse records the namespace, so every later load, merge or export that runs with this
    catalog repoints the views at the new data. No data is copied.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", namespace):
        raise ValueError(f"not a plain namespace: {namespace!r}")
    warehouse = open_store(spark, target)
    load.create_tables(spark, warehouse, PUBLISHED)
    spark.sql(
        f"create namespace if not exists {namespace} location '{warehouse.path}/catalog'"
    )
    run_concurrently(
        spark, *[partial(warehouse[spec].register, namespace) for spec in PUBLISHED]
    )
    view_names = [{"name": f"{namespace}.{spec.name}"} for spec in PUBLISHED]
    return create_literal_df(spark, view_names, {"name": "string"})


def audit_catalog(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    namespace: str | None = None,
    month: str = "2024-12",
) -> DataFrame:
    """Run the warehouse life cycle and return the monthly totals of its views after each stage.

    The stages are load with export, merge of the reading changes, export of one ``month``, and
    reload. After each, a new session queries the views by name alone, as a dashboard would.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    namespace, audit = namespace or f"warehouse_{uuid4().hex}", warehouse[CATALOG_AUDIT]

    def query_monthly_totals(stage: int) -> DataFrame:
        return spark.newSession().sql(
            _MONTHS_BY_NAME.format(stage=stage, names=namespace)
        )

    load.load_warehouse(spark, tables, warehouse)
    export_consumption_wide(spark, warehouse, warehouse)
    publish_catalog(spark, warehouse, namespace)
    audit.replace(query_monthly_totals(1))
    follow_log(tables, warehouse, load.CONSUMPTION)
    audit.append(query_monthly_totals(2))
    export_consumption_wide(spark, warehouse, warehouse, month)
    audit.append(query_monthly_totals(3))
    load.load_warehouse(spark, tables, warehouse)
    audit.append(query_monthly_totals(4))
    return audit.read()
