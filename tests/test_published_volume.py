"""Check that publishing avoids shuffling unnecessary fact data."""

from decimal import Decimal
from uuid import uuid4

from hydrostar.plans.warehouse import catalog, export, load
from hydrostar.sources import schema
from hydrostar.sources.store import Table
from tests.conftest import settings
from tests.footprint import collect_shuffle_stats


def test_export_adds_location_and_season_columns_after_shuffle(
    spark, small_town, store, monkeypatch
):
    load.load_warehouse(spark, small_town, store)
    exported = []
    monkeypatch.setattr(Table, "replace", lambda table, df: exported.append(df))
    export.export_consumption_wide(spark, store, store)
    node = exported[0]._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RebalancePartitions":
        node = node.children().head()
    assert not {"neighborhood_name", "district", "season"} & set(
        node.schema().fieldNames()
    )


def test_audit_counts_known_subscriber_facts_without_shuffling_them(
    spark, small_town, store
):
    load.load_warehouse(spark, small_town, store)
    dim_subscriber = store[schema.DIM_SUBSCRIBER]
    database = f"town_{uuid4().hex}"
    dim_subscriber.merge(
        dim_subscriber.read().filter("subscriber_id != 5"), delete_where="true"
    )
    catalog.publish_catalog(spark, store, database)
    monthly_sql = catalog._MONTHS_BY_NAME.format(stage=1, names=database)
    totals = spark.sql(monthly_sql).selectExpr("sum(fact_count)", "sum(fact_total)")
    assert tuple(totals.first()) == (1, Decimal("7.50"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = collect_shuffle_stats(spark, lambda: spark.sql(monthly_sql))
    assert not [
        cols for cols, _ in shuffles if {"subscriber_id", "consumption"} <= set(cols)
    ]
