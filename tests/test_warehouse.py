"""Tests for full warehouse loads, snapshots, exports and the nightly run."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hydrostar.functions.labels import Labels
from hydrostar.operators.integrity import IntegrityError
from hydrostar.plans.reports import dashboard
from hydrostar.plans.reports import expected_sql as report_sql
from hydrostar.plans.star_sql import validated_readings_sql
from hydrostar.plans.warehouse import expected_sql as sql
from hydrostar.plans.warehouse import export, load, nightly, preview, snapshot, strict
from hydrostar.sources import schema
from tests.compare import (
    assert_gapless,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    name_of,
    collect_rows,
)
from tests.tables import add_file, small_town_rows, write_tables


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (load.load_dim_neighborhood, sql.DIM_NEIGHBORHOOD),
        (load.load_dim_subscriber, sql.DIM_SUBSCRIBER),
        (load.load_dim_date, sql.DIM_DATE),
        (strict.load_warehouse_strict, sql.STRICT_LOAD_OUTCOMES),
        (export.export_consumption_wide, sql.CONSUMPTION_WIDE),
        (snapshot.extract_table, sql.ALL_READINGS),
        (snapshot.scan_columns, sql.READING_VOLUMES),
        (snapshot.append_table, sql.ALL_FAULTS),
        (snapshot.provision_tables, sql.PROVISIONED_TABLES),
        (preview.dim_neighborhood, sql.DIM_NEIGHBORHOOD),
        (preview.dim_subscriber, sql.DIM_SUBSCRIBER),
        (preview.observed_dates, sql.OBSERVED_DATES),
        (preview.dim_date, sql.DIM_DATE),
        (preview.reading_owner, sql.READING_OWNER),
        (preview.reading_date_key, sql.READING_DATE_KEY),
        (preview.fault_date_key, sql.FAULT_DATE_KEY),
        (preview.fault_duration, sql.FAULT_DURATION),
        (preview.fact_consumption, sql.NUMBERED_CONSUMPTION_FACTS),
        (preview.fact_fault, sql.NUMBERED_FAULT_FACTS),
        (preview.star_join, sql.STAR_JOIN),
        (preview.load_counts, sql.LOAD_COUNTS),
    ],
    ids=name_of,
)
def test_job_matches_expected_sql(spark, odd, at_scale, job, expected):
    assert_matches_sql(job(spark, odd), odd, expected)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (load.load_fact_consumption, sql.CONSUMPTION_FACTS),
        (load.load_fact_fault, sql.FAULT_FACTS),
    ],
    ids=name_of,
)
def test_facts_load_with_gapless_ids(spark, sample_data, job, expected):
    facts_df = job(spark, sample_data / "sf0.01")
    assert_matches_sql(facts_df.drop("fact_id"), sample_data / "sf0.01", expected)
    assert_gapless(facts_df, "fact_id")


def test_interrupted_load_completes_on_rerun(spark, odd, at_scale, store, stop_before):
    load.create_tables(spark, store)
    with stop_before("fact_consumption"):
        load.load_warehouse(spark, odd, store)
    assert_matches_sql(load.load_warehouse(spark, odd, store), odd, sql.LOAD_SUMMARY)
    for spec, expected in zip(schema.FACTS, (sql.CONSUMPTION_FACTS, sql.FAULT_FACTS)):
        assert_matches_sql(store[spec].read().drop("fact_id"), odd, expected)
        assert_gapless(store[spec].read(), "fact_id")
    rejected_sql = f"FROM {validated_readings_sql()} WHERE reason IS NOT NULL"
    assert_matches_sql(store[schema.READING_QUARANTINE].read(), odd, rejected_sql)


@pytest.mark.parametrize(
    ("table", "row", "problem"),
    [
        ("neighborhood", (1, "Again", "West"), "neighborhood_id repeats"),
        ("reading", (900, 1, None, 5, 5), "read_on is null"),
    ],
)
def test_load_writes_no_rows_on_integrity_error(
    spark, tmp_path, store, table, row, problem
):
    source = write_tables(tmp_path / "source", **small_town_rows())
    add_file(source, table, [row])
    with pytest.raises(IntegrityError, match=problem):
        load.load_warehouse(spark, source, store)
    assert all(store[spec].read().isEmpty() for spec in schema.STAR_TABLES)


def test_load_uses_custom_labels(spark, small_town, store):
    labels = Labels(
        tuple("JFMAMJJASOND"), ("winter", "spring", "summer", "fall"), "high", "low"
    )
    load.load_warehouse(spark, small_town, store, labels=labels)
    date_df = store[schema.DIM_DATE].read().filter("date_id = 4")
    assert collect_rows(date_df) == [(4, date(2024, 3, 10), 2024, 3, "M", 1, "spring")]


def test_strict_load_resumes_from_rejected_table(spark, tmp_path, store):
    source = write_tables(tmp_path / "source", **small_town_rows())
    add_file(source, "reading", [(900, 99, "2024-01-01", 5, 5)])

    def run_strict_load():
        result_df = strict.load_warehouse_strict(spark, source, store).orderBy(
            "load_order"
        )
        return collect_rows(result_df.select("outcome", "bad_rows", "loaded_rows"))

    dimension_outcomes = [("loaded", 0, 4), ("loaded", 0, 7), ("loaded", 0, 15)]
    assert run_strict_load() == [
        *dimension_outcomes,
        ("refused", 1, 0),
        ("skipped", 0, 0),
    ]
    subscriber_mtimes = get_file_mtimes(store[schema.DIM_SUBSCRIBER].path)
    add_file(source, "meter", [(99, 1, None, "2020-01-01")])
    assert run_strict_load() == [
        *dimension_outcomes,
        ("loaded", 0, 58),
        ("loaded", 0, 5),
    ]
    assert get_file_mtimes(store[schema.DIM_SUBSCRIBER].path) == subscriber_mtimes
    mtimes_after_load = get_file_mtimes(store.path)
    assert run_strict_load()[3] == ("loaded", 0, 58)
    assert get_file_mtimes(store.path) == mtimes_after_load


def test_snapshot_is_exact_copy_usable_as_source(spark, odd, small_town, store):
    snapshot.extract_snapshot(spark, small_town, store)
    assert_matches_sql(
        snapshot.extract_snapshot(spark, odd, store), odd, sql.SNAPSHOT_MANIFEST
    )
    for spec in schema.OPERATIONAL_TABLES:
        assert_matches_sql(store[spec].read(), odd, f"FROM {spec.name}")
    report_df = dashboard.monthly_consumption(spark, store)
    assert_matches_sql(report_df, odd, report_sql.MONTHLY_CONSUMPTION)


def test_interrupted_snapshot_leaves_manifest_empty(
    spark, small_town, store, stop_before
):
    snapshot.extract_snapshot(spark, small_town, store)
    with stop_before("fault"):
        snapshot.extract_snapshot(spark, small_town, store)
    assert store[snapshot.MANIFEST].read().isEmpty()


def test_snapshot_rejects_missing_columns_and_type_mismatches(spark, tmp_path, store):
    source = write_tables(tmp_path / "source")
    pq.write_table(
        pa.table({"meter_id": ["1"]}), source / "meter.parquet" / "part-000.parquet"
    )
    with pytest.raises(
        schema.SchemaError, match="meter_id .* is string.*installed_on .* missing"
    ):
        snapshot.extract_snapshot(spark, source, store)
    assert not get_file_mtimes(store.path)


def test_monthly_export_overwrites_only_target_partition(
    spark, small_town, tmp_path, store
):
    initial_rows = collect_rows(
        export.export_consumption_wide(spark, small_town, store)
    )
    mtimes = get_file_mtimes(store.path)
    assert {path.parent.name for path in mtimes} == {
        f"month={month}" for month in range(1, 13)
    }
    corrected_rows = {**small_town_rows(), "reading": [(1, 1, "2024-03-31", 9, 9)]}
    corrected_source = write_tables(tmp_path / "corrected", **corrected_rows)
    export.export_consumption_wide(spark, corrected_source, store, month="2024-03")
    result_df = export.export_consumption_wide(
        spark, corrected_source, store, month="2024-04"
    )
    assert mtimes.items() <= get_file_mtimes(store.path).items()
    assert_rows(
        result_df.filter("month != 3"),
        [row for row in initial_rows if row[3] not in (3, 4)],
    )
    assert_rows(
        result_df.filter("month = 3").select("reading_id", "consumption"),
        [(1, Decimal(9))],
    )


def test_nightly_run_skips_completed_stages_on_resume(spark, odd, store, stop_before):
    with stop_before("report_anomaly_detail"):
        nightly.nightly_run(spark, odd, store)
    mtimes = [
        get_file_mtimes(store[spec].path)
        for spec in (*schema.STAR_TABLES, schema.ANOMALY)
    ]
    assert_matches_sql(
        nightly.nightly_run(spark, odd, store), odd, sql.PUBLISHED_REPORT_SIZES
    )
    assert [
        get_file_mtimes(store[spec].path)
        for spec in (*schema.STAR_TABLES, schema.ANOMALY)
    ] == mtimes
    stage_counts_df = store[nightly.RUN_LOG].read().groupBy("run_id", "stage").count()
    expected_counts = {"load": 5, "detect": 1, "publish": 7}
    assert_rows(
        stage_counts_df, [("night_1", *entry) for entry in expected_counts.items()]
    )
    for name in map(name_of, nightly.REPORTS):
        published_df = store.published(f"report_{name}").drop("anomaly_id")
        assert_matches_sql(published_df, odd, getattr(report_sql, name.upper()))
