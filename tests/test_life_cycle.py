"""Sequences of write jobs on one warehouse, checked against hand-computed results."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from hydrostar.plans.anomalies import detector
from hydrostar.plans.incremental import dimensions, facts, refresh
from hydrostar.plans.incremental.expected_sql import WAREHOUSE_TOTALS_BY_BATCH
from hydrostar.plans.intake.loading import load_intake_to_warehouse
from hydrostar.plans.reports import dashboard
from hydrostar.plans.warehouse import catalog, export, load, nightly, strict
from hydrostar.plans.warehouse.expected_sql import MONTHS_AFTER_EACH_STAGE
from hydrostar.plans.warehouse.reconcile import reconcile_warehouse
from hydrostar.sources import schema
from hydrostar.streaming.readings import stream_meter_state
from tests.compare import (
    assert_gapless,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    collect_rows,
)
from tests.tables import add_file, small_town_rows, write_tables

CHANGED_AT = "2025-01-10"


@pytest.fixture
def town(tmp_path):
    """Write a copy of the small-town dataset that the test can modify."""
    return write_tables(tmp_path / "town", **small_town_rows())


def test_merges_do_not_reapply_stale_changes_after_newer_nightly_load(
    spark, town, tmp_path, store
):
    def merge_all(source):
        consumption = facts.merge_fact_consumption(spark, source, store).filter(
            "reading_id = 501"
        )
        fault = facts.merge_fact_fault(spark, source, store).filter("fault_id = 5")
        subscriber = dimensions.upsert_dim_subscriber(spark, source, store).filter(
            "subscriber_id = 5"
        )
        return (
            *consumption.first()[-2:],
            fault.first().fault_type,
            subscriber.first().tariff,
        )

    def make_rows(volume, label):
        return {
            "reading": (501, 5, "2024-01-01", 100, volume),
            "fault": (5, 4, label, "2025-01-05 00:00:00", None, None, None),
            "subscriber": (5, "S5", None, 1, label, "2020-03-15", None),
        }

    for name, row in make_rows(11, "old").items():
        add_file(town, f"{name}_change", [(1, "U", CHANGED_AT, *row)])
    nightly.nightly_run(spark, town, store)
    assert merge_all(town) == (11, "updated", "old", "old")

    newer = small_town_rows()
    for name, row in make_rows(99, "new").items():
        newer[name] = [
            row if existing[0] == row[0] else existing for existing in newer[name]
        ]
    newer = write_tables(tmp_path / "newer", **newer)
    nightly.nightly_run(spark, newer, store)
    assert merge_all(newer) == (99, "untouched", "new", "new")
    mtimes_before = get_file_mtimes(store.path)
    merge_all(newer)
    assert get_file_mtimes(store.path) == mtimes_before
    assert ("new", Decimal(99), 1) in collect_rows(
        dashboard.consumption_by_tariff(spark, store)
    )
    assert_rows(
        dashboard.anomalies_by_neighborhood(spark, store),
        [("Center", 2), ("Harbor", 2)],
    )


def test_reports_use_single_detector_run(spark, small_town, store):
    detector.append_anomaly_runs(spark, small_town, store, thresholds=(3, 2, 2))
    reports = (
        detector.top_anomalies,
        dashboard.anomaly_detail,
        dashboard.anomalies_by_neighborhood,
    )
    for report in reports:
        stored, recomputed = (
            report(spark, source).drop("anomaly_id") for source in (store, small_town)
        )
        assert_rows(stored, collect_rows(recomputed))
    assert_rows(
        dashboard.anomalies_by_neighborhood(spark, store, run_number=1), [("Center", 2)]
    )
    detector.run_detector(spark, store, threshold=9, run_number=4)
    assert detector.top_anomalies(spark, store).isEmpty()
    with pytest.raises(ValueError, match="has not finished"):
        dashboard.anomaly_detail(spark, store, run_number=5)


def test_date_keys_are_reassigned_in_date_order_unless_referenced(spark, town, store):
    def get_dates():
        return [row[1] for row in sorted(collect_rows(store.read(schema.DIM_DATE)))]

    load.load_warehouse(spark, town, store)
    add_file(town, "reading", [(900, 5, "2019-01-01", 1, 1)])
    load.load_warehouse(spark, town, store)
    assert get_dates() == sorted(get_dates()) and len(get_dates()) == 16
    add_file(town, "reading", [(901, 5, "2018-01-01", 1, 1)])
    dates_before = get_dates()
    load.load_dim_date(spark, town, store)
    assert get_dates() == [*dates_before, date(2018, 1, 1)]
    detector.append_anomalies_if_any(spark, town, store)
    detail = dashboard.anomaly_detail(spark, store).filter("reading_id = 107")
    assert collect_rows(detail.select("date")) == [(date(2024, 7, 1),)]


def test_missing_column_raises_before_any_write(spark, town, store):
    load.load_fact_consumption(spark, town, store)
    mtimes_before = get_file_mtimes(store.path)
    file = town / "reading.parquet" / "part-000.parquet"
    pq.write_table(pq.read_table(file).rename_columns({"consumption": "volume"}), file)
    for job in (
        load.load_fact_consumption,
        detector.detect_anomalies,
        stream_meter_state,
    ):
        with pytest.raises(schema.SchemaError, match="consumption .* missing"):
            job(spark, town, store)
    with pytest.raises(schema.SchemaError):
        dashboard.monthly_consumption(spark, town)
    assert get_file_mtimes(store.path) == mtimes_before


def test_rows_with_overlong_strings_are_rejected_with_their_dependents(
    spark, town, store
):
    add_file(
        town, "neighborhood", [(8, "ş" * 100, "x" * 101), (9, "ş" * 100, "😀" * 100)]
    )
    subscribers = [
        (8, "S8", None, 8),
        (9, "n" * 151, None, 9),
        (10, "n" * 150, None, 9),
    ]
    add_file(
        town, "subscriber", [(*row, "Konut", "2020-01-01", None) for row in subscribers]
    )
    add_file(
        town, "meter", [(10 * key, key, None, "2020-01-01") for key, *_ in subscribers]
    )
    add_file(
        town,
        "reading",
        [(100 * key, 10 * key, "2024-01-01", 1, 1) for key, *_ in subscribers],
    )
    add_file(town, "fault", [(8, 8, None, "2024-01-01", None, None, None)])
    load.load_warehouse(spark, town, store)
    dependent_rows = [
        ("subscriber", 8),
        ("reading", 800),
        ("reading", 900),
        ("fault", 8),
    ]
    expected = [
        ("neighborhood", 8, "too_long", "district", 101),
        ("subscriber", 9, "too_long", "full_name", 151),
        *[(*row, "rejected_parent", None, None) for row in dependent_rows],
    ]
    assert_rows(load.rejected_rows(spark, store), expected)
    refresh.check_referential_integrity(store)


def test_strict_rerun_truncates_refused_and_skipped_tables(spark, town, store):
    strict.load_warehouse_strict(spark, town, store)
    add_file(town, "reading", [(900, 99, "2024-01-01", 5, 5)])
    result = strict.load_warehouse_strict(spark, town, store).filter("load_order > 2")
    expected = [("loaded", 15), ("refused", 0), ("skipped", 0)]
    assert_rows(result.select("outcome", "loaded_rows"), expected)


def test_subscriber_changes_quarantine_and_restore_facts(
    spark, town, store, stop_before
):
    def sum_last_column(report):
        return sum(row[-1] for row in collect_rows(report(spark, store)))

    detector.detect_anomalies(spark, town, store)
    original_ids = collect_rows(
        store.read(schema.FACT_CONSUMPTION).select("reading_id", "fact_id")
    )
    changes = [
        ("D", 1, "unknown_subscriber"),
        ("I", 99, "unknown_neighborhood"),
        ("U", 2, None),
    ]
    for change_id, (op, neighborhood_id, reason) in enumerate(changes):
        subscriber = (1, "S1", None, neighborhood_id, "Konut", "2020-03-15", None)
        add_file(town, "subscriber_change", [(change_id, op, CHANGED_AT, *subscriber)])
        with stop_before(
            "quarantine_reading" if reason else "fact_consumption", "merge"
        ):
            dimensions.upsert_dim_subscriber(spark, town, store)
        dimensions.upsert_dim_subscriber(spark, town, store)
        count, total, anomalies = (45, "1432.80", 3) if reason else (57, "1582.80", 4)
        assert sum_last_column(dashboard.consumption_by_tariff) == count
        for report in (
            dashboard.monthly_consumption,
            dashboard.consumption_by_neighborhood,
        ):
            assert sum_last_column(report) == Decimal(total)
        assert sum_last_column(dashboard.anomalies_by_neighborhood) == anomalies
        quarantined = store.read(schema.READING_QUARANTINE).select("meter_id", "reason")
        assert collect_rows(quarantined) == [(1, reason)] * (57 - count)
    restored = store.read(schema.FACT_CONSUMPTION)
    assert_rows(restored.select("reading_id", "fact_id"), original_ids)
    assert restored.filter("reading_id = 101").first().neighborhood_id == 2


def test_batch_refresh_keeps_tables_consistent_after_interruption(
    spark, odd, store, stop_before
):
    with stop_before("fact_consumption", "merge"):
        refresh.refresh_in_batches(spark, odd, store)
    batch_totals = refresh.refresh_in_batches(spark, odd, store)
    assert_matches_sql(batch_totals, odd, WAREHOUSE_TOTALS_BY_BATCH)
    mtimes_before = get_file_mtimes(store.path)
    refresh.refresh_warehouse(spark, odd, store)
    assert get_file_mtimes(store.path) == mtimes_before


def test_published_catalog_stays_up_to_date(spark, odd, store):
    audit = catalog.audit_catalog(spark, odd, store, "water")
    assert_matches_sql(audit, odd, MONTHS_AFTER_EACH_STAGE)
    mtimes_before = get_file_mtimes(store.path)
    catalog.publish_catalog(spark, store, "water")
    assert get_file_mtimes(store.path) == mtimes_before
    for spec in catalog.PUBLISHED:
        assert spark.table(f"water.{spec.name}").dtypes == list(spec.columns.items())
    assert_gapless(spark.table("water.fact_consumption"), "fact_id")
    export.export_consumption_wide(spark, store, store, month="2024-12")
    assert len(store[export.CONSUMPTION_WIDE].superseded()) == 1
    exported = spark.table("water.consumption_wide")
    assert exported.count() == spark.table("water.fact_consumption").count()


def test_reconciliation_finds_missing_surplus_and_stale_rows(
    spark, town, tmp_path, store
):
    load.load_warehouse(spark, town, store)
    mtimes_before = get_file_mtimes(store.path)
    rows = small_town_rows()
    rows["subscriber"][4] = (5, "s5", "unused", 2, "Konut", "2020-12-31", None)
    rows["fault"][0] = (6, *rows["fault"][0][1:])
    expected = [
        ("dim_subscriber", 5, "stale", "full_name,neighborhood_id"),
        ("fact_consumption", 501, "stale", "neighborhood_id"),
        ("fact_fault", 1, "surplus", None),
        ("fact_fault", 6, "missing", None),
    ]
    assert_rows(
        reconcile_warehouse(spark, write_tables(tmp_path / "now", **rows), store),
        expected,
    )
    assert get_file_mtimes(store.path) == mtimes_before


def test_intake_loads_into_star_schema_exactly_once(spark, town, store, stop_before):
    uploads = [
        (7, "2025-04-03", 1, "2025-04-02", "9", "1.005"),
        (8, "2025-04-01", 1, "never", "9", "1"),
        (9, "2025-04-02", 2, "2024-01-01", "9", None),
    ]
    payload = '{"started_at": "2019-01-01T10:00:00", "ended_at": "2019-01-01T11:30:00"}'
    add_file(town, "reading_upload", uploads * 2)
    add_file(town, "fault_report", [(3, "2025-04-01", 4, payload)])
    with stop_before("quarantine_reading", "append"):
        load_intake_to_warehouse(spark, town, store)
    add_file(town, "reading_upload", [(1, "2025-01-01", 5, "2025-04-02", "9", "2")])
    expected = [
        ("reading_upload", 9, 707, date(2024, 1, 1), 1, 2, 3, None, "null_consumption"),
        (
            "reading_upload",
            7,
            708,
            date(2025, 4, 2),
            17,
            1,
            1,
            Decimal("1.01"),
            "loaded",
        ),
        ("reading_upload", 1, 709, date(2025, 4, 2), 17, 5, 1, Decimal(2), "loaded"),
        ("fault_report", 3, 6, date(2019, 1, 1), 16, None, 4, Decimal("1.5"), "loaded"),
    ]
    assert_rows(load_intake_to_warehouse(spark, town, store), expected)
    mtimes_before = get_file_mtimes(store.path)
    load_intake_to_warehouse(spark, town, store)
    assert get_file_mtimes(store.path) == mtimes_before
    assert_gapless(store.read(schema.FACT_CONSUMPTION), "fact_id")
