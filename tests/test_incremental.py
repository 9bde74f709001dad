"""Tests that incremental merges match a full recomputation across batches and interrupted runs."""

import pytest

from hydrostar.plans.incremental import as_of, dimensions, facts, totals
from hydrostar.plans.incremental import expected_sql as sql
from hydrostar.plans.star_sql import apply_changes, validated_readings_sql
from hydrostar.sources import schema
from tests.compare import (
    assert_gapless,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    name_of,
    collect_rows,
)
from tests.tables import add_file, make_edge_case_rows, small_town_rows, write_tables

CHANGE_LOGS = ("subscriber_change", "reading_change", "fault_change")


@pytest.fixture
def half_delivered(tmp_path):
    """Return an edge-case source with half of each shuffled change log, and a callback to append the rest."""
    tables = make_edge_case_rows()
    source = write_tables(
        tmp_path / "source",
        **{**tables, **{log: tables[log][::2] for log in CHANGE_LOGS}},
    )

    def append_remaining_changes():
        for log in CHANGE_LOGS:
            add_file(source, log, tables[log][1::2])

    return source, append_remaining_changes


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (facts.merge_fact_consumption, sql.MERGED_CONSUMPTION_FACTS),
        (as_of.attribute_readings_as_of, sql.READINGS_AS_OF),
    ],
    ids=name_of,
)
def test_job_matches_sql(spark, odd, at_scale, job, expected):
    assert_matches_sql(job(spark, odd).drop("fact_id"), odd, expected)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            dimensions.upsert_dim_subscriber,
            "dim_subscriber",
            sql.CURRENT_DIM_SUBSCRIBER,
        ),
        (facts.merge_fact_fault, "fact_fault", sql.MERGED_FAULT_FACTS),
        (
            totals.restate_monthly_consumption,
            "district_month_total",
            sql.RESTATED_MONTHLY_CONSUMPTION,
        ),
        (totals.refresh_baselines, "subscriber_baseline", sql.REFRESHED_BASELINES),
        (totals.refresh_anomalies, "current_anomaly", sql.ANOMALY_TRANSITIONS),
    ],
    ids=name_of,
)
def test_job_matches_full_recompute_after_interruption_and_late_changes(
    spark, half_delivered, store, stop_before, job, table, expected
):
    source, append_remaining_changes = half_delivered
    with stop_before(table, "merge"):
        job(spark, source, store)
    append_remaining_changes()
    job(spark, source, store)
    mtimes_before = get_file_mtimes(store.path)
    assert_matches_sql(job(spark, source, store), source, expected)
    assert get_file_mtimes(store.path) == mtimes_before


def test_merge_preserves_fact_ids_and_quarantines_rejected_readings(
    spark, half_delivered, store, stop_before
):
    source, append_remaining_changes = half_delivered
    with stop_before("quarantine_reading", "merge"):
        facts.merge_fact_consumption(spark, source, store)
    append_remaining_changes()
    merged_df = facts.merge_fact_consumption(spark, source, store)
    assert_matches_sql(merged_df.drop("fact_id"), source, sql.MERGED_CONSUMPTION_FACTS)
    initial_df = store[schema.FACT_CONSUMPTION].read_loaded()
    initial_ids = dict(collect_rows(initial_df.select("reading_id", "fact_id")))
    merged_ids = dict(collect_rows(merged_df.select("reading_id", "fact_id")))
    assert len(set(merged_ids.values())) == len(merged_ids)
    for reading_id, fact_id in merged_ids.items():
        assert (
            fact_id == initial_ids[reading_id]
            if reading_id in initial_ids
            else fact_id > len(initial_ids)
        )
    rejected_sql = f"""SELECT reading_id, reason FROM {validated_readings_sql(apply_changes("reading"))}
        WHERE reason IS NOT NULL"""
    quarantine_df = (
        store[schema.READING_QUARANTINE].read().select("reading_id", "reason")
    )
    assert_matches_sql(quarantine_df, source, rejected_sql)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (dimensions.extend_dim_date, sql.EXTENDED_DIM_DATE),
        (dimensions.subscriber_history, sql.SUBSCRIBER_HISTORY),
    ],
    ids=name_of,
)
def test_rerun_with_same_changes_writes_no_files(
    spark, odd, at_scale, store, job, expected
):
    job(spark, odd, store)
    mtimes_before = get_file_mtimes(store.path)
    assert_matches_sql(job(spark, odd, store), odd, expected)
    assert get_file_mtimes(store.path) == mtimes_before


def test_quarantine_replay_loads_released_readings_exactly_once(
    spark, odd, at_scale, store, stop_before
):
    with stop_before("quarantine_reading", "merge"):
        facts.replay_quarantine(spark, odd, store)
    outcomes_df = facts.replay_quarantine(spark, odd, store)
    assert_matches_sql(outcomes_df, odd, sql.QUARANTINE_OUTCOMES)
    facts_df = store[schema.FACT_CONSUMPTION].read()
    assert_gapless(facts_df, "fact_id")
    assert facts_df.join(
        store[schema.DIM_SUBSCRIBER].read(), "subscriber_id", "anti"
    ).isEmpty()
    rejected_df = outcomes_df.filter("outcome = 'held'").select(
        "reading_id", "current_reason"
    )
    quarantine_df = (
        store[schema.READING_QUARANTINE].read().select("reading_id", "reason")
    )
    assert_rows(quarantine_df, collect_rows(rejected_df))


def test_restatement_rewrites_only_affected_months(spark, tmp_path, store):
    date_change = (1, "U", "2025-01-01", 501, 5, "2024-02-10", 5, "7.50")
    source = write_tables(
        tmp_path / "source", **small_town_rows(), reading_change=[date_change]
    )
    totals.restate_monthly_consumption(spark, source, store)
    rewritten_df = store[totals.DISTRICT_TOTALS.spec].read_written("reading_change_1")
    expected = [("North", "2024-01"), ("North", "2024-02")]
    assert_rows(rewritten_df.select("district", "year_month"), expected)
