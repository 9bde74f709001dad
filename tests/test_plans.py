"""Tests for the physical plan properties that let jobs scale to much larger tables."""

import re

import pytest

from hydrostar.learning import profiles
from hydrostar.operators import joins, pruning
from hydrostar.plans.anomalies import backtest, triage, variants
from hydrostar.plans.anomalies.expected_sql import SIGNALS_BY_FINDING
from hydrostar.plans.faults import outages, repairs
from hydrostar.plans.incremental import as_of, totals
from hydrostar.plans.intake import checks, ingest
from hydrostar.plans.metering import registers
from hydrostar.plans.reports import consumption, dashboard
from hydrostar.plans.warehouse import preview
from hydrostar.session import GROUP_ROW_LIMIT
from hydrostar.sources.scratch import materialize
from hydrostar.streaming import readings
from tests.compare import assert_matches_sql, assert_rows, name_of
from tests.conftest import settings


def get_executed_plan(spark, df):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        registers.running_register,
        registers.stuck_meters,
        triage.leak_episodes,
        outages.outage_windows,
        repairs.repeat_faults,
        ingest.assign_keys,
        consumption.consumption_concentration,
    ],
    ids=name_of,
)
def test_every_window_is_partitioned_by_block(spark, odd, at_scale, job):
    plan = get_executed_plan(spark, job(spark, odd))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindow", plan)
    assert windows and all("_block" in window for window in windows)


@pytest.mark.parametrize(
    "job",
    [
        dashboard.monthly_consumption,
        dashboard.anomalies_by_neighborhood,
        variants.anomalies_past_only,
        triage.anomalies_near_faults,
        checks.check_references,
        preview.reading_owner,
    ],
    ids=name_of,
)
def test_large_lookups_are_salted_equi_joins_without_python_udfs(
    spark, odd, at_scale, job
):
    plan = get_executed_plan(spark, job(spark, odd))
    assert re.search(r"hashpartitioning\(_route\S+ _salt", plan)
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (variants.anomalies_past_only, ["subscriber_id", "read_on"]),
        (variants.anomalies_iterative_clipping, ["subscriber_id"]),
        (variants.anomalies_peer_group, ["month_index", "district", "tariff"]),
        (triage.anomalies_near_faults, ["neighborhood_id", "read_on"]),
        (as_of.attribute_readings_as_of, ["subscriber_id", "read_on"]),
        (profiles.score_unusual_meters, ["tariff_kind"]),
        (totals.refresh_anomalies, ["subscriber_id"]),
        (readings.stream_anomaly_alerts, ["subscriber_id"]),
    ],
    ids=name_of,
)
def test_every_hot_key_join_is_salted(spark, odd, at_scale, monkeypatch, job, keys):
    recorded_keys = []
    original_join = joins._private_join

    def record_join(rows, table, on, how):
        if on != keys or not table.isEmpty():
            recorded_keys.append(on)
        return original_join(rows, table, on, how)

    monkeypatch.setattr(joins, "_private_join", record_join)
    with settings(
        spark, {GROUP_ROW_LIMIT: "2", "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        job(spark, odd)
    assert [*keys, "_salt"] in recorded_keys and keys not in recorded_keys


def test_pruning_keeps_rows_scanned_constant_as_history_grows(spark, at_scale):
    batch = materialize(spark.sql("select explode(array(-5L, 7, 2500, 90000)) as id"))

    def count_scanned_rows(num_files):
        history = materialize(spark.range(0, 1000 * num_files, 1, num_files))
        assert_rows(pruning.semi_join(history, batch, "id"), [(7,), (2500,)])
        pruned = pruning.filter_by_key_ranges(history, batch, "id")
        pruned.collect()
        scan = pruned._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(4) == count_scanned_rows(40) == 2000


def test_backtest_matches_reference_sql_at_scale(spark, odd, at_scale):
    assert_matches_sql(backtest.backtest_detector(spark, odd), odd, SIGNALS_BY_FINDING)


def test_readings_are_pruned_and_not_shuffled_with_small_dimensions(spark, odd):
    plan = get_executed_plan(spark, dashboard.consumption_by_neighborhood(spark, odd))
    assert "ReadSchema: struct<meter_id:bigint,consumption:decimal(10,2)>" in plan
    assert "PushedFilters: [IsNotNull(consumption)" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "neighborhood_name"
    ]


def test_top_consumers_applies_group_limit_before_shuffle(spark, odd):
    plan = get_executed_plan(spark, consumption.top_consumers_by_district(spark, odd))
    assert re.search("WindowGroupLimit.*Partial", plan)
