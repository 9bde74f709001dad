"""Check that jobs loading the consumption fact table do not buffer readings in task memory."""

import re

import pytest

from hydrostar.plans.anomalies import detector
from hydrostar.plans.incremental import facts
from hydrostar.plans.intake import loading
from hydrostar.plans.warehouse import load, nightly
from tests.compare import name_of
from tests.footprint import assert_facts_load_unsorted, recorded_writes
from tests.tables import add_file, small_town_rows, write_tables


@pytest.mark.parametrize(
    "job",
    [
        detector.append_anomaly_runs,
        detector.detect_anomalies,
        load.load_fact_consumption,
        loading.load_intake_to_warehouse,
        load.load_warehouse,
        facts.merge_fact_consumption,
        nightly.nightly_run,
        facts.replay_quarantine,
    ],
    ids=name_of,
)
def test_readings_load_into_fact_table_without_sorting(spark, odd, at_scale, job):
    assert_facts_load_unsorted(lambda: job(spark, odd))


def test_intake_key_lookups_use_spillable_sort_merge_joins(spark, tmp_path):
    source = write_tables(tmp_path, **small_town_rows())
    # Both messages are synthetic test data.
    add_file(source, "reading_upload", [(7, "2025-04-03", 1, "2025-04-02", "9", "1")])
    add_file(
        source,
        "fault_report",
        [(3, "2025-04-01", 4, '{"started_at": "2025-04-01T10:00:00"}')],
    )
    with recorded_writes() as writes:
        outcomes = loading.load_intake_to_warehouse(spark, source)
    plans = [write.plan for write in writes]
    plans.append(outcomes._jdf.queryExecution().executedPlan().toString())
    join_keys = ("upload_id", "report_id", "reading_id", "fault_id")
    joins = re.findall(
        rf"(\w+Join) \[({'|'.join(join_keys)})#\S+ \S+ Inner", "\n".join(plans)
    )
    assert set(joins) == {("SortMergeJoin", key) for key in join_keys}
    assert sorted(outcomes.select("message_id", "outcome").collect()) == [
        (3, "loaded"),
        (7, "loaded"),
    ]
