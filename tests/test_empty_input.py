"""Tests that aggregation, model fitting and key assignment jobs handle empty input."""

import pytest

from hydrostar.learning import demand, profiles
from hydrostar.plans.anomalies import variants
from hydrostar.plans.faults import outages
from hydrostar.plans.intake import checks, ingest
from hydrostar.plans.metering import accounts, seasons
from hydrostar.plans.reports import consumption, sketches
from hydrostar.plans.warehouse import nightly, snapshot
from tests.compare import name_of, collect_rows
from tests.tables import small_town_rows, write_tables


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (nightly.nightly_run, 7),
        (snapshot.extract_snapshot, 5),
        (checks.check_not_null, 8),
        (checks.approx_source_profile, 26),
        (ingest.assign_keys, 0),
        (variants.anomalies_iterative_clipping, 0),
        (consumption.consumption_rollup, 0),
        (sketches.approx_heavy_consumers, 0),
        (seasons.fit_seasonal_factors, 0),
        (accounts.link_subscriber_accounts, 0),
        (outages.fault_backlog_daily, 0),
        (demand.forecast_district_demand, 0),
        (profiles.cluster_usage_profiles, 0),
    ],
    ids=name_of,
)
def test_job_runs_on_empty_tables(spark, tmp_path, job, rows):
    assert len(collect_rows(job(spark, write_tables(tmp_path)))) == rows


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path):
    tables = small_town_rows()
    source = write_tables(tmp_path, **{**tables, "meter": tables["meter"][:1]})
    assert [
        row[-1] for row in collect_rows(profiles.cluster_usage_profiles(spark, source))
    ] == [0]
