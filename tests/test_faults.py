"""Tests for the outage, fault backlog and repair jobs."""

import pytest

from hydrostar.plans.faults import expected_sql as sql
from hydrostar.plans.faults import outages, repairs
from tests.compare import assert_matches_sql, name_of, collect_rows
from tests.tables import write_tables

JOBS = [
    outages.outage_windows,
    outages.service_interruption_index,
    outages.fault_backlog_daily,
    repairs.repeat_faults,
    repairs.repair_time_survival,
]


@pytest.mark.parametrize("job", JOBS, ids=name_of)
def test_job_matches_sql(spark, odd, at_scale, job):
    assert_matches_sql(job(spark, odd), odd, getattr(sql, job.__name__.upper()))


@pytest.mark.parametrize("job", JOBS, ids=name_of)
def test_job_matches_sql_on_sample_data(spark, sample_data, job):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        job(spark, data_dir), data_dir, getattr(sql, job.__name__.upper())
    )


def test_fault_end_time_is_exclusive(spark, tmp_path):
    intervals = [
        ("2024-01-01 08:00", "2024-01-01 12:00"),
        ("2024-01-01 12:00", "2024-01-03 00:00"),
        ("2024-01-03 09:00", "2024-01-02 09:00"),
    ]
    faults = [
        (key, 1, None, *interval, None, None) for key, interval in enumerate(intervals)
    ]
    source = write_tables(tmp_path, neighborhood=[(1, "Center", "North")], fault=faults)
    backlog_df = (
        outages.fault_backlog_daily(spark, source)
        .orderBy("date")
        .drop("district", "date")
    )
    assert collect_rows(backlog_df) == [(2, 1, 1, 1), (0, 0, 1, 1), (1, 2, 0, 0)]
