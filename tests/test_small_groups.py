"""Check that aggregations by subscriber and period scale task count, not task size, with input."""

import re

import pytest

from hydrostar.operators import groups
from hydrostar.plans.anomalies import expected_sql as anomalies_sql
from hydrostar.plans.anomalies import variants
from hydrostar.plans.reports import consumption
from hydrostar.plans.reports import expected_sql as reports_sql
from tests.compare import assert_matches_sql, name_of, run_query
from tests.footprint import recorded_writes


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (variants.anomalies_peer_group, anomalies_sql.ANOMALIES_PEER_GROUP),
        (
            consumption.neighborhood_monthly_scorecard,
            reports_sql.NEIGHBORHOOD_MONTHLY_SCORECARD,
        ),
        (variants.anomalies_past_only, anomalies_sql.ANOMALIES_PAST_ONLY),
    ],
    ids=name_of,
)
def test_partition_count_scales_with_reading_count(
    spark, odd, at_scale, monkeypatch, job, sql
):
    ((reading_count,),) = run_query(odd, "select count(*) from reading")
    monkeypatch.setattr(groups, "ROWS_PER_TASK", reading_count // 20)
    with recorded_writes() as writes:
        assert_matches_sql(job(spark, odd), odd, sql)
    repartition_pattern = (
        r"hashpartitioning\(subscriber_id\S+ (\d+)\), REPARTITION_BY_NUM"
    )
    (num_partitions,) = re.findall(
        repartition_pattern, "".join(write.plan for write in writes)
    )
    assert int(num_partitions) >= 20
