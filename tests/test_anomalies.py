"""Tests for the anomaly detector, its run history and its variants."""

import math
from datetime import datetime
from fractions import Fraction
from itertools import count

import pytest

from hydrostar.plans.anomalies import detector, preview, triage, variants
from hydrostar.plans.anomalies import expected_sql as sql
from hydrostar.plans.star_sql import FACTS
from hydrostar.sources.schema import ANOMALY
from tests.compare import (
    assert_gapless,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    name_of,
    run_query,
    collect_rows,
)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (preview.subscriber_baseline, sql.SUBSCRIBER_BASELINE),
        (preview.facts_with_baseline, sql.FACTS_WITH_BASELINE),
        (preview.fact_scores, sql.FACT_SCORES),
        (preview.outlying_facts, sql.OUTLYING_FACTS),
        (preview.labelled_outliers, sql.LABELLED_OUTLIERS),
        (preview.anomaly_records, sql.ANOMALY_RECORDS),
        (detector.top_anomalies, sql.TOP_ANOMALIES),
        (detector.append_anomaly_runs, sql.ANOMALY_RUNS),
        (detector.append_anomalies_if_any, sql.ANOMALY_RECORDS),
        (variants.anomalies_past_only, sql.ANOMALIES_PAST_ONLY),
        (variants.anomalies_season_adjusted, sql.ANOMALIES_SEASON_ADJUSTED),
        (variants.anomalies_robust, sql.ANOMALIES_ROBUST),
        (variants.anomalies_peer_group, sql.ANOMALIES_PEER_GROUP),
        (triage.anomaly_threshold_sweep, sql.ANOMALY_THRESHOLD_SWEEP),
        (triage.leak_episodes, sql.LEAK_EPISODES),
        (triage.anomalies_near_faults, sql.ANOMALIES_NEAR_FAULTS),
    ],
    ids=name_of,
)
def test_job_matches_sql(spark, odd, at_scale, job, expected):
    assert run_query(odd, expected)
    assert_matches_sql(job(spark, odd), odd, expected)


def test_detector_stores_anomalies_with_gapless_ids_and_single_timestamp(
    spark, sample_data
):
    data_dir = sample_data / "sf0.01"
    anomalies_df = detector.detect_anomalies(spark, data_dir)
    assert_matches_sql(
        anomalies_df.drop("anomaly_id", "detected_at"), data_dir, sql.ANOMALY_RECORDS
    )
    assert_gapless(anomalies_df, "anomaly_id")
    assert collect_rows(anomalies_df.selectExpr("count(distinct detected_at)")) == [
        (1,)
    ]


def test_threshold_is_inclusive_and_applies_before_rounding(spark, small_town):
    top_df = detector.top_anomalies(spark, small_town).selectExpr(
        "reading_id", "string(z_score)"
    )
    assert collect_rows(top_df) == [
        (107, "3.18"),
        (202, "-3.18"),
        (301, "2.00"),
        (302, "-2.00"),
    ]


def test_runs_overwrite_or_append_to_anomaly_table(
    spark, small_town, store, stop_before
):
    # This local time falls in the session time zone's daylight saving gap.
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    first_run_rows = collect_rows(
        detector.detect_anomalies(spark, small_town, store, detected_at=dst_gap_time)
    )
    assert {row[-1] for row in first_run_rows} == {dst_gap_time}

    with stop_before("anomaly_run"):
        detector.run_detector(spark, store, run_number=2)
    assert collect_rows(detector.run_detector(spark, store, run_number=2)) == [
        (2, 2.0, 57, 4, 5, 8)
    ]
    mtimes_before = get_file_mtimes(store[ANOMALY].path)
    detector.run_detector(spark, store, run_number=2)
    empty_run_df = detector.run_detector(spark, store, threshold=4, run_number=3)
    assert collect_rows(empty_run_df) == [(3, 4.0, 57, 0, None, None)]
    assert get_file_mtimes(store[ANOMALY].path) == mtimes_before
    assert_rows(store[ANOMALY].read().filter("anomaly_id <= 4"), first_run_rows)

    detector.run_detector(spark, store, threshold=4)
    assert store[ANOMALY].read().isEmpty()


def test_detector_requires_loaded_warehouse(spark, store):
    with pytest.raises(FileNotFoundError):
        detector.run_detector(spark, store)


def reference_sigma_clip(subscriber_id, volume_by_reading):
    clipped_rows = []
    for iteration in count(1):
        values = {key: Fraction(volume) for key, volume in volume_by_reading.items()}
        mean = sum(values.values()) / len(values)
        variance = sum((value - mean) ** 2 for value in values.values()) / max(
            len(values) - 1, 1
        )
        outlier_keys = [
            key
            for key in values
            if variance and (values[key] - mean) ** 2 >= 9 * variance
        ]
        if not outlier_keys:
            return clipped_rows, (subscriber_id, float(mean), math.sqrt(variance))
        for key in outlier_keys:
            z_score = float(values[key] - mean) / math.sqrt(variance)
            clipped_rows.append(
                (key, subscriber_id, volume_by_reading.pop(key), iteration, z_score)
            )


def test_sigma_clipping_matches_reference_for_small_and_large_groups(
    spark, odd, at_scale, store
):
    series_sql = f"""SELECT subscriber_id, map(list(reading_id), list(consumption))
        FROM {FACTS} GROUP BY ALL"""
    clipped_groups, baselines = zip(
        *(reference_sigma_clip(*row) for row in run_query(odd, series_sql))
    )
    expected = [row for rows in clipped_groups for row in rows]
    assert max(row[3] for row in expected) > 1
    assert_rows(variants.anomalies_iterative_clipping(spark, odd, store), expected)
    assert_rows(store.published("clipped_baseline"), baselines)
