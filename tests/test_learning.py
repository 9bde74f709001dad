"""Tests for model quality on held-out rows and for data leakage from after the training cutoff."""

import math
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrostar.learning import demand, faults, leaks, profiles
from hydrostar.plans.star_sql import FACTS, MONTH
from hydrostar.sources.inputs import open_inputs
from hydrostar.sources.schema import INPUTS
from tests.compare import assert_rows, name_of, run_query, collect_rows
from tests.tables import add_file, small_town_rows, write_tables

CUTOFF_DATE = "'2024-07-01'"


def read_quality_metrics(store, model_name):
    return store.published(f"{model_name}_quality").first()


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_demand_forecast_beats_prior_year_mean_baseline(spark, sample_data, store):
    data_dir = sample_data / "sf0.1"
    monthly_totals = run_query(
        data_dir,
        f"SELECT district, {MONTH}, sum(consumption) FROM {FACTS} GROUP BY ALL",
    )
    forecasts = collect_rows(demand.forecast_district_demand(spark, data_dir, store))
    holdout_totals = {row for row in monthly_totals if row[1] > "2024-06"}
    assert {
        (district, month, actual) for district, month, _, actual in forecasts
    } == holdout_totals
    prior_year_totals = [
        row for row in monthly_totals if "2023-07" <= row[1] <= "2024-06"
    ]
    model_error = sum(
        abs(forecast - float(actual)) for _, _, forecast, actual in forecasts
    )
    baseline_error = sum(
        abs(
            sum(
                total
                for row_district, _, total in prior_year_totals
                if row_district == district
            )
            / 12
            - actual
        )
        for district, _, _, actual in forecasts
    )
    assert model_error < 0.6 * float(baseline_error)
    assert read_quality_metrics(store, "demand_forecast")[2:4] == pytest.approx(
        (model_error, float(baseline_error))
    )


def test_expected_consumption_beats_meter_mean_baseline(spark, sample_data, store):
    data_dir = sample_data / "sf0.01"
    means_sql = f"""SELECT meter_id, avg(consumption) FROM reading WHERE read_on < {CUTOFF_DATE}
        GROUP BY CUBE (meter_id)"""
    meter_means = {
        meter_id: value
        for meter_id, value in run_query(data_dir, means_sql)
        if value is not None
    }
    predictions = collect_rows(
        demand.estimate_reading_consumption(spark, data_dir, store)
    )
    assert len(predictions) == len(
        run_query(data_dir, f"FROM reading WHERE read_on >= {CUTOFF_DATE}")
    )
    labelled_rows = [
        (row[1], float(row[3]), row[4]) for row in predictions if row[3] is not None
    ]
    model_mae = np.mean(
        [abs(predicted - actual) for _, actual, predicted in labelled_rows]
    )
    baseline_mae = np.mean(
        [
            abs(meter_means.get(meter_id, meter_means[None]) - actual)
            for meter_id, actual, _ in labelled_rows
        ]
    )
    assert model_mae < 0.8 * baseline_mae
    assert read_quality_metrics(store, "expected_use")[2:4] == pytest.approx(
        (model_mae, baseline_mae)
    )


def test_leak_predictions_exceed_auc_threshold(spark, sample_data, store):
    predictions = collect_rows(
        leaks.predict_leak_findings(spark, sample_data / "sf0.01", store)
    )
    labels, scores = zip(*[row[2:] for row in predictions if row[2] is not None])
    auc = compute_roc_auc(scores, labels)
    assert auc > 0.85
    assert read_quality_metrics(store, "leak_finding").model == pytest.approx(
        auc, abs=1e-12
    )


def test_repair_hours_model_beats_median_baseline(spark, sample_data, store):
    data_dir = sample_data / "sf0.01"
    ((median,),) = run_query(
        data_dir,
        f"""SELECT median(epoch(ended_at - started_at)) / 3600 FROM fault
        WHERE ended_at > started_at AND ended_at < {CUTOFF_DATE}""",
    )
    predictions_df = faults.predict_repair_hours(spark, data_dir, store).filter(
        "actual_hours > 0"
    )
    _, actual, predicted = np.array(collect_rows(predictions_df)).T
    assert np.median(abs(predicted - actual)) < 0.75 * np.median(abs(median - actual))
    assert read_quality_metrics(store, "repair_hours").scored_rows == len(actual)


def test_classifier_predicts_fault_types_from_descriptions(spark, sample_data, store):
    predictions = collect_rows(
        faults.classify_fault_type(spark, sample_data / "sf0.01", store)
    )
    accuracy = np.mean(
        [
            actual == predicted
            for _, actual, predicted in predictions
            if actual is not None
        ]
    )
    assert accuracy > 0.78
    assert read_quality_metrics(store, "fault_type").model == pytest.approx(accuracy)


def test_classifier_handles_hundreds_of_separable_fault_types(spark, tmp_path):
    fault_types = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    days = ("2024-01-01", "2024-02-01", "2024-08-01")
    rows = [
        (key, 1, fault_type, day, None, None, f"crew sent, {fault_type}")
        for key, (fault_type, day) in enumerate(product(fault_types, days))
    ]
    predictions = collect_rows(
        faults.classify_fault_type(spark, write_tables(tmp_path, fault=rows))
    )
    assert (
        sorted(predicted for _, actual, predicted in predictions if predicted == actual)
        == fault_types
    )


def test_demand_and_fault_forecasts_use_oldest_of_sixty_months(spark, tmp_path):
    month_starts = [
        date(2019 + month // 12, month % 12 + 1, 1) for month in range(6, 66)
    ]
    history = {
        "reading": [
            (key, 1, day, 1, 100 + day.month) for key, day in enumerate(month_starts)
        ],
        "fault": [
            (key, 1, None, day, None, None, None)
            for key, day in enumerate(month_starts)
        ],
    }
    source = write_tables(tmp_path, **small_town_rows() | history)

    def compute_forecast_totals():
        total_demand_df = demand.forecast_district_demand(spark, source).agg(
            F.sum("forecast")
        )
        total_faults_df = faults.forecast_neighborhood_faults(spark, source).agg(
            F.sum("expected_faults")
        )
        return np.array([total_demand_df.first()[0], total_faults_df.first()[0]])

    totals_before = compute_forecast_totals()
    assert totals_before == pytest.approx([657, 6], rel=0.02)
    add_file(source, "reading", [(99, 1, month_starts[0], 1, 10)])
    add_file(source, "fault", [(99, 1, None, month_starts[0], None, None, None)])
    assert np.all(np.abs(compute_forecast_totals() - totals_before) > 0.01)


def test_fault_forecast_beats_uniform_baseline(spark, sample_data):
    forecasts = collect_rows(
        faults.forecast_neighborhood_faults(spark, sample_data / "sf0.1")
    )
    _, _, actual, predicted = np.array(forecasts).T
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert ((predicted - actual) ** 2).mean() < 0.5 * actual.var()


def test_clusters_explain_most_seasonal_profile_variance(spark, sample_data, store):
    data_dir = sample_data / "sf0.01"
    clustered_df = profiles.cluster_usage_profiles(spark, data_dir, store)
    means_sql = ", ".join(
        f"avg(x) FILTER (month(read_on) % 12 // 3 = {season})" for season in range(4)
    )
    seasonal_means = run_query(
        data_dir,
        f"SELECT subscriber_id, {means_sql} FROM {FACTS} WHERE x > 0 GROUP BY ALL",
    )
    expected = [
        (key, *[mean / sum(row) for mean in row])
        for key, *row in seasonal_means
        if None not in row
    ]
    assert_rows(clustered_df.drop("segment"), expected)
    profile_matrix = np.array(collect_rows(clustered_df))
    clusters = [
        profile_matrix[profile_matrix[:, 5] == segment, 1:5] for segment in range(4)
    ]
    within_cluster_sse = sum(
        len(shares) * shares.var(axis=0).sum() for shares in clusters
    )
    assert (
        within_cluster_sse
        < 0.5 * len(profile_matrix) * profile_matrix[:, 1:5].var(axis=0).sum()
    )
    summary = [
        (segment, len(shares), *shares.mean(axis=0))
        for segment, shares in enumerate(clusters)
    ]
    assert_rows(store.published("usage_segment"), summary)


def test_meter_anomaly_scores_predict_inspection_findings(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    scored_df = profiles.score_unusual_meters(spark, data_dir)
    ranked_rows = collect_rows(scored_df.select("position", "meter_id", "score"))
    ranks, meter_ids, scores = zip(*sorted(ranked_rows))
    assert list(ranks) == list(range(1, len(ranked_rows) + 1))
    assert np.all(np.diff(scores) < 1e-8)
    findings_sql = "SELECT meter_id, bool_or(finding <> 'none') FROM inspection WHERE finding NOT NULL"
    has_finding = dict(run_query(data_dir, f"{findings_sql} GROUP BY ALL"))
    labelled_scores = [
        (score, has_finding[meter_id])
        for meter_id, score in zip(meter_ids, scores)
        if meter_id in has_finding
    ]
    assert compute_roc_auc(*zip(*labelled_scores)) > 0.7


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (demand.forecast_district_demand, ["district", "year_month", "forecast"]),
        (demand.estimate_reading_consumption, ["reading_id", "expected_consumption"]),
        (leaks.predict_leak_findings, ["inspection_id", "leak_probability"]),
        (faults.predict_repair_hours, ["fault_id", "predicted_hours"]),
        (faults.classify_fault_type, ["fault_id", "predicted_type"]),
        (faults.forecast_neighborhood_faults, ["neighborhood_id", "expected_faults"]),
    ],
    ids=name_of,
)
def test_predictions_are_valid_and_free_of_target_leakage(spark, odd, job, columns):
    tables = open_inputs(spark, odd)
    perturbed_tables = {name: tables[name] for name in INPUTS}
    reading_cutoff = (
        "'2024-07-02'" if job is leaks.predict_leak_findings else CUTOFF_DATE
    )
    overrides = [
        ("reading", "consumption", f"read_on >= {reading_cutoff}", "77"),
        ("inspection", "finding", f"inspected_on >= {CUTOFF_DATE}", "'leak'"),
        (
            "fault",
            "ended_at",
            f"ended_at >= {CUTOFF_DATE} or started_at >= {CUTOFF_DATE}",
            "null",
        ),
    ]
    if job is not faults.predict_repair_hours:
        overrides.append(
            ("fault", "fault_type", f"started_at >= {CUTOFF_DATE}", "'Yeni'")
        )
        overrides.append(
            ("fault", "neighborhood_id", f"started_at >= {CUTOFF_DATE}", "7")
        )
    for name, column, condition, value in overrides:
        perturbed_tables[name] = perturbed_tables[name].withColumn(
            column, F.expr(f"if({condition}, {value}, {column})")
        )
    predictions = collect_rows(job(spark, odd).select(columns))
    assert predictions
    assert all(
        isinstance(row[-1], str) or 0 <= row[-1] < math.inf for row in predictions
    )
    assert_rows(job(spark, perturbed_tables).select(columns), predictions)


@pytest.mark.parametrize(
    ("job", "fallback"),
    [
        (demand.estimate_reading_consumption, 0.0),
        (leaks.predict_leak_findings, 0.5),
        (faults.predict_repair_hours, 1.0),
        (faults.classify_fault_type, None),
        (faults.forecast_neighborhood_faults, 0.0),
    ],
    ids=name_of,
)
def test_models_use_fallback_without_training_data(spark, odd, job, fallback):
    assert {
        row[-1] for row in collect_rows(job(spark, odd, cutoff=date(1960, 1, 1)))
    } == {fallback}
