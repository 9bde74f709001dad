"""Check reports against reference SQL, hand-computed results and approximation error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from hydrostar.plans.reports import consumption, dashboard, sketches, views
from hydrostar.plans.reports import expected_sql as sql
from hydrostar.plans.star_sql import FACTS, MONTH
from hydrostar.plans.warehouse.load import load_warehouse
from hydrostar.sources.inputs import open_inputs
from tests.compare import (
    assert_gapless,
    assert_matches_sql,
    name_of,
    run_query,
    collect_rows,
)
from tests.tables import small_town_rows, write_tables

DASHBOARD = [
    dashboard.consumption_by_neighborhood,
    dashboard.monthly_consumption,
    dashboard.faults_by_district,
    dashboard.consumption_by_tariff,
    dashboard.consumption_by_season,
    dashboard.anomaly_detail,
    dashboard.anomalies_by_neighborhood,
]
ANALYSES = [
    consumption.consumption_rollup,
    consumption.district_consumption_trend,
    consumption.prorated_monthly_consumption,
    consumption.top_consumers_by_district,
    consumption.consumption_concentration,
    consumption.consumption_percentiles,
    consumption.cohort_consumption,
    consumption.neighborhood_monthly_scorecard,
]


def assert_report_matches_sql(spark, report, source, data_dir):
    result = report(spark, source).drop("anomaly_id")
    assert_matches_sql(result, data_dir, getattr(sql, report.__name__.upper()))


@pytest.mark.parametrize("report", DASHBOARD + ANALYSES, ids=name_of)
def test_report_matches_reference_sql(spark, odd, at_scale, report):
    assert_report_matches_sql(spark, report, odd, odd)


@pytest.mark.parametrize("report", DASHBOARD, ids=name_of)
def test_dashboard_matches_reference_sql_on_sample_data(spark, sample_data, report):
    assert_report_matches_sql(
        spark, report, sample_data / "sf0.01", sample_data / "sf0.01"
    )


def test_analyses_match_reference_sql_on_loaded_warehouse(spark, odd, store):
    load_warehouse(spark, odd, store)
    for report in (
        consumption.cohort_consumption,
        consumption.neighborhood_monthly_scorecard,
    ):
        assert_report_matches_sql(spark, report, store, odd)


def test_run_sql_supports_source_tables_and_turkish_warehouse_views(
    spark, small_town, store
):
    open_faults_sql = "select count(*) from fault where ended_at is null"
    assert collect_rows(views.run_sql(spark, small_town, open_faults_sql)) == [(2,)]
    load_warehouse(spark, small_town, store)
    turkish_sql = "select max_by(ay_adi, ariza_suresi_saat) from fact_ariza natural join dim_zaman"
    assert collect_rows(views.run_sql(spark, store, turkish_sql, language="tr")) == [
        ("Mart",)
    ]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            dashboard.consumption_by_neighborhood,
            ["Harbor North 1202.10", "Center South 223.20", "Center North 157.50"],
        ),
        (
            dashboard.faults_by_district,
            ["North 3 15.75", "East 1 None", "South 1 1.01"],
        ),
        (
            dashboard.consumption_by_tariff,
            ["Ticari 43.56 29", "Resmi 12.02 6", "Konut 11.25 22"],
        ),
        (
            dashboard.consumption_by_season,
            ["İlkbahar 65.13", "Yaz 13.10", "Sonbahar 10.03", "Kış 8.74"],
        ),
        (dashboard.anomalies_by_neighborhood, ["Center 2", "Harbor 2"]),
    ],
)
def test_dashboard_returns_expected_rows_in_order(spark, small_town, report, expected):
    assert [
        " ".join(map(str, row)) for row in collect_rows(report(spark, small_town))
    ] == expected


def test_monthly_consumption_is_sorted_chronologically(spark, small_town):
    months = collect_rows(dashboard.monthly_consumption(spark, small_town))
    assert [month for month, _ in months] == [
        f"2024-{month:02d}" for month in range(1, 13)
    ]
    assert months[4][1] == Decimal("1052.20")


def test_anomaly_detail_sorts_most_extreme_low_reading_last(spark, small_town):
    detail = dashboard.anomaly_detail(spark, small_town)
    assert [row[1] for row in collect_rows(detail)] == [107, 301, 302, 202]
    assert_gapless(detail, "anomaly_id")


def test_mean_just_below_midpoint_is_not_double_rounded(spark, tmp_path):
    volumes = ["100.00"] + [0] * 20_000
    readings = [(key, 1, "2024-01-01", 0, volume) for key, volume in enumerate(volumes)]
    source = write_tables(tmp_path, **{**small_town_rows(), "reading": readings})
    assert collect_rows(dashboard.consumption_by_tariff(spark, source)) == [
        ("Konut", 0, 20_001)
    ]


def test_active_subscriber_estimates_are_within_tolerance(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    exact_sql = f"""SELECT district, {MONTH} AS month, count(*), count(DISTINCT subscriber_id)
        FROM {FACTS} WHERE consumption > 0 GROUP BY CUBE (district, month)"""
    expected = {row[:2]: row[2:] for row in run_query(data_dir, exact_sql)}
    estimates = collect_rows(sketches.approx_active_subscribers(spark, data_dir))
    assert len(estimates) == len(expected)
    for district, month, reading_count, subscriber_count in estimates:
        assert reading_count == expected[district, month][0]
        assert subscriber_count == pytest.approx(expected[district, month][1], rel=0.04)


def test_quantile_estimates_are_within_rank_error_bound(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    exact_sql = f"""SELECT district, year(read_on), list_sort(list(consumption))
        FROM {FACTS} GROUP BY ALL"""
    groups = {
        (district, year): values
        for district, year, values in run_query(data_dir, exact_sql)
    }
    estimates = collect_rows(sketches.approx_consumption_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(groups)
    for district, year, percentile, count, estimate in estimates:
        values = groups[district, year]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= count * (percentile + 0.5) / 100 + 1
        assert bisect_right(values, estimate) >= count * (percentile - 0.5) / 100 - 1


@pytest.mark.parametrize(
    ("share", "order"), [(0.001, "reading_id"), (0.005, "consumption")]
)
def test_finds_all_heavy_consumers_regardless_of_input_order(
    spark, sample_data, share, order
):
    data_dir = sample_data / "sf0.01"
    exact_sql = "SELECT meter_id, sum(consumption) FROM reading WHERE consumption > 0 GROUP BY ALL"
    volumes = dict(run_query(data_dir, exact_sql))
    network_total = sum(volumes.values())
    threshold = share * float(network_total)
    source = {
        "reading": open_inputs(spark, data_dir)["reading"].repartitionByRange(3, order)
    }
    actual = collect_rows(sketches.approx_heavy_consumers(spark, source, share))
    assert {row[0] for row in actual} >= {
        meter for meter in volumes if volumes[meter] >= threshold
    }
    for meter, estimate, reported_total in actual:
        assert reported_total == network_total and volumes[meter] >= 0.75 * threshold
        assert -1e-6 <= float(volumes[meter]) - estimate <= threshold / 4
