"""Tests for the meter register, reading schedule, seasonality and account jobs."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from hydrostar.plans.metering import accounts, registers, schedule, seasons, shifts
from hydrostar.plans.metering import expected_sql as sql
from hydrostar.sources.inputs import open_inputs
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    name_of,
    run_query,
    collect_rows,
)
from tests.tables import add_file, make_edge_case_rows, write_tables


@pytest.mark.parametrize(
    "job",
    [
        registers.running_register,
        registers.register_delta,
        registers.register_audit,
        registers.stuck_meters,
        schedule.reading_schedule,
        schedule.missed_readings,
        seasons.seasonal_scale,
    ],
    ids=name_of,
)
def test_job_matches_reference_sql(spark, odd, at_scale, job):
    assert_matches_sql(job(spark, odd), odd, getattr(sql, job.__name__.upper()))


def test_cleaning_deduplicates_readings_and_records_dropped_rows(
    spark, odd, at_scale, store
):
    assert_matches_sql(
        registers.clean_readings(spark, odd, store), odd, sql.CLEAN_READINGS
    )
    dropped_sql = """SELECT *, min(reading_id) OVER (PARTITION BY meter_id, read_on, register_value)
        AS kept_reading_id FROM reading QUALIFY reading_id <> kept_reading_id"""
    assert_matches_sql(store[registers.DROPPED_COPY].read(), odd, dropped_sql)


def reference_best_split(meter, readings):
    best = None
    for split_date in sorted({read_on for read_on, _ in readings}):
        before = [
            Fraction(volume) for read_on, volume in readings if read_on < split_date
        ]
        after = [
            Fraction(volume) for read_on, volume in readings if read_on >= split_date
        ]
        if min(len(before), len(after)) >= 6:
            means = sum(before) / len(before), sum(after) / len(after)
            gain = (
                Fraction(len(before) * len(after), len(readings))
                * (means[0] - means[1]) ** 2
            )
            if gain > (best[-1] if best else 0):
                best = (meter, split_date, len(before), len(after), *means, gain)
    return best and (*best[:4], *map(float, best[4:]))


def test_level_shifts_match_brute_force_search(spark, tmp_path, at_scale):
    source = write_tables(tmp_path, reading=make_edge_case_rows()["reading"])
    # Two splits tie exactly on meter 70. On meter 71 the later one is better by one part in 10^12.
    series = {
        70: [1] * 7 + ["77777777.77"] * 9 + [1] * 7,
        71: [0] * 200 + [99_999_999] * 200,
    }
    series[71] += ["-0.01"] + [0] * 199
    for meter, volumes in series.items():
        dates = [date(2022, 1, 1) + timedelta(days=i) for i in range(len(volumes))]
        rows = [
            (meter * 1000 + i, meter, dates[i], 0, volume)
            for i, volume in enumerate(volumes)
        ]
        add_file(source, "reading", rows)
    series_sql = """SELECT meter_id, list((read_on, consumption)) FROM reading
        WHERE consumption IS NOT NULL GROUP BY ALL"""
    expected = filter(
        None, (reference_best_split(*row) for row in run_query(source, series_sql))
    )
    assert_rows(shifts.consumption_level_shifts(spark, source), expected)


@pytest.mark.parametrize("data", ["odd", "sample_data"])
def test_fitted_model_reproduces_every_meter_and_month_total(
    spark, store, request, data
):
    data_dir = request.getfixturevalue(data) / ("" if data == "odd" else "sf0.001")
    fitted = collect_rows(seasons.fit_seasonal_factors(spark, data_dir, store))
    factors = {month: factor for month, _, _, factor in fitted}
    levels = dict(collect_rows(store.published("meter_level")))
    actual, predicted = Counter(), Counter()
    usage_sql = "SELECT meter_id, month(read_on), consumption FROM reading WHERE consumption > 0"
    for meter, month, volume in run_query(data_dir, usage_sql):
        for group in (("meter", meter), ("month", month)):
            actual[group] += volume
            predicted[group] += levels[meter] * factors[month]
    assert predicted == pytest.approx(
        {group: float(actual[group]) for group in actual}, rel=1e-8
    )
    assert sum(factors.values()) == pytest.approx(12)
    assert all(total == actual["month", month] for month, _, total, _ in fitted)


def test_seasonal_factors_average_one_per_connected_component(spark, tmp_path):
    usage = [
        (1, 1, 1),
        (1, 2, 3),
        (2, 5, 7),
        (3, 7, 90_000_000),
        (4, 7, "0.01"),
        (4, 8, "0.04"),
    ]
    readings = [
        (reading_id, meter, date(2024, month, 1), 0, volume)
        for reading_id, (meter, month, volume) in enumerate(usage)
    ]
    fitted = seasons.fit_seasonal_factors(
        spark, write_tables(tmp_path, reading=readings)
    )
    expected = [(1, 0.5), (2, 1.5), (5, 1.0), (7, 0.4), (8, 1.6)]
    assert_rows(fitted.select("month", "factor"), expected)


def reference_subscriber_groups(subscribers):
    ids_by_contact = defaultdict(list)
    components = {row[0]: {row[0]} for row in subscribers}
    for key, _, address, neighborhood_id, _, _, phone in subscribers:
        digits = "".join(char for char in phone or "" if char in "0123456789")
        if digits.strip("0"):
            ids_by_contact[digits].append(key)
        if (address or "").strip(" "):
            ids_by_contact[neighborhood_id, address.strip(" ")].append(key)
    for keys in ids_by_contact.values():
        merged = set().union(*(components[key] for key in keys))
        components.update(dict.fromkeys(merged, merged))
    return [(key, min(members), len(members)) for key, members in components.items()]


def test_accounts_link_through_long_chains_and_shared_phones(spark, tmp_path, at_scale):
    # Synthetic contacts: a chain of 120 accounts, and 80 accounts sharing an agency's phone number.
    chain = [(f"No {i // 2}", f"7{(i + 1) // 2}") for i in range(120)]
    contacts = [
        *chain,
        *[(None, "+90 444")] * 80,
        (None, "٣"),
        (None, "٣"),
        ("\t", ""),
        ("\t", ""),
    ]
    subscribers = make_edge_case_rows()["subscriber"] + [
        (1000 + i, "S", address, 1, "Konut", "2020-01-01", phone)
        for i, (address, phone) in enumerate(contacts)
    ]
    source = write_tables(tmp_path, subscriber=subscribers)
    linked = accounts.link_subscriber_accounts(spark, source)
    assert_rows(linked, reference_subscriber_groups(subscribers))


def test_stratified_sample_has_exact_sizes_and_depends_only_on_seed(
    spark, sample_data, at_scale
):
    data_dir = sample_data / "sf0.01"
    strata_sql = """SELECT district, meter_type, list(meter_id) FROM meter
        JOIN subscriber USING (subscriber_id) JOIN neighborhood USING (neighborhood_id)
        GROUP BY ALL"""
    sample = collect_rows(
        accounts.sample_meters_for_inspection(spark, data_dir, seed=7)
    )
    for district, meter_type, meters in run_query(data_dir, strata_sql):
        sampled = [row for row in sample if row[0] in meters]
        size = -(-len(meters) // 50)
        assert [row[1:] for row in sampled] == [
            (district, meter_type, len(meters), size)
        ] * size
    tables = open_inputs(spark, data_dir)
    table_names = ("meter", "subscriber", "neighborhood")
    repartitioned = {name: tables[name].repartition(5) for name in table_names}
    assert_rows(
        accounts.sample_meters_for_inspection(spark, repartitioned, seed=7), sample
    )
    assert set(
        collect_rows(accounts.sample_meters_for_inspection(spark, data_dir, seed=8))
    ) != set(sample)
