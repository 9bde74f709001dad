"""Tests intake rules against a Python reference, using sample feeds and deliberately corrupted rows."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from hydrostar.plans.intake import checks, ingest
from hydrostar.plans.intake import expected_sql as sql
from hydrostar.sources.schema import OPERATIONAL_TABLES
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    name_of,
    run_query,
    collect_rows,
)
from tests.tables import write_tables

SENT_AT = "2025-04-01 00:00:00"

# Synthetic malformed and edge-case values that a device or the call centre could send.
NUMBERS = [
    *(
        "0",
        "-0",
        "+7",
        " 1.005 ",
        "-1.005",
        "0.004" + "9" * 60,
        "0" * 60 + "12.5",
        "000",
        "00.10",
    ),
    *(
        "99999999.994",
        "99999999.995",
        "-99999999.995",
        "100000000",
        "9" * 60,
        "1.",
        ".5",
        "1,5",
    ),
    *("1e3", "+-1", "1 2", "1\n", "\t1", "١", "NaN", "", "  ", "-", None),
]
DAYS = [
    "2024-02-29",
    " 0001-01-01 ",
    "1582-10-10",
    "9999-12-31",
    "2025-02-29",
    "0000-01-01",
]
DAYS += [
    "2025-4-1",
    "2025-04-01T00",
    "2025-04-01\n",
    "12025-04-01",
    "01.04.2025",
    " ",
    None,
]
START = '"started_at": "2025-03-09T02:30:00"'
PAYLOADS = [
    *(None, "", " ", "null", "7", '"text"', "[]", "{}", f"[{{{START}}}]", f"{{{START}"),
    *(f"{{{START}}}{suffix}" for suffix in ("", " \n", " x", "{}", ",{}", "]", ",")),
    f'{{{START}}},{{"_digest":""}}]',
    *(
        f"{{{START}, {field}}}"
        for field in (
            "",
            '"status": null',
            '"status": ""',
            '"Status": 5',
            '"status": 5',
            '"status": true',
            '"status": ["a"]',
            '"status": {"a": 1, "a": 2}',
            '"status": {"a": 1, "a": 2}, "status": "x"',
            '"status": 1e999',
            '"status": 5, "status": " later "',
            '"status": "x", "status": null',
            '"st\\u0061tus": "\\u0130\\ud83d\\ude00"',
            f'"status": "{"😀" * 30}"',
            f'"status": "{"x" * 31}"',
            f'"fault_type": "{"x" * 101}"',
            '"ended_at": ""',
            '"ended_at": null',
            '"ended_at": "2020-01-01T00:00:00"',
            '"ended_at": "2025-04-31T00:00:00"',
            '"ended_at": "2025-04-01T24:00:00"',
            '"ended_at": "2025-04-01 10:00:00"',
            '"ended_at": "2025-04-01T10:00:00Z"',
            '"started_at": null',
            '"other": {"status": 1, "status": [2]}',
            '"other": NaN',
            '"other": 01',
            '"other": "\\q"',
            '"other": "a\nb"',
            "'other': 1",
            '"_digest": 1',
            '"description": "a\\n\\"b\\""',
        )
    ),
]


def parse_or_none(text, pattern, parse):
    try:
        return (
            parse(text)
            if text is not None and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def reference_parse_upload(key, _, meter, *raw_fields, meters):
    trimmed = [(text or "").strip(" ") or None for text in raw_fields]
    read_on = parse_or_none(trimmed[0], r"\d{4}-\d\d-\d\d", date.fromisoformat)
    decimals = [
        parse_or_none(text, r"[+-]?\d+(\.\d+)?", Decimal) for text in trimmed[1:]
    ]
    decimal_context = Context(prec=200, rounding=ROUND_HALF_UP)
    rounded = [
        number and decimal_context.quantize(number, Decimal("0.01"))
        for number in decimals
    ]
    cast_values = [
        None if number is None or abs(number) >= 10**8 else number for number in rounded
    ]
    verdict_conditions = {
        "missing": None in (meter, *trimmed[:2]),
        "malformed": any(
            text and value is None for text, value in zip(trimmed, [read_on, *decimals])
        ),
        "overflow": cast_values != rounded,
        "unknown_meter": meter not in meters,
        "accepted": True,
    }
    return (
        key,
        meter,
        read_on,
        *cast_values,
        next(name for name, matched in verdict_conditions.items() if matched),
    )


def reference_parse_report(key, _, neighborhood_id, payload, known_neighborhood_ids):
    try:
        fields = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        fields = None
    rejected_row = (key, neighborhood_id, None, None, None, None, None)
    if not isinstance(fields, dict):
        return (*rejected_row, "malformed")
    field_names = ("fault_type", "started_at", "ended_at", "status", "description")
    fault_type, *raw_timestamps, status, description = values = [
        {"status": "Açık", **fields}.get(name) for name in field_names
    ]
    if not all(isinstance(value, str | None) for value in values):
        return (*rejected_row, "malformed")
    pattern = r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d"
    timestamps = [
        parse_or_none(text, pattern, datetime.fromisoformat) for text in raw_timestamps
    ]
    verdict_conditions = {
        "malformed": timestamps.count(None) != raw_timestamps.count(None),
        "missing": None in (neighborhood_id, timestamps[0]),
        "too_long": len(fault_type or "") > 100 or len(status or "") > 30,
        "unknown_neighborhood": neighborhood_id not in known_neighborhood_ids,
    }
    verdict = next(
        (name for name, matched in verdict_conditions.items() if matched), None
    )
    return (
        (*rejected_row, verdict)
        if verdict
        else (
            key,
            neighborhood_id,
            fault_type,
            *timestamps,
            status,
            description,
            "accepted",
        )
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (ingest.assign_keys, sql.UPLOAD_KEYS),
        (checks.check_not_null, sql.NULL_COUNTS),
        (checks.check_unique, sql.DUPLICATE_KEYS),
        (checks.check_references, sql.ORPHANS),
    ],
    ids=name_of,
)
def test_job_matches_sql(spark, odd, at_scale, job, expected):
    assert_matches_sql(job(spark, odd), odd, expected)


def test_uploads_are_parsed_or_quarantined_exactly_once(
    spark, sample_data, tmp_path, store, stop_before
):
    meters = run_query(sample_data / "sf0.01", "FROM meter")
    raw_rows = [("2025-04-01", text, "1") for text in NUMBERS] + [
        (day, "1", "1") for day in DAYS
    ]
    raw_rows += [
        ("2025-04-01", meter_value, text)
        for text in NUMBERS
        for meter_value in ("1", "9" * 9)
    ]
    uploads = run_query(sample_data / "sf0.01", "FROM reading_upload")
    uploads += [
        (key, SENT_AT, meters[0][0], *raw_fields)
        for key, raw_fields in enumerate(raw_rows)
    ]
    source = write_tables(tmp_path / "source", meter=meters, reading_upload=uploads)
    with stop_before("quarantine_upload"):
        ingest.ingest_reading_uploads(spark, source, store)
    ingest.ingest_reading_uploads(spark, source, store)
    mtimes_before = get_file_mtimes(store.path)
    known_meter_ids = {meter[0] for meter in meters}
    expected = {
        reference_parse_upload(*upload, meters=known_meter_ids) for upload in uploads
    }
    assert_rows(ingest.ingest_reading_uploads(spark, source, store), expected)
    assert get_file_mtimes(store.path) == mtimes_before
    quarantine_df = store[ingest.UPLOAD_QUARANTINE].read()
    assert not quarantine_df.filter(
        "raw_consumption = '1,5' and verdict = 'malformed'"
    ).isEmpty()


def test_fault_reports_are_parsed_or_quarantined(spark, sample_data, tmp_path, store):
    neighborhoods = run_query(sample_data / "sf0.1", "FROM neighborhood")
    reports = run_query(sample_data / "sf0.1", "FROM fault_report")
    reports += [(key, SENT_AT, 1, payload) for key, payload in enumerate(PAYLOADS)]
    source = write_tables(
        tmp_path / "source", neighborhood=neighborhoods, fault_report=reports
    )
    known_neighborhood_ids = {neighborhood[0] for neighborhood in neighborhoods}
    expected = {
        reference_parse_report(*report, known_neighborhood_ids) for report in reports
    }
    assert_rows(ingest.ingest_fault_reports(spark, source, store), expected)
    assert not store[ingest.REPORT_QUARANTINE].read().filter("payload = '[]'").isEmpty()


def test_type_check_reports_columns_that_fail_to_cast(spark, tmp_path):
    uploads = [
        (1, SENT_AT, 1, "2025-4-1", "1.005", None),
        (2, SENT_AT, 1, "soon", "1", "100000000"),
    ]
    result_df = checks.check_upload_types(
        spark, write_tables(tmp_path, reading_upload=uploads)
    )
    expected = [
        (1, 1, date(2025, 4, 1), Decimal("1.01"), None, None),
        (2, 1, None, Decimal(1), None, "read_on,consumption"),
    ]
    assert_rows(result_df, expected)


def test_type_check_reports_incomplete_dates_and_overlong_strings(spark, tmp_path):
    uploads = [
        (key, SENT_AT, 1, day, "1", "1")
        for key, day in enumerate(["2025", "2025-04-01 junk"])
    ]
    payloads = [
        '{"status": "%s", "started_at": "2025-04"}' % ("x" * 31),
        "[]",
        '{"status": "x"}',
    ]
    reports = [
        (key, SENT_AT, 1, payload) for key, payload in enumerate(payloads, start=2)
    ]
    source = write_tables(tmp_path, reading_upload=uploads, fault_report=reports)
    violations_df = checks.check_intake_types(spark, source).select(
        "message_id", "violations"
    )
    assert_rows(
        violations_df,
        enumerate(["read_on", "read_on", "started_at,status", "payload", None]),
    )


def test_profile_is_exact_except_for_approximate_distinct_counts(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(checks.approx_source_profile(spark, data_dir))
    }
    for spec in OPERATIONAL_TABLES:
        for column, data_type in spec.columns.items():
            max_length_sql = (
                f"max(length({column}))" if data_type == "string" else "NULL"
            )
            stats_sql = f"count(*), count(*) - count({column}), {max_length_sql}, count(DISTINCT {column})"
            ((*exact_stats, distinct_count),) = run_query(
                data_dir, f"SELECT {stats_sql} FROM {spec.name}"
            )
            assert profile.pop((spec.name, column)) == (
                *exact_stats,
                pytest.approx(distinct_count, rel=0.04),
            )
    assert not profile
