"""Input tables for the tests. All names, addresses and phone numbers are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hydrostar.sources.schema import INPUTS

MAX_AMOUNT = Decimal("99999999.99")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "decimal(10,2)": Decimal,
    "timestamp_ntz": datetime.fromisoformat,
}


def add_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet part file to a table. Dates, timestamps and decimals may be strings."""
    columns = {}
    for i, (column, data_type) in enumerate(INPUTS[table_name].columns.items()):
        values = [row[i] for row in rows]
        if data_type in _STRING_PARSERS:
            values = [
                None if value is None else _STRING_PARSERS[data_type](str(value))
                for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> Path:
    """Write every input table, empty unless rows are given for it."""
    for table_name in INPUTS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return data_dir


def small_town_rows() -> dict[str, list[tuple]]:
    """Return input rows for seven subscribers, each covering one anomaly detector edge case."""
    series = {
        1: (1, "Konut", [10] * 6 + [40] + [10] * 5),
        2: (3, "Ticari", [20, 2] + [20] * 10),
        3: (2, "Konut", [14, 6] + [10] * 7),
        4: (2, "Resmi", [10] * 4 + ["12.10", 20]),
        5: (1, "Konut", ["7.50"]),
        6: (3, "Ticari", ["0.10"] * 12),
        7: (2, "Ticari", [10] * 4 + [1000]),
    }
    readings, meter_totals = [], {}
    for subscriber_id, (_, _, volumes) in series.items():
        for month, volume in enumerate(volumes, start=1):
            meter_id = 8 if subscriber_id == 3 and month >= 6 else subscriber_id
            meter_totals[meter_id] = meter_totals.get(meter_id, 100) + Decimal(volume)
            read_on = date(2024, month, 1)
            readings.append(
                (
                    100 * subscriber_id + month,
                    meter_id,
                    read_on,
                    meter_totals[meter_id],
                    volume,
                )
            )
    return {
        "neighborhood": [
            (1, "Center", "North"),
            (2, "Harbor", "North"),
            (3, "Center", "South"),
            (4, "Hill", "East"),
        ],
        "subscriber": [
            (
                subscriber_id,
                f"S{subscriber_id}",
                None,
                neighborhood_id,
                tariff,
                "2020-03-15",
                None,
            )
            for subscriber_id, (neighborhood_id, tariff, _) in series.items()
        ],
        "meter": [
            (meter_id, 3 if meter_id == 8 else meter_id, None, "2020-03-15")
            for meter_id in range(1, 9)
        ],
        "reading": readings,
        "fault": [
            (1, 1, None, "2024-01-01 08:00:00", "2024-01-01 09:30:00", None, None),
            (2, 2, None, "2024-03-10 23:00:00", "2024-03-12 05:00:00", None, None),
            (3, 1, None, "2024-03-10 12:00:00", None, None, None),
            (4, 3, None, "2024-06-15 10:00:00", "2024-06-15 11:00:18", None, None),
            (5, 4, None, "2025-01-05 00:00:00", None, None, None),
        ],
    }


class _EdgeCaseGenerator:
    """Samples values from narrow ranges so that ties and boundary values are common."""

    BULK_METER = 2**40
    PLACES = (1, 1, 1, 2, 3, -4, 2**33, 99)

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def subscriber(self, key: int) -> tuple:
        pick = self.pick
        address = pick(
            [None, "", "  ", f"Sk. {pick(range(9))}", f" Sk. {pick(range(9))} ", "a\nb"]
        )
        phone = pick(
            [None, "yok", "000", f"555-{pick(range(30))}", f"(555) {pick(range(30))}"]
        )
        tariff = pick(["Konut"] * 6 + ["Ticari", "konut", " Konut"])
        start_date = pick(["1970-01-01", "2019-12-31", "2024-06-01"])
        return (
            key,
            pick(["İpek Ş", "", "S 😀"]),
            address,
            pick(self.PLACES),
            tariff,
            start_date,
            phone,
        )

    def reading(self, key: int) -> tuple:
        pick = self.pick
        meter_id = (
            self.BULK_METER if self.random.random() < 1 / 3 else pick(range(-2, 48))
        )
        read_on = date(2023, 1, 1) + timedelta(
            days=15 * pick(range(56)) + pick([0, 0, 0, 1])
        )
        if meter_id == self.BULK_METER and self.random.random() < 0.3:
            read_on = date(2024, 2, 29)
        meter_value = (
            100 + read_on.month // 4
            if meter_id % 4 == 0
            else pick([0, 100, 110, 120, "120.01"])
        )
        random_volume = self.random.randrange(2000) / 100
        volume = pick([10, 10, 10, "10.01", "9.99", 0, None, "-0.05", random_volume])
        if meter_id % 5 == 1:
            volume = 10
        if meter_id % 3 == 1 and date(2024, 5, 1) <= read_on <= date(2024, 7, 15):
            volume = 90
        if self.random.random() < 0.01:
            volume = pick([MAX_AMOUNT, -MAX_AMOUNT, 5000]) if meter_id % 3 == 0 else 900
            meter_value = MAX_AMOUNT
        return (key, meter_id, read_on, meter_value, volume)

    def fault(self, key: int) -> tuple:
        pick = self.pick
        started_at = datetime(2024, 3, 10) + timedelta(
            days=pick([-30, -10, 0, 0, 30, 31, 237, 296, 298]),
            minutes=30 * pick(range(0, 40)),
            microseconds=pick([0, 0, 0, 1]),
        )
        duration_seconds = pick(
            [None, None, -3618, 0, 18, 3600, 3618, 6 * 3600, 86400, 40 * 86400]
        )
        ended_at = (
            None
            if duration_seconds is None
            else started_at + timedelta(seconds=duration_seconds)
        )
        fault_type = pick(
            [None, "Boru Patlağı", "Boru Patlağı", "boru patlağı", "Sızıntı"]
        )
        description = pick([None, "", 'a "b"\n😀', "boru"])
        return (
            key,
            pick(self.PLACES),
            fault_type,
            started_at,
            ended_at,
            pick([None, "Açık", "Kapalı"]),
            description,
        )

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 8) + rows[:1] * 30
        return self.random.sample(rows, len(rows))

    def changes(
        self, initial_rows: list[tuple], keys: list[int], make_row
    ) -> list[tuple]:
        current_rows = {row[0]: row for row in initial_rows}
        change_log = []
        for change_id, key in enumerate(self.random.sample(keys, len(keys)), start=-5):
            op = self.pick(["I", "I", "U", "U", "D", "d"])
            if key not in current_rows or (op != "D" and self.random.random() < 0.8):
                current_rows[key] = make_row(key)
            base_time = datetime(2024, 12, 21) + timedelta(
                days=15 * self.pick(range(7))
            )
            change_log.append(
                (
                    change_id,
                    op,
                    base_time + timedelta(hours=self.pick([0, 23, 24])),
                    *current_rows[key],
                )
            )
        return self.redelivered(change_log)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate dirty, skewed input rows in which one meter has about a third of the readings."""
    generator = _EdgeCaseGenerator(seed)
    pick = generator.pick
    subscribers = [generator.subscriber(key) for key in range(-1, 34)]
    subscribers.append((50, "Bulk", None, 1, "Konut", "2001-01-01", None))
    meters = [
        (
            key,
            pick(range(-1, 38)),
            pick([None, "Akıllı"]),
            pick(["2020-01-01", "2024-11-17"]),
        )
        for key in [*range(-2, 45), 60, 61, 62]
    ]
    meters.append((generator.BULK_METER, 50, "Akıllı", "2025-02-01"))
    readings = [generator.reading(key) for key in range(-20, 3000, 2)]
    readings.append((2**50, 2, "1969-12-31", 5, "1.25"))
    faults = [generator.fault(key) for key in range(-3, 260)]
    faults += [
        (
            900 + i,
            2,
            "Eski",
            f"1969-12-31 2{i}:30:00",
            "1970-01-01 00:00:00",
            None,
            None,
        )
        for i in range(3)
    ]
    sent_times = [
        datetime(2025, 3, 9) + timedelta(minutes=30 * pick(range(99)))
        for _ in range(200)
    ]
    upload_meter_ids = [None, 1, 2, 777, generator.BULK_METER]
    cutoff_boundary_dates = ["2024-06-30", "2024-07-01"]
    uploads = [
        (key, sent_at, pick(upload_meter_ids), pick([None, ""]), pick([None, "1"]), "2")
        for key, sent_at in enumerate(sent_times)
    ]
    reports = [
        (key, sent_times[key], pick([None, 1, 99]), pick([None, "", "{}"]))
        for key in range(30)
    ]

    def sample_skewed_keys(keys: range, count: int) -> list[int]:
        return generator.random.choices(keys, k=count) + [keys[4]] * (count // 2)

    return {
        "neighborhood": [
            (1, "Merkez", "Kuzey"),
            (2, "Merkez", "Kuzey"),
            (3, "Merkez", "kuzey "),
            (-4, "Liman", "Güney"),
            (2**33, "", "Güney"),
            (7, "Boş", "Doğu"),
        ],
        "subscriber": subscribers,
        "meter": meters,
        "reading": readings,
        "fault": faults,
        "inspection": [
            (
                key,
                pick([1, 4, 60, 777]),
                pick(cutoff_boundary_dates),
                pick([None, "leak", "x"]),
            )
            for key in range(40)
        ],
        "subscriber_change": generator.changes(
            subscribers, sample_skewed_keys(range(-1, 40), 70), generator.subscriber
        ),
        "reading_change": generator.changes(
            readings, sample_skewed_keys(range(-20, 3400, 2), 500), generator.reading
        ),
        "fault_change": generator.changes(
            faults, sample_skewed_keys(range(-3, 300), 120), generator.fault
        ),
        "reading_upload": generator.redelivered(uploads),
        "fault_report": generator.redelivered(reports),
    }
