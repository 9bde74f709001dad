"""Expected output of the warehouse jobs, in DuckDB SQL. Nondeterministic IDs are omitted."""

from hydrostar.plans.star_sql import (
    ANOMALIES,
    CALENDAR_COLUMNS,
    DATES,
    DURATION,
    FACTS,
    FAULTS,
    MONTH,
    apply_changes,
    facts,
    validated_readings_sql,
    season,
)
from hydrostar.sources.schema import DECLARED_TABLES, OPERATIONAL_TABLES, TableSpec

DIM_NEIGHBORHOOD = (
    "SELECT neighborhood_id, neighborhood_name, district FROM neighborhood"
)

DIM_SUBSCRIBER = """
SELECT subscriber_id, full_name, tariff, neighborhood_id,
    year(subscribed_on)::INT AS subscription_year
FROM subscriber JOIN neighborhood USING (neighborhood_id)
"""

OBSERVED_DATES = f"SELECT date FROM {DATES}"

DIM_DATE = f"SELECT date_id, date, {CALENDAR_COLUMNS} FROM {DATES}"

CONSUMPTION_FACTS = f"""
SELECT reading_id, date_id, subscriber_id, neighborhood_id, consumption
FROM {FACTS} JOIN {DATES} ON date = read_on
"""

FAULT_FACTS = f"""
SELECT fault_id, date_id, neighborhood_id, fault_type, {DURATION} AS duration_hours
FROM {FAULTS} JOIN {DATES} ON date = started_at::DATE
"""

NUMBERED_CONSUMPTION_FACTS = f"""
SELECT row_number() OVER (ORDER BY reading_id) AS fact_id, * FROM ({CONSUMPTION_FACTS})
"""

NUMBERED_FAULT_FACTS = f"""
SELECT row_number() OVER (ORDER BY fault_id) AS fact_id, * FROM ({FAULT_FACTS})
"""

READING_OWNER = f"SELECT * EXCLUDE (reason) FROM {validated_readings_sql()}"

READING_DATE_KEY = f"""
SELECT reading_id, read_on, date_id FROM reading JOIN {DATES} ON date = read_on
"""

FAULT_DATE_KEY = f"""
SELECT fault_id, started_at, date_id FROM fault JOIN {DATES} ON date = started_at::DATE
"""

FAULT_DURATION = (
    f"SELECT fault_id, started_at, ended_at, {DURATION} AS duration_hours FROM fault"
)

STAR_JOIN = f"""
SELECT reading_id, read_on, subscriber_id, full_name, tariff, neighborhood_name, district,
    consumption
FROM {FACTS}
"""

ALL_READINGS = "SELECT * FROM reading"

READING_VOLUMES = "SELECT reading_id, meter_id, consumption FROM reading"

ALL_FAULTS = "SELECT * FROM fault"

PROVISIONED_TABLES = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, "
    + (f"count(*) AS row_count FROM {spec.name}" if spec in OPERATIONAL_TABLES else "0")
    for spec in DECLARED_TABLES
)

_TABLE_SIZES = f"""(
SELECT 'dim_neighborhood' AS table_name, 1 AS load_order, count(*) AS source_rows,
    count(*) AS good_rows FROM neighborhood
UNION ALL SELECT 'dim_subscriber', 2, (SELECT count(*) FROM subscriber), count(*)
    FROM ({DIM_SUBSCRIBER})
UNION ALL SELECT 'dim_date', 3, count(*), count(*) FROM {DATES}
UNION ALL SELECT 'fact_consumption', 4, (SELECT count(*) FROM reading), count(*) FROM {FACTS}
UNION ALL SELECT 'fact_fault', 5, (SELECT count(*) FROM fault), count(*) FROM {FAULTS})"""

LOAD_COUNTS = f"""
SELECT table_name, good_rows AS row_count FROM {_TABLE_SIZES}
UNION ALL SELECT 'anomaly', count(*) FROM {ANOMALIES}
"""

LOAD_SUMMARY = f"""
SELECT table_name, good_rows AS loaded_rows, source_rows - good_rows AS rejected_rows
FROM {_TABLE_SIZES}
"""

STRICT_LOAD_OUTCOMES = f"""
SELECT table_name, load_order, source_rows, source_rows - good_rows AS bad_rows,
    CASE WHEN load_order = stop THEN 'refused' WHEN load_order > stop THEN 'skipped'
        ELSE 'loaded' END AS outcome,
    CASE WHEN load_order >= stop THEN 0 ELSE source_rows END AS loaded_rows
FROM (SELECT *, min(load_order) FILTER (good_rows < source_rows) OVER () AS stop
    FROM {_TABLE_SIZES})
"""


def _build_manifest_row_sql(spec: TableSpec) -> str:
    null_count_expr = " + ".join(f"({name} IS NULL)::INT" for name in spec.columns)
    length_exprs = [
        f"coalesce(length({name}), 0)"
        for name, dtype in spec.columns.items()
        if dtype == "string"
    ]
    return f"""
    SELECT '{spec.name}' AS table_name, count(*) AS row_count, min({spec.key[0]}) AS min_id,
        max({spec.key[0]}) AS max_id, coalesce(sum({null_count_expr}), 0)::BIGINT AS null_cells,
        coalesce(sum({" + ".join(length_exprs) or "0"}), 0)::BIGINT AS text_chars
    FROM {spec.name}"""


SNAPSHOT_MANIFEST = " UNION ALL ".join(map(_build_manifest_row_sql, OPERATIONAL_TABLES))

PUBLISHED_REPORT_SIZES = f"""
WITH facts AS {FACTS}, anomalies AS {ANOMALIES}
SELECT 'consumption_by_neighborhood' AS report,
    count(DISTINCT (neighborhood_name, district)) AS row_count, count(*) AS source_rows FROM facts
UNION ALL SELECT 'monthly_consumption', count(DISTINCT {MONTH}), count(*) FROM facts
UNION ALL SELECT 'consumption_by_tariff', count(DISTINCT tariff), count(*) FROM facts
UNION ALL SELECT 'consumption_by_season', count(DISTINCT {season("read_on")}), count(*) FROM facts
UNION ALL SELECT 'faults_by_district', count(DISTINCT district), count(*) FROM {FAULTS}
UNION ALL SELECT 'anomaly_detail', count(*), count(*) FROM anomalies
UNION ALL SELECT 'anomalies_by_neighborhood', count(DISTINCT neighborhood_name), count(*)
    FROM anomalies
"""

CONSUMPTION_WIDE = f"""
SELECT reading_id, read_on AS date, year(read_on)::INT AS year, month(read_on)::INT AS month,
    quarter(read_on)::INT AS quarter, {season("read_on")} AS season, subscriber_id, full_name,
    tariff, year(subscribed_on)::INT AS subscription_year, neighborhood_id, neighborhood_name,
    district, consumption
FROM {FACTS}
"""

MONTHS_AFTER_EACH_STAGE = f"""
WITH versions AS (
    SELECT false AS merged, {MONTH} AS year_month, consumption FROM {FACTS}
    UNION ALL SELECT true, {MONTH}, consumption FROM {facts(apply_changes("reading"))}
), stages AS (
    SELECT unnest([1, 2, 3, 4]) AS stage
)
SELECT stage, year_month, count(fact) AS fact_count,
    coalesce(sum(fact), 0)::DECIMAL(20, 2) AS fact_total, count(fault_id) AS fault_count,
    count(exported) AS export_count, coalesce(sum(exported), 0)::DECIMAL(20, 2) AS export_total
FROM (
    SELECT stage, year_month, consumption AS fact FROM versions, stages
    WHERE merged = (stage IN (2, 3))
    UNION ALL BY NAME SELECT stage, year_month, consumption AS exported FROM versions, stages
    WHERE merged = (stage >= 3 AND year_month = '2024-12')
    UNION ALL BY NAME SELECT stage, strftime(started_at, '%Y-%m') AS year_month, fault_id
    FROM {FAULTS}, stages)
GROUP BY ALL
"""
