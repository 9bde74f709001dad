"""DuckDB batch queries for the expected output of each stream once all input is processed."""

from hydrostar.plans.incremental.expected_sql import CHANGED_FACTS
from hydrostar.plans.star_sql import (
    DIRECTION,
    FACTS,
    FAULTS,
    MONTH,
    meets_threshold,
    apply_changes,
    validated_readings_sql,
    standardize,
)

READING_VALIDATION_RESULTS = f"""
SELECT reading_id, read_on, subscriber_id, neighborhood_id, consumption,
    coalesce(reason, 'loaded') AS verdict
FROM {validated_readings_sql()}
"""

CURRENT_MONTHLY_CONSUMPTION = f"""
SELECT {MONTH} AS year_month, count(*) AS reading_count,
    sum(consumption)::DECIMAL(20, 2) AS total_consumption
FROM {CHANGED_FACTS} GROUP BY ALL
"""

_ARRIVALS = f"""(
SELECT DISTINCT *, (consumption * 100)::HUGEINT AS x
FROM reading_change JOIN meter USING (meter_id)
JOIN (SELECT subscriber_id, count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM {FACTS} GROUP BY ALL)
    USING (subscriber_id)
WHERE op = 'I')"""

ANOMALY_ALERTS = f"""
SELECT change_id, reading_id, subscriber_id, read_on, consumption, z AS z_score,
    {DIRECTION} AS anomaly_type
FROM {standardize(_ARRIVALS)} WHERE {meets_threshold(2)}
"""

METER_STATES = """
SELECT meter_id, reading_id AS last_reading_id, read_on AS last_read_on,
    register_value AS last_register, consumption AS last_consumption,
    count(*) OVER w AS reading_count,
    coalesce(sum(consumption) OVER w, 0)::DECIMAL(20, 2) AS total_consumption
FROM reading WINDOW w AS (PARTITION BY meter_id)
QUALIFY row_number() OVER (w ORDER BY read_on DESC, reading_id DESC) = 1
"""

UPLOAD_RATES = """
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS delivery_count,
    count(DISTINCT upload_id) AS upload_count,
    count(DISTINCT upload_id) FILTER (subscriber_id IS NULL) AS unknown_meter_count
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM reading_upload LEFT JOIN meter USING (meter_id))
GROUP BY ALL
"""

OPEN_FAULTS = f"""
SELECT fault_id, neighborhood_id, district, fault_type, started_at, status,
    change_id AS last_change_id
FROM {apply_changes("fault")} LEFT JOIN neighborhood USING (neighborhood_id) WHERE ended_at IS NULL
"""

FAULT_BURSTS = f"""
WITH faults AS {FAULTS}, openers AS (
    SELECT DISTINCT district, started_at FROM faults a WHERE NOT EXISTS (
        FROM faults b WHERE b.district = a.district
        AND b.started_at < a.started_at AND b.started_at >= a.started_at - INTERVAL 2 HOUR))
SELECT district, o.started_at AS first_start, max(f.started_at) AS last_start,
    count(*) AS fault_count, count(DISTINCT neighborhood_id) AS neighborhood_count
FROM faults f ASOF JOIN openers o USING (district, started_at)
GROUP BY district, o.started_at HAVING count(*) >= 3
"""

READINGS_AFTER_FAULTS = """
SELECT fault_id, f.neighborhood_id, count(consumption) AS reading_count,
    count(*) FILTER (consumption = 0) AS zero_count,
    coalesce(sum(consumption), 0)::DECIMAL(20, 2) AS total_consumption
FROM fault f
LEFT JOIN (FROM reading JOIN meter USING (meter_id) JOIN subscriber USING (subscriber_id)) r
    ON r.neighborhood_id = f.neighborhood_id
    AND read_on BETWEEN started_at::DATE AND started_at::DATE + 2
GROUP BY ALL
"""
