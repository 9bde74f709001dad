"""Expected results of the incremental jobs, written as full recomputations in DuckDB SQL."""

from hydrostar.plans.star_sql import (
    CALENDAR_COLUMNS,
    DATES,
    DURATION,
    FACTS,
    MONTH,
    SCORED_FACTS,
    meets_threshold,
    apply_changes,
    facts,
    scored,
    validated_readings_sql,
)

CHANGED_FACTS = facts(apply_changes("reading"))

EXTENDED_DIM_DATE = f"""
WITH stored AS {DATES}, unseen AS (
    (SELECT read_on AS date FROM reading_change WHERE op <> 'D'
        UNION SELECT started_at::DATE FROM fault_change WHERE op <> 'D')
    EXCEPT SELECT date FROM stored)
SELECT row_number() OVER (ORDER BY is_new, date) AS date_id, date, {CALENDAR_COLUMNS}, is_new
FROM (SELECT date, false AS is_new FROM stored UNION ALL SELECT date, true FROM unseen)
"""

CURRENT_DIM_SUBSCRIBER = f"""
SELECT subscriber_id, full_name, tariff, neighborhood_id,
    year(subscribed_on)::INT AS subscription_year
FROM {apply_changes("subscriber")} JOIN neighborhood USING (neighborhood_id)
"""

SUBSCRIBER_HISTORY = """
WITH events AS (
    SELECT *, CASE WHEN op = 'D' THEN NULL ELSE (tariff, neighborhood_id) END AS state
    FROM (FROM subscriber UNION BY NAME FROM subscriber_change)),
turns AS (
    FROM events QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY subscriber_id ORDER BY change_id NULLS FIRST))
SELECT subscriber_id, (count(state) OVER w)::INT AS version, tariff, neighborhood_id,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM turns WINDOW w AS (PARTITION BY subscriber_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
"""

MERGED_CONSUMPTION_FACTS = f"""
SELECT reading_id, read_on, subscriber_id, neighborhood_id, consumption,
    CASE WHEN change_id IS NULL THEN 'untouched'
        WHEN reading_id IN (SELECT reading_id FROM {FACTS}) THEN 'updated'
        ELSE 'inserted' END AS origin
FROM {CHANGED_FACTS}
"""

MERGED_FAULT_FACTS = f"""
SELECT fault_id, started_at::DATE AS started_on, neighborhood_id, fault_type,
    {DURATION} AS duration_hours
FROM {apply_changes("fault")} JOIN neighborhood USING (neighborhood_id)
"""

QUARANTINE_OUTCOMES = f"""
SELECT a.reading_id, a.reason AS first_reason,
    CASE WHEN b.reading_id IS NULL THEN 'deleted' WHEN b.reason IS NULL THEN 'loaded'
        ELSE 'held' END AS outcome,
    b.reason AS current_reason
FROM {validated_readings_sql()} a LEFT JOIN {validated_readings_sql(apply_changes("reading"), apply_changes("subscriber"))} b
    ON a.reading_id = b.reading_id
WHERE a.reason IS NOT NULL
"""

RESTATED_MONTHLY_CONSUMPTION = f"""
SELECT district, year_month,
    count(earlier) AS count_before, coalesce(sum(earlier), 0)::DECIMAL(20, 2) AS total_before,
    count(later) AS count_after, coalesce(sum(later), 0)::DECIMAL(20, 2) AS total_after,
    (total_after - total_before)::DECIMAL(20, 2) AS difference
FROM (SELECT district, {MONTH} AS year_month, consumption AS earlier FROM {FACTS}
    UNION ALL BY NAME
    SELECT district, {MONTH} AS year_month, consumption AS later FROM {CHANGED_FACTS})
GROUP BY district, year_month
"""

REFRESHED_BASELINES = f"""
SELECT DISTINCT subscriber_id, n AS reading_count, mean AS subscriber_mean,
    stddev AS subscriber_stddev
FROM {scored(CHANGED_FACTS)}
"""

ANOMALY_TRANSITIONS = f"""
SELECT reading_id,
    CASE WHEN a.z IS NULL THEN 'raised' WHEN b.z IS NULL THEN 'cleared' ELSE 'kept' END
        AS transition,
    a.z AS z_before, b.z AS z_after
FROM (FROM {SCORED_FACTS} WHERE {meets_threshold(2)}) a
FULL JOIN (FROM {scored(CHANGED_FACTS)} WHERE {meets_threshold(2)}) b USING (reading_id)
"""

READINGS_AS_OF = f"""
SELECT reading_id, read_on, m.subscriber_id, if(op = 'D', NULL, tariff) AS tariff,
    if(op = 'D', NULL, neighborhood_id) AS neighborhood_id, consumption
FROM {apply_changes("reading")} JOIN meter m USING (meter_id)
LEFT JOIN (FROM subscriber UNION ALL BY NAME FROM subscriber_change) s
    ON s.subscriber_id = m.subscriber_id AND coalesce(changed_at::DATE, '-infinity') <= read_on
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY s.change_id DESC NULLS LAST) = 1
"""


def _build_warehouse_totals_sql(batch: int, change_filter: str) -> str:
    subscribers = f"""(SELECT subscriber_id, n.neighborhood_id FROM {apply_changes("subscriber", change_filter)}
        LEFT JOIN neighborhood n USING (neighborhood_id))"""
    readings = f"""(
        SELECT subscriber_id, consumption, (consumption * 100)::HUGEINT AS x,
            CASE WHEN consumption IS NOT NULL THEN neighborhood_id END AS neighborhood_id
        FROM {apply_changes("reading", change_filter)} LEFT JOIN meter USING (meter_id)
        LEFT JOIN {subscribers} USING (subscriber_id))"""
    return f"""
    SELECT {batch} AS batch, neighborhood_id, count(subscriber) AS subscriber_count,
        count(reading) AS reading_count, count(anomaly) AS anomaly_count,
        count(fault) AS fault_count, count(unended) AS open_fault_count,
        coalesce(sum(consumption), 0)::DECIMAL(20, 2) AS total_consumption
    FROM (
        (SELECT neighborhood_id FROM neighborhood UNION ALL SELECT NULL)
        UNION ALL BY NAME SELECT neighborhood_id, 1 AS subscriber FROM {subscribers}
        UNION ALL BY NAME SELECT neighborhood_id, 1 AS reading, consumption FROM {readings}
        UNION ALL BY NAME SELECT neighborhood_id, 1 AS anomaly
            FROM {scored(f"(FROM {readings} WHERE neighborhood_id IS NOT NULL)")} WHERE {meets_threshold(2)}
        UNION ALL BY NAME
            SELECT n.neighborhood_id, 1 AS fault, nullif(ended_at IS NULL, false) AS unended
            FROM {apply_changes("fault", change_filter)} LEFT JOIN neighborhood n USING (neighborhood_id))
    GROUP BY ALL"""


_BATCH_FILTERS = (
    "false",
    "changed_at < '2025-02-01'",
    "changed_at < '2025-03-01'",
    "true",
)
WAREHOUSE_TOTALS_BY_BATCH = " UNION ALL ".join(
    _build_warehouse_totals_sql(*b) for b in enumerate(_BATCH_FILTERS)
)
