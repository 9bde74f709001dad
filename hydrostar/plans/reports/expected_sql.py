"""DuckDB reference queries for the exact reports. Nondeterministic IDs are excluded."""

from hydrostar.plans.star_sql import (
    ANOMALIES,
    DURATION,
    FACTS,
    FAULTS,
    MONTH,
    SCORED_FACTS,
    meets_threshold,
    round_half_up,
    season,
)

_TOTAL = "sum(consumption)::DECIMAL(20, 2)"
_MEAN = f"({round_half_up('sum(x)', 'count(x)')})::DECIMAL(10, 2)"

CONSUMPTION_BY_NEIGHBORHOOD = f"""
SELECT neighborhood_name, district, {_TOTAL} AS total_consumption FROM {FACTS} GROUP BY ALL
"""

MONTHLY_CONSUMPTION = f"""
SELECT {MONTH} AS year_month, {_TOTAL} AS total_consumption FROM {FACTS} GROUP BY ALL
"""

FAULTS_BY_DISTRICT = f"""
SELECT district, count(*) AS fault_count, {_MEAN} AS avg_duration_hours
FROM (SELECT district, ({DURATION} * 100)::HUGEINT AS x FROM {FAULTS}) GROUP BY ALL
"""

CONSUMPTION_BY_TARIFF = f"""
SELECT tariff, {_MEAN} AS avg_consumption, count(*) AS reading_count FROM {FACTS} GROUP BY ALL
"""

CONSUMPTION_BY_SEASON = f"""
SELECT {season("read_on")} AS season, {_MEAN} AS avg_consumption FROM {FACTS} GROUP BY ALL
"""

ANOMALY_DETAIL = f"""
SELECT reading_id, neighborhood_name, district, read_on AS date, full_name, consumption,
    subscriber_mean, z_score, anomaly_type
FROM {ANOMALIES}
"""

ANOMALIES_BY_NEIGHBORHOOD = f"""
SELECT neighborhood_name, count(*) AS anomaly_count FROM {ANOMALIES} GROUP BY ALL
"""

CONSUMPTION_ROLLUP = f"""
SELECT district, neighborhood_id, tariff, year, count(*) AS reading_count,
    count(DISTINCT subscriber_id) AS subscriber_count, {_TOTAL} AS total_consumption
FROM (SELECT *, year(read_on)::INT AS year FROM {FACTS})
GROUP BY ROLLUP (district, neighborhood_id), CUBE (tariff, year) HAVING count(*) > 0
"""

DISTRICT_CONSUMPTION_TREND = f"""
WITH months AS (
    SELECT district, date_trunc('month', read_on) AS opening, {_TOTAL} AS total
    FROM {FACTS} GROUP BY ALL)
SELECT a.district, strftime(a.opening, '%Y-%m') AS year_month, a.total AS total_consumption,
    m.total AS previous_month_total, y.total AS previous_year_total,
    (a.total - y.total)::DOUBLE / nullif(y.total, 0)::DOUBLE AS year_growth,
    (SELECT sum(total) FROM months t WHERE t.district = a.district
        AND t.opening BETWEEN a.opening - INTERVAL 11 MONTH AND a.opening
    )::DECIMAL(20, 2) AS trailing_year_total
FROM months a
LEFT JOIN months m ON m.district = a.district AND m.opening = a.opening - INTERVAL 1 MONTH
LEFT JOIN months y ON y.district = a.district AND y.opening = a.opening - INTERVAL 12 MONTH
"""

PRORATED_MONTHLY_CONSUMPTION = f"""
WITH spans AS (
    SELECT reading_id, greatest(1, read_on - lag(read_on) OVER (
        PARTITION BY meter_id ORDER BY read_on, reading_id)) AS span FROM reading),
days AS (SELECT *, read_on - unnest(range(span))::INT AS day FROM {FACTS} NATURAL JOIN spans)
SELECT district, strftime(day, '%Y-%m') AS year_month,
    sum(consumption::DOUBLE / span) AS prorated_consumption,
    count(DISTINCT reading_id) AS reading_count
FROM days GROUP BY ALL
"""

TOP_CONSUMERS_BY_DISTRICT = f"""
SELECT district, year,
    (row_number() OVER (w ORDER BY total_consumption DESC, subscriber_id))::INT AS position,
    subscriber_id, tariff, total_consumption,
    total_consumption::DOUBLE / nullif(sum(total_consumption) OVER w, 0)::DOUBLE AS district_share
FROM (SELECT district, year(read_on)::INT AS year, subscriber_id, tariff,
        {_TOTAL} AS total_consumption FROM {FACTS} GROUP BY ALL)
WINDOW w AS (PARTITION BY district, year) QUALIFY position <= 10
"""

CONSUMPTION_CONCENTRATION = f"""
SELECT subscriber_id, row_number() OVER w AS position, total_consumption,
    (sum(total_consumption) OVER w)::DECIMAL(20, 2) AS cumulative_consumption,
    cumulative_consumption::DOUBLE / nullif(sum(total_consumption) OVER (), 0)::DOUBLE
        AS cumulative_share
FROM (SELECT subscriber_id, {_TOTAL} AS total_consumption FROM {FACTS} GROUP BY ALL)
WINDOW w AS (ORDER BY total_consumption DESC, subscriber_id)
"""

CONSUMPTION_PERCENTILES = f"""
SELECT tariff, season, count(*) AS reading_count,
    min(consumption) FILTER (100 * reached >= 25 * n) AS p25,
    min(consumption) FILTER (100 * reached >= 50 * n) AS p50,
    min(consumption) FILTER (100 * reached >= 75 * n) AS p75,
    min(consumption) FILTER (100 * reached >= 90 * n) AS p90,
    min(consumption) FILTER (100 * reached >= 99 * n) AS p99
FROM (SELECT *, count(*) OVER w AS n, count(*) OVER (w ORDER BY consumption) AS reached
    FROM (SELECT tariff, {season("read_on")} AS season, consumption FROM {FACTS})
    WINDOW w AS (PARTITION BY tariff, season))
GROUP BY ALL
"""

COHORT_CONSUMPTION = f"""
WITH cohorts AS (
    SELECT year(subscribed_on)::INT AS subscription_year, count(*) AS cohort_size
    FROM subscriber JOIN neighborhood USING (neighborhood_id) GROUP BY ALL)
SELECT subscription_year, year(read_on)::INT AS reading_year, cohort_size,
    count(DISTINCT subscriber_id) AS active_subscribers, {_TOTAL} AS total_consumption,
    sum(consumption)::DOUBLE / count(DISTINCT subscriber_id) AS consumption_per_subscriber
FROM {FACTS} JOIN cohorts ON subscription_year = year(subscribed_on) GROUP BY ALL
"""

NEIGHBORHOOD_MONTHLY_SCORECARD = f"""
SELECT neighborhood_id, {MONTH} AS year_month, district, count(reading_id) AS reading_count,
    count(DISTINCT subscriber_id) AS active_subscribers,
    coalesce({_TOTAL}, 0)::DECIMAL(20, 2) AS total_consumption,
    count(*) FILTER {meets_threshold(2)} AS anomaly_count, count(fault_id) AS fault_count,
    1000 * count(*) FILTER {meets_threshold(2)} / nullif(count(reading_id), 0) AS anomalies_per_thousand
FROM (FROM {SCORED_FACTS} UNION ALL BY NAME SELECT *, started_at::DATE AS read_on FROM {FAULTS})
GROUP BY ALL
"""
