"""DuckDB reference queries for the detectors, excluding nondeterministic ids and timestamps."""

from hydrostar.plans.metering.expected_sql import MONTH_PERCENT
from hydrostar.plans.star_sql import (
    ANOMALIES,
    DATES,
    DIRECTION,
    FACTS,
    MONTH,
    SCORED_FACTS,
    meets_threshold,
    round_half_up,
    scored,
)

SUBSCRIBER_BASELINE = f"""
SELECT DISTINCT subscriber_id, n AS reading_count, mean AS subscriber_mean,
    stddev AS subscriber_stddev
FROM {SCORED_FACTS}
"""

FACTS_WITH_BASELINE = f"""
SELECT reading_id, subscriber_id, consumption, mean AS subscriber_mean, stddev AS subscriber_stddev
FROM {SCORED_FACTS}
"""

FACT_SCORES = (
    f"SELECT reading_id, subscriber_id, consumption, z AS z_score FROM {SCORED_FACTS}"
)

OUTLYING_FACTS = f"{FACT_SCORES} WHERE {meets_threshold(2)}"

LABELLED_OUTLIERS = f"""
SELECT reading_id, subscriber_id, consumption, z AS z_score, anomaly_type FROM {ANOMALIES}
"""

ANOMALY_RECORDS = f"""
SELECT reading_id, subscriber_id, neighborhood_id, date_id, consumption, subscriber_mean,
    subscriber_stddev, z_score, anomaly_type
FROM {ANOMALIES} JOIN {DATES} ON date = read_on
"""

TOP_ANOMALIES = f"""
SELECT (row_number() OVER (ORDER BY abs(z_score) DESC, reading_id))::INT AS position, *
FROM ({ANOMALY_RECORDS}) QUALIFY position <= 5
"""

ANOMALY_RUNS = f"""
WITH scored AS {SCORED_FACTS}, runs AS (
    SELECT run_number, threshold, (SELECT count(*) FROM scored) AS facts_read,
        (SELECT count(*) FROM scored
            WHERE z_bottom > 0 AND z_top >= threshold * threshold * z_bottom) AS rows_appended
    FROM (VALUES (1, 2), (2, 2), (3, 3)) AS planned(run_number, threshold))
SELECT * EXCLUDE (last_id), last_id - rows_appended + 1 AS first_anomaly_id,
    last_id AS last_anomaly_id
FROM (SELECT *, CASE WHEN rows_appended > 0
    THEN sum(rows_appended) OVER (ORDER BY run_number) END::BIGINT AS last_id FROM runs)
"""

_EARLIER_DAYS = """PARTITION BY subscriber_id ORDER BY read_on
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"""

ANOMALIES_PAST_ONLY = f"""
SELECT reading_id, subscriber_id, read_on, consumption, n AS history_count, mean AS history_mean,
    stddev AS history_stddev, z AS z_score
FROM {scored(FACTS, _EARLIER_DAYS)} WHERE n >= 6 AND {meets_threshold(2)}
"""

_ADJUSTED = f"""(
SELECT reading_id, subscriber_id, consumption,
    ({round_half_up("f.x * 100", MONTH_PERCENT)})::DECIMAL(11, 2) AS adjusted,
    (adjusted * 100)::HUGEINT AS x
FROM {FACTS} f)"""

ANOMALIES_SEASON_ADJUSTED = f"""
SELECT reading_id, subscriber_id, consumption, adjusted, z AS z_score, {DIRECTION} AS anomaly_type
FROM {scored(_ADJUSTED)} WHERE {meets_threshold(2)}
"""

ANOMALIES_ROBUST = f"""
WITH centred AS (
    SELECT *, median(x::DOUBLE) OVER (PARTITION BY subscriber_id) AS middle FROM {FACTS}),
scaled AS (SELECT *, median(abs(x - middle)) OVER (PARTITION BY subscriber_id) AS mad FROM centred)
SELECT reading_id, subscriber_id, consumption, middle / 100 AS subscriber_median,
    mad / 100 AS subscriber_mad, 0.6745 * (x - middle) / mad AS robust_score
FROM scaled WHERE mad > 0 AND 6745 * abs(x - middle) >= 35000 * mad
"""

_MONTH_TOTALS = f"""(
SELECT subscriber_id, {MONTH} AS year_month, district, tariff, sum(f.x) AS x,
    sum(consumption)::DECIMAL(20, 2) AS month_total
FROM {FACTS} f GROUP BY ALL)"""

ANOMALIES_PEER_GROUP = f"""
SELECT subscriber_id, year_month, district, tariff, month_total, n AS peer_count,
    mean AS peer_mean, stddev AS peer_stddev, z AS z_score
FROM {scored(_MONTH_TOTALS, "PARTITION BY year_month, tariff, district")} WHERE {meets_threshold(2)}
"""

ANOMALY_THRESHOLD_SWEEP = f"""
SELECT tariff, (tenths * 0.1)::DECIMAL(2, 1) AS threshold, count(*) AS reading_count,
    count(*) FILTER (flagged AND z > 0) AS high_count,
    count(*) FILTER (flagged AND z < 0) AS low_count,
    count(DISTINCT subscriber_id) FILTER (flagged) AS flagged_subscribers
FROM (SELECT *, z_bottom > 0 AND 100 * z_top >= tenths * tenths * z_bottom AS flagged
    FROM (SELECT *, unnest([15, 20, 25, 30, 35, 40]) AS tenths FROM {SCORED_FACTS}))
GROUP BY ALL
"""

LEAK_EPISODES = f"""
WITH marked AS (SELECT *, z > 0 AND {meets_threshold(2)} AS high FROM {SCORED_FACTS}),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY read_on, reading_id)
        - row_number() OVER (PARTITION BY meter_id, high ORDER BY read_on, reading_id) AS run
    FROM marked)
SELECT first(reading_id ORDER BY read_on, reading_id) AS first_reading_id, meter_id, subscriber_id,
    min(read_on) AS started_on, max(read_on) AS ended_on, count(*) AS reading_count,
    sum((n * x - s) / n / 100) AS excess_volume
FROM runs WHERE high GROUP BY meter_id, subscriber_id, run HAVING count(DISTINCT read_on) > 1
"""

ANOMALIES_NEAR_FAULTS = f"""
SELECT reading_id, read_on, a.neighborhood_id, anomaly_type, count(fault_id) AS fault_count,
    last(fault_id ORDER BY started_at, fault_id) AS latest_fault_id,
    last(fault_type ORDER BY started_at, fault_id) AS latest_fault_type
FROM {ANOMALIES} a LEFT JOIN fault f ON f.neighborhood_id = a.neighborhood_id
    AND started_at::DATE BETWEEN read_on - 30 AND read_on
GROUP BY ALL
"""

SIGNALS_BY_FINDING = f"""
WITH evidence AS (
    SELECT meter_id, read_on, reading_id,
        CASE WHEN NOT {meets_threshold(2)} THEN 'normal' WHEN z > 0 THEN 'high' ELSE 'low' END AS seen
    FROM {SCORED_FACTS}
), visits AS (
    SELECT inspection_id, finding,
        coalesce(arg_max(seen, (read_on, reading_id)), 'unread') AS signal
    FROM inspection i LEFT JOIN evidence e ON i.meter_id = e.meter_id AND read_on <= inspected_on
    WHERE finding IS NOT NULL GROUP BY ALL
)
SELECT finding, signal, count(inspection_id) AS inspection_count,
    inspection_count / nullif(sum(inspection_count) OVER (PARTITION BY finding), 0)
        AS share_of_finding,
    inspection_count / nullif(sum(inspection_count) OVER (PARTITION BY signal), 0)
        AS share_of_signal
FROM (SELECT DISTINCT finding, unnest(['high', 'low', 'normal', 'unread']) AS signal FROM visits)
LEFT JOIN visits USING (finding, signal) GROUP BY finding, signal
"""
