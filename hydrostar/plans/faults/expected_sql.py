"""DuckDB reference queries for the fault jobs."""

from hydrostar.plans.star_sql import FAULTS, micros_between

OUTAGE_WINDOWS = f"""
WITH used AS (FROM fault WHERE ended_at > started_at),
openers AS (
    SELECT DISTINCT neighborhood_id, started_at FROM used a WHERE NOT EXISTS (
        FROM used b WHERE b.neighborhood_id = a.neighborhood_id
        AND b.started_at < a.started_at AND b.ended_at >= a.started_at))
SELECT neighborhood_id, o.started_at AS window_start, max(ended_at) AS window_end,
    count(*) AS fault_count, {micros_between("o.started_at", "max(ended_at)")} / 3600e6 AS window_hours
FROM used ASOF JOIN openers o USING (neighborhood_id, started_at)
GROUP BY neighborhood_id, o.started_at
"""

_TIME_IN_MONTH = micros_between(
    "greatest(window_start, opening)", "least(window_end, opening + INTERVAL 1 MONTH)"
)

SERVICE_INTERRUPTION_INDEX = f"""
WITH places AS (
    SELECT neighborhood_id, district, count(subscriber_id) AS residents,
        sum(count(subscriber_id)) OVER (PARTITION BY district)::BIGINT AS district_subscribers
    FROM neighborhood LEFT JOIN subscriber USING (neighborhood_id) GROUP BY 1, 2),
pieces AS (
    SELECT *, {_TIME_IN_MONTH} / 3600e6 AS hours FROM (
        SELECT *, unnest(range(date_trunc('month', window_start), window_end, INTERVAL 1 MONTH))
            AS opening
        FROM ({OUTAGE_WINDOWS})))
SELECT district, strftime(opening, '%Y-%m') AS year_month, sum(hours) AS neighborhood_hours,
    sum(hours * residents) AS subscriber_hours, district_subscribers,
    sum(hours * residents) / nullif(district_subscribers, 0) AS hours_per_subscriber
FROM pieces JOIN places USING (neighborhood_id) GROUP BY district, opening, district_subscribers
"""

FAULT_BACKLOG_DAILY = f"""
WITH spans AS (
    SELECT district, started_at,
        CASE WHEN ended_at IS NOT NULL THEN greatest(started_at, ended_at) END AS closed_at
    FROM {FAULTS}),
calendar AS (
    SELECT district, unnest((
        SELECT generate_series(min(started_at)::DATE, max(coalesce(closed_at, started_at))::DATE,
            INTERVAL 1 DAY) FROM spans))::DATE AS date
    FROM (SELECT DISTINCT district FROM spans)),
instants AS (
    SELECT district, date::TIMESTAMP AS instant FROM calendar
    UNION SELECT district, started_at FROM spans),
peaks AS (
    SELECT district, instant::DATE AS date, max(active) AS peak_active FROM (
        SELECT district, instant,
            count(*) FILTER (started_at <= instant AND (closed_at > instant) IS NOT FALSE) AS active
        FROM instants JOIN spans USING (district) GROUP BY ALL)
    GROUP BY ALL)
SELECT district, date, count(*) FILTER (started_at::DATE = date) AS opened,
    count(*) FILTER (closed_at::DATE = date) AS closed,
    count(*) FILTER (started_at::DATE <= date) - count(*) FILTER (closed_at::DATE <= date)
        AS backlog,
    peak_active
FROM peaks JOIN spans USING (district) GROUP BY ALL
"""

REPEAT_FAULTS = f"""
SELECT a.fault_id, neighborhood_id, fault_type, count(*) AS predecessor_count,
    last(b.fault_id ORDER BY b.started_at, b.fault_id) AS previous_fault_id,
    min({micros_between("b.started_at", "a.started_at")}) / 3600e6 AS hours_since_previous
FROM fault a JOIN fault b USING (neighborhood_id, fault_type)
WHERE (b.started_at, b.fault_id) < (a.started_at, a.fault_id)
    AND b.started_at >= a.started_at - INTERVAL 720 HOUR
GROUP BY ALL
"""

REPAIR_TIME_SURVIVAL = f"""
WITH times AS (
    SELECT fault_type,
        {micros_between("started_at", "coalesce(ended_at, TIMESTAMP '2025-01-01')")} AS lasted,
        count(*) AS faults, count(ended_at) AS repairs
    FROM fault WHERE lasted >= 0 GROUP BY ALL),
steps AS (
    SELECT *, 1 - repairs / sum(faults) OVER (PARTITION BY fault_type ORDER BY lasted DESC)
        AS factor
    FROM times)
SELECT fault_type, horizon_hours, sum(faults)::BIGINT AS fault_count,
    sum(if(lasted <= horizon_hours * 3600000000, repairs, 0))::BIGINT AS repaired_count,
    product(if(lasted <= horizon_hours * 3600000000, factor, 1)) AS unrepaired_share
FROM (SELECT *, unnest([1, 6, 12, 24, 48, 168]) AS horizon_hours FROM steps) GROUP BY ALL
"""
