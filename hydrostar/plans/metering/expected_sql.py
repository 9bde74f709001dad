"""DuckDB SQL queries for the expected results of the metering jobs."""

from hydrostar.plans.star_sql import round_half_even

# Monthly seasonal factors as percentages, starting with January.
MONTH_PERCENT = (
    "[80, 80, 90, 100, 110, 140, 160, 150, 120, 100, 90, 85][month(read_on)]"
)
_BY_METER = "WINDOW w AS (PARTITION BY meter_id ORDER BY read_on, reading_id)"

RUNNING_REGISTER = f"""
SELECT reading_id, meter_id, read_on,
    (first_value(register_value - coalesce(consumption, 0)) OVER w
        + sum(coalesce(consumption, 0)) OVER w)::DECIMAL(20, 2) AS rebuilt_register,
    (register_value - rebuilt_register)::DECIMAL(20, 2) AS drift
FROM reading {_BY_METER}
"""

REGISTER_DELTA = f"""
SELECT reading_id, meter_id, read_on,
    (register_value - lag(register_value) OVER w)::DECIMAL(11, 2) AS delta,
    (read_on - lag(read_on) OVER w)::INT AS days_elapsed
FROM reading {_BY_METER}
"""

REGISTER_AUDIT = f"""
SELECT meter_id, count(*) AS reading_count,
    count(*) FILTER (class = 'fell') AS fell_count,
    count(*) FILTER (class = 'missing') AS missing_count,
    count(*) FILTER (class = 'mismatch') AS mismatch_count,
    count(*) FILTER (class = 'agreed') AS agreed_count,
    sum(CASE WHEN class IN ('missing', 'mismatch') THEN delta - coalesce(consumption, 0) ELSE 0 END
        )::DECIMAL(20, 2) AS unreported_volume
FROM (SELECT *, CASE WHEN delta IS NULL THEN 'first' WHEN delta < 0 THEN 'fell'
        WHEN consumption IS NULL THEN 'missing' WHEN consumption <> delta THEN 'mismatch'
        ELSE 'agreed' END AS class
    FROM reading NATURAL JOIN ({REGISTER_DELTA}))
GROUP BY ALL
"""

STUCK_METERS = f"""
SELECT first(reading_id ORDER BY read_on, reading_id) AS first_reading_id, meter_id,
    register_value, min(read_on) AS started_on, max(read_on) AS ended_on,
    count(*) AS reading_count, bool_or(is_last) AS ongoing
FROM (SELECT *, lead(reading_id) OVER w IS NULL AS is_last,
        row_number() OVER w - row_number() OVER (
            PARTITION BY meter_id, register_value ORDER BY read_on, reading_id) AS run
    FROM reading {_BY_METER})
GROUP BY meter_id, register_value, run HAVING max(read_on) - min(read_on) >= 60
"""

CLEAN_READINGS = f"""
WITH kept AS (
    SELECT *, count(*) OVER same AS copy_count FROM reading
    WINDOW same AS (PARTITION BY meter_id, read_on, register_value)
    QUALIFY reading_id = min(reading_id) OVER same),
stepped AS (SELECT *, register_value - lag(register_value) OVER w AS rise FROM kept {_BY_METER})
SELECT reading_id, meter_id, read_on, register_value,
    coalesce(s.consumption, CASE WHEN rise BETWEEN 0 AND 99999999.99 THEN rise END
        )::DECIMAL(10, 2) AS consumption,
    CASE WHEN s.consumption IS NOT NULL THEN 'reported'
        WHEN rise BETWEEN 0 AND 99999999.99 THEN 'derived' ELSE 'unknown' END AS origin,
    copy_count
FROM stepped s
"""

SEASONAL_SCALE = f"""
SELECT reading_id, consumption, (percentage * 0.01)::DECIMAL(3, 2) AS factor,
    ({round_half_even("(consumption * 100)::HUGEINT * percentage", "100")})::DECIMAL(11, 2)
        AS scaled
FROM (SELECT *, {MONTH_PERCENT} AS percentage FROM reading)
"""

READING_SCHEDULE = """
SELECT *, DATE '2025-03-01' - 30 * periods_back AS due_on
FROM (SELECT meter_id, unnest(range(1, 13))::INT AS periods_back FROM meter)
"""

MISSED_READINGS = """
WITH days AS (SELECT DISTINCT meter_id, read_on FROM reading JOIN meter USING (meter_id)),
gaps AS (
    SELECT meter_id, read_on AS gap_start,
        lead(read_on) OVER (PARTITION BY meter_id ORDER BY read_on) AS gap_end, 'between' AS kind
    FROM days
    UNION ALL SELECT meter_id, max(read_on), DATE '2025-01-01', 'overdue' FROM days GROUP BY 1
    UNION ALL SELECT meter_id, installed_on, DATE '2025-01-01', 'never_read'
    FROM meter ANTI JOIN days USING (meter_id))
SELECT *, (gap_end - gap_start)::INT AS gap_days, (gap_days - 15) // 30 AS missed_rounds
FROM gaps WHERE gap_end - gap_start >= 45
"""
