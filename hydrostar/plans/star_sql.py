"""The star schema in DuckDB SQL, shared by the ``expected_sql`` module of each package.

Those modules define each job's expected output as simple reference queries, not tuned for scale.
The tests run them over the same tables as the jobs.
"""

MONTH = "strftime(read_on, '%Y-%m')"
DIRECTION = "CASE WHEN z > 0 THEN 'Yüksek Tüketim' ELSE 'Düşük Tüketim' END"


def season(date_expr: str) -> str:
    """Return SQL that maps a date to its season name."""
    return f"""CASE WHEN month({date_expr}) IN (12, 1, 2) THEN 'Kış'
        WHEN month({date_expr}) <= 5 THEN 'İlkbahar'
        WHEN month({date_expr}) <= 8 THEN 'Yaz' ELSE 'Sonbahar' END"""


def round_half_up(hundredths: str, divisor: str) -> str:
    """Return SQL dividing integer hundredths by a positive integer, to two decimals (HALF_UP)."""
    magnitude = f"(2 * abs({hundredths})::HUGEINT + {divisor}) // (2 * {divisor})"
    return f"(sign({hundredths}) * ({magnitude}))::DECIMAL(30, 0) * 0.01"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the microseconds elapsed from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def apply_changes(table: str, change_filter: str = "true") -> str:
    """Return SQL applying matching changes to a table, with each row's latest ``change_id`` if any."""
    return f"""(
        SELECT * EXCLUDE (op, changed_at) FROM (
            SELECT * FROM (FROM {table} UNION ALL BY NAME FROM {table}_change WHERE {change_filter})
            QUALIFY row_number() OVER (
                PARTITION BY {table}_id ORDER BY change_id DESC NULLS LAST) = 1)
        WHERE op IS DISTINCT FROM 'D')"""


def facts(reading: str = "reading") -> str:
    """Return SQL joining valid readings to their parents, with consumption in hundredths as ``x``."""
    return f"""(
        SELECT *, (consumption * 100)::HUGEINT AS x FROM {reading}
        JOIN meter USING (meter_id) JOIN subscriber USING (subscriber_id)
        JOIN neighborhood USING (neighborhood_id) WHERE consumption IS NOT NULL)"""


def validated_readings_sql(
    reading: str = "reading", subscriber: str = "subscriber"
) -> str:
    """Return SQL for every reading with its owner and the first validation rule it violates."""
    return f"""(
        SELECT r.*, m.subscriber_id, s.neighborhood_id,
            CASE WHEN m.meter_id IS NULL THEN 'unknown_meter'
                WHEN s.subscriber_id IS NULL THEN 'unknown_subscriber'
                WHEN n.neighborhood_id IS NULL THEN 'unknown_neighborhood'
                WHEN consumption IS NULL THEN 'null_consumption' END AS reason
        FROM {reading} r LEFT JOIN meter m ON r.meter_id = m.meter_id
        LEFT JOIN {subscriber} s ON m.subscriber_id = s.subscriber_id
        LEFT JOIN neighborhood n ON s.neighborhood_id = n.neighborhood_id)"""


def standardize(relation: str) -> str:
    """Return SQL adding the mean, standard deviation and z-score of ``x`` to a relation.

    The relation must have ``x`` and its moments: n (count), s (sum) and q (sum of squares).
    z squared is exactly ``z_top / z_bottom``.
    """
    return f"""(
        SELECT *, (n * x - s) * (n * x - s) * (n - 1) AS z_top, n * (n * q - s * s) AS z_bottom,
            s / n / 100 AS mean,
            CASE WHEN n > 1 THEN sqrt((n * q - s * s) / n / (n - 1)) / 100 ELSE 0 END AS stddev,
            CASE WHEN stddev > 0 THEN (n * x - s) / n / 100 / stddev ELSE 0 END AS z
        FROM {relation})"""


def scored(relation: str, window: str = "PARTITION BY subscriber_id") -> str:
    """Return SQL that computes the z-score of ``x`` over a window."""
    return standardize(f"""(
        SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q
        FROM {relation} WINDOW w AS ({window}))""")


def meets_threshold(threshold: int) -> str:
    """Return a SQL predicate for rows whose absolute z-score is at least ``threshold``."""
    return f"(z_bottom > 0 AND z_top >= {threshold**2} * z_bottom)"


def _half_even_from_remainder(integer_part: str, midpoint_diff: str) -> str:
    return f"""({integer_part} + CASE sign({midpoint_diff})
        WHEN 1 THEN 1 WHEN 0 THEN {integer_part} % 2 ELSE 0 END)::DECIMAL(30, 0) * 0.01"""


def round_half_even(hundredths: str, divisor: str) -> str:
    """Return SQL dividing integer hundredths by a positive integer, to two decimals (HALF_EVEN)."""
    magnitude = f"abs({hundredths})"
    midpoint_diff = f"2 * ({magnitude} % {divisor}) - {divisor}"
    return f"sign({hundredths}) * {_half_even_from_remainder(f'({magnitude} // {divisor})', midpoint_diff)}"


def _round_sqrt(numerator: str, denominator: str) -> str:
    root = f"floor(sqrt(({numerator}) / ({denominator})))::HUGEINT"
    return _half_even_from_remainder(
        root,
        f"4 * ({numerator}) - (2 * {root} + 1) * (2 * {root} + 1) * ({denominator})",
    )


CALENDAR_COLUMNS = f"""
    year(date)::INT AS year, month(date)::INT AS month,
    ['Ocak', 'Şubat', 'Mart', 'Nisan', 'Mayıs', 'Haziran', 'Temmuz', 'Ağustos', 'Eylül', 'Ekim',
        'Kasım', 'Aralık'][month(date)] AS month_name,
    quarter(date)::INT AS quarter, {season("date")} AS season"""
DURATION = f"({round_half_up(micros_between('started_at', 'ended_at'), '36000000')})::DECIMAL(10, 2)"
DATES = """(
    SELECT row_number() OVER (ORDER BY date) AS date_id, date
    FROM (SELECT read_on AS date FROM reading UNION SELECT started_at::DATE FROM fault))"""
FACTS = facts()
FAULTS = "(FROM fault JOIN neighborhood USING (neighborhood_id))"
SCORED_FACTS = scored(FACTS)
ANOMALIES = f"""(
    SELECT *, ({round_half_even("s", "n")})::DECIMAL(10, 2) AS subscriber_mean,
        ({_round_sqrt("n * q - s * s", "n * (n - 1)")})::DECIMAL(10, 2) AS subscriber_stddev,
        (sign(z) * {_round_sqrt("10000 * z_top", "z_bottom")})::DECIMAL(10, 2) AS z_score,
        {DIRECTION} AS anomaly_type
    FROM {SCORED_FACTS} WHERE {meets_threshold(2)})"""
