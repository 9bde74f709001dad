"""DuckDB SQL queries for the expected results of the intake checks."""

from hydrostar.plans.star_sql import validated_readings_sql

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows,
        count(*) FILTER ({column} IS NULL) AS violations FROM {relation}"""
    for table, relation, columns in (
        (
            "fact_consumption",
            validated_readings_sql(),
            ("subscriber_id", "neighborhood_id", "consumption"),
        ),
        ("reading_upload", "reading_upload", ("meter_id", "read_on", "register_value")),
        ("fault_report", "fault_report", ("neighborhood_id", "payload")),
    )
    for column in columns
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {table}_id AS key_value,
        count(*) - count(op) AS stored_rows, count(op) AS incoming_rows, count(*) AS occurrences
    FROM (FROM {table} UNION ALL BY NAME FROM {table}_change WHERE op = 'I')
    GROUP BY ALL HAVING count(*) > 1""" for table in ("subscriber", "reading", "fault")
)

ORPHANS = " UNION ".join(
    f"""SELECT '{child}' AS child_table, {key} AS child_id, '{parent}' AS parent_table,
        {parent}_id AS missing_id
    FROM {child} ANTI JOIN {parent} USING ({parent}_id) WHERE {parent}_id IS NOT NULL"""
    for child, key, parent in (
        ("subscriber", "subscriber_id", "neighborhood"),
        ("fault", "fault_id", "neighborhood"),
        ("fault_report", "report_id", "neighborhood"),
        ("meter", "meter_id", "subscriber"),
        ("reading", "reading_id", "meter"),
        ("reading_upload", "upload_id", "meter"),
    )
)

UPLOAD_KEYS = """
SELECT upload_id, row_number() OVER (ORDER BY sent_at, upload_id)
    + (SELECT coalesce(max(reading_id), 0) FROM reading) AS reading_id
FROM (SELECT DISTINCT upload_id, sent_at FROM reading_upload)
"""
