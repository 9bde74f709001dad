"""Schemas and constraints of the operational, feed and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from hydrostar.functions.labels import DEFAULT_FAULT_STATUS

ID = "bigint"
COUNT = "bigint"
AMOUNT = "decimal(10,2)"
TOTAL = "decimal(20,2)"
TIME = "timestamp_ntz"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and the constraints that Parquet cannot enforce by itself.

    ``references`` maps a foreign key column to its parent table, and ``defaults`` maps a column
    to the SQL expression used when a writer omits it.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def names(self) -> str:
        """The quoted column names as a comma-separated SQL list."""
        return ", ".join(f"`{name}`" for name in self.columns)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def select(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the declared columns by name, in schema order, then ``extra_exprs``."""
        casts = [
            f"cast(`{name}` as {dtype}) as `{name}`"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts, *extra_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can prune joins."""
        nulls = [
            f"cast(null as {dtype}) as `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.sql(f"select {', '.join(nulls)} where false")

    def verify(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` unless ``df`` has every declared column with the expected type."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


def _build_change_log_spec(table: TableSpec) -> TableSpec:
    """Build the spec for a CDC log of full row images, keyed by the source table's key."""
    columns = {"change_id": ID, "op": "string", "changed_at": TIME, **table.columns}
    return TableSpec(f"{table.name}_change", columns, table.key)


NEIGHBORHOOD = TableSpec(
    "neighborhood",
    {"neighborhood_id": ID, "neighborhood_name": "string", "district": "string"},
    key=("neighborhood_id",),
    required=("neighborhood_id", "neighborhood_name", "district"),
    max_length={"neighborhood_name": 100, "district": 100},
)
SUBSCRIBER = TableSpec(
    "subscriber",
    {
        "subscriber_id": ID,
        "full_name": "string",
        "address": "string",
        "neighborhood_id": ID,
        "tariff": "string",
        "subscribed_on": "date",
        "phone": "string",
    },
    key=("subscriber_id",),
    required=(
        "subscriber_id",
        "full_name",
        "neighborhood_id",
        "tariff",
        "subscribed_on",
    ),
    max_length={"full_name": 150, "address": 255, "tariff": 50, "phone": 50},
    references={"neighborhood_id": "neighborhood"},
)
METER = TableSpec(
    "meter",
    {
        "meter_id": ID,
        "subscriber_id": ID,
        "meter_type": "string",
        "installed_on": "date",
    },
    key=("meter_id",),
    required=("meter_id", "subscriber_id", "installed_on"),
    max_length={"meter_type": 50},
    references={"subscriber_id": "subscriber"},
)
READING = TableSpec(
    "reading",
    {
        "reading_id": ID,
        "meter_id": ID,
        "read_on": "date",
        "register_value": AMOUNT,
        "consumption": AMOUNT,
    },
    key=("reading_id",),
    required=("reading_id", "meter_id", "read_on", "register_value"),
    references={"meter_id": "meter"},
)
FAULT = TableSpec(
    "fault",
    {
        "fault_id": ID,
        "neighborhood_id": ID,
        "fault_type": "string",
        "started_at": TIME,
        "ended_at": TIME,
        "status": "string",
        "description": "string",
    },
    key=("fault_id",),
    required=("fault_id", "neighborhood_id", "started_at"),
    max_length={"fault_type": 100, "status": 30},
    references={"neighborhood_id": "neighborhood"},
    defaults={"status": f"'{DEFAULT_FAULT_STATUS}'"},
)
OPERATIONAL_TABLES = (NEIGHBORHOOD, SUBSCRIBER, METER, READING, FAULT)

INSPECTION = TableSpec(
    "inspection",
    {"inspection_id": ID, "meter_id": ID, "inspected_on": "date", "finding": "string"},
    key=("inspection_id",),
)
SUBSCRIBER_CHANGE = _build_change_log_spec(SUBSCRIBER)
READING_CHANGE = _build_change_log_spec(READING)
FAULT_CHANGE = _build_change_log_spec(FAULT)
READING_UPLOAD = TableSpec(
    "reading_upload",
    {
        "upload_id": ID,
        "sent_at": TIME,
        "meter_id": ID,
        "read_on": "string",
        "register_value": "string",
        "consumption": "string",
    },
    key=("upload_id",),
    required=("meter_id", "read_on", "register_value"),
    references={"meter_id": "meter"},
)
FAULT_REPORT = TableSpec(
    "fault_report",
    {"report_id": ID, "sent_at": TIME, "neighborhood_id": ID, "payload": "string"},
    key=("report_id",),
    required=("neighborhood_id", "payload"),
    references={"neighborhood_id": "neighborhood"},
)
FEEDS = (
    INSPECTION,
    SUBSCRIBER_CHANGE,
    READING_CHANGE,
    FAULT_CHANGE,
    READING_UPLOAD,
    FAULT_REPORT,
)
INPUTS = {spec.name: spec for spec in (*OPERATIONAL_TABLES, *FEEDS)}

DIM_NEIGHBORHOOD = TableSpec(
    "dim_neighborhood",
    NEIGHBORHOOD.columns,
    key=NEIGHBORHOOD.key,
    required=NEIGHBORHOOD.required,
    max_length=NEIGHBORHOOD.max_length,
)
DIM_SUBSCRIBER = TableSpec(
    "dim_subscriber",
    {
        "subscriber_id": ID,
        "full_name": "string",
        "tariff": "string",
        "neighborhood_id": ID,
        "subscription_year": "int",
    },
    key=("subscriber_id",),
    required=("subscriber_id", "neighborhood_id"),
    max_length={"full_name": 150, "tariff": 50},
    references={"neighborhood_id": "dim_neighborhood"},
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_id": ID,
        "date": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "season": "string",
    },
    key=("date_id",),
    required=("date_id", "date", "year", "month", "month_name", "quarter", "season"),
    unique=("date",),
    max_length={"month_name": 20, "season": 20},
)
FACT_CONSUMPTION = TableSpec(
    "fact_consumption",
    {
        "fact_id": ID,
        "reading_id": ID,
        "date_id": ID,
        "subscriber_id": ID,
        "neighborhood_id": ID,
        "consumption": AMOUNT,
    },
    key=("reading_id",),
    required=(
        "fact_id",
        "reading_id",
        "date_id",
        "subscriber_id",
        "neighborhood_id",
        "consumption",
    ),
    unique=("fact_id",),
    references={
        "date_id": "dim_date",
        "subscriber_id": "dim_subscriber",
        "neighborhood_id": "dim_neighborhood",
    },
)
FACT_FAULT = TableSpec(
    "fact_fault",
    {
        "fact_id": ID,
        "fault_id": ID,
        "date_id": ID,
        "neighborhood_id": ID,
        "fault_type": "string",
        "duration_hours": AMOUNT,
    },
    key=("fault_id",),
    required=("fact_id", "fault_id", "date_id", "neighborhood_id"),
    unique=("fact_id",),
    max_length={"fault_type": 100},
    references={"date_id": "dim_date", "neighborhood_id": "dim_neighborhood"},
)
ANOMALY = TableSpec(
    "anomaly",
    {
        "anomaly_id": ID,
        "reading_id": ID,
        "subscriber_id": ID,
        "neighborhood_id": ID,
        "date_id": ID,
        "consumption": AMOUNT,
        "subscriber_mean": AMOUNT,
        "subscriber_stddev": AMOUNT,
        "z_score": AMOUNT,
        "anomaly_type": "string",
        "detected_at": TIME,
    },
    key=("anomaly_id",),
    required=(
        "anomaly_id",
        "reading_id",
        "subscriber_id",
        "neighborhood_id",
        "date_id",
        "consumption",
        "subscriber_mean",
        "subscriber_stddev",
        "z_score",
        "anomaly_type",
    ),
    max_length={"anomaly_type": 30},
    references=FACT_CONSUMPTION.references,
    defaults={"detected_at": "localtimestamp()"},
)
DETECTOR_RUN = TableSpec(
    "anomaly_run",
    {
        "run_number": "int",
        "threshold": "double",
        "facts_read": COUNT,
        "rows_appended": COUNT,
        "first_anomaly_id": ID,
        "last_anomaly_id": ID,
    },
)
# In a database, run_number is the non-null primary key.
NUMBERED_RUN = replace(DETECTOR_RUN, key=("run_number",), required=("run_number",))
DIMENSIONS = (DIM_NEIGHBORHOOD, DIM_SUBSCRIBER, DIM_DATE)
FACTS = (FACT_CONSUMPTION, FACT_FAULT)
STAR_TABLES = (*DIMENSIONS, *FACTS)
DECLARED_TABLES = (*OPERATIONAL_TABLES, *STAR_TABLES, ANOMALY)

# Quarantine tables store rejected rows with the rule they violated. Contact details are
# excluded from the warehouse.
NEIGHBORHOOD_QUARANTINE = TableSpec(
    "quarantine_neighborhood",
    {**NEIGHBORHOOD.columns, "reason": "string"},
    NEIGHBORHOOD.key,
)
SUBSCRIBER_QUARANTINE = TableSpec(
    "quarantine_subscriber",
    {**DIM_SUBSCRIBER.columns, "reason": "string"},
    SUBSCRIBER.key,
)
READING_QUARANTINE = TableSpec(
    "quarantine_reading",
    {**READING.columns, "subscriber_id": ID, "neighborhood_id": ID, "reason": "string"},
    READING.key,
)
FAULT_QUARANTINE = TableSpec(
    "quarantine_fault",
    {
        "fault_id": ID,
        "neighborhood_id": ID,
        "fault_type": "string",
        "started_at": TIME,
        "ended_at": TIME,
        "reason": "string",
    },
    FAULT.key,
)
