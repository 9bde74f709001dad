"""Parse raw uploads and call-centre reports into typed rows and quarantine invalid records.

Each record gets a validation verdict and is written to either the accepted or the quarantine table.
Ids already in either table are skipped, so ingestion is idempotent and can resume at any point.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions import text
from hydrostar.functions.calendar import to_micros
from hydrostar.operators.integrity import first_violated_rule
from hydrostar.operators.joins import SaltSpec, flag_existing_keys, union_all
from hydrostar.operators.keys import next_id, number_in_order
from hydrostar.session import run_concurrently
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.schema import AMOUNT, FAULT, ID, TIME, TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Table, Target, open_store

_UPLOAD_FIELDS = {"read_on": "date", "register_value": AMOUNT, "consumption": AMOUNT}
UPLOADED_READING = TableSpec(
    "uploaded_reading",
    {"upload_id": ID, "meter_id": ID, **_UPLOAD_FIELDS},
    ("upload_id",),
)
UPLOAD_QUARANTINE = TableSpec(
    "quarantine_upload",
    {
        **UPLOADED_READING.columns,
        **{f"raw_{name}": "string" for name in _UPLOAD_FIELDS},
        "sent_at": TIME,
        "verdict": "string",
    },
    UPLOADED_READING.key,
)

_MEMBERS = ("fault_type", "started_at", "ended_at", "status", "description")
_TIMES = ("started_at", "ended_at")
REPORTED_FAULT = TableSpec(
    "reported_fault",
    {
        "report_id": ID,
        "neighborhood_id": ID,
        **{name: FAULT.columns[name] for name in _MEMBERS},
    },
    ("report_id",),
)
REPORT_QUARANTINE = TableSpec(
    "quarantine_fault_report",
    {
        "report_id": ID,
        "neighborhood_id": ID,
        "payload": "string",
        "sent_at": TIME,
        "verdict": "string",
    },
    REPORTED_FAULT.key,
)


def screen_uploads(
    uploads: DataFrame, meter: DataFrame, salt: SaltSpec | None = None
) -> DataFrame:
    """Parse each upload's three text fields, keep the raw values, and add a ``verdict``."""
    raw_df = uploads.withColumnsRenamed(
        {name: f"raw_{name}" for name in _UPLOAD_FIELDS}
    )
    trimmed_df = raw_df.withColumns(
        {f"_{name}": text.blank_to_null(f"raw_{name}") for name in _UPLOAD_FIELDS}
    )
    typed_df = trimmed_df.withColumns(
        {
            "read_on": text.parse_date("_read_on"),
            "register_value": text.parse_volume("_register_value"),
            "consumption": text.parse_volume("_consumption"),
            "_garbled": ~(
                text.is_number("_register_value") & text.is_number("_consumption")
            ),
        }
    )
    rules = {
        "missing": "meter_id is null or _read_on is null or _register_value is null",
        "malformed": "read_on is null or _garbled",
        "overflow": "register_value is null or (consumption is null and _consumption is not null)",
        "unknown_meter": "_known is null",
    }
    flagged_df = flag_existing_keys(typed_df, meter, "meter_id", "_known", salt)
    return UPLOAD_QUARANTINE.select(
        flagged_df.withColumn("verdict", first_violated_rule(rules, "accepted"))
    )


def screen_reports(reports: DataFrame, neighborhood: DataFrame) -> DataFrame:
    """Parse each report's JSON payload into fault columns and add a ``verdict``."""
    parsed_df = reports.withColumn(
        "_json", text.parse_json_strings("payload", _MEMBERS)
    )
    columns = {name: F.expr(f"_json.{name}") for name in _MEMBERS}
    columns |= {name: text.parse_timestamp(f"_json.{name}") for name in _TIMES}
    columns |= {
        name: F.expr(f"if(map_contains_key(_json, '{name}'), _json.{name}, {default})")
        for name, default in FAULT.defaults.items()
    }
    typed_df = parsed_df.withColumns(columns)
    invalid_timestamp_conditions = [
        f"({name} is null and _json.{name} is not null)" for name in _TIMES
    ]
    rules = {
        "malformed": " or ".join(["_json is null", *invalid_timestamp_conditions]),
        "missing": "neighborhood_id is null or started_at is null",
        "too_long": " or ".join(
            f"length({name}) > {n}" for name, n in FAULT.max_length.items()
        ),
        "unknown_neighborhood": "_known is null",
    }
    flagged_df = flag_existing_keys(typed_df, neighborhood, "neighborhood_id", "_known")
    return flagged_df.withColumn(
        "verdict", first_violated_rule(rules, "accepted")
    ).drop("_json", "_known")


def _ingest(
    raw_df: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    accepted: Table,
    quarantine: Table,
) -> DataFrame:
    """Validate and store new records; return all stored records' accepted columns and verdict."""
    (key,) = accepted.spec.key
    existing_ids_df = accepted.read().select(key).union(quarantine.read().select(key))
    with scratch_scope(accepted.spark):
        validated_df = materialize(
            validate(raw_df.distinct().join(existing_ids_df, key, "anti"))
        )
        run_concurrently(
            accepted.spark,
            partial(
                accepted.append_if_any, validated_df.filter("verdict = 'accepted'")
            ),
            partial(
                quarantine.append_if_any, validated_df.filter("verdict != 'accepted'")
            ),
        )
    combined_df = union_all(
        [accepted.read().withColumn("verdict", F.lit("accepted")), quarantine.read()]
    )
    return combined_df.select(*accepted.spec.columns, "verdict")


def ingest_reading_uploads(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse and store readings uploaded by devices, and return every upload with its verdict.

    The verdict is the first of 'missing', 'malformed', 'overflow' and 'unknown_meter' that applies,
    or 'accepted'. Missing consumption and negative values are accepted.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    uploads_df = tables["reading_upload"]
    validate = partial(
        screen_uploads, meter=tables["meter"], salt=SaltSpec(uploads_df, "upload_id")
    )
    return _ingest(
        uploads_df, validate, store[UPLOADED_READING], store[UPLOAD_QUARANTINE]
    )


def ingest_fault_reports(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse and store call-centre fault reports, and return every report with its verdict.

    The verdict is the first of 'malformed', 'missing', 'too_long' and 'unknown_neighborhood' that
    applies, or 'accepted'. An omitted status gets the default; an explicit null stays null.
    """
    tables = open_inputs(spark, source)
    store = open_store(spark, target)
    validate = partial(screen_reports, neighborhood=tables["neighborhood"])
    return _ingest(
        tables["fault_report"],
        validate,
        store[REPORTED_FAULT],
        store[REPORT_QUARANTINE],
    )


def assign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign sequential reading ids to uploads by send time, starting after the maximum id."""
    tables = open_inputs(spark, source)
    uploads_df = tables["reading_upload"].select(
        "upload_id", to_micros("sent_at").alias("sent")
    )
    first_id = next_id(tables["reading"], "reading_id")
    sort_cols = ["sent", "upload_id"]
    return number_in_order(
        uploads_df.distinct(), "reading_id", sort_cols, first_id, uploads_df
    ).drop("sent")
