"""Export the consumption fact and its dimensions as one denormalized table, for dashboard tools."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.calendar import calendar_columns
from hydrostar.operators.joins import fits_broadcast
from hydrostar.plans.star import Star, StoredStar, open_star
from hydrostar.sources.inputs import Source
from hydrostar.sources.schema import AMOUNT, DIM_NEIGHBORHOOD, ID, TableSpec
from hydrostar.sources.store import Target, open_store

CONSUMPTION_WIDE = TableSpec(
    "consumption_wide",
    {
        "reading_id": ID,
        "date": "date",
        "year": "int",
        "month": "int",
        "quarter": "int",
        "season": "string",
        "subscriber_id": ID,
        "full_name": "string",
        "tariff": "string",
        "subscription_year": "int",
        "neighborhood_id": ID,
        "neighborhood_name": "string",
        "district": "string",
        "consumption": AMOUNT,
    },
    partition_by=("year", "month"),
)
_PLACE_NAMES = ("neighborhood_name", "district")


def export_consumption_wide(
    spark: SparkSession, source: Source, target: Target = None, month: str | None = None
) -> DataFrame:
    """Export every fact into ``year=/month=`` partitions, and return the stored export.

    With ``month`` (yyyy-mm), only that partition is overwritten and the files of all other months
    are left unchanged. No address or phone number is exported.
    """
    store = open_store(spark, target)
    star = open_star(spark, source)
    date_columns = {"date": F.col("read_on"), **calendar_columns("read_on")}
    # Add date-derived and broadcast dimension columns after the shuffle to reduce its size.
    broadcast_columns = _PLACE_NAMES if _can_broadcast_neighborhoods(star) else ()
    shuffle_columns = [
        "read_on",
        *(
            c
            for c in CONSUMPTION_WIDE.columns
            if c not in (*date_columns, *broadcast_columns)
        ),
    ]
    facts = star.facts(*shuffle_columns).select(*shuffle_columns)
    if month:
        month_start = datetime.strptime(month, "%Y-%m").date()
        facts = facts.filter(
            F.col("read_on").between(month_start, F.last_day(F.lit(month_start)))
        )
    # Rebalancing avoids small files and splits a large month across many tasks.
    rebalanced = facts.withColumn("_month", F.trunc("read_on", "month")).hint(
        "rebalance", "_month"
    )
    wide = (
        star.described(rebalanced, broadcast_columns)
        if broadcast_columns
        else rebalanced
    ).withColumns(date_columns)
    table = store[CONSUMPTION_WIDE]
    if month:
        table.replace_partition(wide, (month_start.year, month_start.month))
    else:
        table.replace(wide)
    return table.read()


def _can_broadcast_neighborhoods(star: Star) -> bool:
    if not isinstance(star, StoredStar):
        return False
    neighborhoods = star.read(DIM_NEIGHBORHOOD)
    return fits_broadcast(neighborhoods, neighborhoods)
