"""Expose the tables as Spark SQL views for ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrostar.plans.star import StoredStar, open_star
from hydrostar.sources import schema
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.names import NAMES_BY_LANGUAGE


def run_sql(
    spark: SparkSession, source: Source, query: str, language: str = "en"
) -> DataFrame:
    """Run Spark SQL on a warehouse's star schema and anomaly tables, or on the operational tables.

    If ``language`` is "tr", tables and columns use their Turkish names. The tables remain
    registered as session-scoped temporary views that reflect their state at the time of the call.
    """
    translations = NAMES_BY_LANGUAGE[language]
    star = open_star(spark, source)
    if isinstance(star, StoredStar):
        tables = {
            spec.name: star.read(spec) for spec in (*schema.STAR_TABLES, schema.ANOMALY)
        }
    else:
        tables = {
            spec.name: open_inputs(spark, source)[spec.name]
            for spec in schema.OPERATIONAL_TABLES
        }
    for name, df in tables.items():
        renamed_df = df.toDF(
            *[translations.get(column, column) for column in df.columns]
        )
        renamed_df.createOrReplaceTempView(translations.get(name, name))
    return spark.sql(query)
