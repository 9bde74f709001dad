"""SparkSession defaults, library configuration and concurrent execution of Spark actions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
GROUP_ROW_LIMIT = "spark.hydrostar.groupRowLimit"
DEFAULT_GROUP_ROW_LIMIT = 100_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Enlarge the codegen cache: jobs run many queries, and streams rerun the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hydrostar")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that is processed by a single task."""
    return int(spark.conf.get(GROUP_ROW_LIMIT, str(DEFAULT_GROUP_ROW_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small tables do not leave the cluster idle.

    Returns results in input order. Waits for all actions to finish before raising the first error.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting a Python worker."""
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in columns.items())
    payload = json.dumps(list(records), default=str)
    return spark.range(0, 1, 1, 1).select(
        F.inline(
            F.from_json(
                F.lit(payload), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
            )
        )
    )
