"""Helpers for inspecting a job's shuffles and writes through its physical plans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.conftest import SimulatedCrash, settings


class CapturedWrite(NamedTuple):
    path: str
    plan: str
    partition_by: list[str]


def collect_shuffle_stats(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the column names and row count of each shuffle."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = build_df()
        df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((list(node.schema().fieldNames()), row_count))
    return stats


@contextmanager
def recorded_writes(stop_at: str | None = None) -> Iterator[list[CapturedWrite]]:
    """Capture Parquet writes in a block, simulating a crash if a path matches ``stop_at``."""
    writes = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        writes.append(CapturedWrite(path, plan, options.get("partitionBy") or []))
        if stop_at and re.search(stop_at, path):
            raise SimulatedCrash("stopped on purpose")
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        yield writes


def assert_unsorted(write: CapturedWrite) -> None:
    """Assert that no sort buffers rows, either in the plan or implicitly via ``partitionBy``."""
    assert (
        not re.search(r"Sort \[|SortMergeJoin", write.plan) and not write.partition_by
    )


def assert_facts_load_unsorted(job: Callable[[], DataFrame]) -> None:
    """Assert that the job loads joined readings into the consumption fact table without a sort."""
    full_load_pattern = r"/fact_consumption/\d+-numbered"
    with recorded_writes(full_load_pattern) as writes, pytest.raises(SimulatedCrash):
        job()
    (fact_write,) = [
        write for write in writes if re.search(full_load_pattern, write.path)
    ]
    assert "meter_id" in fact_write.plan
    assert_unsorted(fact_write)
