"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates lineage and gives the optimizer accurate
size statistics. Each scratch directory gets a unique random name, and only directories created
by this process are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


@cache
def _create_session_dir(spark: SparkSession, shared: str) -> str:
    """Create a per-session directory that is deleted when the application exits."""
    session_dir = f"{shared.rstrip('/')}/hydrostar-{uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, session_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return session_dir


def new_session_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the application exits."""
    return f"{_create_session_dir(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the active ``scratch_scope``, or a session path if there is none."""
    scope_dir = _scope.get()
    return f"{scope_dir}/{uuid4().hex}" if scope_dir else new_session_path(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block when the block exits."""
    scope_dir = new_scratch_path(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        filesystem.delete(hadoop_path, True)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to scratch Parquet files, one per task and partition, and read them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.option("maxRecordsPerFile", 0).parquet(
        path, partitionBy=list(partition_by)
    )
    return spark.read.schema(rows.schema).parquet(path)
