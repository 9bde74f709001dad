"""Shared corpus helpers for reading documents, materializing results and filtering rows.

Operators select only the columns they need, so extra input columns never cause name collisions.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.session import overriding
from hydrostar.sources.scratch import new_scratch_path, scratch_scope

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``base_path`` on any file system that Spark supports."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Arrow batch size, for UDFs whose output is larger than their input."""
    return overriding(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def write_and_reload(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new directory, in shared scratch space by default, and read it back.

    The written table survives executor loss. Its upstream shuffle files can be as large as the
    corpus, so they are cleaned up immediately instead of at a later garbage collection.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with overriding(spark, {_SHUFFLE_CLEANUP: "true"}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def run_with_scratch_cleanup(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``pipeline``, materialize its result and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_and_reload(pipeline(), path)


def hash_join_on_doc_id(
    wide_df: DataFrame, narrow_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Shuffle hash join on ``doc_id``, building on the narrow side to avoid sorting the texts."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), "doc_id", how)


def pack_row_struct(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full ``row`` as a struct, to avoid ambiguous columns in joins."""
    return documents.select("doc_id", F.struct("*").alias("row"))


def keep_documents(documents: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one unchanged row of ``documents`` for each ``doc_id`` in ``selected_ids``."""
    matched = hash_join_on_doc_id(
        pack_row_struct(documents), selected_ids.select("doc_id"), "semi"
    )
    return matched.dropDuplicates(["doc_id"]).select("row.*")
