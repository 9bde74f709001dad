"""Sort-based exact deduplication on full document content.

Sampled boundaries (splitters) range-partition the normalized texts into roughly equal partitions.
Spark's external sort makes identical texts adjacent within a partition, and each row is compared in
full with the previous one, so hash collisions cannot cause false matches. A boundary may fall
inside a large duplicate group. This spreads the group over several tasks, and the partial runs are
merged afterwards by comparing their first rows. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrostar.llm.corpus import (
    WHITESPACE,
    keep_documents,
    write_and_reload,
    select_texts,
)
from hydrostar.llm.expressions import literal_array, rank_among, uniform_draw
from hydrostar.session import get_shuffle_partitions

SAMPLES_PER_RANGE = 32
# Content prefix length of a range key. Texts with the same prefix are partitioned by digest.
SPLITTER_BYTES = 32

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = without_whitespace,
    prefer_longest: bool = True,
) -> DataFrame:
    """Group documents with identical normalized text and select one to keep from each group.

    For each row, returns ``doc_id``, ``keep_id`` (the retained row's id), ``group_size``, ``kept``
    and ``text_sha256`` of the normalized text. The row with the longest original text in code
    points is retained, with ties broken by smallest id. If ``prefer_longest`` is false, only the
    id is used.

    Null text is treated as empty, and empty texts form a regular group. Texts are never truncated.
    Repeated rows each count toward the group size, and at most one is kept. Rows with a null id
    are dropped, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(documents)
    boundaries = _choose_splitters(texts, normalise)
    contents = _normalise_and_hash(texts, normalise).select(
        "doc_id",
        "content",
        "text_sha256",
        (-F.length("text") if prefer_longest else F.lit(0)).alias("priority"),
        rank_among(_range_key(), [key for key, _ in boundaries], "string").alias(
            "range"
        ),
    )
    partitioned = contents.repartitionById(len(boundaries) + 1, "range")
    return _merge_split_runs(
        write_and_reload(
            _find_duplicate_runs(partitioned, [digest for _, digest in boundaries])
        )
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate ``documents`` using ``exact_duplicates``, preserving all columns."""
    return keep_documents(
        documents, exact_duplicates(documents, **options).filter("kept")
    )


def _normalise_and_hash(texts: DataFrame, normalise: Normaliser) -> DataFrame:
    with_content = texts.withColumn("content", normalise(F.col("text")).cast("binary"))
    return with_content.withColumn("text_sha256", F.sha2("content", 256))


def _range_key() -> Column:
    """Build a short key that sorts by content prefix, salted by id to spread out duplicates."""
    prefix = F.rpad(
        F.hex(F.substring("content", 1, SPLITTER_BYTES)), 2 * SPLITTER_BYTES, "0"
    )
    return F.concat(prefix, "text_sha256", F.hex(F.xxhash64("doc_id")))


def _choose_splitters(texts: DataFrame, normalise: Normaliser) -> list[tuple[str, str]]:
    """Return sorted (key, digest) boundaries. The sample scales with partitions, not data size."""
    num_ranges = get_shuffle_partitions(texts.sparkSession)
    fraction = SAMPLES_PER_RANGE * num_ranges / max(texts.count(), 1)
    sampled_texts = _normalise_and_hash(
        texts.filter(uniform_draw("doc_id") < fraction), normalise
    )
    sample = sorted(
        map(
            tuple,
            sampled_texts.select(_range_key(), "text_sha256").distinct().collect(),
        )
    )
    return sorted(
        {sample[i * len(sample) // num_ranges] for i in range(1, num_ranges) if sample}
    )


def _find_duplicate_runs(
    partitioned: DataFrame, boundary_digests: list[str]
) -> DataFrame:
    """Find runs of identical content in each range. Only runs at a boundary retain their text."""
    content_window = Window.partitionBy("range").orderBy(
        "content", "priority", "doc_id"
    )
    flagged = partitioned.withColumns(
        {
            "leads": ~F.lag("content")
            .over(content_window)
            .eqNullSafe(F.col("content")),
            "place": F.row_number().over(content_window),
        }
    )
    digests = literal_array(boundary_digests, "string")
    range_id = F.col("range")
    at_boundary = F.col("text_sha256").isin(
        F.get(digests, range_id - 1), F.get(digests, range_id)
    )
    pruned = flagged.withColumn(
        "content", F.when(F.col("leads") & at_boundary, F.col("content"))
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_start = F.last(
        F.when(F.col("leads"), F.struct("place", "doc_id")), ignorenulls=True
    )
    runs = pruned.withColumn("run", run_start.over(running_window))
    return runs.withColumn(
        "run_size", F.count("*").over(Window.partitionBy("range", "run"))
    )


def _merge_split_runs(runs: DataFrame) -> DataFrame:
    groups = (
        runs.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.min(F.struct("priority", "doc_id")).alias("best"),
            F.sum("run_size").alias("total"),
            F.collect_list(F.struct("range", "run")).alias("parts"),
        )
    )
    # Each range has at most two boundary runs, which bounds the collected lists and the broadcast.
    boundary_runs = F.broadcast(groups.select(F.inline("parts"), "best", "total"))
    keep_id = F.coalesce("best.doc_id", "run.doc_id")
    return runs.join(boundary_runs, ["range", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("total", "run_size").alias("group_size"),
        (F.col("leads") & (F.col("doc_id") == keep_id)).alias("kept"),
        "text_sha256",
    )
