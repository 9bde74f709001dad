"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within k edits become equal when at most k characters are deleted from each (Bocek, Hunt
and Stiller, "Fast similarity search in large dictionaries", 2007). These deletion variants are
hashed into join keys, and each resulting candidate pair is verified by edit distance.

One key per character would be many times the size of the corpus, so for a single edit a lossless
prefilter prunes variants that cannot match. A single edit falls in one window of a line and leaves
the rest, the window's *context*, unchanged. Lines are split into halves and then into short blocks,
keeping only windows whose context also occurs in another line. Everything runs in the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostar.llm.corpus import (
    WHITESPACE,
    hash_join_on_doc_id,
    run_with_scratch_cleanup,
    write_and_reload,
    select_texts,
)
from hydrostar.llm.expressions import let
from hydrostar.operators.joins import SaltSpec, lookup

MIN_BLOCK_CHARS = 24
# Two halves for each of two match lengths: the line's own length, and one character shorter.
HALVES = 4


class _Window(NamedTuple):
    """A substring of a line, ``extra`` (0 or 1) characters longer than its match's ``size``."""

    context: Column
    text: Column
    size: Column
    extra: Column

    def block(self, index: Column, width: Column) -> _Window:
        """Return the block at ``index``, with the rest of this window hashed into its context."""
        offset = index * width
        size = F.least(width, self.size - offset)
        suffix = F.substr(self.text, offset + size + self.extra + 1)
        context = F.xxhash64(self.context, index, F.left(self.text, offset), suffix)
        text = F.substr(self.text, offset + 1, size + self.extra)
        return _Window(context, text, size, self.extra)

    def columns(self) -> list[Column]:
        return [value.alias(name) for name, value in zip(self._fields, self)]


def dedup_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of any earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the document. An
    earlier line counts even if it is itself removed. Returns ``doc_id``, the remaining ``text``,
    ``n_lines`` and ``n_removed``. Beyond one edit, a line has about length ** max_edits variants.

    Blank (whitespace-only) lines are always kept, and null text is treated as one blank line. Lines
    are never truncated for comparison. Rows that share an id are treated as one document, and each
    produces an output row. Rows with a null id are dropped, other columns are ignored, and empty
    input returns no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    texts = select_texts(documents)
    retained = run_with_scratch_cleanup(
        texts.sparkSession, lambda: _find_retained_lines(texts, max_edits)
    )

    def rebuild_document(lines: Column) -> Column:
        blanks = F.array_compact(
            F.transform(lines, lambda line, pos: F.when(_is_blank(line), pos))
        )
        line_numbers = F.sort_array(
            F.array_union(F.coalesce("line_numbers", F.array()), blanks)
        )
        return let(
            F.array_compact(
                F.transform(line_numbers, lambda number: F.get(lines, number))
            ),
            lambda retained_lines: F.struct(
                F.array_join(retained_lines, "\n").alias("text"),
                F.size(lines).cast("bigint").alias("n_lines"),
                (F.size(lines) - F.size(retained_lines))
                .cast("bigint")
                .alias("n_removed"),
            ),
        )

    cleaned = F.transform(F.array(_lines()), rebuild_document)
    return hash_join_on_doc_id(texts, retained, "left").select(
        "doc_id", F.inline_outer(cleaned)
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(f"[^{WHITESPACE}]")


def _half_window(line: Column, half_index: Column) -> _Window:
    extra = F.shiftright(half_index, 1)
    size = F.length(line) - extra
    full_window = _Window(size, line, size, extra)
    return full_window.block(half_index % 2, F.shiftright(size + 1, 1))


def _find_retained_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return, per document, the ``line_numbers`` of non-blank lines with no earlier match."""
    lines = texts.select("doc_id", F.posexplode_outer(_lines()).alias("number", "line"))
    half_contexts = [
        _half_window(F.col("line"), F.lit(index)).context for index in range(HALVES)
    ]
    keyed = lines.filter(~_is_blank(F.col("line"))).select(
        F.struct("doc_id", "number").alias("place"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
        F.array(*half_contexts).alias("contexts"),
    )
    # Partial aggregation collapses exact duplicates before the shuffle; later stages skip them.
    aggregations = F.min("place").alias("place"), F.first("contexts").alias("contexts")
    distinct_lines = write_and_reload(
        keyed.groupBy("digest").agg(*aggregations).drop("digest")
    )
    retained = distinct_lines.select("place.*")
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            texts, distinct_lines, max_edits
        ).select("place.*")
        retained = retained.join(near_duplicates, ["doc_id", "number"], "anti")
    return retained.groupBy("doc_id").agg(
        F.collect_list("number").alias("line_numbers")
    )


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each distinct line within ``max_edits`` of an earlier line."""
    halves = distinct_lines.select(
        "place", F.posexplode("contexts").alias("half", "context")
    )
    if max_edits == 1:
        candidate_halves = _filter_candidate_windows(
            halves.withColumn("extra", F.shiftright("half", 1))
        )
        lines = write_and_reload(_fetch_lines(texts, candidate_halves))
        windows = _filter_candidate_windows(write_and_reload(_split_into_blocks(lines)))
    else:
        lines = write_and_reload(_fetch_lines(texts, halves))
        windows = lines.select(
            "place", F.lit(0).alias("context"), F.col("line").alias("text")
        )
    pairs = write_and_reload(
        _join_variants(
            write_and_reload(_generate_deletion_variants(windows, max_edits))
        )
    )
    earlier_lines = lines.selectExpr("place as earlier", "line as other")
    with_earlier = lookup(
        pairs, earlier_lines, "earlier", salt=SaltSpec(pairs, "place")
    )
    line_pairs = lookup(with_earlier, lines.select("place", "line"), "place")
    for _ in ("start", "end"):
        line_pairs = _strip_prefix_and_reverse(line_pairs)
    return line_pairs.filter(F.levenshtein("line", "other", max_edits) >= 0).select(
        "place"
    )


def _strip_prefix_and_reverse(pairs: DataFrame) -> DataFrame:
    """Strip the common prefix of ``line`` and ``other`` and reverse both, preserving edit distance.

    Spark's Levenshtein is quadratic even with a threshold, so only the differing part is compared.
    """
    line, other = F.col("line"), F.col("other")
    highest_bit = F.log2(F.greatest(F.octet_length(line), F.lit(1))).cast("int")

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        next_len = prefix_len + F.pow(F.lit(2), bit).cast("int")
        return F.when(
            F.left(line, next_len) == F.left(other, next_len), next_len
        ).otherwise(prefix_len)

    def reverse_suffixes(prefix_len: Column) -> Column:
        return F.struct(
            *[
                F.reverse(F.substr(n, prefix_len + 1)).alias(n)
                for n in ("line", "other")
            ]
        )

    prefix_len = F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), extend_prefix)
    return pairs.select(
        "place", F.inline_outer(F.transform(F.array(prefix_len), reverse_suffixes))
    )


def _filter_candidate_windows(windows: DataFrame) -> DataFrame:
    """Keep windows that share a context, provided at least one of them has no extra character."""
    contexts = windows.groupBy("context").agg(
        F.count("*").alias("n"), F.min("extra").alias("low")
    )
    shared_contexts = contexts.filter("n > 1 and low = 0").select("context")
    return lookup(
        windows, shared_contexts, "context", "semi", salt=SaltSpec(windows, "place")
    )


def _fetch_lines(texts: DataFrame, halves: DataFrame) -> DataFrame:
    """Return the ``line`` at each ``place``, with the list of its candidate ``halves``."""
    positions = halves.select("place.*", "half").repartition("doc_id")
    per_line = positions.groupBy("doc_id", "number").agg(
        F.collect_set("half").alias("halves")
    )
    entry = F.struct("number", "halves")
    per_document = per_line.groupBy("doc_id").agg(F.collect_list(entry).alias("at"))
    line_entries = let(
        _lines(),
        lambda lines: F.transform(
            "at", lambda x: x.withField("line", F.get(lines, x.number))
        ),
    )
    fetched = hash_join_on_doc_id(texts, per_document).select(
        "doc_id", F.inline_outer(line_entries)
    )
    return fetched.select(F.struct("doc_id", "number").alias("place"), "halves", "line")


def _split_into_blocks(lines: DataFrame) -> DataFrame:
    """Split each half into blocks. Block width grows as sqrt(size) to keep long lines cheap."""
    halves = lines.select("place", "line", F.explode("halves").alias("half"))
    windows = halves.select(
        "place", *_half_window(F.col("line"), F.col("half")).columns()
    )
    half = _Window(*map(F.col, _Window._fields))
    width = F.greatest(F.sqrt(half.size).cast("int"), F.lit(MIN_BLOCK_CHARS))
    last_index = (F.greatest(half.size - 1, F.lit(0)) / width).cast("int")
    indexed = windows.withColumn("index", F.explode(F.sequence(F.lit(0), last_index)))
    return indexed.select("place", *half.block(F.col("index"), width).columns()).drop(
        "size"
    )


def _generate_deletion_variants(windows: DataFrame, max_edits: int) -> DataFrame:
    """Emit a hashed ``variant`` and its ``gaps`` for each set of up to ``max_edits`` deletions."""
    variants = windows.withColumns({"gaps": F.lit(0).cast("bigint"), "at": F.lit(1)})
    for _ in range(max_edits):
        # Deletions are applied left to right; position 0 means no further deletions.
        pos, end = F.col("at"), F.length("text")
        next_positions = F.when(pos.between(1, end), F.sequence(pos, end)).otherwise(
            F.array()
        )
        variant_text = F.when(pos > 0, F.overlay("text", F.lit(""), pos, 1)).otherwise(
            F.col("text")
        )
        variants = variants.withColumn(
            "at", F.explode(F.array_append(next_positions, 0))
        ).withColumns({"text": variant_text, "gaps": F.xxhash64("gaps", pos)})
    return variants.select(
        "place", F.xxhash64("context", "text").alias("variant"), "gaps"
    )


def _join_variants(variants: DataFrame) -> DataFrame:
    """Pair each ``place`` with ``earlier`` ones that share a variant.

    The edit distance through a variant depends only on each line's deletion positions (``gaps``).
    The earliest line per variant and gaps therefore represents its group, which avoids a quadratic
    self-join.
    """
    earliest = variants.groupBy("variant", "gaps").agg(F.min("place").alias("place"))
    representatives = earliest.groupBy("variant").agg(
        F.collect_set("place").alias("leaders")
    )
    joined = lookup(
        variants, representatives, "variant", salt=SaltSpec(variants, "place")
    )
    pairs = joined.select("place", F.explode("leaders").alias("earlier"))
    return pairs.filter(F.col("earlier") < F.col("place")).distinct()
