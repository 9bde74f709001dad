"""Exact Jaccard self-join on word shingles, with prefix filtering under several token orderings.

When all sets are sorted by any one global token ordering, two sufficiently similar sets must share
a prefix token (Chaudhuri, Ganti and Kaushik, ICDE 2006). Candidate pairs are generated from the
prefixes under the rarest-first ordering and must pass the prefix filter under every other ordering
before their full sets are compared.

``jaccard_links`` returns every similar pair of distinct sets. ``jaccard_components`` returns only
the connected components, so it can skip pairs that are already connected. This keeps the cost
linear for a large cluster of near-duplicates: each set is first compared with one pivot per prefix
token, and after that only cross-component pairs are verified. Nothing is capped or sampled, and no
edge that would change a component is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostar.llm.corpus import (
    hash_join_on_doc_id,
    keep_documents,
    run_with_scratch_cleanup,
    small_arrow_batches,
    write_and_reload,
    select_texts,
)
from hydrostar.llm.shingles import shingle_set
from hydrostar.operators.components import connected_components, relabel
from hydrostar.operators.joins import SaltSpec, lookup

# The prefilter samples this multiple of the fraction of a set's tokens allowed to be unmatched.
PREFILTER_MARGIN = 1.6


@dataclass(frozen=True)
class _Threshold:
    """Bounds implied by a minimum Jaccard similarity of ``percent``, in exact integer arithmetic."""

    percent: int

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return F.floor(size * (100 - self.percent) / 100)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("bigint") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )


class JaccardLinks(NamedTuple):
    """The full similarity join result, with identical sets collapsed into equivalence classes.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``class_id``, the smallest id with
    the same set. ``pairs`` has one row per pair of similar classes: ``class_id``, the larger
    ``other_id``, the ``overlap`` of their sets and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each one."""
        members = self.members
        classes = members.filter("n_shingles > 0").groupBy("class_id")
        sizes = classes.agg(F.count_distinct("doc_id").alias("documents"))
        symmetric_sql = (
            "stack(2, class_id, other_id, other_id, class_id) as (class_id, other_id)"
        )
        edges = self.pairs.selectExpr(symmetric_sql)
        other_sizes = sizes.toDF("other_id", "documents")
        neighbors = lookup(
            edges, other_sizes, "other_id", salt=SaltSpec(edges, "class_id")
        ).drop("other_id")
        link_counts = neighbors.unionByName(
            sizes.selectExpr("class_id", "documents - 1 as documents")
        )
        totals = link_counts.groupBy("class_id").agg(
            F.sum("documents").alias("n_links")
        )
        joined = lookup(
            members, totals, "class_id", "left", members, SaltSpec(members, "doc_id")
        )
        return joined.selectExpr(*members.columns, "coalesce(n_links, 0) as n_links")


def jaccard_links(
    documents: DataFrame, percent: int = 80, words: int = 5, orders: int = 3
) -> JaccardLinks:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``percent``.

    Exact duplicates add no pairs, but the output is quadratic in the size of a cluster of distinct,
    mutually similar texts. To cluster or deduplicate documents, use ``jaccard_components``. Its
    parameters and edge-case handling also apply here; a text with no shingles forms its own class.
    """
    _check_parameters(percent, words, orders)
    spark = documents.sparkSession
    texts = select_texts(documents)
    threshold = _Threshold(percent)
    with small_arrow_batches(spark):
        members = run_with_scratch_cleanup(
            spark, lambda: _prefilter_sets(texts, words, threshold)
        )
        candidates = _select_candidate_sets(texts, members)
        pairs = run_with_scratch_cleanup(
            spark,
            lambda: _find_similar_pairs(
                _build_prefix_profiles(candidates, words, threshold, orders), threshold
            ),
        )
    classes = members.selectExpr(
        "doc_id", "n_shingles", "coalesce(node, doc_id) as class_id"
    )
    return JaccardLinks(classes, pairs)


def jaccard_components(
    documents: DataFrame, percent: int = 80, words: int = 5, orders: int = 3
) -> DataFrame:
    """Find connected components of documents whose shingle sets are at least ``percent`` similar.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    Shingles are compared by 64-bit hash, and ``orders`` is the number of token orderings.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated, and
    the threshold is inclusive. Rows with the same id are treated as one document, and each gets an
    output row. Rows with a null id are dropped, other columns are ignored, and empty input returns
    no rows.
    """
    _check_parameters(percent, words, orders)
    spark = documents.sparkSession
    texts = select_texts(documents)
    threshold = _Threshold(percent)

    def compute_components() -> DataFrame:
        members = run_with_scratch_cleanup(
            spark, lambda: _prefilter_sets(texts, words, threshold)
        )
        candidates = _select_candidate_sets(texts, members)
        profiles = run_with_scratch_cleanup(
            spark, lambda: _build_prefix_profiles(candidates, words, threshold, orders)
        )
        return _label_documents(members, _find_components(profiles, threshold))

    with small_arrow_batches(spark):
        return run_with_scratch_cleanup(spark, compute_components)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns."""
    representatives = jaccard_components(documents, **options).filter(
        "doc_id = component_id"
    )
    return keep_documents(documents, representatives)


def _check_parameters(percent: int, words: int, orders: int) -> None:
    if not 0 < percent <= 100 or min(words, orders) < 1:
        raise ValueError(
            "needs a percentage from 1 to 100, and at least one word and one order"
        )


def _prefilter_sets(texts: DataFrame, words: int, threshold: _Threshold) -> DataFrame:
    """Map each document to its set's representative ``node`` and flag candidate sets as ``open``.

    A set is pruned if it has more tokens unique to it than the threshold allows. A single hash
    range is enough to prove this for most sets, so their remaining tokens are never shuffled.
    """
    fraction = min(PREFILTER_MARGIN * (100 - threshold.percent) / 100, 1)
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    tokens = F.col("tokens")
    summaries = write_and_reload(
        texts.select("doc_id", shingle_set("text", words).alias("tokens")).select(
            "doc_id",
            F.size(tokens).cast("bigint").alias("n_shingles"),
            F.xxhash64(tokens).alias("set"),
            F.xxhash64(F.lit(1), tokens).alias("set_check"),
            F.filter(tokens, lambda token: token <= max_hash).alias("seen"),
        )
    )
    by_token = summaries.select("set", F.explode("seen").alias("token")).groupBy(
        "token"
    )
    unique_tokens = by_token.agg(
        F.min("set").alias("set"), F.max("set").alias("last")
    ).filter("set = last")
    unique_counts = unique_tokens.groupBy("set").agg(F.count("*").alias("private"))
    set_key = ["set", "set_check", "n_shingles"]
    sets = (
        summaries.filter("n_shingles > 0")
        .groupBy(*set_key)
        .agg(F.min("doc_id").alias("node"))
    )
    is_candidate = F.coalesce("private", F.lit(0)) <= threshold.spare(
        F.col("n_shingles")
    )
    nodes = sets.join(unique_counts, "set", "left").select(
        *set_key, "node", is_candidate.alias("open")
    )
    doc_keys = summaries.drop("seen")
    return lookup(
        doc_keys, nodes, set_key, "left", salt=SaltSpec(doc_keys, "doc_id")
    ).drop("set", "set_check")


def _select_candidate_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return one representative text for each set that passed the prefilter."""
    return hash_join_on_doc_id(
        texts, members.filter("open and doc_id = node").select("doc_id"), "semi"
    )


def _build_prefix_profiles(
    texts: DataFrame, words: int, threshold: _Threshold, orders: int
) -> DataFrame:
    """Return each candidate ``node`` with its ``size``, ``shared`` tokens and a prefix per ordering.

    Tokens unique to one set sort first in every ordering and never match, so they are only counted.
    """
    sets = texts.select(
        F.col("doc_id").alias("node"), shingle_set("text", words).alias("tokens")
    )
    size = F.size("tokens").cast("bigint").alias("size")
    token = F.explode("tokens").alias("token")
    node_tokens = write_and_reload(sets.dropDuplicates(["node"])).select(
        "node", size, token
    )
    shared_tokens = (
        node_tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    with_frequency = lookup(
        node_tokens, shared_tokens, "token", salt=SaltSpec(node_tokens, "node")
    )
    node_entries = with_frequency.groupBy("node", "size").agg(
        F.collect_list(F.struct("frequency", "token")).alias("entries")
    )
    prefix_length = (
        threshold.spare(F.col("size")) + 1 - (F.col("size") - F.size("entries"))
    )

    def build_prefix(order: int) -> Column:
        sorted_entries = F.sort_array(
            F.transform("entries", lambda entry: _token_sort_key(entry, order))
        )
        return F.slice(sorted_entries["token"], 1, prefix_length.cast("int"))

    return node_entries.filter(prefix_length > 0).select(
        "node",
        "size",
        F.col("entries.token").alias("shared"),
        F.array(*map(build_prefix, range(orders))).alias("prefixes"),
    )


def _token_sort_key(entry: Column, order: int) -> Column:
    """Build a sort key: frequency (ordering 0) or its log10 bucket (others), then a seeded hash."""
    frequency_key = F.floor(F.log10(entry.frequency)) if order else entry.frequency
    tiebreaker = F.xxhash64(entry.token, F.lit(order))
    return F.struct(
        frequency_key.alias("rarity"),
        tiebreaker.alias("shuffle"),
        entry.token.alias("token"),
    )


def _build_postings(profiles: DataFrame) -> DataFrame:
    """Build an inverted index with a row per ``token`` in each ``node``'s rarest-first prefix."""
    exploded = profiles.select(
        "*", F.posexplode(F.col("prefixes")[0]).alias("at", "token")
    )
    # If this is the first token two sets share, ``rest`` is an upper bound on their overlap.
    max_overlap = (F.size("shared") - F.col("at")).cast("bigint").alias("rest")
    return write_and_reload(exploded.select("token", "node", "size", max_overlap))


def _find_similar_pairs(profiles: DataFrame, threshold: _Threshold) -> DataFrame:
    """Return one row for each pair of profiles that meets the similarity threshold."""
    profiles = write_and_reload(profiles)
    postings = _build_postings(profiles)
    joined = lookup(
        postings,
        _smaller_side_postings(postings, threshold),
        "token",
        salt=SaltSpec(postings, "node"),
    )
    candidates = (
        joined.filter(_passes_positional_filter(threshold) & _is_canonical_pair())
        .select("node", "other")
        .distinct()
    )
    return _verify_pairs(candidates, profiles, threshold).selectExpr(
        "least(node, other) as class_id",
        "greatest(node, other) as other_id",
        "bigint(overlap) as overlap",
        "overlap / (size + partner.size - overlap) as similarity",
    )


def _find_components(profiles: DataFrame, threshold: _Threshold) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in ``profiles``."""
    postings = _build_postings(profiles)
    pivot_edges = _verify_pairs(_pivot_pairs(postings, threshold), profiles, threshold)
    singletons = profiles.select("node", F.col("node").alias("component"))
    labels = write_and_reload(
        relabel(singletons, connected_components(pivot_edges.select("a", "b")))
    )
    labeled_postings = write_and_reload(lookup(postings, labels, "node"))
    cross_edges = _verify_pairs(
        _cross_component_pairs(labeled_postings, threshold), profiles, threshold
    )
    return write_and_reload(
        relabel(labels, connected_components(cross_edges.select("a", "b")))
    )


def _pivot_pairs(postings: DataFrame, threshold: _Threshold) -> DataFrame:
    """Pair each set with each prefix token's pivot, the set in which that token appears earliest."""
    pivot_key = F.struct(
        (F.col("size") - F.col("rest")).alias("before"), "node", "size", "rest"
    )
    pivots = postings.groupBy("token").agg(F.min(pivot_key).alias("pivot"))
    joined = lookup(postings, pivots, "token", salt=SaltSpec(postings, "node"))
    can_match = threshold.reached(
        F.least("rest", "pivot.rest"), F.col("size"), F.col("pivot.size")
    )
    pairs = (
        joined.filter(can_match)
        .select("node", F.col("pivot.node").alias("other"))
        .distinct()
    )
    return pairs.filter("node != other").selectExpr("*", "node as a", "other as b")


def _cross_component_pairs(postings: DataFrame, threshold: _Threshold) -> DataFrame:
    """Return all candidate pairs across components ``a`` and ``b``; ``other`` is the smaller set.

    Each set is first checked against a similarity upper bound for every component that shares its
    token, and is joined to the component's members only if that bound meets the threshold.
    """
    smaller = _smaller_side_postings(postings, threshold, "component as b")
    can_match = _passes_positional_filter(threshold)
    component_bounds = smaller.groupBy("token", "b").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    larger = postings.withColumnRenamed("component", "a")
    with_bounds = lookup(
        larger, component_bounds, "token", salt=SaltSpec(larger, "node")
    )
    candidates = write_and_reload(
        with_bounds.filter(can_match).filter("a != b").select(*larger.columns, "b")
    )
    joined = lookup(
        candidates, smaller, ["token", "b"], salt=SaltSpec(candidates, "node")
    )
    return (
        joined.filter(can_match & _is_canonical_pair())
        .select("node", "other", "a", "b")
        .distinct()
    )


def _smaller_side_postings(
    postings: DataFrame, threshold: _Threshold, *extra_exprs: str
) -> DataFrame:
    """Return the postings on which a set, aliased as ``other``, can match one at least as large."""
    eligible = postings.filter(
        threshold.reached(F.col("rest"), F.col("size"), F.col("size"))
    )
    return eligible.selectExpr(
        "token",
        *extra_exprs,
        "node as other",
        "size as other_size",
        "rest as other_rest",
    )


def _passes_positional_filter(threshold: _Threshold) -> Column:
    """Check whether a set can match an equal or smaller one if this is their first shared token."""
    size = F.col("size")
    other_size = F.col("other_size")
    return (other_size <= size) & threshold.reached(
        F.least("rest", "other_rest"), size, other_size
    )


def _is_canonical_pair() -> Column:
    """Select one direction per pair, since the self-join emits equal-sized sets in both."""
    return (F.col("other_size") < F.col("size")) | (F.col("other") < F.col("node"))


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Return pairs that pass every prefix filter and the exact Jaccard check, with ``overlap``."""
    pairs = write_and_reload(pairs)
    other_profiles = profiles.select(
        F.col("node").alias("other"), F.struct("*").alias("partner")
    )
    joined = lookup(pairs, other_profiles, "other", salt=SaltSpec(pairs, "node"))
    joined = lookup(joined, profiles, "node", salt=SaltSpec(pairs, "other"))
    prefix_matches = F.zip_with(
        "prefixes", "partner.prefixes", lambda x, y: F.arrays_overlap(x, y)
    )
    overlap = F.size(F.array_intersect("shared", "partner.shared"))
    is_similar = threshold.reached(overlap, F.col("size"), F.col("partner.size"))
    return joined.filter(F.when(F.array_min(prefix_matches), is_similar)).withColumn(
        "overlap", overlap
    )


def _label_documents(members: DataFrame, labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(F.min("node"))
    canonical_labels = relabel(labels, min_nodes)
    joined = lookup(
        members, canonical_labels, "node", "left", labels, SaltSpec(members, "doc_id")
    )
    component = F.coalesce("component", "node", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))
