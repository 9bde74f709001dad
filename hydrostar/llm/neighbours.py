"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

Based on Chen et al., "SPANN", NeurIPS 2021. Centroids come from balanced clustering of a bounded
sample. Each vector is assigned to its nearest list, and vectors near a boundary are replicated to
several. A query traverses a graph over the centroids and probes the lists within a ratio of the
nearest one's distance. That ratio is calibrated against brute-force search, so the target recall
holds regardless of the data distribution.

Lists are partitioned into blocks of bounded size, and a query is sent once to each block it needs.
A list too large for one block is split across several, all of which are searched. To limit skew,
hot blocks are replicated and their queries are distributed across the replicas.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrostar.llm.centroids import (
    BLOCK_CELLS,
    CentroidGraph,
    balanced_centroids,
    cosine_distance,
)
from hydrostar.llm.corpus import write_and_reload
from hydrostar.llm.expressions import literal_array, uniform_draw
from hydrostar.llm.words import sizes_to_offsets
from hydrostar.operators.joins import SaltSpec, lookup

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Matrix product rounding depends on position, so scores this close to the k-th best are recomputed.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index.

    ``list_size`` is the target number of vectors per list, excluding replicas. Centroids are fitted
    on a sample of at most about ``sample_values`` scalars, with at least eight sampled vectors per
    centroid, which bounds the graph size. A task holds about ``block_size`` postings and
    ``block_queries`` queries at a time. Searches can request up to ``max_neighbours`` results.
    """

    list_size: int = 64
    replicas: int = 6
    replica_ratio: float = 1.5
    block_size: int = 8192
    block_queries: int = 4096
    sample_values: int = 8_000_000
    max_neighbours: int = 10


@dataclass(frozen=True)
class VectorIndex:
    """The searchable ``vectors``, their ``postings``, and each list's ``blocks`` (first, last)."""

    vectors: DataFrame
    postings: DataFrame
    graph: CentroidGraph
    blocks: np.ndarray
    settings: IndexSettings

    def search(
        self, queries: DataFrame, k: int, ratio: float, min_lists: int = 16
    ) -> DataFrame:
        """Return the approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
        graph = self.graph

        @F.arrow_udf("array<int>")
        def find_lists_to_probe(vectors: pa.Array) -> pa.Array:
            unit_vectors = _l2_normalize(_to_scaled_matrix(vectors)).astype(np.float32)
            return _to_list_array(
                [graph.search(query, min_lists, ratio) for query in unit_vectors]
            )

        valid_queries = self._queries(queries, k)
        probes = valid_queries.withColumn(
            "list", F.explode_outer(find_lists_to_probe("embedding"))
        )
        first, last = _block_range(self.blocks)
        per_block = (
            probes.withColumn("block", F.explode(F.sequence(first, last)))
            .groupBy("vec_id", "block")
            .agg(
                F.first("embedding").alias("embedding"),
                F.collect_list("list").alias("lists"),
            )
        )
        replicated_postings, salted_probes = self._deal(write_and_reload(per_block))
        cogrouped = replicated_postings.groupBy("block", "copy").cogroup(
            salted_probes.groupBy("block", "copy")
        )
        matches = cogrouped.applyInArrow(
            lambda block, block_probes: _scan_block(block, block_probes, k),
            _MATCH_SCHEMA,
        )
        return _rank_matches(matches, k)

    def exact_search(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> DataFrame:
        """Run a brute-force search for a sample of the queries, as ground truth for recall."""
        sample = self._sample(queries, k, max_queries)
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = _to_scaled_matrix(sample["embedding"])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches if len(query_ids) else ():
                candidates = batch["vec_id"].to_numpy(), _to_scaled_matrix(
                    batch["embedding"]
                )
                yield from _top_k_matches(
                    _shortlist(query_ids, query_vectors, *candidates, k), k
                ).to_batches()

        return _rank_matches(self.vectors.mapInArrow(scan, _MATCH_SCHEMA), k)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 256
    ) -> float:
        """Return the smallest pruning ratio that achieves ``recall`` on a sample of the queries."""
        # Safe to broadcast: at most k rows per sampled query.
        ground_truth = F.broadcast(self.exact_search(queries, k, max_queries))
        pairs = self.vectors.join(ground_truth, "vec_id").toArrow()
        if not pairs.num_rows:
            return 1.0
        sample = self._sample(queries, k, max_queries).sort_by("vec_id")
        distances = cosine_distance(
            _l2_normalize(_to_scaled_matrix(sample["embedding"])) @ self.graph.centres.T
        )
        ratios = distances / distances.min(axis=1, keepdims=True)
        query_indices = np.searchsorted(
            sample["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
        )
        list_ids = _assign_posting_lists(self.graph, pairs["embedding"], self.settings)
        required_ratios = np.where(
            list_ids >= 0, ratios[query_indices[:, None], list_ids], np.inf
        ).min(axis=1)
        return float(np.quantile(required_ratios, recall, method="higher")) * (1 + 1e-4)

    def _deal(self, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Replicate postings and salt probes to limit the queries per ``block`` and ``copy``."""
        num_copies = F.ceil(F.count("*") / self.settings.block_queries).alias("copies")
        copies_per_block = write_and_reload(probes.groupBy("block").agg(num_copies))
        block_postings = lookup(self.postings, copies_per_block, "block")
        block_probes = lookup(
            probes, copies_per_block, "block", salt=SaltSpec(probes, "vec_id")
        )
        return (
            block_postings.selectExpr(
                "* except (copies)", "explode(sequence(0L, copies - 1)) as copy"
            ),
            block_probes.selectExpr(
                "* except (copies)", "pmod(xxhash64(vec_id), copies) as copy"
            ),
        )

    def _queries(self, queries: DataFrame, k: int) -> DataFrame:
        if not 0 < k <= self.settings.max_neighbours:
            raise ValueError(
                f"this index finds 1 to {self.settings.max_neighbours} neighbours"
            )
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.graph.centres.shape[1]
        )
        return _deduplicate_by_id(valid_queries)

    def _sample(self, queries: DataFrame, k: int, max_queries: int) -> pa.Table:
        return (
            self._queries(queries, k)
            .orderBy(F.xxhash64("vec_id"))
            .limit(max_queries)
            .toArrow()
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    settings: IndexSettings | None = None,
) -> DataFrame:
    """Index ``embeddings`` and find the ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id``, and the double-precision cosine similarity as ``score``. A query never matches its
    own id, and ties go to the smaller id.

    Vectors are ignored if they are null or zero, contain a null or non-finite value, or differ from
    the most common dimension. For duplicate ids, the lexicographically greatest vector is kept.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    index = build_index(embeddings, settings or IndexSettings(max_neighbours=k))
    return index.search(queries, k, index.calibrate(queries, k, recall))


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``exact_search`` rows found in ``results``, or 1 if it has no rows."""
    hits = ground_truth.join(
        results.withColumn("hit", F.lit(1)), ["query_id", "vec_id"], "left"
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index by assigning the valid vectors to posting lists.

    Identical vectors tie in every search, so only those with the ``max_neighbours + 1`` smallest
    ids can be returned. The rest are dropped before the shuffle, which does not affect results.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    dim_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, _ = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    ranked = _deduplicate_by_id(
        valid_vectors.filter(F.size("embedding") == dim)
    ).withColumn("copy", duplicate_rank)
    vectors = write_and_reload(
        ranked.filter(F.col("copy") <= settings.max_neighbours + 1).drop("copy")
    )
    graph = _fit_graph(vectors, dim, settings)

    @F.arrow_udf("array<int>")
    def assign_lists(batch: pa.Array) -> pa.Array:
        return _to_list_array(
            [
                list_ids[list_ids >= 0]
                for list_ids in _assign_posting_lists(graph, batch, settings)
            ]
        )

    assigned = write_and_reload(vectors.withColumn("lists", assign_lists("embedding")))
    postings = assigned.select("vec_id", "embedding", F.explode("lists").alias("list"))
    sizes = np.zeros(len(graph.centres), np.int64)
    for list_id, size in postings.groupBy("list").count().collect():
        sizes[list_id] = size
    starts = sizes_to_offsets(sizes)[:-1] // settings.block_size
    blocks = np.array([starts, starts + sizes // settings.block_size])
    first, last = _block_range(blocks)
    block = first + F.pmod(F.xxhash64("vec_id"), last - first + 1)
    return VectorIndex(
        vectors, postings.withColumn("block", block), graph, blocks, settings
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("bigint"), vector)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _fit_graph(vectors: DataFrame, dim: int, settings: IndexSettings) -> CentroidGraph:
    num_vectors = vectors.count()
    fraction = max(settings.sample_values // dim, 1) / max(num_vectors, 1)
    sample = (
        vectors.filter(uniform_draw("vec_id") < fraction).toArrow().sort_by("vec_id")
    )
    if not sample.num_rows:
        return CentroidGraph.over(np.eye(1, dim, dtype=np.float32))
    num_lists = max(min(num_vectors // settings.list_size, sample.num_rows // 8), 1)
    points = _l2_normalize(_to_scaled_matrix(sample["embedding"])).astype(np.float32)
    return CentroidGraph.over(balanced_centroids(points, num_lists))


def _block_range(blocks: np.ndarray) -> list[Column]:
    return [
        literal_array(bounds.tolist(), "bigint")[F.col("list")] for bounds in blocks
    ]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return float64 rows, each scaled exactly by a power of two so squares cannot overflow."""
    if not len(vectors):
        return np.zeros((0, 1))
    values = pa.chunked_array([vectors]).combine_chunks().flatten().to_numpy()
    rows = values.reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(
        rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1], out=rows
    )


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / _norms(rows)[:, None]


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int32()))


def _assign_posting_lists(
    graph: CentroidGraph, vectors: pa.Array, settings: IndexSettings
) -> np.ndarray:
    unit_vectors = _l2_normalize(_to_scaled_matrix(vectors)).astype(np.float32)
    return graph.lists_of(
        unit_vectors, settings.replicas, settings.replica_ratio
    ).astype(np.int32)


def _scan_block(postings: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches among the lists it probes in one block."""
    ids = postings["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(postings["embedding"])
    query_ids = probes["vec_id"].to_numpy()
    queries = _to_scaled_matrix(probes["embedding"])
    lists_per_query = probes["lists"].combine_chunks()
    posting_list_ids = postings["list"].to_numpy()
    probed_list_ids = lists_per_query.flatten().to_numpy()
    parent_indices = lists_per_query.value_parent_indices().to_numpy()
    matches = []
    for list_id in np.intersect1d(probed_list_ids, posting_list_ids):
        query_indices = parent_indices[probed_list_ids == list_id]
        in_list = posting_list_ids == list_id
        matches += _shortlist(
            query_ids[query_indices],
            queries[query_indices],
            ids[in_list],
            vectors[in_list],
            k,
        )
    return _top_k_matches(matches, k)


def _shortlist(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[tuple[np.ndarray, ...]]:
    """Return batches of (query id, vector id, cosine) arrays covering each query's top ``k``."""
    matches = []
    unit_vectors = _l2_normalize(vectors).T
    kth = -min(k, len(ids))
    batch_size = max(BLOCK_CELLS // len(ids), 1)
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_queries = queries[start : start + batch_size]
        is_self_match = batch_ids[:, None] == ids
        approx_scores = np.where(
            is_self_match, -np.inf, _l2_normalize(batch_queries) @ unit_vectors
        )
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        row, column = np.nonzero((approx_scores >= threshold) & ~is_self_match)
        left, right = batch_queries[row], vectors[column]
        cosines = (left * right).sum(axis=1) / (_norms(left) * _norms(right))
        matches.append((batch_ids[row], ids[column], cosines))
    return matches


def _top_k_matches(matches: list[tuple[np.ndarray, ...]], k: int) -> pa.Table:
    """Return each query's top ``k`` distinct matches."""
    empty_columns = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    query_ids, ids, scores = map(np.concatenate, zip(empty_columns, *matches))
    order = np.lexsort((ids, -scores, query_ids))
    duplicates = np.flatnonzero(
        (np.diff(query_ids[order]) == 0) & (np.diff(ids[order]) == 0)
    )
    order = np.delete(order, duplicates)
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` per query. Replicas yield identical matches, which share a dense rank."""
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.dense_rank().over(nearest_first))
    return (
        ranked.filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )
