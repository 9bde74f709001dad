"""Test the posting-list nearest-neighbour index against brute-force search in NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hydrostar.llm import queries
from hydrostar.llm.centroids import CentroidGraph, balanced_centroids
from hydrostar.llm.neighbours import (
    IndexSettings,
    build_index,
    measure_recall,
    nearest_neighbours,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import make_df


def embeddings(spark, rows):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float32()))
    return make_df(spark, vec_id=ids, embedding=vectors)


def compute_recall(results, vectors, stride):
    """Return recall@5, asserting that each query has five rows ranked by exact cosine similarity."""
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    results, hits = sorted(collect_rows(results)), []
    for query_id in range(0, len(unit_vectors), stride):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -np.inf
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert np.allclose(scores, cosines[list(ids)], rtol=0, atol=1e-12)
        hits += [
            expected_id in ids
            for expected_id in np.argsort(-cosines, kind="stable")[:5]
        ]
    return np.mean(hits)


def test_recall_on_clustered_vectors_with_duplicate_skew_and_split_lists(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
    vectors = (vectors + 0.4 * rng.normal(size=vectors.shape)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, list(enumerate(vectors)))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, IndexSettings(list_size=25, block_size=16))
    ratio = index.calibrate(queries_df, 5, 0.97)
    result_df = index.search(queries_df, 5, ratio, min_lists=4)
    assert compute_recall(result_df, vectors, 20) >= 0.9
    assert measure_recall(result_df, index.exact_search(queries_df, 5)) >= 0.9
    probed_lists = index.graph.search(vectors[1] / np.linalg.norm(vectors[1]), 4, ratio)
    assert len(probed_lists) < len(index.graph.centres) / 4


def test_hot_block_queries_are_distributed_across_replicas(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, list(enumerate(vectors)))
    index = build_index(vectors_df, IndexSettings(block_queries=50))
    assert compute_recall(index.search(vectors_df, 5, ratio=np.inf), vectors, 1) == 1
    _, salted_queries_df = index._deal(vectors_df.selectExpr("vec_id", "0L as block"))
    assert salted_queries_df.groupBy("copy").count().filter("count > 100").isEmpty()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 2, 3]]
    rows = [
        (0, [3e38, 0]),
        (2, [0, 1]),
        (1, [0, 2]),
        (3, [-1, 0]),
        (3, [-1, 0]),
        (None, [1, 0]),
    ]
    vectors_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert_rows(result_df, [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)])


def test_empty_result_for_no_vectors_single_vector_or_no_queries(spark):
    for rows, query_filter in (
        ([], "true"),
        ([(0, [1, 2])], "true"),
        ([(1, [1]), (2, [2])], "false"),
    ):
        vectors_df = embeddings(spark, rows)
        assert not collect_rows(
            nearest_neighbours(vectors_df, vectors_df.filter(query_filter))
        )


def test_graph_search_finds_nearest_centroids():
    points = np.random.default_rng(2).normal(size=(8000, 8)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = CentroidGraph.over(balanced_centroids(points, 500))
    nearest = (points @ graph.centres.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 3 * len(points) / 500
    assert all(nearest[i] in graph.search(points[i], 8, 1.0) for i in range(200))


def test_query_meets_recall_target_on_sample_vectors(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    table = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert compute_recall(queries.neighbour_search(spark, data_dir), vectors, 50) >= 0.9
