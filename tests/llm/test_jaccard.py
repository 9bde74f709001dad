"""Test the filtered Jaccard similarity join against brute-force shingle set comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from hydrostar.llm import queries
from hydrostar.llm.jaccard import jaccard_components, jaccard_links
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text


def build_shingle_sets(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    return shingles


def find_similar_pairs(shingles, threshold_pct):
    for a, b in combinations(sorted(shingles), 2):
        overlap = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - overlap
        if overlap and 100 * overlap >= threshold_pct * union_size:
            yield a, b, overlap, overlap / union_size


def reference_jaccard_dedup(rows, threshold_pct=80, shingle_size=5):
    shingles = build_shingle_sets(rows, shingle_size)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b, *_ in find_similar_pairs(shingles, threshold_pct):
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id, _ in rows
    ]


def make_near_duplicates(rng, count):
    """Apply small edits to earlier texts, creating similarity chains and near-threshold pairs."""
    texts = [make_random_text(rng, size).split() for size in (3, 12, 30, 60, 60, 120)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(3)] = make_random_text(
                rng, rng.randrange(2), "xy"
            ).split()
        texts.append(words)
    return [rng.choice(" \n").join(words) for words in texts]


def test_matches_brute_force(spark, at_scale):
    rng = Random(1)
    long_text = make_random_text(rng, 30_000)
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    boundary_texts = (
        "a b c d e f g h",
        "A B C D E F G H i",
        "p q r s t u v",
        "p q r s t u v w",
        "É",
        "é",
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        long_text,
        f"{long_text} end",
        *make_near_duplicates(rng, 400),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), start=-3))
    rows += rows[:5]
    assert_rows(
        jaccard_components(documents(spark, [*rows, (None, long_text)])),
        reference_jaccard_dedup(rows),
    )


@pytest.mark.parametrize("percent", [65])
def test_finds_non_pivot_links_in_dense_sets(spark, percent):
    rng = Random(2)
    word_sets = (
        rng.sample("abcdefghijklmnopqrst", rng.randint(4, 9)) for _ in range(300)
    )
    rows = list(enumerate(map(" ".join, word_sets)))
    result_df = jaccard_components(documents(spark, rows), percent, words=1, orders=5)
    assert_rows(result_df, reference_jaccard_dedup(rows, percent, 1))


def test_lists_and_counts_all_links_between_distinct_sets(spark, at_scale):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *make_near_duplicates(Random(3), 300)],
            start=-3,
        )
    )
    rows += rows[-5:]
    shingles = build_shingle_sets(rows, 5)
    canonical_ids = {
        a: min(b for b in shingles if shingles[b] == shingles[a]) if shingles[a] else a
        for a in shingles
    }
    links = list(find_similar_pairs(shingles, 80))
    degrees = Counter(doc_id for link in links for doc_id in link[:2])
    result = jaccard_links(documents(spark, [*rows, (None, "one")]))
    assert_rows(
        result.pairs,
        [link for link in links if set(link[:2]) <= set(canonical_ids.values())],
    )
    assert_rows(
        result.per_document(),
        [(a, len(shingles[a]), canonical_ids[a], degrees[a]) for a, _ in rows],
    )


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
    assert jaccard_links(documents(spark, [])).per_document().isEmpty()


def test_query_matches_reference_on_sample_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    table = pq.read_table(data_dir / "documents.parquet").to_pydict()
    expected = reference_jaccard_dedup(list(zip(table["doc_id"], table["text"])))
    assert_rows(queries.jaccard_join(spark, data_dir), expected)
