"""Test sort-based exact deduplication against Python and SQL group-by references."""

import hashlib
import re
from collections import defaultdict
from random import Random

from hydrostar.llm import expected_sql, queries
from hydrostar.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub("[ \t-\r]", "", text or "")].append(
                (-len(text or ""), doc_id)
            )
    for content, members in groups.items():
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (_, doc_id) in enumerate(sorted(members)):
            yield doc_id, min(members)[1], len(members), rank == 0, digest


def test_handles_groups_spanning_range_partitions_and_edge_cases(spark):
    rng = Random(1)
    long_text = make_random_text(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(long_text, long_text + " ", long_text + "x"),
        *("hot" + " " * rng.randrange(4) + "copy" for _ in range(300)),
        *(
            "the same long opening of many texts " * 3 + make_random_text(rng, 1, "ab")
            for _ in range(300)
        ),
    ]
    rows = [*enumerate(rng.sample(texts, len(texts)), start=-5), (None, "x")]
    rows += [(2**40, "y")] * 2
    assert_rows(exact_duplicates(documents(spark, rows)), reference_exact_dedup(rows))


def test_drop_preserves_columns_and_deduplicates_identical_rows(spark):
    docs_df = documents(spark, [(1, "ab"), (2, "a b"), (2, "a b"), (3, None), (4, "")])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text", "kept"),
        [(2, "a b", "extra"), (3, None, "extra")],
    )
    assert_rows(
        drop_exact_duplicates(docs_df, prefer_longest=False).select("doc_id"),
        [(1,), (3,)],
    )


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), data_dir, expected_sql.EXACT_DUPLICATES
    )
