"""Test fitted sampling rates against mixture targets, using a distinct alphabet per domain."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hydrostar.llm import queries
from hydrostar.llm.corpus import read_table
from hydrostar.llm.mixing import UNLABELLED, Target, fit_mixture
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, make_random_text

ALPHABETS = {"code": "ab", "news": "cd", "web": "ef"}
DOMAINS = ["web", "web", "web", "web", "web", "news", "news", "code"] * 100


def make_labels_df(spark, rows):
    ids = [doc_id for doc_id, _ in rows]
    domains = [domain for _, domain in rows]
    return make_df(
        spark, doc_id=pa.array(ids, pa.int64()), domain=pa.array(domains, pa.string())
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    texts = [
        make_random_text(rng, rng.randint(5, 40), ALPHABETS[domain])
        for domain in DOMAINS
    ]
    mixed_texts = [
        f"{make_random_text(rng, 9, 'ab')} {make_random_text(rng, 9, 'ef')}"
        for _ in range(200)
    ]
    labels = list(enumerate(DOMAINS[:200]))
    return documents(spark, enumerate(texts + mixed_texts)), make_labels_df(
        spark, labels
    )


def test_expected_token_counts_match_targets(corpus):
    mixture = fit_mixture(*corpus, Target({"code": 2}, max_rate=3))
    rates = mixture.rates.toPandas().sort_values("doc_id")
    assert list(rates.domain[: len(DOMAINS)]) == DOMAINS
    posteriors = np.stack(rates.posteriors)
    assert (
        np.allclose(posteriors.sum(axis=1), 1)
        and (posteriors.max(axis=1) < 0.9).sum() > 50
    )
    assert rates.rate.between(0, 3).all() and (abs(rates.copies - rates.rate) < 1).all()
    expected, sampled = (
        (rates[name] * rates.tokens) @ posteriors for name in ("rate", "copies")
    )
    assert np.allclose(expected, list(mixture.expected.values()))
    assert np.allclose(
        expected / sum(mixture.wanted.values()), [0.5, 0.25, 0.25], atol=1e-3
    )
    assert np.allclose(sampled / sampled.sum(), [0.5, 0.25, 0.25], atol=0.03)
    mixed_df = mixture.apply(corpus[0])
    assert (
        mixed_df.columns == corpus[0].columns and mixed_df.count() == rates.copies.sum()
    )


def test_infeasible_target_clamps_rates_to_bounds(corpus):
    mixture = fit_mixture(
        *corpus, Target({"news": 1}, default_weight=0, max_rate=2, tokens=10_000)
    )
    single_domain_df = mixture.rates.where("doc_id < 800 and tokens > 20")
    rates_df = single_domain_df.selectExpr("domain", "round(rate, 1)")
    assert_rows(rates_df.distinct(), [("code", 0.0), ("news", 2.0), ("web", 0.0)])


def test_handles_edge_case_rows_without_valid_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, "one"),
        (None, "x"),
        (9, "word " * 200_000),
    ]
    invalid_labels_df = make_labels_df(spark, [(1, None), (None, "a"), (77, "b")])
    mixture = fit_mixture(documents(spark, rows), invalid_labels_df)
    expected = [
        (doc_id, num_tokens, UNLABELLED, 1)
        for doc_id, num_tokens in enumerate([0, 0, 0, 1, 5, 1, 2])
    ]
    result_df = mixture.rates.select("doc_id", "tokens", "domain", "copies")
    assert_rows(result_df, [*expected, (9, 200_000, UNLABELLED, 1)])


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert not collect_rows(
        fit_mixture(empty_df, make_labels_df(spark, [])).apply(empty_df)
    )


def test_query_predicts_language_of_unlabelled_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    rates_df = queries.source_mixing(spark, data_dir).where(
        f"domain != '{queries.LOW_QUALITY}'"
    )
    unlabelled_df = rates_df.join(
        read_table(spark, data_dir, "labels"), "doc_id", "anti"
    )
    eval_df = unlabelled_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    count, accuracy = eval_df.selectExpr("count(*)", "avg(int(domain = lang))").first()
    assert count > 450 and accuracy > 0.9
