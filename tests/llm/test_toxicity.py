"""Test the subword toxicity classifier on held-out data. The insults here are made up."""

import zlib
from random import Random

import pyarrow as pa
import pytest

from hydrostar.llm import queries
from hydrostar.llm.corpus import read_table
from hydrostar.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, make_random_text

INSULTS = ("zorgwump", "snotvurst")


def make_labels_df(spark, labels):
    ids = pa.array(range(len(labels)), pa.int64())
    return make_df(spark, doc_id=ids, toxic=pa.array(labels, pa.int32()))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    labels = [int(doc_id % 6 == 0) for doc_id in range(600)]
    texts = [
        f"{make_random_text(rng, 30)} {rng.choice(INSULTS) * label}" for label in labels
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, "x")]
    return train_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [*labels, 0, None, 0, *[None] * 9]),
    )


def test_detects_unseen_misspellings_and_toxicity_at_end_of_long_text(spark, model):
    rng = Random(2)
    toxic_texts = [
        f"{make_random_text(rng, 12)} {word}"
        for word in ("ZORGWUMPS!", "snottvurst", "z0rgwump")
    ]
    toxic_texts.append(make_random_text(rng, 100_000) + " zorgwump snotvurst" * 5)
    clean_texts = [make_random_text(rng, size) for size in (1, 30, 100_000)]
    scored_df = score_toxicity(
        documents(spark, enumerate(toxic_texts + clean_texts)), model
    )
    assert_rows(
        scored_df.select("doc_id", "predicted"), enumerate([1, 1, 1, 1, 0, 0, 0])
    )


def test_scores_edge_case_rows_independently(spark, model):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), *[(9, "zorgwump")] * 2]
    )
    scores = dict(
        collect_rows(score_toxicity(docs_df, model).select("doc_id", "score"))
    )
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[9] <= 1
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(EDGE_CASE_TEXTS) + 1
    )
    assert not collect_rows(score_toxicity(documents(spark, []), model))


@pytest.mark.parametrize("values", [[], [0, 0], [1, 1], [None, None, 0, 1]])
def test_uninformative_labels_yield_no_toxic_predictions(spark, values):
    docs_df = documents(spark, enumerate(["some words", "other words", "", None]))
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, values))
    )
    assert collect_rows(scored_df.select("predicted")) == [(0,)] * 4


def test_query_meets_per_class_recall_on_held_out_documents(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    labels_df = read_table(spark, data_dir, "labels")
    rows = queries.toxicity(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.9), (0, 0.98)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
