"""Test PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import re
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hydrostar.llm import queries
from hydrostar.llm.pii.detector import find_personal_data, train_span_model
from hydrostar.llm.pii.examples import generate_synthetic_examples
from hydrostar.llm.pii.rules import BASE_KINDS, find_base_spans
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text


def reference_pii_spans(text):
    def is_luhn_valid(digits):
        weighted = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(value // 10 + value % 10 for value in weighted) % 10 == 0

    def is_valid_match(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and is_luhn_valid(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    spans = [
        (kind, *match.span())
        for kind, pattern in zip(BASE_KINDS, patterns)
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@.+-_ (a😀07", "b.c", "0000", "25.", "256", "1.2", "+1", "٣"]
        )
    )
)
def test_linear_scans_match_reference_regexes(parts):
    text = "".join(parts) * 3
    assert sorted(find_base_spans(text)) == sorted(reference_pii_spans(text))


def test_model_redacts_obfuscated_and_national_formats_without_false_positives(
    spark, model
):
    expected_redactions = {
        "Write to jane [at] example [dot] org today": "Write to [EMAIL] today",
        "😀 rené.roux@example.fr wrote": "😀 [EMAIL] wrote",
        "ring (415) 555-0132, please": "ring [PHONE], please",
        "my phone is 4155550132 now": "my phone is [PHONE] now",
        "both 4111111111111111 5500000000000004 failed": "both [CARD] [CARD] failed",
        "seen from 2001:db8::8a2e:370 and 203[.]0[.]113[.]9": "seen from [IP] and [IP]",
        "SSN 219-29-9999 on file": "SSN [SSN] on file",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
    }
    clean_texts = (
        "order 4155550132 shipped on 2024-03-15 12:30:45",
        "the number 4111111111111112 is no card",
        "Apache License, Version 2.0. ISBN 978-3-1614-8410-0",
        'commit "87e15d78b9d8ef29b6c10061e3551a60fa07e990" costs 1 250 000',
    )
    texts = [*expected_redactions, *clean_texts]
    result_df = find_personal_data(documents(spark, enumerate(texts)), model)
    assert_rows(
        result_df.select("doc_id", "redacted"),
        enumerate([*expected_redactions.values(), *clean_texts]),
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(spark, 10_000).collect()[8_000:]
    result_df = find_personal_data(
        documents(spark, enumerate(row.text for row in held_out)), model
    )

    def get_span_positions(rows):
        return {
            (doc_id, pos)
            for doc_id, spans in rows
            for s in spans
            for pos in range(s.start, s.end)
        }

    true_positions = get_span_positions(enumerate(row.spans for row in held_out))
    results = result_df.select("doc_id", "spans").collect()
    model_positions = get_span_positions(
        (doc_id, [span for span in spans if not span.base]) for doc_id, spans in results
    )
    assert len(model_positions & true_positions) / len(model_positions) > 0.97
    assert (
        len(get_span_positions(results) & true_positions) / len(true_positions) > 0.93
    )


def test_handles_edge_case_rows(spark, model):
    long_text = f"{make_random_text(Random(1), 100_000)} {'7' * 50_000} {'a' * 200_000} x@example.com"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "10.0.0.1"),
        (9, long_text),
        (9, long_text),
    ]
    result_df = find_personal_data(documents(spark, rows), model).selectExpr(
        "doc_id", "spans.end"
    )
    no_pii_rows = [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert_rows(result_df, [*no_pii_rows, (None, [8]), *[(9, [len(long_text)])] * 2])
    assert not collect_rows(find_personal_data(documents(spark, []), model))


def test_query_preserves_base_spans_and_does_not_flag_clean_documents(
    spark, sample_data
):
    data_dir = sample_data / "sf0.01"
    table = pq.read_table(data_dir / "documents.parquet").to_pydict()
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    assert len(results_by_id) == len(table["doc_id"])
    for doc_id, text in zip(table["doc_id"], table["text"]):
        row, spans = results_by_id[doc_id], reference_pii_spans(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert set(span_strings) <= set(row.spans.split(","))
        assert not row.spans or re.search("@|[0-9]{16}", text) or spans
