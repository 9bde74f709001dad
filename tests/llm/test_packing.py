"""Test token chunks against the reference tokenizer and packed sequences against capacity limits."""

import math
import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hydrostar.llm import queries
from hydrostar.llm.packing import (
    SequenceCapacity,
    best_fit,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from hydrostar.llm.tokens import Encoder
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text

EDGE_CASE_FRAGMENTS = [
    *"aZéßİΣ.,!'<|7 \ń \x1c",
    "'s",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(tokenizer_file.read_text())


def reference_token_chunks(tokenizer_file, rows, chunk_size=2048):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes())


def filled_sequences(packed_df):
    sequence_lengths = defaultdict(int)
    layout_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_rows(layout_df)):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_tokenizer(encoder, texts):
    assert encoder.wordwise
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_whitespace_preserving_tokenizer_encodes_whole_texts(tokenizer_file):
    byte_encoder = Encoder(tokenizer_file.with_name("byte_bpe_50k.json").read_text())
    assert byte_encoder.encode(pa.array(["A  b"])).to_pylist() == [
        byte_encoder.tokenizer.encode("A  b").ids
    ]


def test_query_packing_is_near_optimal_on_sample_documents(
    spark, sample_data, tokenizer_file
):
    table = pq.read_table(sample_data / "sf0.01" / "documents.parquet").to_pydict()
    packed_df = queries.best_fit_packing(spark, sample_data / "sf0.01")
    expected = reference_token_chunks(
        tokenizer_file, zip(table["doc_id"], table["text"])
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = filled_sequences(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_handles_edge_case_rows(spark, tokenizer_file):
    long_texts = ["a " * 2047, "a " * 2048, make_random_text(Random(1), 50_000)]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (6, "one")]
    packed_df = queries.packed_layout(documents(spark, [*rows, (None, "x")]))
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        reference_token_chunks(tokenizer_file, rows),
    )
    assert max(filled_sequences(packed_df)) == 2048
    assert not collect_rows(queries.packed_layout(documents(spark, [])))


def test_packing_pools_are_independent_of_input_partitioning(spark, tokenizer_file):
    rng = Random(2)
    rows = [(doc_id, make_random_text(rng, rng.randrange(30))) for doc_id in range(400)]
    single_partition_df, multi_partition_df = (
        pack_pieces(
            tokenize_and_split(documents(spark, rows, n), tokenizer_file, 64),
            SequenceCapacity(64),
            100,
        )
        for n in (1, 5)
    )
    assert_rows(single_partition_df, collect_rows(multi_partition_df))
    assert max(filled_sequences(single_partition_df)) <= 64


@pytest.mark.parametrize("power", [1, 2])
def test_respects_token_document_and_attention_limits(power):
    capacity = SequenceCapacity(
        100, documents=5, attention=3600, weights=(1, 1, 1), power=power
    )
    lengths = -np.sort(-np.random.default_rng(3).integers(1, 61, 2000))
    sequence_ids, _ = best_fit(lengths, capacity)
    usage = np.array(
        [np.bincount(sequence_ids, lengths**exponent) for exponent in (1, 0, 2)]
    )
    assert usage.max(axis=1).tolist() == [100, 5, 3600]


def test_packed_sequences_contain_chunk_token_ids(spark, tokenizer_file):
    rows = list(enumerate(make_random_text(Random(size), size) for size in range(20)))
    actual = [
        (
            chunk.doc_id,
            chunk.piece,
            zlib.crc32(row.ids[4 * chunk.offset :][: 4 * chunk.length]),
        )
        for row in pack_documents(
            documents(spark, rows), tokenizer_file, SequenceCapacity(32)
        ).collect()
        for chunk in row.pieces
    ]
    assert_rows(
        actual,
        [
            (*chunk[:2], chunk[4])
            for chunk in reference_token_chunks(tokenizer_file, rows, 32)
        ],
    )
