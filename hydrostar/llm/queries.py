"""Queries that run each corpus operator with production settings on a directory's full tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.llm import warc
from hydrostar.llm.corpus import read_table, text_or_empty
from hydrostar.llm.exact_dedup import exact_duplicates
from hydrostar.llm.jaccard import jaccard_components
from hydrostar.llm.line_dedup import dedup_lines
from hydrostar.llm.mixing import Target, fit_mixture
from hydrostar.llm.neighbours import nearest_neighbours
from hydrostar.llm.packing import tokenize_and_split, pack_pieces
from hydrostar.llm.pii.detector import (
    find_personal_data,
    format_spans,
    train_span_model,
)
from hydrostar.llm.pii.examples import generate_synthetic_examples
from hydrostar.llm.pii.rules import BASE_KINDS
from hydrostar.llm.sharding import assign_shards
from hydrostar.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from hydrostar.sources.scratch import new_scratch_path

SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
# Vectors whose id is a multiple of this value are used as queries.
QUERY_STRIDE = 50
LOW_QUALITY = "low_quality"
# Relative mixture weights; every other language has weight 1.
DOMAIN_WEIGHTS = {"en": 3.0, LOW_QUALITY: 0.5}


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's ``domain``: its language, or ``LOW_QUALITY`` if rated poor."""
    labelled_df = labels.select("doc_id", "quality").join(
        documents.select("doc_id", "lang"), "doc_id"
    )
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    return labelled_df.select("doc_id", domain.alias("domain"))


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents outside the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def packed_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum replacing its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    chunks_df = tokenize_and_split(
        documents, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return pack_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from every document."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict rule matches."""
    model = train_span_model(generate_synthetic_examples(spark))
    detections_df = find_personal_data(read_table(spark, data_dir, "documents"), model)
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return detections_df.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingles have Jaccard similarity >= 0.8."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each query among all vectors, nearest first."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(embeddings, queries).orderBy("query_id", "rank")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_path = new_scratch_path(spark)
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_path)
    header = F.col("head")
    return warc.read_archive(spark, archive_path).select(
        warc.extract_page_id(warc.header_field(header, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        warc.header_field(header, "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.header_field(header, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among those that differ only in whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed_layout(read_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document domain posteriors, sampling rate and copy count for the target mixture."""
    documents = read_table(spark, data_dir, "documents")
    domains = labelled_domains(documents, read_table(spark, data_dir, "labels"))
    return fit_mixture(documents, domains, Target(DOMAIN_WEIGHTS)).rates


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size.

    Identical texts with the same language and source are adjacent.
    """
    text_bytes = text_or_empty().cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        # The stored size is the text plus an eight-byte id.
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    dimensions = ("lang", "source", "size")
    tie_breakers = ("text_crc32", "doc_id")
    return assign_shards(metadata_df, dimensions, SHARDS, ties=tie_breakers).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
