"""Five-stage ``hydrostar.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last only filter rows, so extra columns pass through. Null text is treated as
empty, duplicate rows are deduplicated, rows without an id are dropped in the second stage, and an
empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrostar.llm.corpus import read_table, write_and_reload
from hydrostar.llm.exact_dedup import drop_exact_duplicates
from hydrostar.llm.jaccard import drop_near_duplicates
from hydrostar.llm.mixing import Target, fit_mixture
from hydrostar.llm.queries import (
    DOMAIN_WEIGHTS,
    labelled_domains,
    packed_layout,
    toxicity_model,
)
from hydrostar.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster linked by 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight, without replacement."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    target = Target(DOMAIN_WEIGHTS, max_rate=1.0)
    return fit_mixture(docs, labelled_domains(documents, labels), target).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence."""
    return packed_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir))
    return docs
