"""Helpers for building small synthetic test corpora."""

from random import Random

import pyarrow as pa

# Extra columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "kept",
    "score",
    "shard",
    "tokens",
    "rate",
    "copies",
    "node",
    "spans",
    "_salt",
)
EDGE_CASE_TEXTS = (None, "", " \t\r\n\x0b\x0c", " ", "İ ß 水 😀 é", "a\x00b", "one")


def make_df(spark, num_partitions=3, **columns):
    """Build a DataFrame from lists or Arrow arrays, adding any missing ``COLLIDING_COLUMNS``."""
    table = pa.table(columns)
    for name in (name for name in COLLIDING_COLUMNS if name not in columns):
        table = table.append_column(
            name, pa.array(["extra"] * table.num_rows, pa.string())
        )
    return spark.createDataFrame(table).repartition(num_partitions)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) pairs."""
    rows = list(rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    return make_df(
        spark,
        num_partitions,
        doc_id=ids,
        text=pa.array([t for _, t in rows], pa.string()),
    )


def make_random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklm"
) -> str:
    """Generate space-separated random words from the given alphabet."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
