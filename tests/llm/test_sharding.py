"""Test Hilbert curve indexing, shard balance and data skipping."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from hydrostar.llm import queries
from hydrostar.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df


def get_shard_sizes(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in sorted(slots_by_shard)]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_hilbert_ranges_enable_shard_pruning_on_either_dimension(spark):
    rng = Random(1)
    hosts = [f"https://example.com/{rng.randrange(100):02}" for _ in range(3001)]
    columns = {
        "doc_id": range(3001),
        "host": hosts,
        "age": [rng.expovariate(1) for _ in hosts],
    }
    sharded_df, repartitioned_df = (
        assign_shards(make_df(spark, n, **columns), ["host", "age"], 64) for n in (2, 7)
    )
    assert_rows(sharded_df, collect_rows(repartitioned_df))
    assert set(get_shard_sizes(sharded_df)) == {46, 47}
    curve_indices = collect_rows(
        sharded_df.orderBy("shard", "slot").select("curve_index")
    )
    assert curve_indices == sorted(curve_indices)
    bounds_df = shard_bounds(sharded_df, ["host", "age"])
    assert bounds_df.filter(f"'{hosts[0]}' between min_host and max_host").count() <= 20
    assert bounds_df.filter("0.9 between min_age and max_age").count() <= 20


def test_balances_shard_weights_on_skewed_data(spark):
    rng = Random(2)
    sizes = [rng.choice([None, 0, 10, 300]) for _ in range(900)]
    values = [rng.choice([1.0] * 9 + [None, float("nan"), float("inf")]) for _ in sizes]
    input_df = make_df(
        spark, doc_id=[None, *range(449), *range(450)], size=sizes, value=values
    )
    sharded_df = assign_shards(input_df, ["value"], 6, weight="size")
    assert sum(get_shard_sizes(sharded_df)) == 900
    totals = (
        sharded_df.selectExpr("shard", "greatest(size, 1) as size")
        .groupBy("shard")
        .sum("size")
    )
    totals = [total for _, total in totals.collect()]
    assert len(totals) == 6 and np.abs(np.array(totals) - np.mean(totals)).max() <= 300


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "long " * 300_000, *["copy"] * 50]]
)
def test_written_shards_match_query_assignments(spark, tmp_path, texts):
    docs_df = documents(spark, enumerate(texts)).selectExpr(
        "*", "string(null) as lang", "if(doc_id % 3 = 0, null, 'web') as source"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = queries.hilbert_sharding(spark, tmp_path)
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in enumerate(texts)
    ]
    assert_rows(sharded_df.select("doc_id", "size"), expected_sizes)
    assert set(get_shard_sizes(sharded_df)) <= {2, 3}
    if texts:
        write_shards(docs_df, sharded_df, str(tmp_path / "shards"), rows_per_file=2)
        written_df = spark.read.parquet(str(tmp_path / "shards"))
        assert_rows(written_df.select("doc_id", "text"), enumerate(texts))
        assignment_cols = ["doc_id", "shard", "slot"]
        assert_rows(
            written_df.select(assignment_cols),
            collect_rows(sharded_df.select(assignment_cols)),
        )
