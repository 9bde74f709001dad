"""Tests for the table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from hydrostar.sources import scratch
from hydrostar.sources import store as stores
from hydrostar.sources.schema import TableSpec
from tests.compare import assert_gapless, assert_rows, get_file_mtimes

PAIRS = TableSpec("pair", {"key": "bigint", "value": "string"}, key=("key",))


def pairs(spark, *rows):
    return spark.sql(
        f"select value, key from values {', '.join(map(repr, rows))} as t(key, value)"
    )


def test_writes_apply_in_order_and_survive_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "WRITES_PER_COMPACTION", 4)
    table = store[PAIRS]
    assert table.read().dtypes == [("key", "bigint"), ("value", "string")]
    table.replace(pairs(spark, (1, "a"), (2, "b"), (3, "c")))
    table.merge(
        pairs(spark, (1, "gone"), (2, "B"), (4, "d")), delete_where="value = 'gone'"
    )
    table.append(pairs(spark, (5, "e")))
    table.merge(pairs(spark, (1, "back"), (4, "gone")), delete_where="value = 'gone'")
    assert_rows(table.read(), [(1, "back"), (2, "B"), (3, "c"), (5, "e")])
    table.merge(pairs(spark, (5, "E")), "last")
    assert table.live()[-1].kind == "compact" and table.has("last")
    assert_rows(table.read(), [(1, "back"), (2, "B"), (3, "c"), (5, "E")])
    assert_rows(table.read_loaded(), [(1, "a"), (2, "b"), (3, "c")])


def test_tiered_compaction_of_appends_does_not_rewrite_full_load(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "WRITES_PER_COMPACTION", 3)
    table = store[PAIRS]
    table.replace(pairs(spark, (0, "a")))
    for key in range(1, 11):
        table.append(pairs(spark, (key, "a")), f"batch_{key}")
    assert [write.kind for write in table.live()] == ["replace", "compact", "append"]
    assert [path.split("-")[-2] for path in table.superseded()] == ["compact"] * 3
    assert_rows(table.read(), [(key, "a") for key in range(11)])
    assert_rows(table.read_written("batch_2"), [(2, "a")])


def test_replace_numbered_writes_each_row_once(spark, store):
    table = store[PAIRS]
    df = spark.range(0, 1000, 1, 7).selectExpr("string(id) as value", "id as extra")
    excluded = table.replace_numbered(
        df, "load", where="extra % 10 > 0 and extra > 200"
    )
    assert_gapless(table.read(), "key")
    assert (table.read().count(), excluded.count()) == (720, 280)
    assert spark.read.parquet(table.folder(table.writes()[0])).count() == 1000
    without_ids = table.read().select("value")
    assert "Join" not in without_ids._jdf.queryExecution().executedPlan().toString()


def test_failed_write_is_not_visible_and_retry_is_idempotent(spark, store):
    table = store[PAIRS]
    table.replace(pairs(spark, (1, "a")))
    failing_df = spark.range(2, 6, 1, 4).selectExpr(
        "id as key", "assert_true(id < 5) as value"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "batch")
    assert_rows(table.read(), [(1, "a")])
    for _ in range(2):
        table.append(pairs(spark, (2, "b")), "batch")
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_replace_retains_old_files_and_lists_them_as_superseded(spark, store):
    table = store[PAIRS]
    table.replace(pairs(spark, (1, "a")))
    mtimes_before = get_file_mtimes(table.path)
    table.replace(pairs(spark, (2, "b")))
    assert mtimes_before.items() < get_file_mtimes(table.path).items()
    assert table.superseded() == [str(next(iter(mtimes_before)).parent)]


def test_label_with_path_traversal_is_rejected(spark, store):
    with pytest.raises(ValueError):
        store[PAIRS].append(pairs(spark, (1, "a")), "../elsewhere")


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get(scratch.CHECKPOINT_DIR)
        )
    assert not file.exists() and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
