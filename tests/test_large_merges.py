"""Tests that merges too large to broadcast avoid shuffling unchanged rows."""

import pytest

from hydrostar.operators import bitmaps, pruning, zscore
from hydrostar.sources.schema import TableSpec
from hydrostar.sources.scratch import materialize
from tests.compare import assert_rows, collect_rows
from tests.footprint import collect_shuffle_stats

PAIRS = TableSpec("pair", {"key": "bigint", "value": "string"}, key=("key",))
BIGINT_BOUNDS = [-(2**63), 2**63 - 1]


def pairs(spark, keys, value):
    return spark.createDataFrame([(key, value) for key in keys], PAIRS.ddl).coalesce(1)


@pytest.mark.parametrize("room", [bitmaps.MAX_BLOCKS, 0])
def test_merged_table_is_shuffled_only_when_bitmap_exceeds_block_limit(
    spark, store, at_scale, monkeypatch, room
):
    monkeypatch.setattr(bitmaps, "MAX_BLOCKS", room)
    table, expected = store[PAIRS], dict.fromkeys(
        [*range(-5000, 5000), *BIGINT_BOUNDS], "loaded"
    )
    table.replace(pairs(spark, expected, "loaded"))
    merge_batches = {
        "first": [*range(-6000, 6000, 3), BIGINT_BOUNDS[0], None],
        "gone": [*range(-6000, 6000, 31), *BIGINT_BOUNDS],
        "last": [*range(-6000, 6000, 62), BIGINT_BOUNDS[0], None],
    }
    for value, keys in merge_batches.items():
        table.merge(pairs(spark, keys, value), delete_where="value = 'gone'")
        expected |= dict.fromkeys(keys, value)
    table.append(pairs(spark, [9000, 9000], "twice"))
    expected[9000] = "twice"
    assert_rows(table.read(), [pair for pair in expected.items() if pair[1] != "gone"])
    shuffled_rows = sum(
        row_count for _, row_count in collect_shuffle_stats(spark, table.read)
    )
    assert shuffled_rows < 2000 if room else shuffled_rows > 10_000


def test_semi_join_with_large_batch_avoids_full_shuffle(spark, at_scale):
    history_df = materialize(spark.range(20_000))
    batch_df = materialize(spark.range(-10, 30_000, 2))
    assert_rows(
        pruning.semi_join(history_df, batch_df, "id"),
        [(key,) for key in range(0, 20_000, 2)],
    )
    shuffle_stats = collect_shuffle_stats(
        spark, lambda: pruning.semi_join(history_df, batch_df, "id")
    )
    assert sum(row_count for _, row_count in shuffle_stats) < 1000


def test_candidate_filter_keeps_all_outliers_and_prunes_most_other_rows(
    spark, at_scale
):
    owner_sql = f"case id % 200 when 0 then {BIGINT_BOUNDS[0]}L when 1 then {BIGINT_BOUNDS[1]}L else id % 200 - 50 end"
    baseline_sql = "(500 + 10 * (id % 200)) * if(id % 200 = 7, -1, 1)"
    volume_sql = f"{baseline_sql} * case id % 23 when 0 then 3 when 1 then 0 else 1 end + id % 13"
    input_df = spark.range(8000).selectExpr(
        "id", f"{owner_sql} as owner", f"{volume_sql} as hundredths"
    )
    unfiltered_df = zscore.add_group_baseline(input_df, ["owner"])
    candidates_df = zscore.add_group_baseline(input_df, ["owner"], only_suspects=True)
    outliers = collect_rows(unfiltered_df.filter(zscore.is_outlier()).select("id"))
    assert_rows(candidates_df.filter(zscore.is_outlier()).select("id"), outliers)
    assert 300 < len(outliers) <= candidates_df.count() < 2000
