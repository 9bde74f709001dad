"""Check that rows are staged for ID assignment without a sort, even if only some need an ID."""

import pytest

from hydrostar.operators.keys import stage_for_numbering
from tests.compare import assert_gapless, assert_rows
from tests.conftest import settings
from tests.footprint import assert_unsorted, recorded_writes


@pytest.mark.parametrize("mode", ["FALLBACK", "NO_CODEGEN"])
def test_matching_rows_get_gapless_ids_without_sorting(spark, mode):
    df = spark.range(0, 1000, 1, 7)
    with settings(
        spark, {"spark.sql.codegen.factoryMode": mode}
    ), recorded_writes() as writes:
        staged = stage_for_numbering(df, where="nullif(id % 3, 2) = 0")
    (write,) = writes
    assert_unsorted(write)
    assert_gapless(staged.numbered("serial"), "serial")
    assert_rows(
        staged.numbered("serial").select("id"), [(key,) for key in range(0, 1000, 3)]
    )
    assert_rows(staged.others, [(key,) for key in range(1000) if key % 3])
