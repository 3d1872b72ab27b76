"""A dimension is broadcast by the size of its rows, not by their number."""

import pytest

from freightlens.operators.relational import broadcast_if_bounded


@pytest.mark.parametrize("rows, hinted", [
    ([("a",)] * 50, True),
    ([("a" * 5000,)], False),
    ([(None,)], True),
    ([], True),
])
def test_wide_rows_count_for_more(spark, rows, hinted):
    held = broadcast_if_bounded(spark.createDataFrame(rows, "name string"), max_bytes=1000)
    assert ("Hint broadcast" in held._jdf.queryExecution().logical().toString()) == hinted
    assert [tuple(r) for r in held.collect()] == rows
