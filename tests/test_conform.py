"""Conforming an extract to a declared schema (all values are made up for the test)."""

import datetime as dt
from decimal import Decimal

from freightlens.sources.tables import conform


def test_retype_drop_and_fill(spark):
    raw = spark.createDataFrame([("1", "12.5", "2025-01-02", None, "x"), ("two", "n/a", "31/12/2025", "S9", "y")],
                                "id string, weight string, day string, sku string, helper string")
    out = conform(raw, "id bigint, weight decimal(18,4), day date, sku string, missing int",
                  fills={"sku": "NA"}, drops=("helper",))
    assert out.columns == ["id", "weight", "day", "sku", "missing"]
    rows = out.collect()
    assert tuple(rows[0]) == (1, Decimal("12.5000"), dt.date(2025, 1, 2), "NA", None)
    # values that do not convert become null instead of failing
    assert tuple(rows[1]) == (None, None, None, "S9", None)
