"""Invariants and plan properties of the main jobs on the sf0.01 tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from freightlens import jobs
from tests.conftest import data_dir

BASE = "sf0.01"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shipped_plus_balance_is_ordered(spark):
    bal = jobs.po_balance(spark, data_dir(BASE))
    bad = bal.filter((F.col("shipped") + F.col("balance")) != F.col("qty_ordered")).count()
    assert bad == 0
    inner_bad = bal.filter((F.col("inner_shipped") + F.col("inner_balance")) != F.col("inner_ordered")).count()
    assert inner_bad == 0


@pytest.mark.parametrize("name,key", [
    ("po_view", ["row_id"]),
    ("freight_order_view", ["block", "fo_id", "line_id"]),
    ("container_view", ["shipment_id", "equipment_no"]),
    ("sku_view", ["row_id"]),
    ("invoice_payments", ["invoice_record_id"]),
])
def test_declared_grain_is_unique(spark, name, key):
    df = getattr(jobs, name)(spark, data_dir(BASE))
    dupes = df.groupBy(*[F.col(k) for k in key]).count().filter(F.col("count") > 1).count()
    assert dupes == 0


def test_po_view_has_one_master_row_per_line(spark):
    view = jobs.po_view(spark, data_dir(BASE))
    lines = spark.read.parquet(f"{data_dir(BASE)}/po_lines.parquet").count()
    assert view.filter(F.col("block") == "master").count() == lines


@pytest.mark.parametrize("name", ["po_view", "receivables_view", "gp_contribution", "tracker_view"])
def test_result_does_not_depend_on_partitioning(spark, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = Counter(tuple(r) for r in getattr(jobs, name)(spark, data_dir(BASE)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = Counter(tuple(r) for r in getattr(jobs, name)(spark, data_dir(BASE)).collect())
        assert few == many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", ["po_view", "freight_order_view", "tracker_view", "sku_view", "receivables_view",
                                  "gp_contribution", "unbooked_receipts", "client_lifecycle"])
def test_plan_has_no_python_and_no_cartesian_product(spark, name):
    df = getattr(jobs, name)(spark, data_dir(BASE))
    df.write.format("noop").mode("overwrite").save()
    plan = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
