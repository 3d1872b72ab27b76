"""PO line jobs on hand-built lines and links (all values are made up for the test)."""

from freightlens.operators.relational import position_in_group
from freightlens.plans import orders as o
from tests.rows import d, dec, doc, table


def test_open_line_status_and_numbers(spark):
    lines = table(spark, "po_lines", [
        {"line_id": 5, "po_no": "P1", "qty_ordered": dec("10"), "status": "Open", "need_by": d("2025-12-01")},
        {"line_id": 3, "po_no": "P1", "qty_ordered": dec("10"), "status": "Open", "need_by": d("2026-02-15")},
        {"line_id": 9, "po_no": "P1 ", "qty_ordered": dec("10"), "status": "Open", "need_by": d("2026-06-01")},
        {"line_id": 4, "po_no": None, "qty_ordered": dec("10"), "status": "Cancelled by buyer", "need_by": d("2025-01-01")},
        {"line_id": 6, "po_no": None, "qty_ordered": dec("10"), "status": "cancelled", "need_by": None},
        {"line_id": 7, "po_no": "P2", "qty_ordered": dec("2"), "status": None, "need_by": d("2025-01-01")},
    ])
    links = table(spark, "po_links", [
        {"line_id": 5, "fo_id": 1, "company_id": 1, "quantity": dec("4")},
        {"line_id": 5, "fo_id": 1, "company_id": 1, "quantity": dec("4")},  # exact duplicate counts once
        {"line_id": 7, "fo_id": 2, "company_id": 1, "quantity": dec("3")},  # over-shipped
    ])
    r = {x["line_id"]: x for x in o.po_open_lines(lines, links, as_of="2025-12-31").collect()}
    assert (r[3]["line_no"], r[5]["line_no"], r[9]["line_no"], r[4]["line_no"], r[6]["line_no"]) == (1, 2, 1, 1, 2)
    assert r[5]["qty_shipped"] == dec("4") and r[5]["line_status"] == "Due"
    assert r[3]["line_status"] == "Pending" and r[9]["line_status"] == "Not Due"
    assert r[4]["line_status"] == "Due" and r[6]["line_status"] == "Cancelled"
    assert r[7]["balance"] == dec("-1") and r[7]["line_status"] is None


def test_position_in_group_matches_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("line_id"),
                                     F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(
                                         (F.col("id") % 5).cast("string")).alias("po_no"))
    fast = position_in_group(df, ["po_no"], "line_id", "n", bucket_bits=4)
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("po_no").orderBy("line_id")))
    assert sorted(fast.collect()) == sorted(plain.collect())


def test_lead_times_and_scores(spark):
    lines = table(spark, "po_lines", [{"line_id": 1, "po_no": "P", "requisition_approved": d("2025-01-01"),
                                       "po_approved": d("2025-01-07")}])
    links = table(spark, "po_links", [{"line_id": 1, "fo_id": 10, "company_id": 1, "quantity": dec("1")}])
    fos = table(spark, "freight_orders", [{"fo_id": 10, "payload": doc(
        date_templates=[{"name": "Cargo Ready Date Estimated", "value": "2025-01-20"}],
        loading_date="2025-01-30", arrival_date="2025-02-20", delivery_date="2025-02-25")}])
    lt = o.lead_times(lines, links, fos).collect()[0]
    assert (lt["placement"], lt["production"], lt["booking"], lt["transit"], lt["customs"], lt["end_to_end"]) == (
        6, 13, 10, 21, 5, 55)
    sc = o.performance_scores(lines, links, fos).collect()[0]
    assert abs(sc["placement_score"] - (1 - 6 / 5)) < 1e-12
    assert abs(sc["booking_score"] - (1 - 10 / 7)) < 1e-12
    assert abs(sc["customs_score"] - (1 - 5 / 3)) < 1e-12


def test_exception_rollup_rules(spark):
    lines = table(spark, "po_lines", [
        {"line_id": 1, "qty_ordered": dec("5"), "need_by": d("2025-01-10")},
        {"line_id": 2, "qty_ordered": dec("5"), "need_by": d("2025-01-10")},
        {"line_id": 3, "qty_ordered": dec("5"), "need_by": d("2025-01-10")},
        {"line_id": 4, "qty_ordered": dec("5"), "need_by": d("2025-01-10")},
    ])
    links = table(spark, "po_links", [
        {"line_id": 1, "fo_id": 10, "company_id": 1, "quantity": dec("5")},
        {"line_id": 2, "fo_id": 10, "company_id": 1, "quantity": dec("2")},
        {"line_id": 4, "fo_id": 10, "company_id": 1, "quantity": dec("6")},
    ])
    done = doc(ptd="2025-01-01", pta="2025-01-05", loading_date="2025-01-02", arrival_date="2025-01-05",
               delivery_date="2025-01-06", custom_dates=[{"name": "Cargo Ready Date Actual", "value": "2024-12-30"}])
    fos = table(spark, "freight_orders", [{"fo_id": 10, "job_no": "J", "payload": done}])
    r = {x["line_id"]: x["colour"] for x in o.exception_rollup(lines, links, fos, as_of="2025-12-31").collect()}
    assert r == {1: "dark green", 2: "yellow", 3: "red", 4: None}


def test_collapse_prefers_dated_line(spark):
    lines = table(spark, "po_lines", [{"line_id": 1, "po_no": "B", "item_code": "X", "need_by": None},
                                      {"line_id": 2, "po_no": "A", "item_code": "Y", "need_by": d("2025-05-01")}])
    links = table(spark, "po_links", [{"line_id": 1, "fo_id": 10, "company_id": 1, "quantity": dec("1")},
                                      {"line_id": 2, "fo_id": 10, "company_id": 1, "quantity": dec("2")},
                                      {"line_id": 2, "fo_id": 10, "company_id": 1, "quantity": dec("2")}])
    fos = table(spark, "freight_orders", [{"fo_id": 10}])
    r = o.collapse_to_freight_order(lines, links, fos).collect()[0]
    assert (r["primary_line_id"], r["other_po_nos"], r["line_count"], r["total_shipped"]) == (2, "B", 2, dec("3"))
    q = o.quantity_label(lines, links).collect()[0]
    assert q["label"] == "A - Y - 2, B - X - 1"


def test_day_target_masters_never_multiply_pairs(spark):
    lines = table(spark, "po_lines", [{"line_id": 1, "supplier_id": "S1", "status": "Open"},
                                      {"line_id": 2, "supplier_id": "S2", "status": "Cancelled"}])
    links = table(spark, "po_links", [{"line_id": 1, "fo_id": 9, "company_id": 1, "quantity": dec("1")},
                                      {"line_id": 2, "fo_id": 9, "company_id": 1, "quantity": dec("1")}])
    fos = table(spark, "freight_orders", [{"fo_id": 9, "origin_country": "CN",
                                           "payload": doc(delivery_date="2025-03-01")}])
    # the supplier and the country are each listed twice; the larger target wins
    suppliers = spark.createDataFrame([("S1", 10), ("S1", 12), ("S2", 5)], "supplier_id string, days int")
    countries = spark.createDataFrame([("CN", 30), ("CN", 20)], "country string, days int")
    r = {x["line_id"]: x for x in o.committed_lead_time(lines, links, fos, suppliers, countries).collect()}
    assert len(r) == 2
    assert (r[1]["supplier_days"], r[1]["country_days"], r[1]["committed_lead_time"]) == (12, 30, 57)
    assert r[2]["committed_lead_time"] == 0  # cancelled lines get no commitment


def test_null_keys_spread_but_never_match(spark):
    from pyspark.sql import functions as F

    from freightlens.operators.relational import left_join_spreading_nulls

    fact = spark.createDataFrame([(i, None if i % 2 else i % 5) for i in range(40)], "row long, key long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(5)] + [(None, "null key")], "key long, value string")
    got = left_join_spreading_nulls(fact, dim, "key", ["row"])
    plain = fact.join(dim, "key", "left")
    assert sorted(map(tuple, got.select("row", "key", "value").collect())) == \
        sorted(map(tuple, plain.select("row", "key", "value").collect()))
    assert got.filter(F.col("key").isNull() & F.col("value").isNotNull()).count() == 0
