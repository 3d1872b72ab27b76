"""Calendar, report helpers and entitlements on hand-built rows (all values are made up for the test)."""

from freightlens.plans import access as ac
from freightlens.plans import measures as m
from tests.rows import d, table


def test_calendar_weeks_clamp_to_the_year(spark):
    tracker = table(spark, "tracker", [{"shipment_id": 1, "eta": d("2024-01-10"), "eta_feed": None},
                                       {"shipment_id": 2, "eta": d("2023-06-01"), "eta_feed": d("2023-12-28")}])
    # Thursday weeks (weekday 3); 2023-12-28 is a Thursday, 2024-01-01 a Monday.
    cal = {r["date"]: r for r in m.calendar(tracker, start="2023-12-25", week_start=3).collect()}
    assert min(cal) == d("2023-12-25") and max(cal) == d("2024-01-10")
    assert cal[d("2023-12-27")]["week_start"] == d("2023-12-21")
    assert cal[d("2023-12-28")]["week_start"] == d("2023-12-28")
    assert cal[d("2023-12-28")]["week_end"] == d("2023-12-31")  # clamped to the year
    assert cal[d("2024-01-02")]["week_start"] == d("2024-01-01")  # clamped to 1 January
    assert cal[d("2024-01-02")]["week_no"] == 1 and cal[d("2024-01-04")]["week_no"] == 2
    assert cal[d("2024-01-07")]["monday_week"] == 1 and cal[d("2024-01-08")]["monday_week"] == 2
    assert cal[d("2024-01-02")]["month_label"] == "JAN-2024" and cal[d("2024-01-02")]["month_key"] == 202401
    assert cal[d("2024-01-04")]["week_key"] == 202402


def test_first_non_blank_skips_empty_text(spark):
    tracker = table(spark, "tracker", [
        {"shipment_id": 1, "job_no": "J1", "house_no": "", "vessel": "B", "eta": d("2025-02-01")},
        {"shipment_id": 1, "job_no": "J1", "house_no": "H2", "vessel": "A", "eta": None},
        {"shipment_id": 2, "job_no": "J2", "house_no": None, "vessel": " ", "eta": None},
    ])
    r = {x["job_no"]: x for x in m.first_non_blank(tracker, ["job_no"], ["house_no", "vessel", "eta"]).collect()}
    assert (r["J1"]["house_no"], r["J1"]["vessel"], r["J1"]["eta"]) == ("H2", "A", d("2025-02-01"))
    assert r["J2"]["house_no"] is None and r["J2"]["vessel"] == " " and r["J2"]["eta"] is None


def test_propagate_filter_never_multiplies(spark):
    parent = spark.createDataFrame([("J1", 1), ("J1", 1), ("J2", 2)], "job_no string, client_id long")
    child = spark.createDataFrame([("J1", 1, "a"), ("J1", 1, "b"), ("J3", 3, "c")],
                                  "job_no string, client_id long, sku string")
    got = sorted(r["sku"] for r in m.propagate_filter(parent, child, ["job_no", "client_id"]).collect())
    assert got == ["a", "b"]


def test_sku_parent_attributes_blank_container_for_air(spark):
    tracker = table(spark, "tracker", [
        {"shipment_id": 1, "job_no": "J1", "client_id": 1, "container_no": "C1", "house_no": "H1",
         "service": "AIR_IMPORT"},
        {"shipment_id": 1, "job_no": "J1", "client_id": 1, "container_no": "C1", "house_no": "H9",
         "service": "AIR_IMPORT"},
        {"shipment_id": 2, "job_no": "J2", "client_id": 1, "container_no": None, "house_no": "H2",
         "service": "SEA_IMPORT"},
    ])
    skus = spark.createDataFrame([("J1", 1, "C1", "S1"), ("J2", 1, None, "S2"), ("J3", 1, "C3", "S3")],
                                 "job_no string, client_id long, container_no string, sku string")
    r = {x["sku"]: x for x in m.sku_parent_attributes(skus, tracker).collect()}
    assert len(r) == 3
    assert (r["S1"]["container_no"], r["S1"]["house_no"], r["S1"]["mode"]) == ("", "H9", "AIR")
    assert (r["S2"]["container_no"], r["S2"]["house_no"]) == (None, "H2")
    assert r["S3"]["house_no"] is None and r["S3"]["container_no"] == "C3"


def test_entitlements(spark):
    # addresses and grants are made up for the test
    catalog = spark.createDataFrame([(1, "OCEAN"), (2, "AIR"), (2, "AIR")], "category_id long, name string")
    roles = spark.createDataFrame([("a@x.test", [1, 3]), ("b@x.test", [])], "email string, category_ids array<long>")
    everyone = spark.createDataFrame([("g@x.test",), ("g@x.test",)], "email string")
    cats = {(r["email"], r["category"]) for r in ac.category_entitlements(roles, catalog, everyone).collect()}
    assert cats == {("a@x.test", "OCEAN"), ("g@x.test", "OCEAN"), ("g@x.test", "AIR")}

    users = spark.createDataFrame([("g@x.test", None, True, True), ("u@x.test", "DXB", True, False),
                                   ("off@x.test", "AUH", False, False), ("e@x.test", "", True, False)],
                                  "email string, office string, active boolean, is_global boolean")
    offices = spark.createDataFrame([("DXB",), ("AUH",), ("DXB",)], "office string")
    seen = {(r["email"], r["office"]) for r in ac.portal_entitlements(users, offices).collect()}
    assert seen == {("g@x.test", "DXB"), ("g@x.test", "AUH"), ("u@x.test", "DXB")}

    roster = spark.createDataFrame([("ANN_LEE", 1), ("BOB_RAY", 2)], "normalized string, seller_no int")
    # doubled spaces are deleted by the roster rule, so "Bob  Ray" becomes BOBRAY and matches no seller
    people = spark.createDataFrame([("ann@x.test", " Ann Lee "), ("bob@x.test", "Bob  Ray"), ("zed@x.test", "Zed")],
                                   "email string, name string")
    sales = {(r["email"], r["seller_no"]) for r in ac.sales_entitlements(roster, people, everyone).collect()}
    assert sales == {("ann@x.test", 1), ("g@x.test", 1), ("g@x.test", 2)}
