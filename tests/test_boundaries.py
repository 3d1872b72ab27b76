"""Hand-worked boundary cases of finance, sales, access and calendar jobs (all values are made up for the test)."""

import datetime as dt

from freightlens.plans import measures as m
from freightlens.plans import orders as o
from freightlens.plans import receivables as r
from freightlens.plans import sales as s
from tests.rows import d, dec, table


def by(df, key):
    return {x[key]: x for x in df.collect()}


def test_po_balance_examples(spark):
    lines = table(spark, "po_lines", [{"line_id": i, "qty_ordered": dec("100"), "uom": "EA"} for i in (1, 2, 3, 4)])
    links = table(spark, "po_links", [
        {"line_id": 2, "fo_id": 1, "company_id": 1, "quantity": dec("40")},
        {"line_id": 2, "fo_id": 2, "company_id": 1, "quantity": dec("30")},
        {"line_id": 3, "fo_id": 1, "company_id": 1, "quantity": dec("100")},
        {"line_id": 4, "fo_id": 1, "company_id": 1, "quantity": dec("110")},
    ])
    got = {k: v["balance"] for k, v in by(o.po_balance(lines, links), "line_id").items()}
    assert got == {1: dec("100"), 2: dec("30"), 3: dec("0"), 4: dec("-10")}


def test_aging_bucket_examples(spark):
    as_of = dt.date(2025, 12, 31)
    rows = [{"record_id": i, "side": "customer", "type": "Customer", "invoice": f"I{i}", "voucher_date": as_of,
             "due": None if past is None else as_of - dt.timedelta(days=past)}
            for i, past in enumerate([-1, 0, 30, 360, 361, None])]
    got = by(r.aging_buckets(table(spark, "ledger_entries", rows), as_of=as_of), "record_id")
    assert [got[i]["due_bucket"] for i in range(6)] == ["Not reached", "0-00", "1-30", "181-360", "over 360", "over 360"]
    assert [got[i]["tolerance_days"] for i in range(6)] == [31, 0, 30, 31, 31, 31]


def test_link_payments_named_both_ways_is_one_link(spark):
    ledger = table(spark, "ledger_entries", [
        {"record_id": 1, "side": "customer", "company": "C", "account": "A", "type": "Customer", "invoice": "INV1",
         "voucher": "V1", "last_settlement_voucher": "P1"},
        {"record_id": 2, "side": "customer", "company": "C", "account": "A", "type": "Payment", "voucher": "P1",
         "last_settlement_voucher": "V1"},
        # same voucher text on another account: never linked
        {"record_id": 3, "side": "customer", "company": "C", "account": "B", "type": "Payment", "voucher": "P1",
         "last_settlement_voucher": "V1"},
    ])
    pairs = r.link_payments(ledger).collect()
    assert [(x["invoice_record_id"], x["payment_record_id"]) for x in pairs] == [(1, 2)]


def test_dormancy_trigger_counts_completed_months(spark):
    shipments = table(spark, "shipments", [
        {"shipment_id": 1, "client_id": 7, "account_manager": "M", "operational_date": d("2024-06-30")},
        {"shipment_id": 2, "client_id": 7, "account_manager": "M", "operational_date": d("2025-02-28")},
        {"shipment_id": 3, "client_id": 8, "account_manager": None, "operational_date": d("2024-06-30")},
        {"shipment_id": 4, "client_id": 8, "account_manager": None, "operational_date": d("2025-03-01")},
        {"shipment_id": 5, "client_id": 8, "account_manager": None, "operational_date": d("2025-03-01")},
    ])
    got = by(s.client_dormancy(shipments), "shipment_id")
    assert got[2]["trigger"] is False and got[2]["previous"] == d("2024-06-30")
    # a null manager is a value of its own; same-day rows are not earlier than each other
    assert got[4]["trigger"] is True and got[5]["previous"] == d("2024-06-30")
    assert got[1]["previous"] is None and got[1]["first_shipment"] == d("2024-06-30")


def test_lifecycle_ages_without_trigger(spark):
    as_of = dt.date(2025, 12, 31)
    firsts = {1: "2024-12-31", 2: "2024-11-30", 3: "2022-12-31", 4: "2022-11-30"}  # ages 12, 13, 36, 37
    shipments = table(spark, "shipments", [
        {"shipment_id": k, "client_id": k, "account_manager": "M", "operational_date": d(v)} for k, v in firsts.items()])
    got = by(s.client_lifecycle(shipments, as_of), "shipment_id")
    assert [got[k]["age"] for k in (1, 2, 3, 4)] == [12, 13, 36, 37]
    assert [got[k]["lifecycle"] for k in (1, 2, 3, 4)] == ["NEW", "MATURE 12-36", "NA", "MATURE 36+"]


def test_manager_change_at_noon(spark):
    shipments = table(spark, "shipments", [{"shipment_id": 1, "job_no": "J1", "client_id": 5, "account_manager": "OLD"}])
    changes = table(spark, "manager_changes", [
        {"change_id": 1, "client_id": 5, "new_manager": "PREVIOUS", "changed_at": dt.datetime(2025, 1, 1)},
        {"change_id": 2, "client_id": 5, "new_manager": "NEW", "changed_at": dt.datetime(2025, 3, 10, 12, 0)},
    ])
    journal = table(spark, "journal", [
        {"record_id": 1, "job_no": "J1", "accounting_date": d("2025-03-10")},
        {"record_id": 2, "job_no": "J1", "accounting_date": d("2025-03-11")},
        {"record_id": 3, "job_no": "J1", "accounting_date": d("2024-12-31")},  # before any change
        {"record_id": 4, "job_no": "J9", "accounting_date": d("2025-03-11")},  # no shipment: left out
    ])
    got = by(s.manager_at_posting(journal, shipments, changes), "record_id")
    assert (got[1]["manager"], got[2]["manager"], got[3]["manager"]) == ("PREVIOUS", "NEW", "OLD")
    assert 4 not in got


def test_commission_settled_within_sixty_days(spark):
    invoices = table(spark, "invoices", [
        {"invoice_id": 1, "serial_no": "S1", "account": "CUST01", "due_date": "2025-01-01", "total": dec("100"),
         "voided": False},
        {"invoice_id": 2, "serial_no": "S2", "account": "GAE1", "due_date": "2025-01-01", "total": dec("100"),
         "voided": True},
    ])
    ledger = table(spark, "ledger_entries", [
        {"record_id": 1, "type": "Settlement", "invoice": "S1", "amount": dec("-100"),
         "last_settlement": d("2025-03-02")},  # 60 days after due
        {"record_id": 2, "type": "Settlement", "invoice": "S2", "amount": dec("-100"),
         "last_settlement": d("2025-03-03")},  # 61 days after due
    ])
    got = by(s.commission_invoices(invoices, ledger, slim=True), "invoice_id")
    assert got[1]["fully_settled"] and got[1]["settled_within_60"] and got[1]["paid_within_60"]
    assert got[2]["fully_settled"] and not got[2]["settled_within_60"] and not got[2]["paid_within_60"]
    assert (got[1]["intercompany"], got[2]["intercompany"], got[2]["void"]) == (False, True, True)


def test_tenant_token_matches_whole_ids_only(spark):
    tracker = table(spark, "tracker", [{"shipment_id": i, "client_id": c} for i, c in enumerate([1, 12, 123, 112, 12])])
    kept = sorted(x["client_id"] for x in m.tenant_filter(tracker, "|12|").collect())
    assert kept == [12, 12]
    assert m.tenant_filter(tracker, "| 1 |x|123|").collect()[0]["client_id"] == 123
    assert m.tenant_filter(tracker, "").count() == 0 and m.tenant_filter(tracker, None).count() == 0


def test_calendar_week_numbers_follow_its_start(spark):
    tracker = table(spark, "tracker", [{"shipment_id": 1, "eta": d("2025-05-02")}])
    from_january = by(m.calendar(tracker, start="2025-01-01", week_start=3), "date")
    assert [from_january[d(x)]["week_no"] for x in ("2025-01-01", "2025-01-02", "2025-05-01")] == [1, 2, 19]
    from_may = by(m.calendar(tracker, start="2025-05-01", week_start=3), "date")
    assert from_may[d("2025-05-01")]["week_no"] == 1


def test_health_bands(spark):
    gaps = {15: "Healthy", 16: "Minor", 31: "Moderate", 46: "Major", 61: "Severe"}
    rows = spark.createDataFrame([(g,) for g in gaps], "gap int")
    got = {x["gap"]: x["band"] for x in rows.select("gap", o.health_band(rows["gap"]).alias("band")).collect()}
    assert got == gaps


def test_delivery_exception_examples(spark):
    as_of = dt.date(2025, 12, 31)
    rows = spark.createDataFrame([(i, as_of + dt.timedelta(days=40 + g), as_of + dt.timedelta(days=40), None)
                                  for i, g in enumerate([0, 3, 4])]
                                 + [(9, as_of, as_of, as_of)],
                                 "i int, current_edd date, need_by date, delivery date")
    got = {x["i"]: x["c"] for x in rows.select("i", o.delivery_exception(as_of).alias("c")).collect()}
    assert got == {0: "green", 1: "yellow", 2: "red", 9: "dark green"}
