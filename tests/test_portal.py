"""Order documents, the SLA worklist, broken references and the packing-list export on hand-made rows (all values are made up)."""

import json

from freightlens.plans import exports, portal, references, sales
from freightlens.sources.tables import SCHEMAS
from tests.rows import d, dec, doc, table


def test_order_documents_nest_lines_and_freight_orders_in_order(spark):
    lines = table(spark, "po_lines", [{"line_id": i, "po_no": po, "item_code": f"I{i}", "qty_ordered": dec("10")} for i, po in ((5, "P"), (3, "P"), (4, "p"))])
    link = lambda line, fo, n: {"line_id": line, "fo_id": fo, "quantity": dec(n)}
    links = table(spark, "po_links", [link(5, 9, "4"), link(5, 9, "4"), link(5, 9, "3"), link(5, 8, "3"), link(5, 77, "0"), link(4, 8, "2")])
    fos = table(spark, "freight_orders", [{"fo_id": 8}, {"fo_id": 9, "job_no": "J", "payload": doc(arrival_date="2025-01-01", delivery_date="2025-01-02")}])
    rows = {r["po_no"]: r.asDict(recursive=True) for r in portal.order_documents(lines, links, fos).collect()}
    assert set(rows) == {"P", "p"}
    order = rows["P"]
    assert (order["line_count"], order["open_lines"]) == (2, 1)
    assert [(x["line_id"], x["line_no"], x["item_code"], x["balance"]) for x in order["lines"]] == [(3, 1, "I3", dec("10")), (5, 2, "I5", dec("0"))]
    assert order["lines"][0]["freight_orders"] == []
    assert order["lines"][1]["freight_orders"] == [{"fo_id": 8, "quantity": dec("3"), "status": "Pending Quotation"}, {"fo_id": 9, "quantity": dec("7"), "status": "Delivered"}]


def test_worklist_uses_the_limits_of_the_ordering_company(spark):
    lines = table(spark, "po_lines", [{"line_id": 1, "company_id": 10, "po_no": "P"}, {"line_id": 2, "company_id": 20, "po_no": "Q"}])
    links = table(spark, "po_links", [{"line_id": line, "fo_id": fo, "quantity": dec("1")} for line in (1, 2) for fo in (7, 8)])
    ready = [{"name": "Cargo Ready Date Actual", "value": "2026-01-01"}]
    payload = doc(service="Sea_IMPORT", custom_dates=ready, etd="2026-01-09")
    fos = table(spark, "freight_orders", [{"fo_id": 7, "payload": payload}, {"fo_id": 8, "payload": payload, "deleted_at": None, "job_no": "J"}])
    rule = lambda n, company, severity, lo, hi: {"rule_id": n, "company_id": company, "exception": "Booking Performance", "severity": severity,
                                                 "min_days": lo, "max_days": hi, "active": "Yes"}
    rules = table(spark, "sla_rules", [rule(1, 10, "Green", 0, 3), rule(2, 10, "Red", 7, None), rule(3, 20, "Green", 0, 8), rule(4, 20, "Red", 1, None)])
    rows = sorted(tuple(r) for r in portal.sla_worklist(lines, links, fos, rules).collect())
    assert rows == [(1, 7, "booking", 10, "P", "red", 8), (1, 8, "booking", 10, "P", "red", 8)]


def test_broken_references_count_rows_and_ignore_blanks(spark):
    tables = {name: table(spark, name, []) for name in SCHEMAS}
    tables["shipments"] = table(spark, "shipments", [{"shipment_id": 1, "job_no": "J", "invoice_serials": "A, B, B / C"}, {"shipment_id": 2, "invoice_serials": "B"}])
    tables["invoices"] = table(spark, "invoices", [{"invoice_id": 1, "serial_no": "A", "voided": True}, {"invoice_id": 2}])
    tables["journal"] = table(spark, "journal", [{"record_id": i, "job_no": j} for i, j in enumerate(["J", "j", "j", "", None])])
    tables["ledger_entries"] = table(spark, "ledger_entries", [{"record_id": i, "side": s, "invoice": v} for i, (s, v) in enumerate(
        [("customer", "Z"), ("customer", "Z-CN-1"), ("vendor", "Y"), ("customer", "A")])])
    assert {tuple(r) for r in references.broken_references(tables).collect()} == {
        ("shipments.invoice_serials", "B", 2), ("journal.job_no", "j", 2), ("ledger_entries.invoice", "Z", 1)}


def test_export_numbers_distinct_items_in_order(spark, tmp_path):
    items = lambda *skus: json.dumps([{"packing_list": [{"sku": s, "quantity": 1} for s in skus]}])
    rows = [{"shipment_id": 1, "job_no": job, "client_id": 1, "office": "DXB", "packing_lists": lists}
            for job, lists in [("b", items("2", "", None)), ("b", items("2")), (None, items("1")), ("É", items("1")), ("a", None), ("B", items("9", "10"))]]
    found = exports.sku_export(spark, table(spark, "tracker", rows * 2).repartition(7), str(tmp_path)).orderBy("position").collect()
    assert [(r["job_no"], r["sku"]) for r in found] == [("B", "10"), ("B", "9"), ("b", ""), ("b", "2"), ("b", None), ("É", "1"), (None, "1")]
    assert [(r["position"], r["total"], r["status"]) for r in found] == [(i, 7, "NA") for i in range(1, 8)]
    assert exports.sku_export(spark, table(spark, "tracker", []), str(tmp_path)).count() == 0


def test_a_change_to_no_manager_is_in_force(spark):
    journal = table(spark, "journal", [{"record_id": i, "job_no": "J", "accounting_date": d(day)} for i, day in enumerate(["2025-01-01", "2025-01-02", "2025-03-01"])])
    shipments = table(spark, "shipments", [{"shipment_id": 1, "job_no": "J", "client_id": 5, "account_manager": "own"}])
    changes = spark.createDataFrame([(1, 5, None, "2025-01-01 12:00"), (2, 5, "new", "2025-02-01 00:00")], "change_id long, client_id long, new_manager string, at string")
    changes = changes.selectExpr("change_id", "client_id", "new_manager", "cast(at as timestamp_ntz) changed_at")
    assert [r["manager"] for r in sales.manager_at_posting(journal, shipments, changes).orderBy("record_id").collect()] == ["own", None, "new"]
