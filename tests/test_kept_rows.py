"""Rows that headline reports must not lose or attach to the wrong source (all values are made up for the test)."""

from freightlens.plans import measures, receivables, sales
from tests.rows import d, dec, doc, table


def test_invoices_of_offices_with_long_numbers_keep_their_shipments(spark):
    ledger = table(spark, "ledger_entries", [dict(
        record_id=1, side="customer", company="C001", account="C0000001", name="n", type="Customer", invoice="INV-DXB-1234567",
        voucher="V1", posted=d("2025-01-01"), voucher_date=d("2025-01-01"), due=d("2025-02-01"), currency="USD", amount=dec("10"),
        settled=dec("0"), amount_reporting=dec("10"), settled_reporting=dec("0"))])
    shipments = table(spark, "shipments", [dict(shipment_id=7, job_no="DXB-7", client="c", client_id=1, invoice_serials="INV-DXB-1234567")])
    row = receivables.receivables_view(ledger, table(spark, "invoices", []), shipments).filter("block = 'INVOICE'").first()
    assert row["shipments"] == 1 and row["jobs"] == "DXB-7"


def test_ledger_entry_with_a_seller_but_no_shipment_counts(spark):
    journal = table(spark, "journal", [dict(
        record_id=1, voucher="V", entity="E", main_account=410000, accounting_date=d("2025-01-05"), job_no=None, currency="USD",
        amount=dec("5"), accounting_currency="USD", amount_accounting=dec("5"), amount_reporting=dec("5"), seller="Ann Example")])
    found = sales.gp_contribution(journal, table(spark, "shipments", []), table(spark, "manager_changes", []), table(spark, "fx_rates", [])).collect()
    assert [(r["record_id"], r["seller"], r["shipment_id"], r["lifecycle"]) for r in found] == [(1, "Ann Example", None, "NA")]


def test_item_without_a_container_follows_its_parent(spark):
    parent = spark.createDataFrame([("J1", None), ("J2", "X")], "job_no string, container_no string")
    child = spark.createDataFrame([("J1", None, 1), ("J2", "X", 2), ("J2", None, 3)], "job_no string, container_no string, item int")
    assert {r["item"] for r in measures.propagate_filter(parent, child, ["job_no", "container_no"]).collect()} == {1, 2}
