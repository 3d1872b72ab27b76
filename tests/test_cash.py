"""Receipts applied to invoices in turn, against a plain queue (all values are made up for the test)."""

import random
from decimal import Decimal

import pytest

from freightlens.plans import cash
from tests.rows import d, dec, table


def entry(record_id, kind, amount, settled="0", day=None, **more):
    return {"record_id": record_id, "side": "customer", "company": "C", "account": "A", "currency": "USD", "type": kind, "invoice": "I" if kind != "Payment" else None,
            "amount": dec(amount), "settled": dec(settled), "due": day and d(day), "voucher_date": day and d(day), **more}


def applied(spark, rows, **options):
    found = cash.apply_receipts(table(spark, "ledger_entries", rows), **options).collect()
    assert len({tuple(r)[:2] for r in found}) == len(found)
    return {(r["invoice_record_id"], r["receipt_record_id"]): (r["applied"], r["still_open"]) for r in found}


def test_first_receipt_pays_first_invoice_and_the_rest_goes_on(spark):
    rows = [entry(1, "Customer", "100", "40", "2025-01-02"), entry(2, "Customer", "50", day="2025-01-01"), entry(3, "General journal", "10"),
            entry(4, "Payment", "-70", day="2025-03-01"), entry(5, "Payment", "-45", "-5", "2025-02-01"),
            entry(6, "Customer", "10", "10"), entry(7, "Payment", "5"), entry(8, "Payment", "-9", currency="EUR"), entry(9, "Customer", "9", side="vendor")]
    assert applied(spark, rows) == {(2, 5): (dec("40"), dec("10")), (2, 4): (dec("10"), dec("0")), (1, 4): (dec("60"), dec("0"))}


@pytest.mark.parametrize("id_range_bits", [24, 1])
def test_equals_a_plain_queue(spark, id_range_bits):
    draw = random.Random(4)
    rows = [entry(i, draw.choice(["Customer", "Payment"]), "0", day=draw.choice([None, "2025-01-01", "2025-01-02", "2025-02-01"]), account=draw.choice("AB"))
            for i in range(400)]
    for r in rows:
        r["amount"] = Decimal(draw.choice([1, 5, 700])) / 100 * (-1 if r["type"] == "Payment" else 1)
    expected = {}
    for account in "AB":
        order = lambda r: (r["due"] is None, r["due"] or 0, r["record_id"])
        invoices, receipts = ([[r["record_id"], abs(r["amount"])] for r in sorted((r for r in rows if r["account"] == account and (r["type"] == "Payment") == paid), key=order)]
                              for paid in (False, True))
        while invoices and receipts:
            paid = min(invoices[0][1], receipts[0][1])
            expected[invoices[0][0], receipts[0][0]] = (paid, invoices[0][1] - paid)
            for queue in (invoices, receipts):
                queue[0][1] -= paid
                if not queue[0][1]:
                    queue.pop(0)
    assert applied(spark, rows, id_range_bits=id_range_bits) == expected
