"""Aging summary on hand-built receivable rows (all values are made up for the test)."""

from decimal import Decimal

from freightlens.plans import receivables as r

COLS = ("company string, account string, due_bucket string, reporting_total decimal(18,4), "
        "settled_reporting decimal(18,4), bad_debt boolean")


def test_open_amounts_and_overdue_share(spark):
    view = spark.createDataFrame([
        ("C1", "A1", "Not reached", Decimal("100"), Decimal("0"), False),
        ("C1", "A1", "1-30", Decimal("50"), Decimal("20"), False),
        ("C1", "A1", "1-30", Decimal("10"), None, False),
        ("C1", "A1", None, Decimal("-30"), Decimal("0"), False),  # an advance: no due date
        ("C1", "A1", "over 360", Decimal("40"), Decimal("0"), True),
        ("C2", "A1", "Not reached", Decimal("5"), Decimal("5"), False),  # same account, other company
    ], COLS)
    got = {(x["company"], x["due_bucket"]): x for x in r.aging_summary(view).collect()}
    assert got[("C1", "1-30")]["rows"] == 2 and got[("C1", "1-30")]["open_reporting"] == Decimal("40.0000")
    assert got[("C1", "No due date")]["open_reporting"] == Decimal("-30.0000")
    assert got[("C1", "over 360")]["bad_debt_rows"] == 1
    one = got[("C1", "Not reached")]
    assert one["account_open"] == Decimal("150.0000") and one["account_overdue"] == Decimal("80.0000")
    assert one["overdue_share"] == round(80 / 150, 6)
    # nothing open: the share is undefined
    assert got[("C2", "Not reached")]["overdue_share"] is None
