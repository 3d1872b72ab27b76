"""Receivables: who owes what, for how long, and which cash is unapplied.

Input is the customer ledger (``ledger_entries`` with ``side = 'customer'``).
An *invoice row* is a ``Customer`` or ``General journal`` row with an invoice
number; an *account* is (company, account).

Scale notes: one account may hold a tenth of all rows, so per-account facts
are aggregates (map-side combined) joined back on the account key, never a
window over the account. Credit notes and revaluations are summed to one row
per (company, account, settled voucher) before they meet the invoices, so no
join can multiply invoice rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.dates import as_date, days, guarded_date
from freightlens.operators.relational import union_all

DEC = "decimal(18,4)"
ACCOUNT = ["company", "account"]


def customer_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("side") == "customer")


def is_invoice_row() -> Column:
    return F.col("type").isin("Customer", "General journal") & F.col("invoice").isNotNull()


def invoice_rows(ledger: DataFrame) -> DataFrame:
    return customer_rows(ledger).filter(is_invoice_row())


def _contains(col: Column, text: str) -> Column:
    return F.coalesce(F.contains(col, F.lit(text)), F.lit(False))


# --------------------------------------------------------------------------------------------
# Payments
# --------------------------------------------------------------------------------------------


def link_payments(ledger: DataFrame) -> DataFrame:
    """Distinct invoice-payment pairs where either row names the other as its last settlement voucher."""
    cust = customer_rows(ledger)
    inv = cust.filter(is_invoice_row()).select(
        F.col("record_id").alias("invoice_record_id"), "invoice", *ACCOUNT,
        F.col("voucher").alias("i_voucher"), F.col("last_settlement_voucher").alias("i_lsv"))
    pay = cust.filter(F.col("type") == "Payment").select(
        F.col("record_id").alias("payment_record_id"), *ACCOUNT,
        F.col("voucher").alias("payment_voucher"), F.col("last_settlement_voucher").alias("p_lsv"),
        F.col("amount").alias("payment_amount"), F.col("voucher_date").alias("payment_date"))
    # Two equi-joins keyed on (company, account, voucher), one per direction, then a union:
    # no OR condition, and the voucher keeps a large account from pairing all its rows.
    by_invoice = inv.join(pay, (inv["company"] == pay["company"]) & (inv["account"] == pay["account"])
                          & (inv["i_lsv"] == pay["payment_voucher"]))
    by_payment = inv.join(pay, (inv["company"] == pay["company"]) & (inv["account"] == pay["account"])
                          & (pay["p_lsv"] == inv["i_voucher"]))
    cols = ["invoice_record_id", "payment_record_id", "invoice", "payment_voucher", "payment_amount", "payment_date"]
    return by_invoice.select(*cols).unionByName(by_payment.select(*cols)).dropDuplicates(
        ["invoice_record_id", "payment_record_id"])


def invoice_payments(ledger: DataFrame) -> DataFrame:
    """Per invoice row: linked payment count, their total and the last payment (date, then voucher)."""
    pairs = link_payments(ledger)
    last = F.max(F.struct("payment_date", "payment_voucher"))
    return pairs.groupBy("invoice_record_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").cast(DEC).alias("paid"), last.alias("_last"),
    ).select("invoice_record_id", "payments", "paid", F.col("_last")["payment_voucher"].alias("last_payment_voucher"),
             F.col("_last")["payment_date"].alias("last_payment_date"))


# --------------------------------------------------------------------------------------------
# Aging and status
# --------------------------------------------------------------------------------------------

AGE_STEPS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"), (180, "121-180"))
DUE_STEPS = ((30, "1-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"), (180, "121-180"), (360, "181-360"))


def age_bucket(age: Column) -> Column:
    expr = F.when(age < 0, "over 180")
    for upper, label in AGE_STEPS:
        expr = expr.when(age <= upper, label)
    return expr.otherwise("over 180")


def due_bucket(past_due: Column) -> Column:
    expr = F.when(past_due < 0, "Not reached").when(past_due == 0, "0-00")
    for upper, label in DUE_STEPS:
        expr = expr.when(past_due <= upper, label)
    return expr.otherwise("over 360")


def tolerance_days(past_due: Column) -> Column:
    return F.when((past_due >= 0) & (past_due <= 30), past_due).otherwise(31).cast("int")


def aging_columns(as_of, due: str = "due") -> dict[str, Column]:
    as_of = as_date(as_of)
    age = days(as_of, F.col("voucher_date"))
    past_due = days(as_of, F.col(due))
    return {"age_bucket": age_bucket(age), "due_bucket": due_bucket(past_due),
            "tolerance_days": tolerance_days(past_due)}


def aging_buckets(ledger: DataFrame, as_of=config.AS_OF) -> DataFrame:
    a = aging_columns(as_of)
    return invoice_rows(ledger).select("record_id", *[v.alias(k) for k, v in a.items()])


def settlement_columns() -> dict[str, Column]:
    amount, settled = F.col("amount"), F.col("settled")
    status = (
        F.when((amount + settled == 0) & (amount != 0) & (F.signum(settled) == -F.signum(amount)), "CANCELLED")
        .when((settled == amount) & (amount != 0), "SETTLED")
        .when((F.abs(settled) > 0) & (F.abs(settled) < F.abs(amount)) & (F.signum(settled) == F.signum(amount)),
              "PARTIALLY SETTLED")
        .otherwise("UNSETTLED")
    )
    return {
        "status": status,
        "auto": _contains(F.col("voucher"), "LOG"),
        "intercompany": F.coalesce((F.length("company") <= 4) & (F.length("account") <= 4), F.lit(False)),
    }


def settlement_status(ledger: DataFrame) -> DataFrame:
    s = settlement_columns()
    return invoice_rows(ledger).select("record_id", *[v.alias(k) for k, v in s.items()])


# --------------------------------------------------------------------------------------------
# Credit notes and revaluation
# --------------------------------------------------------------------------------------------


def credit_note_totals(ledger: DataFrame) -> DataFrame:
    """Credit notes summed per (company, account, settled voucher)."""
    return (customer_rows(ledger).filter(_contains(F.col("invoice"), "-CN-")
                                         & F.col("last_settlement_voucher").isNotNull())
            .groupBy(*ACCOUNT, F.col("last_settlement_voucher").alias("voucher"))
            .agg(F.sum("amount").alias("credit_notes")))


def net_credit_notes(ledger: DataFrame) -> DataFrame:
    manual = invoice_rows(ledger).filter(~_contains(F.col("voucher"), "LOG") & ~_contains(F.col("invoice"), "-CN-"))
    credit = F.coalesce(F.col("credit_notes"), F.lit(0)).cast(DEC)
    return manual.join(credit_note_totals(ledger), ACCOUNT + ["voucher"], "left").select(
        "record_id", "amount", credit.alias("credit_notes"), (F.col("amount") + credit).cast(DEC).alias("net_amount"))


def revaluation_totals(ledger: DataFrame) -> DataFrame:
    """Revaluation in reporting currency per (company, account, revalued voucher)."""
    return (customer_rows(ledger).filter(F.col("type") == "Foreign currency revaluation")
            .groupBy(*ACCOUNT, F.col("last_settlement_voucher").alias("voucher"))
            .agg(F.sum("amount_reporting").alias("revaluation")))


def voucher_totals(ledger: DataFrame) -> DataFrame:
    """Revaluation and credit notes per (company, account, settled voucher), in one pass over the ledger."""
    revalued, credited = F.col("type") == "Foreign currency revaluation", _contains(F.col("invoice"), "-CN-")
    return (customer_rows(ledger).filter((revalued | credited) & F.col("last_settlement_voucher").isNotNull())
            .groupBy(*ACCOUNT, F.col("last_settlement_voucher").alias("voucher"))
            .agg(F.sum(F.when(revalued, F.col("amount_reporting"))).alias("revaluation"),
                 F.sum(F.when(credited, F.col("amount"))).alias("credit_notes")))


def with_revaluation(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    reval = F.coalesce(F.col("revaluation"), F.lit(0)).cast(DEC)
    return rows.join(revaluation_totals(ledger), ACCOUNT + ["voucher"], "left").withColumn("revaluation", reval)


def fx_revaluation(ledger: DataFrame) -> DataFrame:
    rows = with_revaluation(invoice_rows(ledger), ledger)
    return rows.select("record_id", "revaluation",
                       (F.col("amount_reporting") + F.col("revaluation")).cast(DEC).alias("reporting_total"))


# --------------------------------------------------------------------------------------------
# Shipments per invoice, invoice numbers
# --------------------------------------------------------------------------------------------


def serial_list(serials: Column) -> Column:
    """The invoice numbers in a text such as ``A, B / note``, without blanks."""
    return F.filter(F.transform(F.split(F.substring_index(serials, " / ", 1), ", "), lambda s: F.trim(s)), lambda s: s != "")


def invoice_shipments(shipments: DataFrame) -> DataFrame:
    """Per invoice serial: the shipments carrying it, their jobs and their largest attributes."""
    exploded = shipments.select("shipment_id", "job_no", "client", "sales_user", "account_manager",
                                F.explode(serial_list(F.col("invoice_serials"))).alias("invoice"))
    jobs = F.array_sort(F.collect_set("job_no"))
    return exploded.groupBy("invoice").agg(
        F.count_distinct("shipment_id").alias("shipments"),
        F.when(F.size(jobs) > 0, F.array_join(jobs, ", ")).alias("jobs"),
        F.max("client").alias("max_client"), F.max("sales_user").alias("max_sales_user"),
        F.max("account_manager").alias("max_account_manager"),
    )


def normalize_invoice_no(invoice: Column, offices=config.INVOICE_NORMALIZE_OFFICES) -> Column:
    """For configured offices keep two dash parts, the second left-padded (or cut) to six digits."""
    office = F.split_part(invoice, F.lit("-"), F.lit(2))
    normalized = F.concat(F.split_part(invoice, F.lit("-"), F.lit(1)), F.lit("-"),
                          F.lpad(F.split_part(invoice, F.lit("-"), F.lit(3)), 6, "0"))
    return F.when(office.isin(*offices), normalized).otherwise(invoice)


def normalize_invoice_numbers(ledger: DataFrame, offices=config.INVOICE_NORMALIZE_OFFICES) -> DataFrame:
    return (ledger.select("invoice").filter(F.col("invoice").isNotNull()).distinct()
            .select("invoice", normalize_invoice_no(F.col("invoice"), offices).alias("normalized")))


# --------------------------------------------------------------------------------------------
# Advances, journals, unapplied cash
# --------------------------------------------------------------------------------------------


def account_profile(ledger: DataFrame) -> DataFrame:
    """Per customer account: row count, invoice and revaluation presence, open payments, first and last dates."""
    return customer_rows(ledger).groupBy(*ACCOUNT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_invoice_row()).alias("_invoice_rows"),
        F.count_if(F.col("type") == "Foreign currency revaluation").alias("_reval_rows"),
        F.sum(F.when(F.col("type") == "Payment", F.col("amount") - F.col("settled"))).cast(DEC).alias("open_payments"),
        F.min("voucher_date").alias("account_first_date"), F.max("voucher_date").alias("account_last_date"),
    )


def advance_only_accounts(ledger: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """Accounts with only advances, each as one zero ADVANCE row dated 1 January of the as-of year."""
    year_start = F.trunc(as_date(as_of), "year")
    return (account_profile(ledger).filter((F.col("_invoice_rows") == 0) & (F.col("_reval_rows") == 0))
            .select(*ACCOUNT, F.lit("ADVANCE").alias("block"), F.lit(0).cast(DEC).alias("amount"),
                    year_start.alias("voucher_date"), "rows", "open_payments"))


def is_external_journal() -> Column:
    return (F.col("type") == "General journal") & F.col("invoice").isNull() & (F.length("account") > 4)


def external_journal_rows(ledger: DataFrame) -> DataFrame:
    return customer_rows(ledger).filter(is_external_journal())


def journal_balances(ledger: DataFrame) -> DataFrame:
    rows = external_journal_rows(ledger).filter((F.col("amount") > 0)
                                                | ((F.col("amount") < 0) & (F.col("settled") < 0)))
    rows = with_revaluation(rows, ledger)
    return rows.select("record_id", F.lit("JOURNAL").alias("block"), "amount",
                       (F.col("amount") - F.col("settled")).cast(DEC).alias("open_amount"),
                       (F.col("amount_reporting") + F.col("revaluation")).cast(DEC).alias("reporting_amount"))


def unbooked_receipts(ledger: DataFrame, since=config.RECEIPTS_SINCE) -> DataFrame:
    """Unapplied cash in four (possibly overlapping) blocks: a row appears once for each block that it belongs to."""
    accounts = account_profile(ledger).select(*ACCOUNT, (F.col("_invoice_rows") > 0).alias("invoiced"),
                                              ((F.col("_invoice_rows") == 0) & (F.col("_reval_rows") == 0)).alias("advance_only"))
    voucher, payment = F.col("voucher"), F.col("type") == "Payment"
    receipt = payment & (voucher.startswith("BCR") | voucher.startswith("CCR")) & (F.col("settled") != F.col("amount"))
    recent = voucher.startswith("BVP") & (F.col("amount") < 0) & (F.col("voucher_date") >= as_date(since))
    journal = is_external_journal() & (F.col("amount") < 0) & (F.col("settled") == 0)
    blocks = {"OPEN_RECEIPT": receipt & F.col("invoiced"), "RECENT_PAYMENT": recent,
              "ADVANCE_ACCOUNT": payment & F.col("advance_only"), "OPEN_JOURNAL": journal}
    rows = customer_rows(ledger).filter(payment | recent | journal).join(accounts, ACCOUNT, "left")
    member = F.array_compact(F.array(*[F.when(belongs, F.lit(name)) for name, belongs in blocks.items()]))
    return rows.select("record_id", F.explode(member).alias("block"), "company", "account", "amount",
                       (F.col("amount") - F.col("settled")).cast(DEC).alias("net"))


# --------------------------------------------------------------------------------------------
# The receivables view
# --------------------------------------------------------------------------------------------


def receivables_view(ledger: DataFrame, invoices: DataFrame, shipments: DataFrame, as_of=config.AS_OF,
                     credit_limits: DataFrame | None = None, bad_debt_days: int = 360) -> DataFrame:
    """Overdue receivables: invoice rows, advance-only accounts and open journals in one table.

    Invoice rows carry aging, settlement status, credit notes, revaluation,
    the shipments that carry the invoice and their owners. They are due (``due_on``) when the issued
    invoice says so, else when the ledger does. Every row carries
    its account's first and last dates and a duplicate-invoice count. A row is
    bad debt when it is past due by more than ``bad_debt_days`` and unsettled;
    ``credit_limits`` (company, account, credit_limit) adds the limit.
    """
    inv = invoice_rows(ledger)
    aging = aging_columns(as_of, "due_on")
    status = settlement_columns()
    # a serial number used twice means its first invoice
    first = F.min(F.struct("invoice_id", "total", "voided", guarded_date(F.col("due_date"), 9999).alias("due")))
    issued = invoices.groupBy(F.col("serial_no").alias("invoice")).agg(first.alias("i")).select(
        "invoice", F.col("i.invoice_id").alias("issued_invoice_id"), F.col("i.total").alias("issued_total"),
        F.col("i.voided").alias("issued_voided"), F.col("i.due").alias("issued_due"))
    dated = inv.join(issued, "invoice", "left").withColumn("due_on", F.coalesce("issued_due", "due"))
    rows = dated.select("*", *[v.alias(k) for k, v in aging.items()], *[v.alias(k) for k, v in status.items()])
    rows = rows.join(voucher_totals(ledger), ACCOUNT + ["voucher"], "left").withColumn(
        "revaluation", F.coalesce(F.col("revaluation"), F.lit(0)).cast(DEC)).withColumn(
        "credit_notes", F.when(~F.col("auto") & ~_contains(F.col("invoice"), "-CN-"),
                               F.coalesce(F.col("credit_notes"), F.lit(0)).cast(DEC)))
    # both sides carry the number as issued; cutting it to six digits would give different invoices one number
    rows = rows.join(invoice_shipments(shipments), "invoice", "left")
    rows = rows.withColumn("block", F.lit("INVOICE"))
    dup = inv.groupBy(*ACCOUNT, "invoice").agg(F.count(F.lit(1)).alias("duplicate_count"))
    rows = rows.join(dup, ACCOUNT + ["invoice"], "left")
    adv = advance_only_accounts(ledger, as_of).drop("rows", "open_payments")
    jrn = external_journal_rows(ledger).filter((F.col("amount") > 0) | ((F.col("amount") < 0) & (F.col("settled") < 0)))
    jrn = with_revaluation(jrn, ledger).withColumn("block", F.lit("JOURNAL"))
    out = union_all(rows, adv, jrn)
    out = out.join(account_profile(ledger).select(*ACCOUNT, "account_first_date", "account_last_date"),
                   ACCOUNT, "left")
    out = out.withColumn("reporting_total", (F.col("amount_reporting") + F.coalesce(F.col("revaluation"), F.lit(0)))
                         .cast(DEC))
    past_due = days(as_date(as_of), F.coalesce("due_on", "due"))
    out = out.withColumn("bad_debt", F.coalesce((past_due > bad_debt_days)
                                                & (F.col("status").isin("UNSETTLED", "PARTIALLY SETTLED")), F.lit(False)))
    if credit_limits is not None:
        out = out.join(credit_limits.select(*ACCOUNT, "credit_limit"), ACCOUNT, "left")
    return out


def settlement_lines_filter() -> Column:
    """Settlement rows that pay an invoice: negative, not a credit note, not a reversal.

    The reversal marker is lower-case ``rev`` (case-sensitive); a null
    description is kept.
    """
    description = F.col("description")
    return ((F.col("type") == "Settlement") & (F.col("amount") < 0) & F.col("invoice").isNotNull()
            & ~_contains(F.col("invoice"), "-CN-")
            & (description.isNull() | ~F.contains(description, F.lit("rev"))))


def guarded_invoice_dates(invoices: DataFrame, max_year: int = 2100) -> DataFrame:
    """Issue and due dates parsed from text, rejecting unparseable text and years above ``max_year``."""
    issue, due = guarded_date(F.col("issue_date"), max_year), guarded_date(F.col("due_date"), max_year)
    failed = ((F.col("issue_date").isNotNull() & issue.isNull()) | (F.col("due_date").isNotNull() & due.isNull()))
    return invoices.select("invoice_id", issue.alias("issue"), due.alias("due"), failed.alias("parse_failed"))


def aging_summary(view: DataFrame) -> DataFrame:
    """Open receivables per company, account and due bucket, with the account's overdue share.

    ``view`` is ``receivables_view``. The open amount of a row is its
    reporting total (revaluation included) less what is settled in reporting
    currency. Rows without a due date (advances, some journals) fall in 'No
    due date'; overdue means any bucket other than 'Not reached' and 'No due
    date'. The per-bucket aggregate is tiny (buckets per account), so the
    account totals join back without skew even for a very large account.
    """
    open_amount = (F.col("reporting_total") - F.coalesce(F.col("settled_reporting"), F.lit(0))).cast(DEC)
    bucket = F.coalesce(F.col("due_bucket"), F.lit("No due date"))
    per = view.groupBy(*ACCOUNT, bucket.alias("due_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(open_amount).cast(DEC).alias("open_reporting"),
        F.count_if(F.col("bad_debt")).alias("bad_debt_rows"))
    overdue = ~F.col("due_bucket").isin("Not reached", "No due date")
    account = per.groupBy(*ACCOUNT).agg(
        F.sum("open_reporting").cast(DEC).alias("account_open"),
        F.coalesce(F.sum(F.when(overdue, F.col("open_reporting"))), F.lit(0)).cast(DEC).alias("account_overdue"))
    share = F.try_divide(F.col("account_overdue").cast("double"), F.col("account_open").cast("double"))
    return per.join(account, ACCOUNT).select(
        *ACCOUNT, "due_bucket", "rows", "open_reporting", "bad_debt_rows", "account_open", "account_overdue",
        F.round(share, 6).alias("overdue_share"))
