"""Intercompany: what each group entity says it owes or is owed.

Both sides of an intercompany document get the same key, the hex SHA-256 of
``document_vendor-client``: the seller books it on its customer ledger
(vendor side), the buyer on its vendor ledger (client side). Group entities
have codes of at most four characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import config

DEC = "decimal(18,4)"


def ic_key(document: Column, vendor: Column, client: Column) -> Column:
    """Lower-case hex SHA-256 of ``document || '_' || vendor || '-' || client`` (null if a part is null)."""
    return F.sha2(F.concat(document, F.lit("_"), vendor, F.lit("-"), client), 256)


def _contains(col: Column, text: str) -> Column:
    return F.coalesce(F.contains(col, F.lit(text)), F.lit(False))


def _side(ledger: DataFrame, side: str, manual_type: str, vendor: str, client: str) -> DataFrame:
    rows = ledger.filter((F.col("side") == side) & F.col("type").isin(manual_type, "General journal")
                         & (F.length("account") <= 4))
    document = F.coalesce(F.col("invoice"), F.col("voucher"))
    return rows.select(
        "record_id",
        F.when(F.col("type") == manual_type, "manual").otherwise("auto").alias("entry"),
        F.col(vendor).alias("vendor"), F.col(client).alias("client"), document.alias("document"),
        ic_key(document, F.col(vendor), F.col(client)).alias("ic_key"),
        _contains(document, "-CN-").alias("credit_note"), "amount", "amount_reporting",
    )


def ic_vendor_side(ledger: DataFrame) -> DataFrame:
    """Documents the selling entity books on its customer ledger: vendor = company, client = account."""
    return _side(ledger, "customer", "Customer", "company", "account")


def ic_client_side(ledger: DataFrame) -> DataFrame:
    """Documents the buying entity books on its vendor ledger: client = company, vendor = account."""
    return _side(ledger, "vendor", "Vendor", "account", "company")


def ic_reconciliation(ledger: DataFrame) -> DataFrame:
    """Each intercompany document as seller and buyer book it: rows and amounts of both sides, and whether they agree.

    A side's rows of a document are added up before the sides are compared. Both sides book an invoice with the same sign.
    """
    sides = {"vendor": ic_vendor_side(ledger), "client": ic_client_side(ledger)}
    rows = [side.select("document", "vendor", "client", "amount_reporting", F.lit(name).alias("side")) for name, side in sides.items()]

    def own(name: str) -> list[Column]:
        mine = F.col("side") == name
        return [F.count_if(mine).alias(f"{name}_rows"),
                F.coalesce(F.sum(F.when(mine, F.col("amount_reporting"))), F.lit(0)).cast("decimal(28,4)").alias(f"{name}_amount")]

    both = rows[0].unionByName(rows[1]).groupBy("document", "vendor", "client").agg(*own("vendor"), *own("client"))
    difference = (F.col("vendor_amount") - F.col("client_amount")).cast("decimal(28,4)")
    status = (F.when(F.col("client_rows") == 0, "vendor only").when(F.col("vendor_rows") == 0, "client only")
              .when(difference == 0, "equal").otherwise("different"))
    return both.select("document", "vendor", "client", "vendor_rows", "client_rows", "vendor_amount", "client_amount",
                       difference.alias("difference"), status.alias("status"))


def ic_adjustments(ledger: DataFrame) -> DataFrame:
    """Credit-note totals of manual documents; settlement sums of automatic LOG documents."""
    key = ["company", "account", "voucher"]
    docs = ledger.filter((F.col("side") == "customer") & F.col("type").isin("Customer", "General journal")
                         & (F.length("account") <= 4)).select("record_id", "type", *key)
    cust = ledger.filter(F.col("side") == "customer")
    credits = (cust.filter(_contains(F.col("invoice"), "-CN-"))
               .groupBy("company", "account", F.col("last_settlement_voucher").alias("voucher"))
               .agg(F.sum("amount").alias("_cn")))
    settles = (cust.filter(F.col("type") == "Settlement")
               .groupBy("company", "account", F.col("last_settlement_voucher").alias("voucher"))
               .agg(F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("_pos"),
                    F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("_neg")))
    manual = F.col("type") == "Customer"
    auto_log = (F.col("type") == "General journal") & _contains(F.col("voucher"), "LOG")
    zero = F.lit(0)
    return (docs.join(credits, key, "left").join(settles, key, "left").select(
        "record_id",
        F.when(manual, F.coalesce(F.col("_cn"), zero)).cast(DEC).alias("credit_notes"),
        F.when(auto_log, F.coalesce(F.col("_pos"), zero)).cast(DEC).alias("settled_positive"),
        F.when(auto_log, F.coalesce(F.col("_neg"), zero)).cast(DEC).alias("settled_negative"),
    ))


def ic_document_links(ledger: DataFrame, invoices: DataFrame, file_template: str = "https://files.example.com/docs/",
                      invoice_template: str = "https://files.example.com/invoices/") -> DataFrame:
    """Link of each vendor-side document.

    Free-text invoices (second part of the number is ``FTI``) and credit notes (``CN``) are files named by their
    number, in a folder for each issuing entity, the number's first part. Other documents link to their issued
    invoice by id; of several with one number, the smallest. Templates are prefixes.
    """
    docs = ic_vendor_side(ledger)
    issued = invoices.groupBy(F.col("serial_no").alias("document")).agg(F.min("invoice_id").alias("invoice_id"))
    part = F.split("document", "-")
    in_store = F.upper(F.get(part, 1)).isin("FTI", "CN") | F.col("credit_note")
    link = (F.when(in_store, F.concat(F.lit(file_template), F.get(part, 0), F.lit("/"), F.col("document"), F.lit(".pdf")))
            .when(F.col("invoice_id").isNotNull(), F.concat(F.lit(invoice_template), F.col("invoice_id").cast("string"))))
    return docs.join(issued, "document", "left").select("record_id", "document", "ic_key", "invoice_id",
                                                         link.alias("link"))


def ic_accruals(journal: DataFrame, accrual_account: int = config.ACCRUAL_ACCOUNT) -> DataFrame:
    """Accrual entries between entities, without year-end vouchers, with rows per voucher."""
    kept = journal.filter((F.col("main_account") == accrual_account) & F.col("counterparty").isNotNull()
                          & (F.col("counterparty") != "") & ~F.col("voucher").rlike("(?i)^ye[0-9]{2}"))
    counts = kept.groupBy("voucher").agg(F.count(F.lit(1)).alias("rows_per_voucher"))
    return kept.join(counts, "voucher").select("record_id", "voucher", "entity", "counterparty", "amount_reporting",
                                                "rows_per_voucher")


def ic_loans(journal: DataFrame, loan_accounts=config.LOAN_ACCOUNTS) -> DataFrame:
    counterparty = F.when(F.col("counterparty").isNull() | (F.trim(F.col("counterparty")) == ""), "NA") \
        .otherwise(F.col("counterparty"))
    rows = journal.filter(F.col("main_account").isin(*loan_accounts)).withColumn("counterparty", counterparty)
    return rows.select("record_id", "entity", "counterparty", "main_account", "amount",
                       ic_key(F.col("voucher"), F.col("entity"), F.col("counterparty")).alias("ic_key"))


def ic_payments(journal: DataFrame, loan_accounts=config.LOAN_ACCOUNTS) -> DataFrame:
    v = F.lower(F.col("voucher"))
    side = F.when(v.startswith("bvp"), "client").when(v.startswith("bcr"), "vendor")
    rows = journal.filter(~F.col("main_account").isin(*loan_accounts) & F.col("counterparty").isNotNull()
                          & (F.col("counterparty") != "")).withColumn("side", side)
    return rows.filter(F.col("side").isNotNull()).select("record_id", "side", "entity", "counterparty", "amount")
