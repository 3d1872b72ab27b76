"""Unapplied cash: which open invoices would an account's open receipts settle?

Invoices wait in a queue by due date, receipts in another by voucher date. Laid end to end, each queue covers one
line, with a stretch as long as its open amount for each document. A receipt pays the invoices whose
stretches overlap its own.

Scale notes: one account may hold a tenth of the ledger, so no step runs over all documents of an account.
Positions on the line come from partial sums: documents are added up within a day (and a range of record
ids), and days within the account. The days of both queues cut the line into cells, each inside one day of
invoices and one of receipts, and the overlaps are found in one ordered pass over each cell, never by
comparing all invoices with all receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.relational import computed_once
from freightlens.plans.receivables import customer_rows, is_invoice_row

AMOUNT = "decimal(28,4)"
ACCOUNT = ["company", "account", "currency"]
#: Record ids of one day that are added up in one step, as a power of two.
ID_RANGE_BITS = 24


def open_documents(ledger: DataFrame) -> DataFrame:
    """Open invoices and receipts: ``queue``, ``record_id``, the date they wait by (``day``) and the amount ``open``."""
    left = F.col("amount") - F.col("settled")
    queue = F.when(is_invoice_row() & (left > 0), "invoice").when((F.col("type") == "Payment") & (left < 0), "receipt")
    return customer_rows(ledger).select(
        *ACCOUNT, queue.alias("queue"), "record_id", F.when(queue == "invoice", F.col("due")).otherwise(F.col("voucher_date")).alias("day"),
        F.abs(left).cast(AMOUNT).alias("open")).filter(F.col("queue").isNotNull())


def queue_positions(documents: DataFrame, id_range_bits: int = ID_RANGE_BITS) -> DataFrame:
    """The stretch of each document on its queue's line (``start``, ``stop``) and that of its day (``day_start``, ``day_stop``).

    Documents wait by date and then record id; those without a date come last.
    """
    day = F.struct(F.col("day").isNull().alias("undated"), F.coalesce("day", F.lit("1970-01-01").cast("date")).alias("date"),
                   F.shiftright("record_id", id_range_bits).alias("ids"))
    rows = documents.withColumn("day", day)
    queue = [*ACCOUNT, "queue"]
    days = rows.groupBy(*queue, "day").agg(F.sum("open").cast(AMOUNT).alias("_sum"))
    days = days.withColumn("day_stop", F.sum("_sum").over(Window.partitionBy(*queue).orderBy("day")).cast(AMOUNT))
    days = days.withColumn("day_start", (F.col("day_stop") - F.col("_sum")).cast(AMOUNT)).drop("_sum")
    rows = rows.withColumn("_within", F.sum("open").over(Window.partitionBy(*queue, "day").orderBy("record_id")))
    stop = (F.col("day_start") + F.col("_within")).cast(AMOUNT)
    return rows.join(days, [*queue, "day"]).select(
        *queue, "record_id", (stop - F.col("open")).cast(AMOUNT).alias("start"), stop.alias("stop"), "day_start", "day_stop")


def shared_cells(positions: DataFrame) -> DataFrame:
    """The stretches ``cell`` to ``cell_stop`` that lie in one day of invoices and one of receipts, with the starts of both days."""
    def day(queue: str):
        return F.max(F.when(F.col("queue") == queue, F.struct("day_start", "day_stop"))).alias(queue)

    bounds = positions.groupBy(*ACCOUNT, F.col("day_start").alias("cell")).agg(day("invoice"), day("receipt"))
    along = Window.partitionBy(*ACCOUNT).orderBy("cell")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    cells = bounds.select(*ACCOUNT, "cell", F.last("invoice", True).over(so_far).alias("invoice"), F.last("receipt", True).over(so_far).alias("receipt"),
                          F.lead("cell").over(along).alias("next"))
    cells = cells.filter("invoice is not null and receipt is not null")
    stop = F.least("next", "invoice.day_stop", "receipt.day_stop")  # ignores a missing next cell
    return cells.select(*ACCOUNT, "cell", stop.alias("cell_stop"), F.explode(F.array(
        F.struct(F.lit("invoice").alias("queue"), "invoice.day_start"), F.struct(F.lit("receipt").alias("queue"), "receipt.day_start"))).alias("d")
    ).filter("cell_stop > cell").select(*ACCOUNT, "cell", "cell_stop", "d.queue", "d.day_start")


def apply_receipts(ledger: DataFrame, id_range_bits: int = ID_RANGE_BITS) -> DataFrame:
    """Each open invoice and receipt that meet when an account's receipts pay its invoices in turn.

    Separately for each company, account and currency, the first receipt pays the first
    invoice, and what is left of either goes on to the next, until invoices or receipts run out.
    ``applied`` is what the receipt pays of the invoice, ``still_open`` what the invoice owes after it.
    """
    positions = computed_once(queue_positions(open_documents(ledger), id_range_bits))
    rows = positions.join(shared_cells(positions), [*ACCOUNT, "queue", "day_start"]).filter("start < cell_stop and stop > cell")
    document = F.struct("record_id", "stop")
    events = rows.select(*ACCOUNT, "cell", "cell_stop", F.greatest("start", "cell").alias("at"),
                         F.when(F.col("queue") == "invoice", document).alias("invoice"), F.when(F.col("queue") == "receipt", document).alias("receipt"))
    along = Window.partitionBy(*ACCOUNT, "cell").orderBy("at")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    met = events.select(*ACCOUNT, "at", F.last("invoice", True).over(so_far).alias("invoice"), F.last("receipt", True).over(so_far).alias("receipt"),
                        F.coalesce(F.lead("at").over(along), "cell_stop").alias("until")).filter("until > at")
    return met.select(F.col("invoice.record_id").alias("invoice_record_id"), F.col("receipt.record_id").alias("receipt_record_id"), *ACCOUNT,
                      (F.col("until") - F.col("at")).cast(AMOUNT).alias("applied"), (F.col("invoice.stop") - F.col("until")).cast(AMOUNT).alias("still_open"))
