"""References between the raw tables that lead nowhere, to be looked at before a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.relational import anti, union_all
from freightlens.plans.receivables import serial_list

#: Referring column -> the column it refers to.
REFERENCES = {
    "cost_items.shipment_id": "shipments.shipment_id",
    "tracker.shipment_id": "shipments.shipment_id",
    "date_changes.shipment_id": "shipments.shipment_id",
    "customs_declarations.shipment_id": "shipments.shipment_id",
    "po_links.line_id": "po_lines.line_id",
    "po_links.fo_id": "freight_orders.fo_id",
    "freight_orders.job_no": "shipments.job_no",
    "journal.job_no": "shipments.job_no",
    "shipments.invoice_serials": "invoices.serial_no",
    "ledger_entries.invoice": "invoices.serial_no",
    "tracker.carrier": "carriers.code",
}


def referring_values(reference: str, tables: dict[str, DataFrame]) -> DataFrame:
    """``value``: each value that a row refers to, as text; a row may refer to several."""
    table, column = reference.split(".")
    rows, value = tables[table], F.col(column).cast("string")
    if reference == "shipments.invoice_serials":
        value = F.explode(F.array_distinct(serial_list(value)))
    if reference == "ledger_entries.invoice":  # credit notes have no issued invoice of their own
        rows = rows.filter((F.col("side") == "customer") & ~F.contains(value, F.lit("-CN-")))
    return rows.select(value.alias("value")).filter("value <> ''")


def broken_references(tables: dict[str, DataFrame], references: dict[str, str] = REFERENCES) -> DataFrame:
    """``reference``, ``value`` and ``rows``: each value that the table referred to lacks, and how many rows hold it.

    Null and empty text refer to nothing. Rows shrink to one for each value before they meet the other table, so a
    frequent value costs no more than a rare one.
    """
    found = []
    for reference, target in references.items():
        table, column = target.split(".")
        counted = referring_values(reference, tables).groupBy("value").agg(F.count("*").alias("rows"))
        known = tables[table].select(F.col(column).cast("string").alias("value"))
        found.append(anti(counted, known, "value").select(F.lit(reference).alias("reference"), "value", "rows"))
    return union_all(*found)
