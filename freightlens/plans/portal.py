"""What clients and planners look at order by order: nested order documents and the list of orders that need attention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.dates import as_date, days
from freightlens.plans import orders as o
from freightlens.plans.masters import company_limits


def order_documents(lines: DataFrame, links: DataFrame, fos: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """One nested document per purchase order: its lines in order, and each line's freight orders with quantity and status.

    A line without freight orders has an empty list. Deleted freight orders are listed, missing ones are not.
    """
    shipped = o.pair_quantities(links).join(o.shipment_status(fos, as_of), "fo_id")
    per_line = shipped.groupBy("line_id").agg(F.array_sort(F.collect_list(F.struct("fo_id", "quantity", "status"))).alias("freight_orders"))
    rows = (lines.select("line_id", "po_no", "item_code").join(o.po_balance(lines, links).select("line_id", "qty_ordered", "balance"), "line_id")
            .join(per_line, "line_id", "left").withColumn("freight_orders", F.coalesce("freight_orders", F.array())))
    entry = F.struct("line_id", "item_code", "qty_ordered", "balance", "freight_orders")
    folded = rows.groupBy("po_no").agg(F.count("*").alias("line_count"), F.count_if(F.col("balance") > 0).alias("open_lines"),
                                       F.array_sort(F.collect_list(entry)).alias("lines"))

    def numbered(line: Column, at: Column) -> Column:
        return F.struct(line["line_id"].alias("line_id"), (at + 1).cast("int").alias("line_no"),
                        *[line[c].alias(c) for c in ("item_code", "qty_ordered", "balance", "freight_orders")])

    return folded.select("po_no", "line_count", "open_lines", F.transform("lines", numbered).alias("lines"))


def company_exceptions(as_of, limits: dict[str, dict[str, Column]]) -> dict[str, tuple[Column, Column]]:
    """Days and colour of the booking, transit and customs exception of a row, under the limits of its own company."""
    return {"booking": o.booking_exception(as_of, limits["booking"]), "transit": o.transit_exception(as_of, limits["transit"]),
            "customs": (days(as_date(as_of), F.col("arrival")), o.customs_exception(as_of, limits["customs"]))}


def sla_worklist(lines: DataFrame, links: DataFrame, fos: DataFrame, rules: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """PO lines and freight orders whose booking, transit or customs is yellow or red under the ordering company's own rules.

    One row per pair and exception; ``days`` is the gap, slip or wait that the colour stands for. A company without a
    rule for a severity never gets its colour.
    """
    facts = o.freight_order_facts(fos.filter(F.col("deleted_at").isNull()), as_of).select(
        "fo_id", "mode", F.col("destination_port").alias("port"), "departure", "arrival", "delivery", "eta_feed", "etd_feed", "committed_eta",
        "committed_etd", "crd", "cleared_destination")
    pairs = o.link_pairs(links).join(lines.select("line_id", "company_id", "po_no"), "line_id").join(facts, "fo_id")
    rows, limits = company_limits(pairs, rules)
    found = F.explode(F.array(*[F.struct(F.lit(name).alias("exception"), colour.alias("colour"), late.cast("int").alias("days"))
                                for name, (late, colour) in company_exceptions(as_of, limits).items()]))
    return rows.withColumn("found", found).filter(F.col("found.colour").isin("yellow", "red")).select(
        "line_id", "fo_id", "found.exception", "company_id", "po_no", "found.colour", "found.days")
