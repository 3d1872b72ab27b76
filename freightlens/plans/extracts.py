"""Report extracts at other grains than the shipment: users pick fields by label, and the picked dimensions set the grain.

``measures.select_fields`` is the extract of shipments. The ones here offer containers, packing-list
items, and either order view. A container or an item also offers what is known of its shipment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.plans.measures import DIMENSIONS, picked_fields
from freightlens.plans.tracking import container_view, latest_rows, sku_view, tracker_scope

#: Shipment fields that say nothing of a single container.
OF_CONTAINERS = ("Container", "Container type")
SHIPMENT_FIELDS = {label: column for label, column in DIMENSIONS.items() if label not in OF_CONTAINERS}

CONTAINER_FIELDS = SHIPMENT_FIELDS | {"Container": "equipment_no", "Container type": "container_type"}
ITEM_FIELDS = DIMENSIONS | {"SKU": "sku", "PO": "po_number", "Invoice": "invoice_number", "Description": "description", "Packing list": "serial_number"}


def container_measures() -> dict[str, Column]:
    return {"Shipments": F.count_distinct("job_no"), "Containers": F.count("*"), "Packages": F.sum("packages"),
            "Weight": F.sum("weight"), "Volume": F.sum("volume")}


def item_measures() -> dict[str, Column]:
    return {"Shipments": F.count_distinct("job_no"), "Items": F.count("*"), "Quantity": F.sum("quantity"), "SKUs": F.count_distinct("sku")}


def order_measures(quantity: str) -> dict[str, Column]:
    """Charges are left out: several orders can share a shipment, and sums would count its charges more than once."""
    return {"Orders": F.count_distinct("fo_id"), "Lines": F.count_distinct("line_id"), "Quantity shipped": F.sum(quantity),
            "Average end to end days": F.round(F.avg("end_to_end"), 2), "Orders delivered": F.count_distinct(F.when(F.col("delivery").isNotNull(), F.col("fo_id")))}


def labelled(view: DataFrame) -> dict[str, str]:
    """Every column of a view under a label of plain words: ``po_no`` is "Po no"."""
    return {column.replace("_", " ").capitalize(): column for column in view.columns}


def container_extract(tracker: DataFrame, labels: Sequence[str], role: str = "auto", since=config.TRACKER_SINCE) -> DataFrame:
    """Picked fields of containers. What is known of a shipment comes from its latest tracker row, so no container is counted twice."""
    known = list(SHIPMENT_FIELDS.values())
    latest = tracker_scope(tracker, since).groupBy("shipment_id").agg(F.max(F.struct("updated_at", *known)).alias("latest"))
    rows = container_view(tracker, since).join(latest.select("shipment_id", *[F.col("latest")[c].alias(c) for c in known]), "shipment_id")
    return picked_fields(rows, labels, CONTAINER_FIELDS, container_measures(), role)


def item_extract(tracker: DataFrame, labels: Sequence[str], role: str = "auto", since=config.TRACKER_SINCE) -> DataFrame:
    """Picked fields of packing-list items, with those of the tracker row that the list came from."""
    key = ["job_no", "client_id", "container_no"]
    parents = latest_rows(tracker, since).select(*[F.col(c).alias(f"_{c}" if c in key else c) for c in DIMENSIONS.values()])
    items = sku_view(tracker, since)
    rows = items.join(parents, [items[k].eqNullSafe(parents[f"_{k}"]) for k in key])
    return picked_fields(rows, labels, ITEM_FIELDS, item_measures(), role)


def order_line_extract(view: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Picked fields of the purchase-order view."""
    return picked_fields(view, labels, labelled(view), order_measures("quantity"))


def freight_order_extract(view: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Picked fields of the freight-order view."""
    return picked_fields(view, labels, labelled(view), order_measures("total_shipped"))
