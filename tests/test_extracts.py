"""Extracts of picked fields, at each grain (all rows are made up for the test)."""

import json

import pytest

from freightlens.plans import extracts, measures
from tests.rows import d, table

BOXES = json.dumps([{"equipment_no": "B1", "container_type": "20GP", "weight": 5, "packages": 2}, {"equipment_no": "B2", "container_type": "40HC", "weight": 7, "packages": 3}])
PACKED = json.dumps([{"serial_number": "L1", "packing_list": [{"sku": "S1", "quantity": 4, "po_number": "P1"}, {"sku": "S2", "quantity": 6, "po_number": "P1"}]}])


@pytest.fixture(scope="module")
def tracker(spark):
    common = dict(shipment_id=1, job_no="J1", client_id=8, created=d("2025-06-01"), line_of_business="Freight", service="SEA_FCL",
                  operational_status="Open", equipment_details=BOXES, eta_feed=d("2025-03-01"))
    return table(spark, "tracker", [
        dict(common, container_no="B1", carrier="C1", packing_lists=PACKED),
        dict(common, container_no="B2", carrier="C1"),
        dict(common, shipment_id=2, job_no="J2", container_no=None, carrier="C2", equipment_details=None, packing_lists=PACKED),
        dict(common, shipment_id=3, job_no="J3", operational_status="Cancelled", carrier="C3")])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_containers_are_counted_once_however_many_rows_their_shipment_has(tracker):
    assert rows(extracts.container_extract(tracker, ["Carrier", "Shipments", "Containers", "Packages"])) == [("C1", 1, 2, 5)]
    assert rows(extracts.container_extract(tracker, ["Container", "Container type"])) == [("B1", "20GP"), ("B2", "40HC")]


def test_items_bring_the_fields_of_their_row_even_without_a_container(tracker):
    assert rows(extracts.item_extract(tracker, ["Carrier", "PO", "Items", "Quantity"])) == [("C1", "P1", 2, 10), ("C2", "P1", 2, 10)]


def test_roles_without_the_feed_do_not_see_its_fields(tracker):
    labels = ["Job", "Feed ETA", "Shipments"]
    for extract in (measures.select_fields, extracts.item_extract):
        assert extract(tracker, labels, role="auto").columns == labels
        assert extract(tracker, labels, role="man").columns == ["Job", "Shipments"]


def test_shipments_by_picked_fields_and_unknown_labels(tracker):
    assert rows(measures.select_fields(tracker, ["Carrier", "Shipments", "Containers"])) == [("C1", 1, 2), ("C2", 1, 0)]
    assert rows(measures.select_fields(tracker, ["Shipments"])) == [(2,)]
    with pytest.raises(ValueError, match="Colour"):
        measures.select_fields(tracker, ["Colour"])


def test_order_views_offer_every_column_and_count_orders_once(spark):
    schema = "fo_id long, line_id long, po_no string, {} int, end_to_end int, delivery date"
    data = [(1, 10, "P1", 5, 20, d("2025-01-01")), (1, 11, "P1", 6, 40, d("2025-01-01")), (None, 12, "P2", None, None, None)]
    labels = ["Po no", "Orders", "Lines", "Quantity shipped", "Average end to end days", "Orders delivered"]
    for extract, quantity in ((extracts.order_line_extract, "quantity"), (extracts.freight_order_extract, "total_shipped")):
        view = spark.createDataFrame(data, schema.format(quantity))
        assert rows(extract(view, labels)) == [("P1", 1, 2, 11, 30.0, 1), ("P2", 0, 1, None, None, 0)]
