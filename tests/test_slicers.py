"""Pickers of the tracking report, and where refreshed views may go (all values are made up for the test)."""

import pytest

from freightlens.plans import measures
from tests.rows import d, table


def test_own_list_never_narrows_a_picker(spark):
    row = dict(client_id=1, created=d("2025-06-01"), eta=d("2025-07-01"), operational_status="Booked", house_no="HB-1",
               line_of_business="Freight Forwarding")
    tracker = table(spark, "tracker", [
        row | dict(shipment_id=1, job_no="J1", service="SEA_IMPORT", origin_port="A"),
        row | dict(shipment_id=2, job_no="J2", service="LAND_IMPORT", origin_port="B"),
        row | dict(shipment_id=3, job_no="J3", service="SEA_IMPORT", origin_port="C", line_of_business="Projects"),
        row | dict(shipment_id=4, job_no="J4", service="LAND_IMPORT", origin_port="D", line_of_business="Projects"),
        row | dict(shipment_id=5, job_no="J5", service="SEA_IMPORT", origin_port="E", house_no=None)])
    offered = {(r["picker"], r["value"]): r["shipments"] for r in measures.slice_report(tracker).collect()}
    assert offered == {("mode", "SEA"): 1, ("mode", "LAND"): 1, ("line_of_business", "Freight Forwarding"): 1,
                       ("line_of_business", "Projects"): 1, ("origin_port", "A"): 1, ("operational_status", "Booked"): 1,
                       ("client_id", "1"): 1}
    assert [r["job_no"] for r in measures.slice_rows(tracker).collect()] == ["J1"]
    # without lists, every searched row counts for every picker
    free = {(r["picker"], r["value"]): r["shipments"] for r in measures.slice_report(tracker, values={}).collect()}
    assert free["client_id", "1"] == 4
