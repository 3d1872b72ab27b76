"""Shipment-document jobs on hand-built freight orders (all values are made up for the test)."""

from freightlens.plans import orders as o
from tests.rows import d, doc, table

CRD_A, CRD_E = "Cargo Ready Date Actual", "Cargo Ready Date Estimated"


def by_id(df):
    return {r["fo_id"]: r for r in df.collect()}


def test_named_milestones_fallbacks(spark):
    fos = table(spark, "freight_orders", [
        # templates present: actual from templates; custom-first estimated reads custom
        {"fo_id": 1, "payload": doc(date_templates=[{"name": CRD_A, "value": "2025-01-05"},
                                                    {"name": CRD_E, "value": "2025-01-01"}],
                                    custom_dates=[{"name": CRD_E, "value": "2025-01-03"}])},
        # empty template array is present and stops the fallback to custom dates
        {"fo_id": 2, "payload": doc(date_templates=[], custom_dates=[{"name": CRD_A, "value": "2025-02-01"}])},
        # JSON null templates fall back; repeated names take the first; bad dates give null
        {"fo_id": 3, "payload": doc(date_templates=None, custom_dates=[{"name": "POD Date", "value": "2025-03-09"},
                                                                       {"name": "POD Date", "value": "2025-03-10"},
                                                                       {"name": "D/O Date", "value": "09/03/2025"}])},
        {"fo_id": 4, "payload": None},
        # custom dates hold the actual date, so crd takes it over the estimate
        {"fo_id": 5, "payload": doc(custom_dates=[{"name": CRD_E, "value": "2025-04-01"},
                                                  {"name": CRD_A, "value": "2025-04-04"}])},
    ])
    r = by_id(o.named_milestones(fos))
    assert r[1]["crd_actual"] == d("2025-01-05") and r[1]["crd_estimated"] == d("2025-01-03")
    # crd searches custom dates first; they lack the actual date, so the estimate stands in
    assert r[1]["crd"] == d("2025-01-03")
    assert r[5]["crd"] == d("2025-04-04") and r[5]["crd_actual"] == d("2025-04-04")
    assert r[2]["crd_actual"] is None and r[2]["crd"] == d("2025-02-01")
    assert r[3]["pod_date"] == d("2025-03-09") and r[3]["do_date"] is None
    assert all(v is None for k, v in r[4].asDict().items() if k != "fo_id")


def test_actual_dates_skip_transshipment(spark):
    updates = [
        {"status": "Vessel Arrival", "date": "2025-03-03", "comments": "Transshipment Port: Yes"},
        {"status": "actual time of arrival", "date": "2025-03-09", "comments": "transshipment port: no"},
        {"status": "Vessel arrival", "date": "bad", "comments": "Transshipment Port: No"},
        {"status": "Actual Time of Departure", "date": "2025-02-01", "comments": "Transshipment Port: No"},
    ]
    fos = table(spark, "freight_orders", [{"fo_id": 1, "payload": doc(status_updates=updates)},
                                          {"fo_id": 2, "payload": doc(status_updates=[])}])
    r = by_id(o.actual_dates_job(fos))
    assert r[1]["actual_arrival"] == d("2025-03-09") and r[1]["actual_departure"] == d("2025-02-01")
    assert r[2]["actual_arrival"] is None


def test_equipment_summary_examples(spark):
    fos = table(spark, "freight_orders", [
        {"fo_id": 1, "payload": doc(equipment=["2 x 20 ft Dry", "3 x 40 ft Dry"],
                                    equipment_details=[{"equipment_no": "A1"}, {"equipment_no": "B2"}],
                                    cargo=[{"package_type": "PLT"}, {"package_type": "BX"}, {"package_type": "PLT"}])},
        {"fo_id": 2, "payload": doc(equipment=[])},
        # equipment held as a string that contains the array
        {"fo_id": 3, "payload": doc(equipment='["1 x 40 ft High Cube"]')},
        {"fo_id": 4, "payload": None},
    ])
    r = by_id(o.equipment_summary(fos))
    assert 4 not in r
    one = r[1]
    assert (one["n20"], one["n40"], one["containers"], one["teu"]) == (2, 3, 5, 8)
    assert one["container_list"] == "A1 | B2" and one["equipment_label"] == "2 x 20 ft Dry + 3 x 40 ft Dry"
    assert one["package_types"] == "BX, PLT"
    assert (r[2]["n20"], r[2]["n40"], r[2]["containers"], r[2]["teu"], r[2]["equipment_label"]) == (None, None, 0, 0, None)
    assert (r[3]["n40"], r[3]["teu"]) == (1, 2)


def test_booking_bands(spark):
    rows = []
    for fo_id, etd in ((7, "2025-01-08"), (8, "2025-01-09"), (10, "2025-01-11"), (11, "2025-01-12")):
        rows.append({"fo_id": fo_id, "payload": doc(etd=etd, custom_dates=[{"name": CRD_A, "value": "2025-01-01"}])})
    rows.append({"fo_id": 1, "payload": doc(loading_date="2025-01-02")})
    r = by_id(o.exception_booking(table(spark, "freight_orders", rows), as_of="2025-12-31"))
    assert [r[i]["colour"] for i in (7, 8, 10, 11)] == ["green", "yellow", "yellow", "red"]
    assert r[1]["colour"] == "dark green"


def test_transit_and_customs(spark):
    fos = table(spark, "freight_orders", [
        {"fo_id": 1, "payload": doc(loading_date="2025-12-01", pta="2025-12-20", eta_feed="2025-12-24")},
        {"fo_id": 2, "payload": doc(loading_date="2025-12-01", pta="2025-12-20", eta_feed="2025-12-22")},
        {"fo_id": 3, "payload": doc(loading_date="2025-12-01", pta="2025-12-20")},
        {"fo_id": 4, "payload": doc(pta="2025-12-20")},
        {"fo_id": 5, "payload": doc(arrival_date="2025-12-28")},
        {"fo_id": 6, "payload": doc(arrival_date="2025-12-20")},
    ])
    t = by_id(o.exception_transit(fos, as_of="2025-12-31"))
    assert [t[i]["colour"] for i in (1, 2, 3, 4)] == ["red", "yellow", "green", None]
    c = by_id(o.exception_customs(fos, as_of="2025-12-31"))
    assert c[5]["colour"] == "yellow" and c[6]["colour"] == "red" and c[1]["colour"] is None


def test_shipment_status_order(spark):
    fos = table(spark, "freight_orders", [
        {"fo_id": 1, "job_no": "J1", "payload": doc(arrival_date="2025-01-01", delivery_date="2025-01-02",
                                                    operational_status="Cancelled")},
        {"fo_id": 2, "job_no": "J2", "payload": doc(operational_status="CANCELLED by client")},
        {"fo_id": 3, "job_no": "J3", "payload": doc(loading_date="2025-12-01")},
        {"fo_id": 4, "job_no": "J4", "payload": doc(loading_date="2025-12-01", arrival_date="2025-12-20")},
        {"fo_id": 5, "job_no": "J5", "payload": doc(etd="2026-01-05", eta="2026-02-01")},
        {"fo_id": 6, "job_no": "J6", "payload": doc(), "pre_alert_at": None},
        {"fo_id": 7, "job_no": None, "payload": None},
    ])
    r = by_id(o.shipment_status(fos, as_of="2025-12-31"))
    assert [r[i]["status"] for i in range(1, 8)] == [
        "Delivered", "Cancelled", "In transit", "Arrived", "Booked", "Pending Quotation Approval", "Pending Quotation"]
