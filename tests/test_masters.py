"""Master-data look-up jobs on hand-built orders and masters (all values are made up for the test)."""

from freightlens.plans import masters as ms
from freightlens.plans import tracking as tr
from tests.rows import d, dec, doc, table


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_resolve_geography_modes_hub_and_fallbacks(spark):
    fos = table(spark, "freight_orders", [
        # sea with a job: the document's ports win over the order's
        {"fo_id": 1, "job_no": "J1", "service": "SEA_IMPORT", "origin_port": "XXXXX", "destination_port": "YYYYY",
         "destination_country": "ZZ",
         "payload": doc(service="SEA_IMPORT", origin_port="CNSHA", destination_port="AEJEA",
                        destination_country="AE")},
        # air without a job: the order's ports; unknown destination airport gives null
        {"fo_id": 2, "service": "AIR_EXPORT", "origin_port": "DXB", "destination_port": "NOPE",
         "destination_country": "QQ"},
        # land import uses the hub for origin name and country; land export only for destination and region
        {"fo_id": 3, "service": "LAND_IMPORT", "origin_port": "RUH", "destination_port": "DXB"},
        {"fo_id": 4, "service": "land_export", "origin_port": "RUH", "destination_port": "DXB",
         "destination_country": "AE"},
        # no service at all: TBA
        {"fo_id": 5, "service": None, "origin_port": "CNSHA", "destination_port": "AEJEA"},
    ])
    tracker = table(spark, "tracker", [
        {"shipment_id": 1, "job_no": "J1", "discharge_port": "OMSOH"},
        {"shipment_id": 1, "job_no": "J1", "discharge_port": "AEJEA"},
        {"shipment_id": 1, "job_no": "J1", "discharge_port": None},
    ])
    ports = spark.createDataFrame([
        ("SEA", "CNSHA", "Shanghai", "cn", "Asia"),
        ("SEA", "CNSHA", "Shanghai old", "CN", "Asia"),  # second row per code: the smaller name wins
        ("SEA", "AEJEA", "Jebel Ali port", "AE", "Gulf"),
        ("AIR", "DXB", "Dubai Intl", "AE", "Gulf"),
        ("AIR", "CNSHA", "Not a port", "XX", "Nowhere"),  # other mode: never used for sea
    ], "mode string, code string, name string, country string, region string")
    countries = spark.createDataFrame([("AE", "Emirates"), ("ZZ", "Wrong")], "code string, name string")
    r = by(ms.resolve_geography(fos, tracker, ports, countries, land_hub="Hub"), "fo_id")
    assert (r[1]["origin_port_name"], r[1]["origin_country"], r[1]["origin_region"]) == ("SHANGHAI", "CN", "ASIA")
    assert (r[1]["destination_port_name"], r[1]["destination_country"]) == ("JEBEL ALI PORT", "EMIRATES")
    assert r[1]["discharge_port"] == "OMSOH"
    assert r[2]["origin_port_name"] == "DUBAI INTL" and r[2]["destination_port_name"] is None
    assert r[2]["destination_country"] is None and r[2]["discharge_port"] is None
    assert (r[3]["origin_port_name"], r[3]["origin_country"], r[3]["origin_region"]) == ("HUB", "HUB", "HUB")
    assert (r[4]["origin_port_name"], r[4]["origin_country"], r[4]["origin_region"]) == ("TBA", "TBA", "HUB")
    assert (r[4]["destination_port_name"], r[4]["destination_region"]) == ("HUB", "HUB")
    assert all(r[5][c] == "TBA" for c in ("origin_port_name", "origin_country", "destination_port_name"))
    assert len(r) == 5


def carriers(spark):
    return table(spark, "carriers", [
        {"carrier_id": 3, "code": "MAEU", "name": "Second"}, {"carrier_id": 1, "code": "MAEU", "master_carrier": "Group"},
        {"carrier_id": 2, "code": "MAEU", "name": "First"}, {"carrier_id": 4, "code": "EK", "name": "Airline", "master_carrier": ""},
        {"carrier_id": 5, "code": "", "name": "Nobody"}])


def test_resolve_carrier_one_name_per_code(spark):
    fos = table(spark, "freight_orders", [
        {"fo_id": 1, "job_no": "J1", "payload": doc(service="SEA_IMPORT", carrier="MAEU")},
        {"fo_id": 2, "job_no": "J2", "payload": doc(service="AIR_IMPORT", carrier=" EK ")},
        {"fo_id": 3, "job_no": "J3", "payload": doc(service="SEA_IMPORT", carrier="ZZZZ")},
        {"fo_id": 4, "service": "SEA_IMPORT"},
        {"fo_id": 5, "job_no": "J5", "payload": doc(service="SEA_IMPORT", carrier="")},
    ])
    r = ms.resolve_carrier(fos, carriers(spark)).collect()
    assert {x["fo_id"]: x["carrier_name"] for x in r} == {1: "First", 2: "Airline", 3: None, 4: None, 5: None} and len(r) == 5


def test_canonical_carrier_prefers_the_master_carrier(spark):
    codes = ["MAEU", "EK", " EK", "ZZZZ", "", None, "MAEU"]
    tracker = table(spark, "tracker", [{"shipment_id": i, "carrier": c, "service": "SEA_IMPORT"} for i, c in enumerate(codes)])
    r = by(tr.canonical_carrier(tracker, carriers(spark)), "shipment_id")
    assert [r[i]["carrier"] for i in range(len(codes))] == ["Group", "Airline", "Airline", "NA", "NA", "NA", "Group"]


def rule(rule_id, exception, severity, lo, hi, company=10, mode=None, port=None, active="Yes"):
    return {"rule_id": rule_id, "company_id": company, "exception": exception, "severity": severity, "min_days": lo, "max_days": hi,
            "mode": mode, "destination_port": port, "active": active}


def test_sla_thresholds_keys_and_inactive_rules(spark):
    lines = table(spark, "po_lines", [{"line_id": 1, "company_id": 10}, {"line_id": 2, "company_id": 20}])
    links = table(spark, "po_links", [
        {"line_id": 1, "fo_id": 7, "company_id": 10, "quantity": dec("1")},
        {"line_id": 1, "fo_id": 7, "company_id": 10, "quantity": dec("1")},  # duplicate link, one row
        {"line_id": 2, "fo_id": 7, "company_id": 20, "quantity": dec("1")},
    ])
    fos = table(spark, "freight_orders", [{"fo_id": 7, "service": "SEA_IMPORT", "destination_port": "AEJEA"}])
    rules = table(spark, "sla_rules", [
        rule(5, "Booking Performance", "Green", 0, 9), rule(2, "Booking Performance", "Green", 0, 7),  # the smaller id counts
        rule(1, "Booking Performance", "Green", 0, 5, active="No"), rule(3, "Booking Performance", "Red", 10, None, mode="Air"),
        rule(6, "Transit Delay", "Yellow", 1, 3, mode="Sea"), rule(4, "Transit Delay", "Yellow", 5, 9, mode="Air"),
        rule(8, "Customs Clearance & Delivery", "Green", 0, 2, mode="Sea", port="AEJEA"),
        rule(7, "Customs Clearance & Delivery", "Green", 0, 9, mode="Sea", port="OMSOH"),
        rule(9, "Booking Performance", "Green", 0, 5, company=20, active=None),
    ])
    r = by(ms.sla_thresholds(lines, links, fos, rules), "line_id")
    assert len(r) == 2
    one = r[1]
    assert (one["booking_green_min"], one["booking_green_max"], one["booking_red_min"]) == (0, 7, 10)
    assert one["booking_red_max"] is None and one["booking_yellow_min"] is None
    assert (one["transit_yellow_min"], one["transit_yellow_max"], one["customs_green_max"]) == (1, 3, 2)
    assert r[2]["booking_green_max"] is None


def test_customs_value_takes_the_latest_rate_and_counts_the_unrated(spark):
    rate = lambda a, b, day, value: {"from_currency": a, "to_currency": b, "rate_date": d(day), "value": dec(value)}
    fx = table(spark, "fx_rates", [
        rate("EUR", "USD", "2025-09-01", "1.1"), rate("EUR", "USD", "2025-09-28", "1.2"), rate("EUR", "USD", "2025-09-28", "1.3"),
        rate("EUR", "USD", "2025-10-01", "9"), rate("EUR", "AED", "2025-09-01", "4"), rate("USD", "AED", "2025-09-30", "3.67"), rate("GBP", "USD", "2025-01-01", "1.5")])
    row = lambda n, shipment, value, currency, day="2024-01-01": {
        "declaration_id": n, "shipment_id": shipment, "value": value and dec(value), "currency": currency, "entry_date": day and d(day)}
    declarations = table(spark, "customs_declarations", [
        row(1, 1, "100", "EUR"), row(2, 1, "0.00005", "EUR"), row(3, 2, "50", "USD"), row(4, 3, "10", "GBP"), row(5, 3, "10", "eur"),
        row(6, 4, None, "EUR"), row(7, 4, "1", None), row(8, 4, "1", "EUR", None)])
    r = by(ms.customs_value(declarations, fx), "shipment_id")
    assert set(r) == {1, 2, 3}
    assert tuple(r[1])[1:] == (2, dec("400.0004"), dec("130.0001"), 0)
    assert tuple(r[2])[1:] == (1, dec("183.5"), dec("50"), 0)
    assert tuple(r[3])[1:] == (2, None, dec("15"), 2)
