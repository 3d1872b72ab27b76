"""Values of smaller reports on hand-made rows (all people, addresses and amounts are made up for the test)."""

import datetime as dt

from freightlens.plans import access, intercompany, measures, orders, receivables, sales, tracking
from tests.rows import d, dec, doc, table


def by(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def at(text):
    return dt.datetime.fromisoformat(text)


def test_receivables_age_by_the_issued_invoice_before_the_ledger(spark):
    def entry(i, invoice, due):
        return dict(record_id=i, side="customer", company="C001", account="C0000001", type="Customer", invoice=invoice, voucher=f"V{i}",
                    voucher_date=d("2025-01-01"), due=due, amount=dec("10"), settled=dec("0"), amount_reporting=dec("10"), settled_reporting=dec("0"))

    ledger = table(spark, "ledger_entries", [entry(1, "A", d("2023-01-01")), entry(2, "B", d("2025-05-22")), entry(3, "C", d("2025-05-22")), entry(4, "D", None)])
    invoices = table(spark, "invoices", [dict(invoice_id=1, serial_no="A", due_date="2025-06-11"), dict(invoice_id=2, serial_no="B", due_date="soon"),
                                         dict(invoice_id=9, serial_no="A", due_date="2020-01-01")])
    view = receivables.receivables_view(ledger, invoices, table(spark, "shipments", []), as_of="2025-06-01").filter("block = 'INVOICE'")
    assert by(view, "invoice", "due_on", "due_bucket", "bad_debt") == {
        "A": (d("2025-06-11"), "Not reached", False), "B": (d("2025-05-22"), "1-30", False), "C": (d("2025-05-22"), "1-30", False),
        "D": (None, "over 360", False)}


def test_country_commitments(spark):
    def order(i, country, ready, delivered):
        return dict(fo_id=i, origin_country=country, payload=doc(delivery_date=delivered, custom_dates=[{"name": "Cargo Ready Date Actual", "value": ready}]))

    fos = table(spark, "freight_orders", [order(1, "CN", "2025-01-01", "2025-01-11"), order(2, "CN", "2025-01-01", "2025-01-12"),
                                          order(3, "XX", "2025-01-01", "2025-06-01"), order(4, "CN", "2025-01-01", None)])
    found = orders.country_sla(fos, spark.createDataFrame([("CN", 10), ("CN", 8)], "country string, days int"))
    assert by(found, "fo_id", "days_taken", "sla_days", "sla") == {
        1: (10, 10, "Within SLA"), 2: (11, 10, "Breached SLA"), 3: (151, None, "Within SLA")}


def test_portal_logins_by_band(spark):
    users = spark.createDataFrame([(1, "Ann@Example.com", "A", "X"), (2, "test.bob@client.org", "B", "Y"), (3, None, "C", "Z")],
                                  "user_id long, email string, company string, branch string")
    logins = spark.createDataFrame([(1,), (1,), (1,), (2,)], "user_id long")
    assert by(access.user_activity(users, logins), "user_id", "login_band", "user_type", "test_account") == {
        1: ("2+", "internal", False), 2: ("1", "external", True), 3: ("0", "external", False)}


def test_time_from_request_to_response(spark):
    requests = spark.createDataFrame([("J1", at("2025-01-01T00:00"), at("2025-01-02T00:00"), False), ("J1", at("2025-01-03T00:00"), at("2025-01-04T06:30"), True),
                                      ("J2", at("2025-01-01T00:00"), None, None)], "job_no string, requested_at timestamp, responded_at timestamp, success boolean")
    assert by(access.ocr_turnaround(requests), "job_no", "requests", "any_success", "hours", "turnaround") == {
        "J1": (2, True, 30.5, "1 days 6 hours"), "J2": (1, None, None, None)}


def test_offices_by_level_of_role(spark):
    roles = spark.createDataFrame([("all", 0, None, None), ("region", 1, ["R1"], ["O3"]), ("office", 2, ["R1"], ["O3", ""])],
                                  "email string, level int, regions array<string>, offices array<string>")
    offices = spark.createDataFrame([("O1", "R1"), ("O2", "R1"), ("O3", "R2")], "office string, region string")
    extra = spark.createDataFrame([("office", "O1"), ("office", "O3")], "email string, office string")
    found = {(r["email"], r["office"]) for r in access.geo_entitlements(roles, offices, extra).collect()}
    assert found == {("all", "O1"), ("all", "O2"), ("all", "O3"), ("region", "O1"), ("region", "O2"), ("office", "O3"), ("office", "O1")}


def test_rows_are_hidden_before_a_clients_first_visibility_date(spark):
    tracker = table(spark, "tracker", [dict(shipment_id=i, client_id=c, created=d(day)) for i, c, day in
                                       ((1, 1, "2025-01-31"), (2, 1, "2025-02-01"), (3, 2, "2025-02-01"))])
    visibility = spark.createDataFrame([(1, d("2025-03-01"), None), (1, None, d("2025-02-01"))], "client_id long, scope_from date, company_from date")
    assert {r["shipment_id"] for r in measures.visibility_window(tracker, visibility).collect()} == {2}
    assert {r["shipment_id"] for r in measures.visibility_window(tracker, visibility, "2025-01-01").collect()} == {2, 3}


def test_flags_of_tracking_rows(spark):
    tracker = table(spark, "tracker", [dict(shipment_id=1, job_no="J1", house_no="", master_no="M", eta=d("2025-01-01"), eta_feed=d("2025-01-02"), feed_id="F"),
                                       dict(shipment_id=2, job_no="J2", house_no="H", eta=d("2025-01-01"), operational_status="Open")])
    found = measures.tracker_flags(tracker, ["J1"])
    assert by(found, "job_no", "blank_house_no", "blank_master_no", "watched", "display_status", "eta_shown", "tracked") == {
        "J1": (True, False, True, "Initialized", d("2025-01-02"), True), "J2": (False, True, False, "Open", d("2025-01-01"), False)}


def test_packing_lists_by_upload(spark):
    tracker = table(spark, "tracker", [dict(shipment_id=1, job_no="J", container_no=c, feed_id="F", created=d("2025-01-01"), updated_at=at("2025-01-03T12:00"), packing_lists=p)
                                       for c, p in (("A", "[]"), ("B", '[{"serial_number": "L"}]'))] + [dict(shipment_id=2, updated_at=at("2025-01-03T12:00"))])
    assert by(tracking.packing_list_uploads(tracker), "shipment_id", "has_packing_list", "delay_days", "delay_hours") == {1: (True, 2, 60)}


def test_links_of_intercompany_documents(spark):
    ledger = table(spark, "ledger_entries", [dict(record_id=i, side="customer", type="Customer", company="C1", account="C2", invoice=n)
                                             for i, n in enumerate(("E1-fti-1", "INV-X-CN-2", "INV-3", "INV-4", "FTI-5"))])
    invoices = table(spark, "invoices", [dict(invoice_id=8, serial_no="INV-3"), dict(invoice_id=7, serial_no="INV-3")])
    assert by(intercompany.ic_document_links(ledger, invoices, "f/", "i/"), "document", "link") == {
        "E1-fti-1": "f/E1/E1-fti-1.pdf", "INV-X-CN-2": "f/INV/INV-X-CN-2.pdf", "INV-3": "i/7", "INV-4": None, "FTI-5": None}


def test_profit_is_spread_by_lifecycle(spark):
    gp = spark.createDataFrame([(1, "NEW", dec("5")), (2, "MATURE 36+", dec("7")), (None, "NA", dec("9"))], "shipment_id long, lifecycle string, usd decimal(18,4)")
    shipments = table(spark, "shipments", [dict(shipment_id=1, financial_status="Closed"), dict(shipment_id=2)])
    assert by(sales.gp_by_lifecycle(gp, shipments), "shipment_id", "gp_new", "gp_mature_12_36", "gp_mature_36", "invoicing_status", "invoiced", "closed") == {
        1: (5, 0, 0, "Closed", True, True), 2: (0, 0, 7, "Not Invoiced", False, False), None: (0, 0, 0, "Not Invoiced", False, False)}


def test_commission_counts_history_of_shipments_not_invoiced(spark):
    shipments = table(spark, "shipments", [dict(shipment_id=i, client_id=1, client="c", operational_date=d(day), financial_status=status) for i, day, status in
                                           ((1, "2020-01-01", None), (2, "2020-06-01", "Invoiced"), (3, "2020-11-01", "Closed"))])
    assert by(sales.commission_shipments(shipments, "2025-01-01"), "shipment_id", "age", "lifecycle", "closed") == {
        2: (60, "MATURE 36+", False), 3: (60, "MATURE 36+", True)}


def test_commitments_of_an_order_and_the_first_segment_that_ran_late(spark):
    document = doc(loading_date="2025-02-15", arrival_date="2025-03-07", delivery_date="2025-03-12",
                   date_templates=[{"name": "Cargo Ready Date Actual", "value": "2025-02-10"}])
    line = dict(company_id=1, po_no="P", qty_ordered=dec("1"), requisition_approved=d("2025-01-01"), po_approved=d("2025-01-01"))
    lines = table(spark, "po_lines", [dict(line, line_id=1, supplier_id="S1"), dict(line, line_id=2, supplier_id="S2")])
    links = table(spark, "po_links", [dict(line_id=i, fo_id=9, company_id=1, quantity=dec("1")) for i in (1, 2)])
    fos = table(spark, "freight_orders", [dict(fo_id=9, origin_country="CN", service="SEA_FCL", payload=document)])
    supplier_days = spark.createDataFrame([("S1", 10), ("S2", 60)], "supplier_id string, days int")
    country_days = spark.createDataFrame([("CN", 5)], "country string, days int")
    transit_days = spark.createDataFrame([("SEA", 25)], "mode string, days int")
    given = lines, links, fos, supplier_days, country_days, transit_days
    # 40 days to make the goods, 5 to load and 5 to deliver them; promised are the supplier's and the country's days and 15 more
    assert by(orders.health_check(*given), "line_id", "actual_lead_time", "committed_lead_time", "health") == {1: (50, 30, "Minor"), 2: (50, 80, "Healthy")}
    assert by(orders.delay_reason(*given), "line_id", "supplier_score", "transit_score", "delay_reason") == {1: (-3.0, 1.0, "Supplier"), 2: (1.0, 1.0, None)}
    assert by(orders.supplier_sla(lines, links, fos, supplier_days), "line_id", "reaction_days", "variance", "sla") == {
        1: (40, 30, "Breached"), 2: (40, -20, "Within")}


def test_links_of_shipments(spark):
    tracker = table(spark, "tracker", [dict(shipment_id=1, job_no="J1", container_no="B1", service="SEA_FCL", house_no="H"),
                                       dict(shipment_id=2, job_no="J2", container_no="B2", service="AIR_X", master_no="M"),
                                       dict(shipment_id=3, job_no=None, container_no=None, service="SEA_FCL")])
    attachments = spark.createDataFrame([("J1", "house_bill", "d1", True), ("J1", "house_bill", "d2", True), ("J1", "house_bill", "d3", False),
                                         ("J2", "master_bill", "d4", None)], "job_no string, kind string, document_id string, shared boolean")
    found = tracking.shipment_links(tracker, "s/", attachments, "f/")
    assert by(found, "shipment_id", "share_link", "booking_no", "house_bill_link", "master_bill_link") == {
        1: ("s/B1", "H", "f/d2", None), 2: ("s/J2", "M", None, None), 3: (None, None, None, None)}


def test_each_profile_of_the_tracking_view_shows_its_own_columns(spark):
    row = dict(shipment_id=1, job_no="J1", client_id=5, office="O", created=d("2025-06-01"), line_of_business="Freight", service="SEA_FCL",
               operational_status="Open", carrier="C1", loading=d("2025-06-02"), arrival=d("2025-06-11"))
    tracker = table(spark, "tracker", [row, dict(row, shipment_id=2, job_no="J2", operational_status="Cancelled", carrier="?")])
    shipments = table(spark, "shipments", [dict(shipment_id=1, job_no="J1", client="Real Name", client_id=5, sales_user="Ann Example")])
    carriers = table(spark, "carriers", [dict(carrier_id=1, code="C1", name="Line One")])
    aliases = spark.createDataFrame([(5, "Demo Co")], "client_id long, alias string")

    def view(profile):
        return tracking.tracker_view(tracker, table(spark, "date_changes", []), shipments, profile, carriers=carriers, aliases=aliases)

    client, app, demo = (view(p) for p in ("client", "app", "demo"))
    assert by(client, "shipment_id", "carrier_name", "travel_days", "tracking_state") == {1: ("Line One", 10, "Loaded")}
    assert by(app, "shipment_id", "carrier_name", "sales_user") == {1: ("Line One", "Ann Example"), 2: ("NA", None)}
    assert by(demo, "shipment_id", "client") == {1: "Demo Co"} and "sales_user" not in demo.columns
