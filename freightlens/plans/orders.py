"""Purchase orders and freight orders.

PO lines (``po_lines``) ship on freight orders (``freight_orders``) through a
many-to-many bridge (``po_links``) that carries the shipped quantity. A
freight order carries a JSON shipment document per office. These jobs answer:
what has shipped, what is outstanding, what is late, and why.

Scale notes:

* The shipment document is parsed once per freight order and document
  (local or remote office) and read in layered projections with field
  access and higher-order functions; nothing leaves the JVM.
* Per-line and per-order roll-ups are aggregates with map-side combining
  (``min(struct)`` instead of a sorted window for "first by need-by date").
* Literal dimensions (unit factors, charge categories) are CASE chains; the
  only explicit broadcast is the FX rate per currency, one row per currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.dates import as_date, days, text_date
from freightlens.functions.docs import SHIPMENT_DOC, first_named, leading_int, milestone, parse, text_array
from freightlens.functions.text import after_first, before_first, join_in_order, lookup, plain_decimal, present, sorted_join
from freightlens.operators.relational import concat_agg, left_join_spreading_nulls, position_in_group

DEC = "decimal(18,4)"

# --------------------------------------------------------------------------------------------
# Lines and links
# --------------------------------------------------------------------------------------------


def distinct_links(links: DataFrame) -> DataFrame:
    """Link rows with exact duplicates counted once."""
    return links.dropDuplicates()


def pair_quantities(links: DataFrame) -> DataFrame:
    """Shipped quantity per (line_id, fo_id) pair, exact duplicate link rows counted once.

    This one aggregate feeds the pair keys, the pair quantities and the
    per-line balances, so a plan that needs all three reads and shuffles the
    links once per shape and Spark reuses the exchange.
    """
    rows = links.filter(F.col("line_id").isNotNull() & F.col("fo_id").isNotNull())
    return distinct_links(rows).groupBy("line_id", "fo_id").agg(F.sum("quantity").cast(DEC).alias("quantity"))


def link_pairs(links: DataFrame, lines: DataFrame | None = None, fos: DataFrame | None = None) -> DataFrame:
    """Distinct (line_id, fo_id) pairs, optionally only those whose line and freight order exist."""
    pairs = pair_quantities(links).select("line_id", "fo_id")
    if lines is not None:
        pairs = pairs.join(lines.select("line_id"), "line_id", "left_semi")
    if fos is not None:
        pairs = pairs.join(fos.select("fo_id"), "fo_id", "left_semi")
    return pairs


def uom_factor(uom: Column, factors: dict[str, int] = config.UOM_FACTORS) -> Column:
    """Inner units per order unit: the case size for exact ``CASE OF n`` texts, else 1."""
    return lookup(uom, factors, 1).cast("int")


def convert_uom(lines: DataFrame, factors: dict[str, int] = config.UOM_FACTORS) -> DataFrame:
    factor = uom_factor(F.col("uom"), factors)
    return lines.select(
        "line_id", "uom", factor.alias("factor"), (F.col("qty_ordered") * factor).cast(DEC).alias("inner_qty")
    )


def shipped_per_line(links: DataFrame) -> DataFrame:
    """Shipped quantity and number of linked freight orders per line (pairs are unique, so a count)."""
    return pair_quantities(links).groupBy("line_id").agg(
        F.sum("quantity").cast(DEC).alias("shipped"), F.count(F.lit(1)).alias("links")
    )


def po_balance(lines: DataFrame, links: DataFrame, factors: dict[str, int] = config.UOM_FACTORS) -> DataFrame:
    """Ordered minus shipped per line, in order units and inner units. shipped + balance = ordered."""
    factor = uom_factor(F.col("uom"), factors)
    shipped = F.coalesce(F.col("shipped"), F.lit(0).cast(DEC))
    balance = (F.col("qty_ordered") - shipped).cast(DEC)
    return (
        lines.select("line_id", "qty_ordered", "uom")
        .join(shipped_per_line(links), "line_id", "left")
        .select(
            "line_id", "qty_ordered", shipped.alias("shipped"), balance.alias("balance"), factor.alias("factor"),
            (F.col("qty_ordered") * factor).cast(DEC).alias("inner_ordered"),
            (shipped * factor).cast(DEC).alias("inner_shipped"),
            (balance * factor).cast(DEC).alias("inner_balance"),
            F.coalesce(F.col("links"), F.lit(0)).cast("bigint").alias("links"),
        )
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: the 1-based position of line_id within its exact po_no (null po_no is one group)."""
    return position_in_group(lines, ["po_no"], "line_id", "line_no")


def open_line_status(balance: Column, status: Column, need_by: Column, as_of,
                     pending_days: int = config.PENDING_WINDOW_DAYS) -> Column:
    """Completed / Due / Pending / Not Due / Cancelled; null when no rule applies."""
    as_of = as_date(as_of)
    up = F.upper(status)
    live = (balance > 0) & (up != F.lit("CANCELLED"))
    return (
        F.when(balance == 0, "Completed")
        .when(live & (need_by <= as_of), "Due")
        .when(live & (need_by > as_of) & (need_by <= F.date_add(as_of, pending_days)), "Pending")
        .when(live & (need_by > F.date_add(as_of, pending_days)), "Not Due")
        .when(up == F.lit("CANCELLED"), "Cancelled")
    )


def line_type(status: Column) -> Column:
    """Row type from the line status text: Cancelled, Closed, Completed, else Pending."""
    return (
        F.when(status.rlike("(?i)cancel"), "Cancelled")
        .when(status.rlike("(?i)close"), "Closed")
        .when(status.rlike("(?i)comple"), "Completed")
        .otherwise("Pending")
    )


def po_open_lines(lines: DataFrame, links: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """Which lines are open and which are due, with line number, shipped quantity and balance."""
    numbered = with_line_numbers(lines.select("line_id", "po_no", "qty_ordered", "status", "need_by"))
    shipped = F.coalesce(F.col("shipped"), F.lit(0).cast(DEC))
    balance = (F.col("qty_ordered") - shipped).cast(DEC)
    return numbered.join(shipped_per_line(links), "line_id", "left").select(
        "line_id", "po_no", "line_no", "qty_ordered", shipped.alias("qty_shipped"), balance.alias("balance"),
        open_line_status(balance, F.col("status"), F.col("need_by"), as_of).alias("line_status"),
    )


def row_id(po_no: Column, line_id: Column, block: Column, fo_id: Column) -> Column:
    """Stable 64-character hex SHA-256 row id of a PO view row."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in (po_no, line_id, block, fo_id)]
    return F.sha2(F.concat_ws("\u001f", *parts), 256)


def number_po_lines(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Line numbers plus a hashed row id for each shipped (line, order) row and each master row."""
    numbered = with_line_numbers(lines.select("line_id", "po_no"))
    shipped = link_pairs(links).join(numbered, "line_id", "inner").withColumn("block", F.lit("shipped"))
    master = numbered.withColumn("fo_id", F.lit(None).cast("bigint")).withColumn("block", F.lit("master"))
    rows = shipped.unionByName(master)
    return rows.select(
        "line_id", "fo_id", "po_no", "line_no", "block",
        row_id(F.col("po_no"), F.col("line_id"), F.col("block"), F.col("fo_id")).alias("row_id"),
    )


# --------------------------------------------------------------------------------------------
# Shipment documents
# --------------------------------------------------------------------------------------------


def company_office(company_id: Column, offices=config.COMPANY_OFFICES, base: int = config.COMPANY_ID_BASE) -> Column:
    """Default office of an ordering company: position (company_id - base) mod len(offices)."""
    arr = F.array(*[F.lit(o) for o in offices])
    return F.get(arr, F.pmod(company_id - F.lit(base), F.lit(len(offices))).cast("int"))


def select_payload(lines: DataFrame, links: DataFrame, fos: DataFrame, companies: DataFrame | None = None,
                   carry: list[str] | tuple[str, ...] = (), with_quantity: bool = False) -> DataFrame:
    """Pick the shipment document of the ordering company's office for each (line, order) pair.

    Local (the order's office) wins over remote; with neither, both are null.
    ``companies`` may map company_id to office; by default the office comes
    from the company id. ``carry`` names further freight-order columns to keep,
    so callers need not join the orders a second time; ``with_quantity``
    keeps the pair's shipped quantity.
    """
    if companies is None:
        line_office = lines.select("line_id", company_office(F.col("company_id")).alias("company_office"))
    else:
        line_office = lines.select("line_id", "company_id").join(
            companies.select("company_id", F.col("office").alias("company_office")), "company_id", "left"
        ).drop("company_id")
    fo_cols = ["fo_id", "office", "remote_office", "payload", "remote_payload"]
    fo_cols += [c for c in carry if c not in fo_cols]
    keys = pair_quantities(links) if with_quantity else link_pairs(links)
    pairs = keys.join(fos.select(*fo_cols), "fo_id", "inner").join(line_office, "line_id", "left")
    local = F.col("company_office") == F.col("office")
    remote = F.col("company_office") == F.col("remote_office")
    kept = [c for c in carry if c not in ("fo_id", "line_id")]
    return pairs.select(
        "line_id", "fo_id",
        F.when(local, "local").when(remote, "remote").alias("source"),
        F.when(local, F.col("payload")).when(remote, F.col("remote_payload")).alias("payload"),
        *kept, *(["quantity"] if with_quantity else []),
    )


def with_document(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse the shipment document once into ``doc``."""
    return df.withColumn("doc", parse(F.col(payload), SHIPMENT_DOC))


CRD_ACTUAL = "Cargo Ready Date Actual"
CRD_ESTIMATED = "Cargo Ready Date Estimated"

# Leaf columns used only to build others; dropped once the layers are built.
_HELPERS = ("_crd_actual_custom", "_crd_estimated_templates", "_equipment", "_eta_preference", "_etd_preference")


def document_leaves(doc: Column) -> dict[str, Column]:
    """Every direct read of a parsed shipment document: dates, named milestones and arrays.

    These form the first layer, so each read is evaluated once per row even
    when several rules use it.
    """
    date = {k: text_date(doc[k]) for k in ("ptd", "etd", "etd_feed", "pta", "eta", "eta_feed")}
    package_types = F.array_distinct(F.transform(doc["cargo"], lambda c: c["package_type"]))
    return {
        **date,
        "pickup": text_date(doc["pickup_date"]),
        "departure": text_date(doc["loading_date"]),
        "arrival": text_date(doc["arrival_date"]),
        "delivery": text_date(doc["delivery_date"]),
        "_eta_preference": doc["eta_preference"],
        "_etd_preference": doc["etd_preference"],
        "crd_actual": milestone(doc, CRD_ACTUAL),
        "_crd_actual_custom": milestone(doc, CRD_ACTUAL, custom_first=True),
        "crd_estimated": milestone(doc, CRD_ESTIMATED, custom_first=True),
        "_crd_estimated_templates": milestone(doc, CRD_ESTIMATED),
        "cleared_origin": milestone(doc, "Goods Cleared at Origin Customs"),
        "cleared_destination": milestone(doc, "Goods Cleared at Destination Customs"),
        "pod_date": milestone(doc, "POD Date"),
        "do_date": milestone(doc, "D/O Date"),
        "do_expiry": milestone(doc, "D/O Expiry Date"),
        **actual_dates(doc),
        "_equipment": text_array(doc["equipment"]),
        "container_list": join_in_order(F.transform(doc["equipment_details"], lambda e: e["equipment_no"]), " | "),
        "package_types": sorted_join(package_types, ", "),
    }


def document_rules() -> dict[str, Column]:
    """Second layer: date families, combined cargo-ready dates and container counts, over the leaves."""
    c = F.col
    return {
        "committed_eta": F.coalesce(c("pta"), c("eta")),
        "best_eta": F.coalesce(c("eta_feed"), c("eta"), c("pta")),
        "eta_source": F.when((c("_eta_preference") == "eta_tracking") & c("eta").isNotNull(), "Tracking")
        .when((c("_eta_preference") == "eta_standard") & c("eta").isNotNull(), "Manual"),
        "committed_etd": F.coalesce(c("ptd"), c("etd")),
        "best_etd": F.coalesce(c("etd_feed"), c("etd"), c("ptd")),
        "etd_source": F.when((c("_etd_preference") == "etd_tracking") & c("etd").isNotNull(), "Tracking")
        .when((c("_etd_preference") == "etd_standard") & c("etd").isNotNull(), "Manual"),
        "crd": F.coalesce(c("_crd_actual_custom"), c("crd_estimated")),
        # Cargo-ready date of the lead-time segments: templates first for both names.
        "crd_t": F.coalesce(c("crd_actual"), c("_crd_estimated_templates")),
        "n20": container_count(c("_equipment"), " x 20 ft"),
        "n40": container_count(c("_equipment"), " x 40 ft"),
        "equipment_label": join_in_order(c("_equipment"), " + "),
    }


def document_totals() -> dict[str, Column]:
    """Third layer: container total and TEU from the counts (each defaults to 0)."""
    n20, n40 = F.coalesce(F.col("n20"), F.lit(0)), F.coalesce(F.col("n40"), F.lit(0))
    return {"containers": (n20 + n40).cast("int"), "teu": (n20 + F.lit(2) * n40).cast("int")}


def with_document_facts(df: DataFrame) -> DataFrame:
    """Add every date family, milestone and equipment column read from the parsed ``doc``.

    Built as three projections: a rule that reads a costly value (a parsed
    array, a milestone search) refers to it by column, and Catalyst keeps a
    costly value that is used more than once in its own projection, so the
    document is searched once per row and value.
    """
    layers = (document_leaves(F.col("doc")), document_rules(), document_totals())
    for layer in layers:
        df = df.select(*[c for c in df.columns if c not in layer], *[v.alias(k) for k, v in layer.items()])
    return df.drop(*_HELPERS)


def actual_dates(doc: Column) -> dict[str, Column]:
    """Earliest final (non-transshipment) actual departure and arrival from the status updates."""
    updates = doc["status_updates"]

    def earliest(markers: tuple[str, ...]) -> Column:
        def keep(u: Column) -> Column:
            status = F.lower(u["status"])
            hit = None
            for m in markers:
                cond = F.contains(status, F.lit(m.lower()))
                hit = cond if hit is None else hit | cond
            return hit & F.contains(F.lower(u["comments"]), F.lit("transshipment port: no"))

        return F.array_min(F.transform(F.filter(updates, keep), lambda u: text_date(u["date"])))

    return {
        "actual_departure": earliest(("Actual Time of Departure", "Vessel departure")),
        "actual_arrival": earliest(("Actual Time of Arrival", "Vessel arrival")),
    }


def container_count(equipment: Column, marker: str) -> Column:
    """Sum of the leading counts of equipment items containing ``marker``; null when none does."""
    items = F.filter(equipment, lambda x: F.contains(x, F.lit(marker)))
    counts = F.transform(items, leading_int)
    total = F.aggregate(counts, F.lit(None).cast("int"),
                        lambda acc, n: F.when(n.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + n))
    return F.when(F.size(items) > 0, total)


def attribute_columns(doc: Column) -> dict[str, Column]:
    """Service, mode, direction, ports, incoterms and cargo measures, document first once a job exists."""
    service = F.coalesce(doc["service"], F.col("service"))
    has_job = F.col("job_no").isNotNull()

    def doc_first(doc_field: str, own: str) -> Column:
        return F.when(has_job, F.coalesce(doc[doc_field], F.col(own))).otherwise(F.col(own))

    return {
        "service": service,
        "mode": before_first(service, "_"),
        "direction": after_first(service, "_"),
        "origin_port": doc_first("origin_port", "origin_port"),
        "destination_port": doc_first("destination_port", "destination_port"),
        "destination_country": doc_first("destination_country", "destination_country"),
        "incoterms": doc_first("shipping_terms", "incoterms"),
        "origin_country": doc_first("origin_country", "origin_country"),
        "house_no": doc["house_no"],
        "master_no": doc["master_no"],
        "carrier_code": doc["carrier"],
        "gross_weight": doc["gross_weight"].try_cast(DEC),
        "gross_volume": doc["gross_volume"].try_cast(DEC),
        "chargeable_weight": doc["chargeable_weight"].try_cast(DEC),
        "package_count": doc["package_count"].try_cast("int"),
        "received_date": F.date_add(F.col("requisition_date"), 2),
    }


def shipment_attributes(fos: DataFrame) -> DataFrame:
    doc = F.col("doc")
    cols = attribute_columns(doc)
    keep = ["service", "mode", "direction", "origin_port", "destination_port", "destination_country", "incoterms",
            "house_no", "master_no", "gross_weight", "gross_volume", "chargeable_weight", "received_date"]
    return with_document(fos).select("fo_id", *[cols[k].alias(k) for k in keep])


def document_status_columns() -> dict[str, Column]:
    return {
        "requisition_status": F.when(F.col("requisition_no").isNull(), "Pending").otherwise("Logged"),
        "service_po_status": F.when(F.col("service_po_no").isNull(), "Pending").otherwise("Received"),
        "receipt_status": F.when(F.col("receipt_no").isNotNull(), "Complete").otherwise("Pending"),
        "pre_alert": F.when(F.col("pre_alert_at").isNotNull(), "Yes").otherwise("No"),
    }


def document_status(fos: DataFrame) -> DataFrame:
    cols = document_status_columns()
    return fos.select("fo_id", *[c.alias(k) for k, c in cols.items()])


# --------------------------------------------------------------------------------------------
# Exceptions, status and expected delivery (per freight order)
# --------------------------------------------------------------------------------------------


def booking_exception(as_of, t: dict = config.BOOKING_THRESHOLDS) -> tuple[Column, Column]:
    as_of = as_date(as_of)
    gap = days(F.coalesce(F.col("etd_feed"), F.col("committed_etd")), F.col("crd"))
    colour = (
        F.when(F.col("departure") <= as_of, "dark green")
        .when(gap <= t["green_max"], "green")
        .when((gap > t["yellow_min"]) & (gap <= t["yellow_max"]), "yellow")
        .when(gap > t["red_min"], "red")
    )
    return gap, colour


def transit_exception(as_of, t: dict = config.TRANSIT_THRESHOLDS) -> tuple[Column, Column]:
    as_of = as_date(as_of)
    slip = days(F.col("eta_feed"), F.col("committed_eta"))
    colour = (
        F.when(F.col("arrival") <= as_of, "dark green")
        .when((F.col("departure") <= as_of) & F.col("committed_eta").isNotNull(),
              F.when(F.col("eta_feed").isNull() | (slip <= t["yellow_min"]), "green")
              .when(slip > t["red_min"], "red")
              .when((slip > t["yellow_min"]) & (slip <= t["yellow_max"]), "yellow"))
    )
    return slip, colour


def customs_exception(as_of, t: dict = config.CUSTOMS_THRESHOLDS) -> Column:
    as_of = as_date(as_of)
    waiting = days(as_of, F.col("arrival"))
    cleared = (F.col("cleared_destination") <= as_of) | (F.col("delivery") <= as_of)
    return (
        F.when(F.coalesce(cleared, F.lit(False)), "dark green")
        .when(F.col("arrival") <= as_of,
              F.when(waiting <= t["green_max"], "green")
              .when(waiting > t["red_min"], "red")
              .when((waiting > t["yellow_min"]) & (waiting <= t["yellow_max"]), "yellow"))
    )


def acknowledgment_exception() -> Column:
    complete = F.col("committed_etd").isNotNull() & F.col("committed_eta").isNotNull() & F.col("crd").isNotNull()
    return F.when(complete, "dark green").otherwise("green")


def shipment_status_expr(as_of) -> Column:
    as_of = as_date(as_of)
    job = F.col("job_no").isNotNull()
    arrived = F.col("arrival") <= as_of
    departed = F.col("departure") <= as_of
    delivered = F.col("delivery") <= as_of
    not_arrived = F.col("arrival").isNull() | (F.col("arrival") > as_of)
    not_delivered = F.col("delivery").isNull() | (F.col("delivery") > as_of)
    best_missing = F.col("best_etd").isNull() | F.col("best_eta").isNull()
    return (
        F.when(job & arrived & delivered, "Delivered")
        .when(job & F.lower(F.col("op_status")).contains("cancel"), "Cancelled")
        .when(job & not_arrived & departed, "In transit")
        .when(job & arrived & departed & not_delivered, "Arrived")
        .when(job & ((F.col("best_etd") > as_of) | (F.col("best_eta") > as_of)), "Booked")
        .when(job & best_missing & F.col("pre_alert_at").isNotNull(), "Pending Booking")
        .when(job & best_missing & F.col("pre_alert_at").isNull(), "Pending Quotation Approval")
        .when(~job, "Pending Quotation")
    )


def order_edd(as_of, buffer: int = config.EDD_BUFFER_DAYS) -> tuple[Column, Column]:
    """First and current expected delivery of a freight order."""
    as_of = as_date(as_of)
    first = F.date_add(F.col("committed_eta"), buffer)
    current = F.date_add(F.coalesce(F.col("eta_feed"), F.col("eta")), buffer)
    current = F.when((current <= as_of) & F.col("delivery").isNull(), F.date_add(as_of, 1)).otherwise(current)
    return first, current


def freight_order_facts(fos: DataFrame, as_of=config.AS_OF, payload: str = "payload") -> DataFrame:
    """One row per freight order (or per row of ``fos``) with every document-derived column.

    This is the shared enrichment behind the per-order jobs and both views:
    the document is parsed once and every later column is a projection.
    """
    parsed = with_document_facts(with_document(fos, payload))
    doc = F.col("doc")
    cols = {"op_status": doc["operational_status"], "doc_shipment_id": doc["id"].try_cast("bigint"),
            "doc_serial_no": doc["serial_no"]}
    attrs = attribute_columns(doc)
    base = parsed.select(*[c for c in parsed.columns if c not in attrs and c not in cols],
                         *[v.alias(k) for k, v in cols.items()],
                         *[v.alias(k) for k, v in attrs.items()])
    gap, booking = booking_exception(as_of)
    slip, transit = transit_exception(as_of)
    first_edd, current_edd = order_edd(as_of)
    status_cols = document_status_columns()
    return base.select(
        "*",
        gap.alias("booking_gap"), booking.alias("booking_exception"),
        slip.alias("transit_slip"), transit.alias("transit_exception"),
        customs_exception(as_of).alias("customs_exception"),
        acknowledgment_exception().alias("acknowledgment_exception"),
        shipment_status_expr(as_of).alias("status"),
        first_edd.alias("first_edd"), current_edd.alias("current_edd"),
        *[v.alias(k) for k, v in status_cols.items()],
    ).drop("doc")


def named_milestones(fos: DataFrame) -> DataFrame:
    keep = ["crd_actual", "crd_estimated", "crd", "cleared_origin", "cleared_destination", "pod_date", "do_date",
            "do_expiry"]
    return with_document_facts(with_document(fos.select("fo_id", "payload"))).select("fo_id", *keep)


def actual_dates_job(fos: DataFrame) -> DataFrame:
    a = actual_dates(F.col("doc"))
    return with_document(fos.select("fo_id", "payload")).select(
        "fo_id", a["actual_departure"].alias("actual_departure"), a["actual_arrival"].alias("actual_arrival"))


def date_families(fos: DataFrame) -> DataFrame:
    keep = ["committed_eta", "best_eta", "eta_source", "committed_etd", "best_etd", "etd_source", "departure",
            "arrival", "delivery"]
    return with_document_facts(with_document(fos.select("fo_id", "payload"))).select("fo_id", *keep)


def equipment_summary(fos: DataFrame) -> DataFrame:
    keep = ["n20", "n40", "containers", "teu", "container_list", "equipment_label", "package_types"]
    return with_document_facts(with_document(fos.select("fo_id", "payload").filter(F.col("payload").isNotNull()))
                               ).select("fo_id", *keep)


def _fo_dates(fos: DataFrame) -> DataFrame:
    parsed = with_document(fos.select("fo_id", "job_no", "pre_alert_at", "payload")).withColumn(
        "op_status", F.col("doc")["operational_status"])
    return with_document_facts(parsed).drop("doc", "payload")


def exception_booking(fos: DataFrame, as_of=config.AS_OF, thresholds: dict = config.BOOKING_THRESHOLDS) -> DataFrame:
    gap, colour = booking_exception(as_of, thresholds)
    return _fo_dates(fos).select("fo_id", gap.alias("gap"), colour.alias("colour"))


def exception_transit(fos: DataFrame, as_of=config.AS_OF, thresholds: dict = config.TRANSIT_THRESHOLDS) -> DataFrame:
    slip, colour = transit_exception(as_of, thresholds)
    return _fo_dates(fos).select("fo_id", slip.alias("slip"), colour.alias("colour"))


def exception_customs(fos: DataFrame, as_of=config.AS_OF, thresholds: dict = config.CUSTOMS_THRESHOLDS) -> DataFrame:
    return _fo_dates(fos).select("fo_id", customs_exception(as_of, thresholds).alias("colour"))


def exception_acknowledgment(fos: DataFrame) -> DataFrame:
    return _fo_dates(fos).select("fo_id", acknowledgment_exception().alias("colour"))


def shipment_status(fos: DataFrame, as_of=config.AS_OF) -> DataFrame:
    return _fo_dates(fos).select("fo_id", shipment_status_expr(as_of).alias("status"))


def schedule_variance_columns() -> dict[str, Column]:
    """Slips of the feed against committed dates (0 before delivery), and of actual dates against planned and estimated ones."""
    delivered = F.col("delivery").isNotNull()

    def slip(feed: str, committed: str) -> Column:
        return F.when(delivered & F.col(feed).isNotNull() & F.col(committed).isNotNull(),
                      days(F.col(feed), F.col(committed))).otherwise(0)

    return {
        "feed_eta_slip": slip("eta_feed", "committed_eta"),
        "feed_etd_slip": slip("etd_feed", "committed_etd"),
        "arrival_vs_planned": days(F.col("arrival"), F.col("pta")),
        "departure_vs_planned": days(F.col("departure"), F.col("ptd")),
        "arrival_vs_estimate": days(F.col("arrival"), F.col("best_eta")),
        "departure_vs_estimate": days(F.col("departure"), F.col("best_etd")),
    }


def schedule_variance(fos: DataFrame) -> DataFrame:
    return _fo_dates(fos.filter(F.col("payload").isNotNull())).select(
        "fo_id", *[v.alias(k) for k, v in schedule_variance_columns().items()])


# --------------------------------------------------------------------------------------------
# Line x order metrics
# --------------------------------------------------------------------------------------------

LINE_COLUMNS = ["line_id", "company_id", "po_no", "item_code", "description", "remarks", "po_type", "uom",
                "qty_ordered", "status", "supplier_id", "supplier_name", "ship_to", "requisition_approved",
                "po_approved", "po_date", "need_by"]


def pairs_with_dates(lines: DataFrame, links: DataFrame, fos: DataFrame) -> DataFrame:
    """Distinct existing (line, order) pairs with line dates and the order's document dates."""
    pairs = link_pairs(links)
    return (pairs.join(lines.select("line_id", "requisition_approved", "po_approved", "need_by"), "line_id")
            .join(_fo_dates(fos), "fo_id"))


def lead_time_columns() -> dict[str, Column]:
    dep = F.coalesce(F.col("departure"), F.col("best_etd"))
    arr = F.coalesce(F.col("arrival"), F.col("best_eta"))
    zero = F.lit(0)
    return {
        "placement": F.coalesce(days(F.col("po_approved"), F.col("requisition_approved")), zero),
        "production": F.when(F.col("delivery").isNotNull(),
                             F.coalesce(days(F.col("crd_t"), F.col("po_approved")), zero)).otherwise(zero),
        "booking": F.coalesce(days(dep, F.col("crd_t")), zero),
        "transit": days(arr, dep),
        "customs": F.coalesce(days(F.col("delivery"), F.col("arrival")), zero),
        "end_to_end": days(F.col("delivery"), F.col("requisition_approved")),
    }


def lead_times(lines: DataFrame, links: DataFrame, fos: DataFrame) -> DataFrame:
    lt = lead_time_columns()
    return pairs_with_dates(lines, links, fos).select("line_id", "fo_id", *[v.alias(k) for k, v in lt.items()])


def segment_score(lead: Column, target) -> Column:
    """1 within target, else 1 - |lead / target| (negative when very late)."""
    target = target if isinstance(target, Column) else F.lit(float(target))
    return F.when(lead <= target, F.lit(1.0)).otherwise(F.lit(1.0) - F.abs(lead.cast("double") / target))


def score_columns(targets: dict = config.SCORE_TARGETS) -> dict[str, Column]:
    lt = lead_time_columns()
    return {
        "placement_score": F.when(F.col("requisition_approved").isNull() | F.col("po_approved").isNull(), 0.0)
        .otherwise(segment_score(lt["placement"], targets["placement"])),
        "booking_score": F.when(lt["booking"] > 0, segment_score(lt["booking"], targets["booking"])).otherwise(0.0),
        "customs_score": F.when(F.col("delivery").isNotNull() & F.col("arrival").isNotNull(),
                                segment_score(lt["customs"], targets["customs"])).otherwise(0.0),
    }


def performance_scores(lines: DataFrame, links: DataFrame, fos: DataFrame,
                       targets: dict = config.SCORE_TARGETS) -> DataFrame:
    sc = score_columns(targets)
    return pairs_with_dates(lines, links, fos).select("line_id", "fo_id", *[v.alias(k) for k, v in sc.items()])


def milestone_gap_columns() -> dict[str, Column]:
    dep = F.coalesce(F.col("departure"), F.col("best_etd"))
    arr = F.coalesce(F.col("arrival"), F.col("best_eta"))
    crd, delivery, need_by = F.col("crd"), F.col("delivery"), F.col("need_by")
    cols = {
        "po_to_crd": days(crd, F.col("po_approved")),
        "crd_to_dep": days(dep, crd),
        "dep_to_arr": days(arr, dep),
        "arr_to_delivery": days(delivery, arr),
        "arr_vs_need_by": days(arr, need_by),
        "need_by_vs_delivery": days(need_by, delivery),
    }
    cols["gap_sum"] = (cols["po_to_crd"] + cols["crd_to_dep"] + cols["dep_to_arr"] + cols["arr_to_delivery"]
                       + cols["arr_vs_need_by"])
    return cols


def milestone_gaps(lines: DataFrame, links: DataFrame, fos: DataFrame) -> DataFrame:
    g = milestone_gap_columns()
    return pairs_with_dates(lines, links, fos).select("line_id", "fo_id", *[v.alias(k) for k, v in g.items()])


def line_edd_columns(as_of, buffer: int = config.EDD_BUFFER_DAYS) -> dict[str, Column]:
    """Per-line expected delivery over the line's linked orders (window over line_id)."""
    as_of = as_date(as_of)
    w = Window.partitionBy("line_id")
    current = F.when(F.col("arrival") < as_of, F.col("arrival")).otherwise(F.coalesce(F.col("eta_feed"), F.col("eta")))
    return {
        "po_first_edd": F.date_add(F.min("committed_eta").over(w), buffer),
        "po_current_edd": F.date_add(F.max(current).over(w), buffer),
    }


def expected_delivery(lines: DataFrame, links: DataFrame, fos: DataFrame, as_of=config.AS_OF) -> DataFrame:
    first, current = order_edd(as_of)
    le = line_edd_columns(as_of)
    return pairs_with_dates(lines, links, fos).select(
        "line_id", "fo_id", first.alias("first_edd"), current.alias("current_edd"),
        *[v.alias(k) for k, v in le.items()])


def delivery_exception(as_of) -> Column:
    as_of = as_date(as_of)
    d = days(F.col("current_edd"), F.col("need_by"))
    return (F.when(F.col("delivery") <= as_of, "dark green")
            .when(d <= 0, "green").when((d >= 1) & (d <= 3), "yellow").when(d > 3, "red"))


def exception_delivery(lines: DataFrame, links: DataFrame, fos: DataFrame, as_of=config.AS_OF) -> DataFrame:
    _, current = order_edd(as_of)
    rows = pairs_with_dates(lines, links, fos).withColumn("current_edd", current)
    return rows.select("line_id", "fo_id", delivery_exception(as_of).alias("colour"))


BUCKETS = ("acknowledgment_exception", "booking_exception", "transit_exception", "customs_exception",
           "delivery_exception")


def bucket_array() -> Column:
    """The five bucket colours of a pair, with a missing colour as '' so membership tests are never null."""
    return F.array(*[F.coalesce(F.col(b), F.lit("")) for b in BUCKETS])


def rollup_flags(pairs: DataFrame) -> DataFrame:
    """Per line: whether any bucket is red or green, and whether each bucket is dark green somewhere."""
    def any_of(colour: str) -> Column:
        return F.bool_or(F.array_contains(bucket_array(), colour))

    return pairs.groupBy("line_id").agg(
        any_of("red").alias("_any_red"), any_of("green").alias("_any_green"),
        *[F.bool_or(F.col(b) == "dark green").alias(f"_dg_{i}") for i, b in enumerate(BUCKETS)],
    )


def rollup_colour(balance: Column) -> Column:
    has_pairs = F.col("_any_red").isNotNull()
    all_dg = None
    for i in range(len(BUCKETS)):
        c = F.coalesce(F.col(f"_dg_{i}"), F.lit(False))
        all_dg = c if all_dg is None else all_dg & c
    return (F.when(~has_pairs | F.coalesce(F.col("_any_red"), F.lit(False)), "red")
            .when(balance > 0, "yellow")
            .when((balance == 0) & F.coalesce(F.col("_any_green"), F.lit(False)), "green")
            .when((balance == 0) & all_dg, "dark green"))


def bucketed_pairs(lines: DataFrame, links: DataFrame, fos: DataFrame, as_of) -> DataFrame:
    """Existing (line, order) pairs with the five exception buckets."""
    facts = freight_order_facts(fos.select("fo_id", "job_no", "pre_alert_at", "payload", "service",
                                           "origin_port", "destination_port", "destination_country", "incoterms",
                                           "origin_country", "requisition_date", "requisition_no",
                                           "service_po_no", "receipt_no"), as_of)
    rows = link_pairs(links).join(lines.select("line_id", "need_by"), "line_id").join(facts, "fo_id")
    return rows.withColumn("delivery_exception", delivery_exception(as_of))


def exception_rollup(lines: DataFrame, links: DataFrame, fos: DataFrame, as_of=config.AS_OF) -> DataFrame:
    flags = rollup_flags(bucketed_pairs(lines, links, fos, as_of))
    bal = po_balance(lines, links).select("line_id", "balance")
    return bal.join(flags, "line_id", "left").select("line_id", rollup_colour(F.col("balance")).alias("colour"))


# --------------------------------------------------------------------------------------------
# Charges and invoices
# --------------------------------------------------------------------------------------------


def usd_rates(fx: DataFrame, fx_date=config.FX_DATE) -> DataFrame:
    """Latest rate to USD on or before ``fx_date``, one row per currency (a bounded dimension).

    When that day holds several different rates, the largest wins.
    """
    return (fx.filter((F.col("to_currency") == "USD") & (F.col("rate_date") <= as_date(fx_date)))
            .groupBy("from_currency")
            .agg(F.max(F.struct("rate_date", "value"))["value"].alias("rate"))
            .withColumnRenamed("from_currency", "currency"))


def charge_category(charge: Column, categories: dict = config.CHARGE_CATEGORIES) -> Column:
    return lookup(F.upper(F.trim(charge)), categories)


def priced_items(costs: DataFrame, fx: DataFrame, fx_date=config.FX_DATE,
                 categories: dict = config.CHARGE_CATEGORIES) -> DataFrame:
    # One row per currency: at most the ISO 4217 codes (under 200 rows), whatever the data volume.
    rates = usd_rates(fx, fx_date)
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(18,8)")).otherwise(F.col("rate"))
    priced = F.col("currency").isNotNull() & rate.isNotNull()
    # (23,8) x (14,8) keeps every digit: the product fits decimal(38,16).
    usd = (F.col("unit_price") * F.col("quantity")).cast("decimal(23,8)") * rate.cast("decimal(14,8)")
    return costs.join(rates, "currency", "left").select(
        "cost_id", "shipment_id", "currency", "charge", "invoice_ids",
        charge_category(F.col("charge"), categories).alias("category"),
        priced.alias("priced"), F.when(priced, usd).alias("usd"),
    )


def charge_rollup(costs: DataFrame, fx: DataFrame, fx_date=config.FX_DATE,
                  categories: dict = config.CHARGE_CATEGORIES) -> DataFrame:
    items = priced_items(costs, fx, fx_date, categories)

    def total(cat: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("category") == cat, F.col("usd"))), F.lit(0))

    agg = items.groupBy("shipment_id").agg(
        total("origin").alias("o"), total("destination").alias("d"), total("freight").alias("f"),
        total("ancillary").alias("a"),
        F.count_if(~F.col("priced")).alias("unpriced_items"),
        F.count_if(F.col("category").isNull()).alias("unmapped_items"),
    )
    def r(c: Column) -> Column:
        return F.round(c, 4).cast(DEC)

    return agg.select(
        "shipment_id", r(F.col("o")).alias("origin_usd"), r(F.col("d")).alias("destination_usd"),
        r(F.col("f")).alias("freight_usd"), r(F.col("a")).alias("ancillary_usd"),
        r(F.col("o") + F.col("d") + F.col("f")).alias("port_to_port_usd"),
        r(F.col("o") + F.col("d") + F.col("f") + F.col("a")).alias("total_usd"),
        "unpriced_items", "unmapped_items",
    )


def first_invoice_id(invoice_ids: Column) -> Column:
    """First id of a comma list, trimmed, one trailing '.0' removed; null unless an integer."""
    text = F.regexp_replace(F.trim(F.substring_index(invoice_ids, ",", 1)), r"\.0$", "")
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def invoice_rollup(costs: DataFrame, invoices: DataFrame, categories: dict = config.CHARGE_CATEGORIES) -> DataFrame:
    live = invoices.filter(~F.coalesce(F.col("voided"), F.lit(False))).select("invoice_id", "serial_no")
    items = costs.select("cost_id", "shipment_id", charge_category(F.col("charge"), categories).alias("category"),
                         first_invoice_id(F.col("invoice_ids")).alias("invoice_id"))
    # Items without an invoice id are spread over the join instead of meeting in one task.
    matched = left_join_spreading_nulls(items, live, "invoice_id", ["cost_id"])
    ancillary = F.coalesce(F.col("category") == "ancillary", F.lit(False))
    agg = matched.groupBy("shipment_id").agg(
        F.array_sort(F.collect_set(F.when(~ancillary, F.col("serial_no")))).alias("_main"),
        F.array_sort(F.collect_list(F.when(ancillary, F.col("serial_no")))).alias("_anc"),
    )
    main = F.when(F.size("_main") > 0, F.array_join("_main", ", "))
    return agg.select("shipment_id", main.alias("main_invoices"),
                      F.when(F.size("_anc") > 0, F.array_join("_anc", ", ")).alias("ancillary_invoices"),
                      main.isNotNull().alias("billed"))


# --------------------------------------------------------------------------------------------
# Freight-order collapse
# --------------------------------------------------------------------------------------------


def collapse_to_freight_order(lines: DataFrame, links: DataFrame, fos: DataFrame,
                              carry: tuple[str, ...] | list[str] = (), lists: dict[str, str] | None = None) -> DataFrame:
    """One row per live freight order, led by its line with the earliest need-by date.

    ``carry`` names further line columns to take from the primary line. They
    ride in the same ``min(struct)`` that picks it (the unique line id
    decides before any carried field), so no second join on the primary line
    id is needed. ``lists`` maps a new column to the line column whose distinct
    values, over all lines of the order, it joins with ' | '.
    """
    lists = lists or {}
    live = fos.filter(F.col("deleted_at").isNull()).select("fo_id")
    extra = [c for c in carry if c not in ("line_id", "po_no", "need_by")]
    rows = (distinct_links(links).select("line_id", "fo_id", "quantity")
            .join(lines.select("line_id", "po_no", "need_by", *extra, *[F.col(c).alias(f"_{name}") for name, c in lists.items()]), "line_id")
            .join(live, "fo_id", "left_semi"))
    primary = F.min(F.struct(F.col("need_by").isNull().alias("n"), "need_by", "line_id", "po_no", *extra))
    agg = rows.groupBy("fo_id").agg(
        primary.alias("p"), F.count_distinct("line_id").alias("line_count"),
        F.collect_set("po_no").alias("_po_nos"), F.sum("quantity").cast(DEC).alias("total_shipped"),
        *[concat_agg(F.when(present(F.trim(f"_{name}")), F.trim(f"_{name}")), " | ").alias(name) for name in lists],
    )
    others = F.filter(F.col("_po_nos"), lambda x: ~x.eqNullSafe(F.col("p")["po_no"]))
    return agg.select(
        "fo_id", F.col("p")["line_id"].alias("primary_line_id"), F.col("p")["po_no"].alias("primary_po_no"),
        F.col("p")["need_by"].alias("primary_need_by"), "line_count",
        sorted_join(others, ", ").alias("other_po_nos"), "total_shipped",
        *[F.col("p")[c].alias(c) for c in extra], *lists,
    )


def quantity_label(lines: DataFrame, links: DataFrame) -> DataFrame:
    rows = distinct_links(links).join(lines.select("line_id", "po_no", "item_code"), "line_id")
    entry = F.concat(F.col("po_no"), F.lit(" - "), F.col("item_code"), F.lit(" - "), plain_decimal(F.col("quantity")))
    agg = rows.groupBy("fo_id").agg(
        F.count(F.lit(1)).alias("links"), F.min("quantity").alias("_q"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    label = F.when(F.col("links") == 1, plain_decimal(F.col("_q"))).otherwise(F.array_join("_entries", ", "))
    return agg.select("fo_id", "links", label.alias("label"))


# --------------------------------------------------------------------------------------------
# Service levels against masters
# --------------------------------------------------------------------------------------------


def committed_lead_time(lines: DataFrame, links: DataFrame, fos: DataFrame, supplier_days: DataFrame | None = None,
                        country_days: DataFrame | None = None, buffer: int = config.COMMITTED_BUFFER_DAYS,
                        as_of=config.AS_OF) -> DataFrame:
    """Supplier days + origin-country days + buffer; 0 if undelivered, cancelled or without an origin."""
    rows = _pairs_with_masters(lines, links, fos, supplier_days, country_days)
    return rows.select("line_id", "fo_id", "supplier_days", "country_days",
                       committed_expr(buffer).alias("committed_lead_time"))


def committed_expr(buffer: int = config.COMMITTED_BUFFER_DAYS) -> Column:
    ok = (F.col("delivery").isNotNull() & F.col("origin_country").isNotNull()
          & ~F.coalesce(F.upper(F.col("status")) == "CANCELLED", F.lit(False)))
    total = F.coalesce(F.col("supplier_days"), F.lit(0)) + F.coalesce(F.col("country_days"), F.lit(0)) + buffer
    return F.when(ok, total).otherwise(0).cast("int")


def day_targets(master: DataFrame, key: str, out_key: str, out_days: str) -> DataFrame:
    """A day-target master reduced to one row per key (the largest days), so its join never multiplies rows."""
    return master.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(
        F.max("days").cast("int").alias(out_days))


def _pairs_with_masters(lines, links, fos, supplier_days, country_days) -> DataFrame:
    pairs = link_pairs(links).join(lines.select("line_id", "status", "supplier_id", "requisition_approved",
                                                "po_approved", "need_by"), "line_id")
    fo = _fo_dates(fos).join(fos.select("fo_id", F.col("origin_country")), "fo_id")
    rows = pairs.join(fo, "fo_id")
    if supplier_days is not None:
        rows = rows.join(day_targets(supplier_days, "supplier_id", "supplier_id", "supplier_days"), "supplier_id", "left")
    else:
        rows = rows.withColumn("supplier_days", F.lit(None).cast("int"))
    if country_days is not None:
        rows = rows.join(day_targets(country_days, "country", "origin_country", "country_days"), "origin_country", "left")
    else:
        rows = rows.withColumn("country_days", F.lit(None).cast("int"))
    return rows


def health_band(actual_minus_committed: Column) -> Column:
    d = actual_minus_committed
    return (F.when(d <= 15, "Healthy").when(d <= 30, "Minor").when(d <= 45, "Moderate").when(d <= 60, "Major")
            .otherwise("Severe"))


def health_columns(buffer: int = config.COMMITTED_BUFFER_DAYS) -> dict[str, Column]:
    lt = lead_time_columns()
    segments = lt["placement"] + lt["production"] + lt["customs"] + lt["booking"]
    actual = F.when(segments + F.coalesce(lt["transit"], F.lit(0)) > 500, 0).otherwise(segments)
    committed = committed_expr(buffer)
    rated = F.col("delivery").isNotNull() & F.col("requisition_approved").isNotNull() & (committed > 0)
    supplier_score = F.when(F.col("supplier_days").isNotNull(),
                            segment_score(lt["production"], F.when(F.col("supplier_days") == 0, 1)
                                          .otherwise(F.col("supplier_days")).cast("double")))
    transit_score = F.when(F.col("transit_days").isNotNull() & F.col("delivery").isNotNull(),
                           segment_score(lt["transit"], F.when(F.col("transit_days") == 0, 1)
                                         .otherwise(F.col("transit_days")).cast("double")))
    sc = score_columns()
    health = F.when(rated, health_band(actual - committed))
    reason = (F.when(health.isNull() | (health == "Healthy"), F.lit(None))
              .when(sc["placement_score"] < 1, "Placement")
              .when(supplier_score < 1, "Supplier")
              .when(sc["booking_score"] < 1, "Booking")
              .when(transit_score < 1, "Transit")
              .when(sc["customs_score"] < 1, "Customs"))
    e2e = lt["end_to_end"]
    e2e_score = F.when((e2e > 0) & (committed > 0),
                       F.lit(1.0) - F.abs(e2e - committed).cast("double") / committed).otherwise(0.0)
    return {"actual_lead_time": actual.cast("int"), "committed_lead_time": committed,
            "supplier_score": supplier_score, "transit_score": transit_score, "end_to_end_score": e2e_score,
            "health": health, "delay_reason": reason}


def health_check(lines: DataFrame, links: DataFrame, fos: DataFrame, supplier_days: DataFrame | None = None,
                 country_days: DataFrame | None = None, transit_days: DataFrame | None = None) -> DataFrame:
    rows = _with_transit_days(_pairs_with_masters(lines, links, fos, supplier_days, country_days), fos, transit_days)
    h = health_columns()
    return rows.select("line_id", "fo_id", *[h[k].alias(k) for k in ("actual_lead_time", "committed_lead_time",
                                                                       "end_to_end_score", "health")])


def delay_reason(lines: DataFrame, links: DataFrame, fos: DataFrame, supplier_days: DataFrame | None = None,
                 country_days: DataFrame | None = None, transit_days: DataFrame | None = None) -> DataFrame:
    rows = _with_transit_days(_pairs_with_masters(lines, links, fos, supplier_days, country_days), fos, transit_days)
    h = health_columns()
    sc = score_columns()
    return rows.select("line_id", "fo_id", sc["placement_score"].alias("placement_score"),
                       h["supplier_score"].alias("supplier_score"), sc["booking_score"].alias("booking_score"),
                       h["transit_score"].alias("transit_score"), sc["customs_score"].alias("customs_score"),
                       h["health"].alias("health"), h["delay_reason"].alias("delay_reason"))


def _with_transit_days(rows: DataFrame, fos: DataFrame, transit_days: DataFrame | None) -> DataFrame:
    if transit_days is None:
        return rows.withColumn("transit_days", F.lit(None).cast("int"))
    mode = fos.select("fo_id", before_first(F.coalesce(parse(F.col("payload"), SHIPMENT_DOC)["service"],
                                                       F.col("service")), "_").alias("mode"))
    return (rows.join(mode, "fo_id", "left")
            .join(day_targets(transit_days, "mode", "mode", "transit_days"), "mode", "left"))


def country_sla(fos: DataFrame, country_days: DataFrame | None = None) -> DataFrame:
    """Per delivered order: breached when delivery - actual CRD (custom dates only) exceeds the country's days."""
    doc = F.col("doc")
    crd = text_date(first_named(doc["custom_dates"], "Cargo Ready Date Actual"))
    rows = with_document(fos.select("fo_id", "origin_country", "payload")).select(
        "fo_id", "origin_country", text_date(doc["delivery_date"]).alias("delivery"), crd.alias("crd_actual"))
    rows = rows.filter(F.col("delivery").isNotNull())
    if country_days is not None:
        # One row per country after reduction: at most the ISO country codes.
        rows = rows.join(day_targets(country_days, "country", "origin_country", "days"),
                         "origin_country", "left")
    else:
        rows = rows.withColumn("days", F.lit(None).cast("int"))
    took = days(F.col("delivery"), F.col("crd_actual"))
    return rows.select("fo_id", "origin_country", "delivery", "crd_actual", took.alias("days_taken"),
                       F.col("days").alias("sla_days"),
                       F.when(took > F.col("days"), "Breached SLA").otherwise("Within SLA").alias("sla")).distinct()


def supplier_sla(lines: DataFrame, links: DataFrame, fos: DataFrame, supplier_days: DataFrame | None = None) -> DataFrame:
    """Reaction time (actual CRD - PO approval) against the supplier's committed days."""
    rows = _pairs_with_masters(lines, links, fos, supplier_days, None).filter(F.col("crd_actual").isNotNull())
    reaction = days(F.col("crd_actual"), F.col("po_approved"))
    variance = reaction - F.col("supplier_days")
    return rows.select(
        F.md5(F.concat_ws("|", F.col("line_id").cast("string"), F.col("fo_id").cast("string"))).alias("row_key"),
        "line_id", "fo_id", "supplier_id", "crd_actual", "po_approved", reaction.alias("reaction_days"),
        F.col("supplier_days"), variance.alias("variance"),
        F.when(variance > 0, "Breached").otherwise("Within").alias("sla"),
    )
