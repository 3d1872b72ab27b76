"""Entry points: one ``(spark, base_dir) -> DataFrame`` function per job.

``base_dir`` is the folder holding the input tables as ``<table>.parquet``.
Each function reads only the tables its job needs, with declared schemas,
and returns the lazy result; the caller decides how to write or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens import config

from freightlens.plans import access as ac
from freightlens.plans import alignment as al
from freightlens.plans import cash as ca
from freightlens.plans import clients as cl
from freightlens.plans import exports as ex
from freightlens.plans import extracts as xt
from freightlens.plans import intercompany as ic
from freightlens.plans import masters as ms
from freightlens.plans import orders as o
from freightlens.plans import receivables as r
from freightlens.plans import measures as m
from freightlens.plans import performance as pf
from freightlens.plans import portal as pt
from freightlens.plans import references as rf
from freightlens.plans import sales as s
from freightlens.plans import tracking as tr
from freightlens.plans import views as v
from freightlens.sources.tables import read_table, read_tables


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


# Purchase orders --------------------------------------------------------------------------------

def po_open_lines(spark: SparkSession, base: str) -> DataFrame:
    return o.po_open_lines(*_t(spark, base, "po_lines", "po_links"))


def po_balance(spark: SparkSession, base: str) -> DataFrame:
    return o.po_balance(*_t(spark, base, "po_lines", "po_links"))


def convert_uom(spark: SparkSession, base: str) -> DataFrame:
    return o.convert_uom(*_t(spark, base, "po_lines"))


def number_po_lines(spark: SparkSession, base: str) -> DataFrame:
    return o.number_po_lines(*_t(spark, base, "po_lines", "po_links"))


def select_payload(spark: SparkSession, base: str) -> DataFrame:
    return o.select_payload(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def shipment_attributes(spark: SparkSession, base: str) -> DataFrame:
    return o.shipment_attributes(*_t(spark, base, "freight_orders"))


def named_milestones(spark: SparkSession, base: str) -> DataFrame:
    return o.named_milestones(*_t(spark, base, "freight_orders"))


def actual_dates(spark: SparkSession, base: str) -> DataFrame:
    return o.actual_dates_job(*_t(spark, base, "freight_orders"))


def date_families(spark: SparkSession, base: str) -> DataFrame:
    return o.date_families(*_t(spark, base, "freight_orders"))


def equipment_summary(spark: SparkSession, base: str) -> DataFrame:
    return o.equipment_summary(*_t(spark, base, "freight_orders"))


def document_status(spark: SparkSession, base: str) -> DataFrame:
    return o.document_status(*_t(spark, base, "freight_orders"))


def exception_booking(spark: SparkSession, base: str) -> DataFrame:
    return o.exception_booking(*_t(spark, base, "freight_orders"))


def exception_transit(spark: SparkSession, base: str) -> DataFrame:
    return o.exception_transit(*_t(spark, base, "freight_orders"))


def exception_customs(spark: SparkSession, base: str) -> DataFrame:
    return o.exception_customs(*_t(spark, base, "freight_orders"))


def exception_acknowledgment(spark: SparkSession, base: str) -> DataFrame:
    return o.exception_acknowledgment(*_t(spark, base, "freight_orders"))


def exception_delivery(spark: SparkSession, base: str) -> DataFrame:
    return o.exception_delivery(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def exception_rollup(spark: SparkSession, base: str) -> DataFrame:
    return o.exception_rollup(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def shipment_status(spark: SparkSession, base: str) -> DataFrame:
    return o.shipment_status(*_t(spark, base, "freight_orders"))


def schedule_variance(spark: SparkSession, base: str) -> DataFrame:
    return o.schedule_variance(*_t(spark, base, "freight_orders"))


def lead_times(spark: SparkSession, base: str) -> DataFrame:
    return o.lead_times(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def performance_scores(spark: SparkSession, base: str) -> DataFrame:
    return o.performance_scores(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def milestone_gaps(spark: SparkSession, base: str) -> DataFrame:
    return o.milestone_gaps(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def expected_delivery(spark: SparkSession, base: str) -> DataFrame:
    return o.expected_delivery(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def charge_rollup(spark: SparkSession, base: str) -> DataFrame:
    return o.charge_rollup(*_t(spark, base, "cost_items", "fx_rates"))


def invoice_rollup(spark: SparkSession, base: str) -> DataFrame:
    return o.invoice_rollup(*_t(spark, base, "cost_items", "invoices"))


def collapse_to_freight_order(spark: SparkSession, base: str) -> DataFrame:
    return o.collapse_to_freight_order(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def quantity_label(spark: SparkSession, base: str) -> DataFrame:
    return o.quantity_label(*_t(spark, base, "po_lines", "po_links"))


ORDER_TABLES = ("po_lines", "po_links", "freight_orders", "cost_items", "fx_rates", "invoices")


def _order_masters(spark: SparkSession, base: str, more: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return read_tables(spark, base, "carriers", "sla_rules", "customs_declarations", "transit_targets") | more


def po_view(spark: SparkSession, base: str, **masters: DataFrame) -> DataFrame:
    """``masters``: further look-up tables that ``base`` doesn't hold, such as ``ports`` (see ``plans.order_details``)."""
    return v.po_view(*_t(spark, base, *ORDER_TABLES), masters=_order_masters(spark, base, masters))


def freight_order_view(spark: SparkSession, base: str, **masters: DataFrame) -> DataFrame:
    return v.freight_order_view(*_t(spark, base, *ORDER_TABLES), masters=_order_masters(spark, base, masters))


def view_alignment(spark: SparkSession, base: str, **masters: DataFrame) -> DataFrame:
    return al.view_alignment(po_view(spark, base, **masters), freight_order_view(spark, base, **masters))


def materialize_order_views(spark: SparkSession, base: str, **masters: DataFrame) -> DataFrame:
    return v.materialize_order_views(spark, read_tables(spark, base, *ORDER_TABLES) | _order_masters(spark, base, masters))


def ingest_freight_orders(spark: SparkSession, base: str) -> DataFrame:
    return v.ingest_freight_orders(spark, *_t(spark, base, "freight_orders"))


def order_documents(spark: SparkSession, base: str) -> DataFrame:
    return pt.order_documents(*_t(spark, base, "po_lines", "po_links", "freight_orders"))


def sla_worklist(spark: SparkSession, base: str) -> DataFrame:
    return pt.sla_worklist(*_t(spark, base, "po_lines", "po_links", "freight_orders", "sla_rules"))


# Master data ------------------------------------------------------------------------------------

def resolve_carrier(spark: SparkSession, base: str) -> DataFrame:
    return ms.resolve_carrier(*_t(spark, base, "freight_orders", "carriers"))


def sla_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return ms.sla_thresholds(*_t(spark, base, "po_lines", "po_links", "freight_orders", "sla_rules"))


def customs_value(spark: SparkSession, base: str) -> DataFrame:
    return ms.customs_value(*_t(spark, base, "customs_declarations", "fx_rates"))


def broken_references(spark: SparkSession, base: str) -> DataFrame:
    return rf.broken_references(read_tables(spark, base, *{c.split(".")[0] for pair in rf.REFERENCES.items() for c in pair}))


# Receivables ------------------------------------------------------------------------------------

def link_payments(spark: SparkSession, base: str) -> DataFrame:
    return r.link_payments(*_t(spark, base, "ledger_entries")).select(
        "invoice_record_id", "payment_record_id", "invoice", "payment_voucher")


def invoice_payments(spark: SparkSession, base: str) -> DataFrame:
    return r.invoice_payments(*_t(spark, base, "ledger_entries"))


def aging_buckets(spark: SparkSession, base: str) -> DataFrame:
    return r.aging_buckets(*_t(spark, base, "ledger_entries"))


def settlement_status(spark: SparkSession, base: str) -> DataFrame:
    return r.settlement_status(*_t(spark, base, "ledger_entries"))


def net_credit_notes(spark: SparkSession, base: str) -> DataFrame:
    return r.net_credit_notes(*_t(spark, base, "ledger_entries"))


def fx_revaluation(spark: SparkSession, base: str) -> DataFrame:
    return r.fx_revaluation(*_t(spark, base, "ledger_entries"))


def invoice_shipments(spark: SparkSession, base: str) -> DataFrame:
    return r.invoice_shipments(*_t(spark, base, "shipments"))


def normalize_invoice_no(spark: SparkSession, base: str) -> DataFrame:
    return r.normalize_invoice_numbers(*_t(spark, base, "ledger_entries"))


def advance_only_accounts(spark: SparkSession, base: str) -> DataFrame:
    return r.advance_only_accounts(*_t(spark, base, "ledger_entries"))


def journal_balances(spark: SparkSession, base: str) -> DataFrame:
    return r.journal_balances(*_t(spark, base, "ledger_entries"))


def unbooked_receipts(spark: SparkSession, base: str) -> DataFrame:
    return r.unbooked_receipts(*_t(spark, base, "ledger_entries"))


def receivables_view(spark: SparkSession, base: str) -> DataFrame:
    return r.receivables_view(*_t(spark, base, "ledger_entries", "invoices", "shipments"))


def apply_receipts(spark: SparkSession, base: str) -> DataFrame:
    return ca.apply_receipts(*_t(spark, base, "ledger_entries"))


def guarded_invoice_dates(spark: SparkSession, base: str) -> DataFrame:
    return r.guarded_invoice_dates(*_t(spark, base, "invoices"))


# Intercompany -----------------------------------------------------------------------------------

def ic_vendor_side(spark: SparkSession, base: str) -> DataFrame:
    return ic.ic_vendor_side(*_t(spark, base, "ledger_entries"))


def ic_client_side(spark: SparkSession, base: str) -> DataFrame:
    return ic.ic_client_side(*_t(spark, base, "ledger_entries"))


def ic_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return ic.ic_reconciliation(*_t(spark, base, "ledger_entries"))


def ic_adjustments(spark: SparkSession, base: str) -> DataFrame:
    return ic.ic_adjustments(*_t(spark, base, "ledger_entries"))


def ic_document_links(spark: SparkSession, base: str) -> DataFrame:
    return ic.ic_document_links(*_t(spark, base, "ledger_entries", "invoices"))


def ic_accruals(spark: SparkSession, base: str) -> DataFrame:
    return ic.ic_accruals(*_t(spark, base, "journal"))


def ic_loans(spark: SparkSession, base: str) -> DataFrame:
    return ic.ic_loans(*_t(spark, base, "journal"))


def ic_payments(spark: SparkSession, base: str) -> DataFrame:
    return ic.ic_payments(*_t(spark, base, "journal"))


# Sales ------------------------------------------------------------------------------------------

def sales_roster(spark: SparkSession, base: str) -> DataFrame:
    return s.sales_roster(*_t(spark, base, "journal"))


def gl_to_usd(spark: SparkSession, base: str) -> DataFrame:
    return s.gl_to_usd(*_t(spark, base, "journal", "fx_rates"))


def manager_at_posting(spark: SparkSession, base: str) -> DataFrame:
    return s.manager_at_posting(*_t(spark, base, "journal", "shipments", "manager_changes"))


def client_dormancy(spark: SparkSession, base: str) -> DataFrame:
    return s.client_dormancy(*_t(spark, base, "shipments")).drop("operational_date")


def client_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    return s.client_lifecycle(*_t(spark, base, "shipments")).select("shipment_id", "age", "lifecycle")


def gp_contribution(spark: SparkSession, base: str) -> DataFrame:
    return s.gp_contribution(*_t(spark, base, "journal", "shipments", "manager_changes", "fx_rates"))


def gp_by_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    journal, shipments, changes, fx = _t(spark, base, "journal", "shipments", "manager_changes", "fx_rates")
    return s.gp_by_lifecycle(s.gp_contribution(journal, shipments, changes, fx), shipments)


def commission_shipments(spark: SparkSession, base: str) -> DataFrame:
    return s.commission_shipments(*_t(spark, base, "shipments"))


def settlement_lines(spark: SparkSession, base: str) -> DataFrame:
    return s.settlement_lines(*_t(spark, base, "ledger_entries"))


def commission_invoices(spark: SparkSession, base: str) -> DataFrame:
    return s.commission_invoices(*_t(spark, base, "invoices", "ledger_entries"), slim=True)


def gp_per_shipment(spark: SparkSession, base: str) -> DataFrame:
    return s.gp_per_shipment(*_t(spark, base, "journal", "shipments", "fx_rates"))


def commission_summary(spark: SparkSession, base: str) -> DataFrame:
    return s.commission_summary(*_t(spark, base, "journal", "shipments", "fx_rates", "invoices", "ledger_entries"))


# Clients ----------------------------------------------------------------------------------------

def client_shipments(spark: SparkSession, base: str) -> DataFrame:
    return cl.client_shipments(*_t(spark, base, "shipments"))


def volume_measure(spark: SparkSession, base: str) -> DataFrame:
    return cl.volume_measure(*_t(spark, base, "shipments"))


# Tracking ---------------------------------------------------------------------------------------

def tracker_scope(spark: SparkSession, base: str) -> DataFrame:
    return tr.tracker_scope(*_t(spark, base, "tracker")).select(
        "shipment_id", "job_no", "container_no", "created", "operational_status", "line_of_business")


def cargo_metrics(spark: SparkSession, base: str) -> DataFrame:
    return tr.cargo_metrics(*_t(spark, base, "tracker"))


def shipment_rollup(spark: SparkSession, base: str) -> DataFrame:
    return tr.shipment_rollup(*_t(spark, base, "tracker"))


def canonical_carrier(spark: SparkSession, base: str) -> DataFrame:
    return tr.canonical_carrier(*_t(spark, base, "tracker", "carriers"))


def feed_errors(spark: SparkSession, base: str) -> DataFrame:
    return tr.feed_errors(*_t(spark, base, "tracker"))


def last_date_change(spark: SparkSession, base: str) -> DataFrame:
    return tr.last_date_change(*_t(spark, base, "tracker", "date_changes"))


def change_recency(spark: SparkSession, base: str) -> DataFrame:
    return tr.change_recency(*_t(spark, base, "tracker", "date_changes"))


def tracker_quality(spark: SparkSession, base: str) -> DataFrame:
    return tr.tracker_quality(*_t(spark, base, "tracker"))


def travel_time(spark: SparkSession, base: str) -> DataFrame:
    return tr.travel_time(*_t(spark, base, "tracker"))


def container_view(spark: SparkSession, base: str) -> DataFrame:
    return tr.container_view(*_t(spark, base, "tracker"))


def sku_view(spark: SparkSession, base: str) -> DataFrame:
    return tr.sku_view(*_t(spark, base, "tracker"))


def tracker_view(spark: SparkSession, base: str, profile: str = "client", **masters: DataFrame) -> DataFrame:
    """``masters``: look-up tables that ``base`` doesn't hold: ``aliases``, ``attachments``, ``ports``."""
    return tr.tracker_view(*_t(spark, base, "tracker", "date_changes", "shipments"), profile=profile,
                           carriers=read_table(spark, base, "carriers"), **masters)


def sku_export(spark: SparkSession, base: str) -> DataFrame:
    return ex.sku_export(spark, *_t(spark, base, "tracker"))


def packing_list_uploads(spark: SparkSession, base: str) -> DataFrame:
    return tr.packing_list_uploads(*_t(spark, base, "tracker"))


# Measures ---------------------------------------------------------------------------------------

DEFAULT_TOKEN = "|42|1007|"


def tenant_filter(spark: SparkSession, base: str) -> DataFrame:
    return m.tenant_filter(*_t(spark, base, "tracker"), DEFAULT_TOKEN).select("shipment_id", "client_id",
                                                                               "container_no")


def client_shipment_count(spark: SparkSession, base: str) -> DataFrame:
    return m.client_shipment_count(*_t(spark, base, "tracker"), DEFAULT_TOKEN)


def date_role(spark: SparkSession, base: str) -> DataFrame:
    return m.date_role(*_t(spark, base, "tracker"), role="auto", date_choice="eta").select(
        "shipment_id", "container_no", "chosen_date")


def container_counts(spark: SparkSession, base: str) -> DataFrame:
    return m.container_counts(*_t(spark, base, "tracker"))


def cargo_totals(spark: SparkSession, base: str) -> DataFrame:
    return m.cargo_totals(*_t(spark, base, "tracker"))


def list_measures(spark: SparkSession, base: str) -> DataFrame:
    return m.list_measures(*_t(spark, base, "tracker"))


def scoped_subtotals(spark: SparkSession, base: str) -> DataFrame:
    return m.scoped_subtotals(*_t(spark, base, "tracker"))


def select_fields(spark: SparkSession, base: str) -> DataFrame:
    labels = ["Office", "Client ID", "Service", "Shipments", "Containers", "Weight", "Volume", "Packages"]
    return m.select_fields(*_t(spark, base, "tracker"), labels)


def container_extract(spark: SparkSession, base: str) -> DataFrame:
    labels = ["Client ID", "Carrier", "Container type", "Shipments", "Containers", "Packages", "Weight", "Volume"]
    return xt.container_extract(*_t(spark, base, "tracker"), labels)


def item_extract(spark: SparkSession, base: str) -> DataFrame:
    return xt.item_extract(*_t(spark, base, "tracker"), ["Client ID", "PO", "SKU", "Destination port", "Shipments", "Items", "Quantity"])


def order_line_extract(spark: SparkSession, base: str, **masters: DataFrame) -> DataFrame:
    labels = ["Supplier name", "Health", "Delay reason", "Orders", "Lines", "Quantity shipped", "Average end to end days"]
    return xt.order_line_extract(po_view(spark, base, **masters), labels)


def freight_order_extract(spark: SparkSession, base: str, **masters: DataFrame) -> DataFrame:
    labels = ["Carrier name", "Mode", "Destination region", "Orders", "Orders delivered", "Quantity shipped"]
    return xt.freight_order_extract(freight_order_view(spark, base, **masters), labels)


# Access -----------------------------------------------------------------------------------------

def ic_entitlements(spark: SparkSession, base: str) -> DataFrame:
    return ac.ic_entitlements(spark, *_t(spark, base, "ledger_entries"), config.IC_GRANTS)


# Report helpers ---------------------------------------------------------------------------------

def calendar(spark: SparkSession, base: str) -> DataFrame:
    return m.calendar(*_t(spark, base, "tracker"))


def job_attributes(spark: SparkSession, base: str) -> DataFrame:
    tracker = tr.tracker_scope(read_table(spark, base, "tracker"))
    return m.first_non_blank(tracker, ["job_no", "client_id"],
                             ["house_no", "master_no", "carrier", "vessel", "eta", "etd", "container_no"])


def tracker_flags(spark: SparkSession, base: str) -> DataFrame:
    return m.tracker_flags(*_t(spark, base, "tracker"))


def date_audit(spark: SparkSession, base: str) -> DataFrame:
    return m.date_audit(*_t(spark, base, "tracker"))


def sku_attributes(spark: SparkSession, base: str) -> DataFrame:
    tracker = read_table(spark, base, "tracker")
    return m.sku_parent_attributes(tr.sku_view(tracker), tracker)


def client_skus(spark: SparkSession, base: str) -> DataFrame:
    tracker = read_table(spark, base, "tracker")
    visible = m.tenant_filter(tr.tracker_scope(tracker), DEFAULT_TOKEN)
    return m.propagate_filter(visible, tr.sku_view(tracker), ["job_no", "client_id", "container_no"])


def aging_summary(spark: SparkSession, base: str) -> DataFrame:
    return r.aging_summary(r.receivables_view(*_t(spark, base, "ledger_entries", "invoices", "shipments")))


# Performance ------------------------------------------------------------------------------------

def lane_performance(spark: SparkSession, base: str) -> DataFrame:
    return pf.lane_performance(*_t(spark, base, "tracker", "transit_targets"))


def carrier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return pf.carrier_scorecard(*_t(spark, base, "tracker", "carriers"))


def slice_report(spark: SparkSession, base: str) -> DataFrame:
    return m.slice_report(*_t(spark, base, "tracker"))


def slice_rows(spark: SparkSession, base: str) -> DataFrame:
    return m.slice_rows(*_t(spark, base, "tracker"))
