"""Input tables: declared schemas and readers.

Tables are Parquet folders or files named ``<table>.parquet`` under a base
path. Reading with a declared schema keeps the plan stable when a file lacks
a column, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEC = "decimal(18,4)"
RATE = "decimal(18,8)"

SCHEMAS: dict[str, str] = {
    "shipments": (
        "shipment_id bigint, job_no string, office string, client string, client_id bigint, operational_date date, "
        "service string, line_of_business string, origin string, destination string, sales_user string, "
        "account_manager string, operations_user string, documentation_user string, financial_status string, "
        f"operational_status string, invoice_serials string, revenue {DEC}, profit {DEC}, expected_revenue {DEC}, "
        f"expected_profit {DEC}, air_weight {DEC}, part_load_weight {DEC}, trucks int, teu {DEC}, lcl_volume {DEC}, "
        f"project_volume {DEC}"
    ),
    "po_lines": (
        "line_id bigint, company_id bigint, po_no string, item_code string, description string, remarks string, "
        f"po_type string, uom string, qty_ordered {DEC}, status string, supplier_id string, supplier_name string, "
        "ship_to string, incoterms string, requisition_approved date, po_approved date, po_date date, need_by date"
    ),
    "po_links": f"line_id bigint, fo_id bigint, company_id bigint, quantity {DEC}",
    "freight_orders": (
        "fo_id bigint, unit_no string, serial_no string, job_no string, link string, comment string, "
        "deleted_at timestamp_ntz, office string, remote_office string, service string, incoterms string, "
        "origin_port string, origin_country string, destination_port string, destination_country string, "
        "package_type string, requisition_no string, requisition_date date, service_po_no string, receipt_no string, "
        "pre_alert_at timestamp_ntz, payload string, remote_payload string"
    ),
    "cost_items": (
        f"cost_id bigint, shipment_id bigint, office string, charge string, unit_price {DEC}, quantity {DEC}, "
        f"currency string, local_fx {RATE}, invoice_ids string, note string"
    ),
    "tracker": (
        "shipment_id bigint, job_no string, office string, client_id bigint, created date, service string, "
        "operational_status string, line_of_business string, master_no string, house_no string, carrier string, "
        "vessel string, container_no string, container_type string, package_count int, container_packages int, "
        f"gross_weight {DEC}, container_weight {DEC}, gross_volume {DEC}, container_volume {DEC}, "
        f"chargeable_weight {DEC}, eta date, etd date, eta_feed date, etd_feed date, loading date, arrival date, "
        "feed_id string, origin_port string, destination_port string, discharge_port string, cargo string, "
        "equipment_details string, packing_lists string, co2 string, feed_missing_data string, updated_at timestamp_ntz"
    ),
    "date_changes": "change_id bigint, shipment_id bigint, office string, created_at timestamp_ntz",
    "ledger_entries": (
        "record_id bigint, side string, company string, account string, name string, type string, invoice string, "
        "voucher string, last_settlement_voucher string, document_ref string, description string, "
        "voucher_date date, posted date, due date, last_settlement date, currency string, "
        f"amount {DEC}, settled {DEC}, amount_reporting {DEC}, settled_reporting {DEC}"
    ),
    "invoices": (
        "invoice_id bigint, office string, serial_no string, account string, issue_date string, due_date string, "
        f"currency string, total {DEC}, voided boolean"
    ),
    "journal": (
        "record_id bigint, voucher string, entity string, counterparty string, main_account int, "
        f"accounting_date date, job_no string, currency string, amount {DEC}, accounting_currency string, "
        f"amount_accounting {DEC}, amount_reporting {DEC}, seller string"
    ),
    "manager_changes": "change_id bigint, client_id bigint, new_manager string, changed_at timestamp_ntz",
    "fx_rates": f"from_currency string, to_currency string, rate_date date, value {RATE}",
    "customs_declarations": f"declaration_id bigint, shipment_id bigint, entry_date date, currency string, type string, value {DEC}",
    "sla_rules": ("rule_id bigint, company_id bigint, exception string, mode string, destination_port string, severity string, "
                  "min_days int, max_days int, active string"),
    "carriers": "carrier_id bigint, code string, name string, master_carrier string",
    "transit_targets": "target_id bigint, mode string, origin_port string, destination_port string, days int",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (``scan_table``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in names}


def conform(df: DataFrame, schema: str, fills: dict[str, object] | None = None,
            drops: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Retype ``df`` to a declared schema, drop helper columns and fill nulls, at the edge of a job.

    Each declared column is ``try_cast`` to its type, so a value that does
    not convert becomes null instead of failing the job; a declared column
    the frame lacks is added as a typed null. Columns named in ``drops`` are
    removed, undeclared columns are kept, and ``fills`` maps a column to the
    value that replaces its nulls (for example an unknown SKU as 'NA').
    """
    declared = StructType.fromDDL(schema)
    names = {f.name for f in declared.fields}
    typed = [(F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
             for f in declared.fields]
    rest = [c for c in df.columns if c not in names and c not in drops]
    out = df.select(*typed, *rest)
    return out.fillna(fills) if fills else out
