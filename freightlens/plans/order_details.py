"""What both order views say of a shipment beyond its own document: names, commitments, company limits and money."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.operators.relational import left_join_spreading_nulls
from freightlens.plans import masters as ms
from freightlens.plans import orders as o
from freightlens.plans.portal import company_exceptions
from freightlens.sources.tables import SCHEMAS

#: Look-up tables of the views. One that a caller does not give is empty: what it would name stays null.
MASTERS = {
    **{name: SCHEMAS[name] for name in ("carriers", "customs_declarations", "transit_targets", "sla_rules")},
    "ports": "mode string, code string, name string, country string, region string",
    "countries": "code string, name string",
    "supplier_days": "supplier_id string, days int",
    "country_days": "country string, days int",
}

#: What the look-up tables are joined on.
LOOKUP_KEYS = ("carrier_code", "mode", "direction", "origin_port", "destination_port", "origin_country", "destination_country", "supplier_id", "company_id")


def shipment_money(costs: DataFrame, fx: DataFrame, invoices: DataFrame | None, declarations: DataFrame, fx_date) -> DataFrame:
    """Charges, invoices and customs values, one row per ``doc_shipment_id``, so that wide rows meet them in one join."""
    parts = [o.charge_rollup(costs, fx, fx_date)]
    if invoices is not None:
        parts.append(o.invoice_rollup(costs, invoices))
    customs = ms.customs_value(declarations, fx).select("shipment_id", F.col("base_value").alias("customs_base"), F.col("usd_value").alias("customs_usd"))
    return reduce(lambda a, b: a.join(b, "shipment_id", "full"), [*parts, customs]).withColumnRenamed("shipment_id", "doc_shipment_id")


def with_money(rows: DataFrame, money: DataFrame, spread_by: list[str]) -> DataFrame:
    """Rows whose document names no shipment (often close to half of them) are spread, not sent to one task."""
    return left_join_spreading_nulls(rows, money, "doc_shipment_id", spread_by)


def with_order_details(rows: DataFrame, masters: dict[str, DataFrame] | None = None, as_of=config.AS_OF) -> DataFrame:
    """Add names, commitments, health and schedule variance to rows that hold an order's facts and its line's attributes.

    * ``carrier_name``, and names, countries and regions of the ports;
    * ``committed_lead_time``, ``actual_lead_time``, their health band and the first reason for a delay, from days promised per
      supplier and origin country and target days per trade lane;
    * slips against committed, planned and estimated dates;
    * booking, transit and customs colours under the ordering company's own rules, where ``sla_rules`` is given.

    Every look-up has one row per key, so rows are never multiplied. The rows have well over a hundred columns, and each
    join would copy every one of them. They pass the joins as one struct beside their keys instead, and are unfolded once.
    """
    given = masters or {}
    m = {name: given.get(name) if name in given else rows.sparkSession.createDataFrame([], schema) for name, schema in MASTERS.items()}
    before = rows.columns
    replaced = [f"{name}_exception" for name in ms.EXCEPTIONS] if "sla_rules" in given else []
    rows = rows.select(F.struct(*[c for c in before if c not in replaced]).alias("_row"), *LOOKUP_KEYS)
    carriers = m["carriers"].groupBy(F.col("code").alias("_carrier")).agg(F.min_by("name", "carrier_id").alias("carrier_name"))
    rows = rows.withColumn("_carrier", F.trim("carrier_code")).join(carriers, "_carrier", "left")
    rows, names = ms.with_geography(rows, m["ports"], m["countries"])
    lanes = m["transit_targets"].groupBy(F.upper("mode").alias("_mode"), "origin_port", "destination_port").agg(F.min("days").alias("transit_days"))
    rows = rows.join(lanes, ["_mode", "origin_port", "destination_port"], "left")
    rows = rows.join(o.day_targets(m["supplier_days"], "supplier_id", "supplier_id", "supplier_days"), "supplier_id", "left")
    rows = rows.join(o.day_targets(m["country_days"], "country", "origin_country", "country_days"), "origin_country", "left")
    added = {**names, **o.health_columns(), **o.schedule_variance_columns()}
    if "sla_rules" in given:
        rows, limits = ms.company_limits(rows.withColumn("port", F.col("destination_port")), given["sla_rules"])
        rows = rows.drop("port")
        added |= {f"{name}_exception": colour for name, (_, colour) in company_exceptions(as_of, limits).items()}
    rows = rows.select("_row.*", *[c for c in rows.columns if c not in ("_row", *LOOKUP_KEYS)])
    return rows.select(*[c for c in before if c not in added], "carrier_name", *[v.alias(k) for k, v in added.items()])
