"""Master-data look-ups of freight orders: geography, carriers, SLA rules and customs values.

Each job takes its master tables as DataFrames (ports, countries, carriers,
rules, declarations). Every master is first reduced to one row per look-up key, so a
join can never multiply fact rows, whatever duplicates the master holds.

Scale notes: the masters are dimensions (ports of the world, carriers,
rules per company), so adaptive execution turns their joins into broadcast
joins once it has measured them; no hint is needed, and a master that grows
past the broadcast threshold falls back to a shuffle join instead of failing.
Discharge ports are aggregated to one row per job before they meet the
freight orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.dates import as_date
from freightlens.functions.text import present
from freightlens.operators.relational import left_join_spreading_nulls
from freightlens.plans.orders import attribute_columns, link_pairs, with_document

RATE = "decimal(18,8)"

SEVERITIES = ("green", "yellow", "red")
EXCEPTIONS = ("booking", "transit", "customs")
# What the rules call each exception, and what a rule of it depends on.
RULE_NAMES = {"booking": "Booking Performance", "transit": "Transit Delay", "customs": "Customs Clearance & Delivery"}
RULE_KEYS = {"booking": ["company_id"], "transit": ["company_id", "mode"], "customs": ["company_id", "mode", "port"]}


# --------------------------------------------------------------------------------------------
# Geography
# --------------------------------------------------------------------------------------------


def one_port_per_code(ports: DataFrame) -> DataFrame:
    """(mode, code) -> name, country, region; with several rows per key the smallest name wins."""
    first = F.min(F.struct("name", "country", "region"))
    return ports.filter(F.col("code").isNotNull()).groupBy(
        F.upper(F.col("mode")).alias("mode"), F.col("code")).agg(first.alias("p")).select(
        "mode", "code", F.col("p")["name"].alias("name"), F.col("p")["country"].alias("country"),
        F.col("p")["region"].alias("region"))


def discharge_per_job(tracker: DataFrame) -> DataFrame:
    """The largest discharge port seen for each job; jobs without one are left out."""
    return (tracker.filter(F.col("job_no").isNotNull()).groupBy("job_no")
            .agg(F.max("discharge_port").alias("discharge_port"))
            .filter(F.col("discharge_port").isNotNull()))


def resolve_geography(fos: DataFrame, tracker: DataFrame, ports: DataFrame, countries: DataFrame,
                      land_hub: str = config.LAND_HUB) -> DataFrame:
    """Upper-cased port names, countries and regions of each freight order's origin and destination.

    ``ports``: (mode 'SEA' or 'AIR', code, name, country, region).
    ``countries``: (code, name). Sea and air orders look their ports up by
    mode and code; a failed look-up gives null. Land orders use the fixed
    land hub for the destination and the region, and for the origin name and
    country only when inbound (import). Any other mode gives 'TBA'. Ports
    and countries come from the shipment document once a job exists, else
    from the order. The discharge port is the largest one the tracker holds
    for the job.
    """
    a = attribute_columns(F.col("doc"))
    rows = with_document(fos.select("fo_id", "job_no", "service", "origin_port", "origin_country",
                                    "destination_port", "destination_country", "requisition_date", "payload"))
    rows = rows.select(
        "fo_id", "job_no", F.upper(a["mode"]).alias("mode"), F.upper(a["direction"]).alias("direction"),
        a["origin_port"].alias("origin_port"), a["destination_port"].alias("destination_port"),
        a["destination_country"].alias("destination_country"))
    rows, names = with_geography(rows, ports, countries, land_hub)
    # Orders without a job yet are spread over the per-job join instead of meeting in one task.
    rows = left_join_spreading_nulls(rows, discharge_per_job(tracker), "job_no", ["fo_id"])
    return rows.select(
        "fo_id", "job_no", "mode", "origin_port", names["origin_port_name"].alias("origin_port_name"), names["origin_country_name"].alias("origin_country"),
        names["origin_region"].alias("origin_region"), "destination_port", names["destination_port_name"].alias("destination_port_name"),
        F.col("destination_country").alias("destination_country_code"), names["destination_country_name"].alias("destination_country"),
        names["destination_region"].alias("destination_region"), "discharge_port")


def with_geography(rows: DataFrame, ports: DataFrame, countries: DataFrame, land_hub: str = config.LAND_HUB) -> tuple[DataFrame, dict[str, Column]]:
    """Rows joined to their ports and country, and the names that ``resolve_geography`` gives them, as columns of those rows.

    ``rows`` has ``mode``, ``direction``, ``origin_port``, ``destination_port`` and the code ``destination_country``.
    """
    dim = one_port_per_code(ports)
    rows = rows.withColumn("_mode", F.upper("mode"))
    for role in ("origin", "destination"):
        port = dim.select(F.col("mode").alias("_mode"), F.col("code").alias(f"{role}_port"), F.struct("name", "country", "region").alias(f"_{role}"))
        rows = rows.join(port, ["_mode", f"{role}_port"], "left")
    names = countries.filter(F.col("code").isNotNull()).groupBy(F.col("code").alias("destination_country")).agg(F.max("name").alias("_country"))
    rows = rows.join(names, "destination_country", "left")

    looked_up = F.col("_mode").isin("SEA", "AIR")
    land = F.col("_mode") == "LAND"
    inbound = land & (F.upper("direction") == "IMPORT")

    def rule(found: str, use_hub: Column) -> Column:
        return F.upper(F.when(looked_up, F.col(found)).when(use_hub, F.lit(land_hub)).otherwise(F.lit("TBA")))

    return rows, {
        "origin_port_name": rule("_origin.name", inbound), "origin_country_name": rule("_origin.country", inbound), "origin_region": rule("_origin.region", land),
        "destination_port_name": rule("_destination.name", land), "destination_country_name": F.upper("_country"), "destination_region": rule("_destination.region", land)}


# --------------------------------------------------------------------------------------------
# Carriers
# --------------------------------------------------------------------------------------------


def master_names(carriers: DataFrame) -> DataFrame:
    """Carrier code -> master carrier, else the carrier's own name; of several rows the smallest id counts."""
    first = F.min(F.struct("carrier_id", "master_carrier", "name"))
    rows = carriers.filter(present(F.col("code"))).groupBy(F.col("code").alias("carrier")).agg(first.alias("c"))
    master, name = F.col("c")["master_carrier"], F.col("c")["name"]
    return rows.select("carrier", F.when(present(master), master).when(present(name), name).alias("master"))


def resolve_carrier(fos: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier name of each freight order's shipment from the document's carrier code.

    ``carriers``: (carrier_id, code, name, master_carrier) of sea carriers and airlines. A code may have several
    rows, of which the named one with the smallest id counts. Orders without a document or code, or with an unknown code, get a null name.
    """
    a = attribute_columns(F.col("doc"))
    rows = with_document(fos.select("fo_id", "job_no", "service", "origin_port", "origin_country",
                                    "destination_port", "destination_country", "requisition_date", "payload"))
    rows = rows.select("fo_id", F.upper(a["mode"]).alias("mode"), F.trim(a["carrier_code"]).alias("carrier_code"))
    names = carriers.filter(present(F.col("code")) & present(F.col("name"))).groupBy(F.col("code").alias("carrier_code")).agg(
        F.min_by("name", "carrier_id").alias("carrier_name"))
    return left_join_spreading_nulls(rows, names, "carrier_code", ["fo_id"]).select("fo_id", "mode", "carrier_code", "carrier_name")


# --------------------------------------------------------------------------------------------
# SLA rules
# --------------------------------------------------------------------------------------------


def pivot_rules(rules: DataFrame, exception: str) -> DataFrame:
    """Active rules of an exception to one row per key, with min and max days per severity as columns ``<exception>_<severity>_min`` and ``_max``.

    Of several rules for a key and severity the one with the smallest id counts.
    """
    active = rules.filter((F.col("active") == "Yes") & (F.col("exception") == RULE_NAMES[exception]))
    keyed = active.select("company_id", F.upper("mode").alias("mode"), F.col("destination_port").alias("port"), "rule_id", "severity", "min_days", "max_days")
    first = [F.min(F.when(F.col("severity") == s.capitalize(), F.struct("rule_id", "min_days", "max_days"))).alias(s) for s in SEVERITIES]
    days = [F.col(s)[f"{end}_days"].alias(f"{exception}_{s}_{end}") for s in SEVERITIES for end in ("min", "max")]
    return keyed.groupBy(*RULE_KEYS[exception]).agg(*first).select(*RULE_KEYS[exception], *days)


def company_limits(rows: DataFrame, rules: DataFrame) -> tuple[DataFrame, dict[str, dict[str, Column]]]:
    """Rows with the day limits of their company, and for each exception its limits as columns of those rows.

    ``rows`` has ``company_id``, ``mode`` and ``port``; ``rules``: (rule_id, company_id, exception, mode, destination_port, severity,
    min_days, max_days, active). Booking rules apply per company, transit rules per company and mode, customs rules per
    company, mode and destination port; modes compare without case. A missing rule leaves its limits null, so no comparison with them holds.
    """
    rows = rows.withColumn("_rule_mode", F.upper("mode"))
    for exception in EXCEPTIONS:
        found = pivot_rules(rules, exception).withColumnRenamed("mode", "_rule_mode")
        rows = rows.join(found, ["_rule_mode" if k == "mode" else k for k in RULE_KEYS[exception]], "left")
    limits = {e: {"green_max": F.col(f"{e}_green_max"), "yellow_min": F.col(f"{e}_yellow_min"), "yellow_max": F.col(f"{e}_yellow_max"),
                  "red_min": F.col(f"{e}_red_min")} for e in EXCEPTIONS}
    return rows.drop("_rule_mode"), limits


def sla_thresholds(lines: DataFrame, links: DataFrame, fos: DataFrame, rules: DataFrame) -> DataFrame:
    """Minimum and maximum days in force per PO line x freight order, exception and severity (see ``company_limits``)."""
    a = attribute_columns(F.col("doc"))
    orders = with_document(fos.select("fo_id", "job_no", "service", "origin_port", "origin_country",
                                      "destination_port", "destination_country", "requisition_date", "payload"))
    orders = orders.select("fo_id", F.upper(a["mode"]).alias("mode"), a["destination_port"].alias("port"))
    pairs = (link_pairs(links).join(lines.select("line_id", "company_id"), "line_id", "inner")
             .join(orders, "fo_id", "inner"))
    thresholds = [f"{exc}_{sev}_{end}" for exc in EXCEPTIONS for sev in SEVERITIES for end in ("min", "max")]
    return company_limits(pairs, rules)[0].select("line_id", "fo_id", "company_id", "mode", "port", *thresholds)


# --------------------------------------------------------------------------------------------
# Customs values
# --------------------------------------------------------------------------------------------


def latest_rates(fx: DataFrame, to_currency: str, on) -> DataFrame:
    """Rate to ``to_currency`` per currency on its latest day up to ``on``; of several that day the largest."""
    known = fx.filter((F.col("to_currency") == to_currency) & (F.col("rate_date") <= as_date(on)))
    return known.groupBy(F.col("from_currency").alias("currency")).agg(F.max(F.struct("rate_date", "value"))["value"].alias("rate"))


def customs_value(declarations: DataFrame, fx: DataFrame, fx_date=config.CUSTOMS_FX_DATE, base_currency: str = config.BASE_CURRENCY) -> DataFrame:
    """Customs declaration values per shipment in the base currency and in USD, at the latest rates up to ``fx_date``.

    Only declarations with a value, a date and a currency count. A shipment's values are added up and
    then rounded; ``unrated`` counts its declarations that lack either rate.
    """
    rows = declarations.filter("value is not null and entry_date is not null and currency is not null")
    for name, target in (("base", base_currency), ("usd", "USD")):
        rows = rows.join(latest_rates(fx, target, fx_date).withColumnRenamed("rate", name), "currency", "left")
        rows = rows.withColumn(name, F.when(F.col("currency") == target, F.lit(1).cast(RATE)).otherwise(F.col(name)))

    def total(rate: str) -> Column:
        return F.round(F.sum(F.col("value") * F.col(rate).cast("decimal(14,8)")), 4).cast("decimal(28,4)").alias(f"{rate}_value")

    return rows.groupBy("shipment_id").agg(F.count("*").alias("declarations"), total("base"), total("usd"),
                                           F.count_if(F.col("base").isNull() | F.col("usd").isNull()).alias("unrated"))
