"""Shipment tracking: where is each shipment, container and SKU?

The tracker fact has one row per shipment x container, with the tracking
feed's estimates (``*_feed``) and JSON attributes (cargo, equipment, packing
lists, CO2, feed errors). Exact duplicate rows occur; jobs that describe
shipments or containers deduplicate first, row-level flags keep them.

Scale notes: JSON attributes are parsed with declared schemas inside the
scan's stage. Per-job and per-client lists are built from distinct values
first (a shuffle on (key, value), balanced even for a very large client) and
only then folded into one sorted string per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.dates import as_date, days
from freightlens.functions.docs import CARGO, CO2, EQUIPMENT, FEED_ERRORS, PACKING_LISTS, parse, parse_list
from freightlens.functions.text import present
from freightlens.operators.relational import broadcast_if_bounded, concat_agg, left_join_spreading_nulls
from freightlens.plans.masters import master_names, one_port_per_code

DEC = "decimal(18,4)"


def tracker_scope(tracker: DataFrame, since=config.TRACKER_SINCE) -> DataFrame:
    """Client scope: created since ``since``, with a job and a line of business, not cancelled, not contract."""
    lob_word = F.split_part(F.upper(F.col("line_of_business")), F.lit(" "), F.lit(1))
    return tracker.filter(
        (F.col("created") >= as_date(since)) & present(F.col("job_no"))
        & F.col("operational_status").isNotNull() & (F.upper(F.trim(F.col("operational_status"))) != "CANCELLED")
        & present(F.col("line_of_business")) & (lob_word != "CONTRACT")
    )


def mode_of(service: Column) -> Column:
    """Transport mode: the text before the first '_' of the service."""
    return F.substring_index(service, "_", 1)


def cargo_columns() -> dict[str, Column]:
    """Weight, volume, packages and chargeable weight after the air / other-mode preferences, plus CO2."""
    c0 = F.get(parse_list(F.col("cargo"), CARGO), 0)
    e0 = F.get(parse_list(F.col("equipment_details"), EQUIPMENT), 0)
    air = mode_of(F.col("service")) == "AIR"
    return {
        "mode": mode_of(F.col("service")),
        "weight": F.when(air, F.col("gross_weight"))
        .otherwise(F.coalesce(F.col("container_weight"), c0["gross_weight"], e0["feed_weight"])).cast(DEC),
        "volume": F.when(air, F.col("gross_volume"))
        .otherwise(F.coalesce(F.col("container_volume"), c0["gross_volume"], e0["feed_volume"])).cast(DEC),
        "packages": F.when(air, F.col("package_count"))
        .otherwise(F.coalesce(F.col("container_packages"), c0["package_count"])).cast("int"),
        "chargeable": F.when(air, F.col("chargeable_weight")).cast(DEC),
        "co2e": parse(F.col("co2"), CO2)["co2e"],
    }


def cargo_metrics(tracker: DataFrame) -> DataFrame:
    c = cargo_columns()
    return tracker.select("shipment_id", "container_no", *[v.alias(k) for k, v in c.items()])


def _values(col: str) -> Column:
    return F.when(present(F.col(col)), F.col(col))


ROLLUP_COLUMNS = ("job_no", "client_id", "package_count", "arrival", "container_no", "container_type", "vessel",
                  "eta", "eta_feed", "etd", "etd_feed")


def distinct_rows(df: DataFrame, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """The ``keep`` columns of the distinct rows of ``df`` (exact repeats counted once).

    Rows are told apart by ``keep`` plus a SHA-256 digest of every other
    column, so the shuffle that removes repeats carries the kept columns and
    32 bytes instead of the whole row with its long JSON texts.
    """
    rest = [c for c in df.columns if c not in keep]
    digest = F.sha2(F.to_json(F.struct(*rest)), 256)
    return df.select(*keep, digest.alias("_row")).distinct()


def shipment_rollup(tracker: DataFrame) -> DataFrame:
    """Per (job, client) over distinct rows: package total, latest arrival, container/type/vessel lists, dates."""
    rows = distinct_rows(tracker.filter(F.col("job_no").isNotNull()), ROLLUP_COLUMNS)
    return rows.groupBy("job_no", "client_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("package_count").cast("bigint").alias("packages"),
        F.max("arrival").alias("latest_arrival"),
        concat_agg(_values("container_no"), ", ").alias("containers"),
        concat_agg(_values("container_type"), ", ").alias("container_types"),
        concat_agg(_values("vessel"), ", ").alias("vessels"),
        F.max(F.coalesce(F.col("eta_feed"), F.col("eta"))).alias("auto_eta"),
        F.max(F.coalesce(F.col("etd_feed"), F.col("etd"))).alias("auto_etd"),
    )


def feed_errors(tracker: DataFrame) -> DataFrame:
    """The feed's missing fields and reasons per (job, office)."""
    rows = tracker.select("job_no", "office", "feed_missing_data").filter(
        F.col("feed_missing_data").isNotNull()).distinct()
    items = rows.select("job_no", "office", F.explode(parse_list(F.col("feed_missing_data"), FEED_ERRORS)).alias("e"))
    items = items.filter(F.col("e")["field"].isNotNull()).select(
        "job_no", "office", F.col("e")["field"].alias("field"), F.col("e")["reason"].alias("reason")).distinct()
    text = F.concat(F.col("field"), F.lit(": "), F.coalesce(F.col("reason"), F.lit("")))
    return items.groupBy("job_no", "office").agg(
        concat_agg(F.col("field"), "; ").alias("fields"), concat_agg(text, "; ").alias("reasons"),
        F.count(F.lit(1)).alias("errors"))


def last_date_change(tracker: DataFrame, changes: DataFrame) -> DataFrame:
    """Last change date per (shipment, office), or Initialized when nothing changed after the first day."""
    keys = tracker.select("shipment_id", "office").distinct()
    per = changes.groupBy("shipment_id", "office").agg(
        F.count(F.lit(1)).alias("changes"), F.min(F.to_date("created_at")).alias("_first_day"),
        F.max("created_at").alias("_last"))
    rows = keys.join(per, ["shipment_id", "office"], "left")
    initialized = F.col("_last").isNull() | (F.to_date("_last") == F.col("_first_day"))
    return rows.select("shipment_id", "office", F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
                       F.when(initialized, "Initialized").otherwise(F.date_format("_last", "yyyy-MM-dd"))
                       .alias("last_change"))


def recency_band(last_change: Column, as_of) -> Column:
    d = days(as_date(as_of), last_change.try_cast("date"))
    return (F.when(last_change == "Initialized", "Initialized").when(d <= 1, "Last day").when(d <= 3, "Last 3 days")
            .when(d <= 7, "Last 7 days").otherwise("More than 7 days"))


def change_recency(tracker: DataFrame, changes: DataFrame, as_of=config.AS_OF) -> DataFrame:
    return last_date_change(tracker, changes).select("shipment_id", "office",
                                                     recency_band(F.col("last_change"), as_of).alias("band"))


def quality_columns(as_of) -> dict[str, Column]:
    as_of = as_date(as_of)
    master = present(F.col("master_no"))
    return {
        "tracked": present(F.col("feed_id")),
        "future_actual": F.coalesce((F.col("loading") > as_of) | (F.col("arrival") > as_of), F.lit(False)),
        "missing_eta": master & F.col("eta").isNull(),
        "missing_etd": master & F.col("etd").isNull(),
        "eta_plus_10": F.date_add(F.coalesce(F.col("eta_feed"), F.col("eta")), 10),
    }


def tracker_quality(tracker: DataFrame, as_of=config.AS_OF) -> DataFrame:
    q = quality_columns(as_of)
    return tracker.select("shipment_id", "container_no", *[v.alias(k) for k, v in q.items()])


def travel_days() -> Column:
    return (days(F.col("arrival"), F.col("loading")) + 1).cast("int")


def travel_time(tracker: DataFrame) -> DataFrame:
    return tracker.select("shipment_id", "container_no", travel_days().alias("travel_days"))


def container_view(tracker: DataFrame, since=config.TRACKER_SINCE) -> DataFrame:
    """One row per (shipment, equipment item with a number) of in-scope shipments."""
    items = tracker_scope(tracker, since).select("shipment_id", F.explode(parse_list(F.col("equipment_details"), EQUIPMENT)).alias("e"))
    items = items.filter(present(F.col("e")["equipment_no"]))
    return items.groupBy("shipment_id", F.col("e")["equipment_no"].alias("equipment_no")).agg(
        F.min(F.col("e")["container_type"]).alias("container_type"), F.max(F.col("e")["weight"]).alias("weight"),
        F.max(F.col("e")["volume"]).alias("volume"), F.max(F.col("e")["packages"]).alias("packages"))


def latest_rows(tracker: DataFrame, since=config.TRACKER_SINCE) -> DataFrame:
    """Per (job, client, container) the in-scope row with the latest update (ties: smallest packing lists)."""
    w = Window.partitionBy("job_no", "client_id", "container_no").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("packing_lists").asc_nulls_last())
    return (tracker_scope(tracker, since).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def sku_view(tracker: DataFrame, since=config.TRACKER_SINCE) -> DataFrame:
    """One row per packing-list item of each in-scope (job, client, container), with a hashed row id."""
    rows = latest_rows(tracker, since).select("job_no", "client_id", "container_no", "packing_lists")
    lists = rows.select("job_no", "client_id", "container_no",
                        F.posexplode(parse_list(F.col("packing_lists"), PACKING_LISTS)).alias("list_pos", "pl"))
    items = lists.select("job_no", "client_id", "container_no", "list_pos",
                         F.col("pl")["serial_number"].alias("serial_number"),
                         F.posexplode(F.coalesce(F.col("pl")["packing_list"], F.array()))
                         .alias("item_pos", "it"))
    key = F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
                                   ("job_no", "client_id", "container_no", "list_pos", "item_pos")],
                      F.col("container_no").isNull().cast("string"))
    return items.select(
        "job_no", "client_id", "container_no", F.col("list_pos").cast("int").alias("list_pos"),
        F.col("item_pos").cast("int").alias("item_pos"), "serial_number",
        F.col("it")["sku"].alias("sku"), F.col("it")["po_number"].alias("po_number"),
        F.col("it")["description"].alias("description"), F.col("it")["invoice_number"].alias("invoice_number"),
        F.col("it")["quantity"].alias("quantity"), F.sha2(key, 256).alias("row_id"),
    )


def with_carrier(rows: DataFrame, carriers: DataFrame | None = None, out: str = "carrier_name") -> DataFrame:
    """Add the master carrier name of each row's ``carrier`` code.

    ``carriers``: (carrier_id, code, name, master_carrier). A code without a master carrier gives the carrier's own
    name, an unknown or missing one 'NA'. The dimension has one row per code, so rows are never multiplied; it is
    size-checked and broadcast, so the rows are not shuffled for it.
    """
    if carriers is None:
        return rows.withColumn(out, F.lit("NA"))
    names = broadcast_if_bounded(master_names(carriers).withColumnsRenamed({"carrier": "_code", "master": "_master"}))
    joined = rows.join(names, F.trim(rows["carrier"]) == names["_code"], "left")
    return joined.withColumn(out, F.coalesce("_master", F.lit("NA"))).drop("_code", "_master")


def canonical_carrier(tracker: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """Master carrier name per tracker row from its carrier code (see ``with_carrier``)."""
    rows = tracker.select("shipment_id", "container_no", F.col("carrier"))
    return with_carrier(rows, carriers, out="_carrier").select(
        "shipment_id", "container_no", F.col("carrier").alias("code"), F.col("_carrier").alias("carrier"))


def bill_links(attachments: DataFrame, document_template: str = "https://files.example.com/docs/") -> DataFrame:
    """House and master bill links per job from customer-shared attachments, one row per job.

    ``attachments``: (job_no, kind, document_id, shared); of several shared
    documents of one kind the largest id is linked.
    """
    shared = attachments.filter(F.coalesce(F.col("shared"), F.lit(False)) & F.col("job_no").isNotNull())
    per_job = shared.groupBy("job_no").agg(
        F.max(F.when(F.col("kind") == "house_bill", F.col("document_id"))).alias("_hb"),
        F.max(F.when(F.col("kind") == "master_bill", F.col("document_id"))).alias("_mb"))
    return per_job.select("job_no", F.concat(F.lit(document_template), F.col("_hb")).alias("house_bill_link"),
                          F.concat(F.lit(document_template), F.col("_mb")).alias("master_bill_link"))


def share_columns(share_template: str = "https://track.example.com/share/") -> dict[str, Column]:
    """Share link (container, or job for air, land and rows without a container) and booking number."""
    by_job = mode_of(F.col("service")).isin("AIR", "LAND") | ~present(F.col("container_no"))
    target = F.when(by_job, F.col("job_no")).otherwise(F.col("container_no"))
    return {"share_link": F.concat(F.lit(share_template), target),
            "booking_no": F.coalesce(F.col("house_no"), F.col("master_no"))}


def with_links(rows: DataFrame, share_template: str = "https://track.example.com/share/",
               attachments: DataFrame | None = None,
               document_template: str = "https://files.example.com/docs/") -> DataFrame:
    """Add the share link, house and master bill links and the booking number of each row.

    Bill links come from ``bill_links`` (one row per job), so rows are never
    multiplied; without attachments they are null.
    """
    if attachments is not None:
        rows = left_join_spreading_nulls(rows, bill_links(attachments, document_template), "job_no",
                                         ["shipment_id", "container_no"])
    else:
        rows = rows.withColumn("house_bill_link", F.lit(None).cast("string")).withColumn(
            "master_bill_link", F.lit(None).cast("string"))
    return rows.select("*", *[v.alias(k) for k, v in share_columns(share_template).items()])


def shipment_links(tracker: DataFrame, share_template: str = "https://track.example.com/share/",
                   attachments: DataFrame | None = None,
                   document_template: str = "https://files.example.com/docs/") -> DataFrame:
    """Share link per container (per job for air and land) and house/master bill links per distinct row."""
    rows = tracker.select("shipment_id", "job_no", "container_no", "service", "master_no", "house_no").distinct()
    return with_links(rows, share_template, attachments, document_template)


def with_port_names(rows: DataFrame, ports: DataFrame | None) -> DataFrame:
    """Add upper-cased names and countries of the origin, destination and discharge ports.

    ``ports``: (mode, code, name, country, region), reduced to one row per
    (mode, code) first, so the three look-ups never multiply rows. Without
    a master the names are null.
    """
    roles = ("origin_port", "destination_port", "discharge_port")
    if ports is None:
        for role in roles:
            rows = rows.withColumn(f"{role}_name", F.lit(None).cast("string")).withColumn(
                f"{role}_country", F.lit(None).cast("string"))
        return rows
    # Ports of the world are a bounded dimension: computed once, size-checked and broadcast to all three look-ups.
    dim = broadcast_if_bounded(one_port_per_code(ports))
    rows = rows.withColumn("_mode", F.upper(mode_of(F.col("service"))))
    for role in roles:
        named = dim.select(F.col("mode").alias("_mode"), F.col("code").alias(role),
                           F.upper("name").alias(f"{role}_name"), F.upper("country").alias(f"{role}_country"))
        rows = rows.join(named, ["_mode", role], "left")
    return rows.drop("_mode")


PROFILES = ("client", "app", "demo")


def tracker_view(tracker: DataFrame, changes: DataFrame, shipments: DataFrame, profile: str = "client",
                 since=config.TRACKER_SINCE, as_of=config.AS_OF, aliases: DataFrame | None = None,
                 carriers: DataFrame | None = None, attachments: DataFrame | None = None,
                 ports: DataFrame | None = None) -> DataFrame:
    """The enriched tracking fact in one of three profiles.

    ``client`` applies the client scope and the per-job roll-ups; ``app``
    applies only the cut-off and adds quality flags and staff; ``demo``
    applies the scope and replaces client names with ``aliases``
    (client_id, alias) where given. Every profile adds the master carrier
    name (``with_carrier`` over ``carriers``), the share
    and bill-of-lading links (``with_links`` over ``attachments``) and the
    port names and countries (``with_port_names`` over ``ports``); each
    enrichment joins a dimension with one row per key, so the fact's rows,
    repeated ones included, are kept one for one.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    if profile == "app":
        rows = tracker.filter(F.col("created") >= as_date(since))
    else:
        rows = tracker_scope(tracker, since)
    cargo = cargo_columns()
    quality = quality_columns(as_of)
    rows = rows.select("*", *[v.alias(k) for k, v in cargo.items() if k != "mode"],
                       mode_of(F.col("service")).alias("mode"), travel_days().alias("travel_days"),
                       *[v.alias(k) for k, v in quality.items()])
    # Key-based enrichments are assembled on the distinct (shipment, office, job, client) keys, a table far
    # smaller than the fact, and joined to the fact once: at scale they grow with the data and could not be
    # broadcast, and one join on these keys replaces a shuffle of the wide fact per enrichment.
    keys = rows.select("shipment_id", "office", "job_no", "client_id").distinct()
    names = shipments.select("shipment_id", "client", "origin", "destination", "sales_user", "account_manager",
                             "operations_user")
    enrich = keys.join(names, "shipment_id", "left")
    enrich = enrich.join(last_date_change(tracker, changes), ["shipment_id", "office"], "left").withColumn(
        "change_band", recency_band(F.col("last_change"), as_of))
    enrich = enrich.join(feed_errors(tracker).select("job_no", "office", "fields", "reasons"), ["job_no", "office"],
                         "left")
    if attachments is not None:
        enrich = enrich.join(bill_links(attachments), "job_no", "left")
    else:
        enrich = enrich.withColumn("house_bill_link", F.lit(None).cast("string")).withColumn(
            "master_bill_link", F.lit(None).cast("string"))
    if profile == "client":
        roll = shipment_rollup(tracker_scope(tracker, since)).drop("rows")
        roll = roll.select("job_no", "client_id", *[F.col(c).alias(f"job_{c}") for c in roll.columns
                                                    if c not in ("job_no", "client_id")])
        enrich = enrich.join(roll, ["job_no", "client_id"], "left")
    if profile == "demo":
        if aliases is not None:
            enrich = enrich.join(aliases.groupBy("client_id").agg(F.min("alias").alias("alias")), "client_id",
                                 "left").withColumn("client", F.coalesce(F.col("alias"), F.lit("Client"))).drop("alias")
        else:
            enrich = enrich.withColumn("client", F.concat(F.lit("Client "), F.col("client_id").cast("string")))
    if profile != "app":
        enrich = enrich.drop("sales_user", "account_manager", "operations_user")
    key_names = ["shipment_id", "office", "job_no", "client_id"]
    enrich = enrich.select(*[F.col(k).alias(f"_k_{k}") for k in key_names],
                           *[c for c in enrich.columns if c not in key_names])
    on = [rows[k].eqNullSafe(enrich[f"_k_{k}"]) for k in key_names]
    rows = rows.join(enrich, on, "left").drop(*[f"_k_{k}" for k in key_names])
    rows = with_port_names(with_carrier(rows, carriers), ports)
    rows = rows.select("*", *[v.alias(k) for k, v in share_columns().items()])
    rows = rows.withColumn("tracking_state", F.when(F.col("loading").isNull(), "Initialized").otherwise("Loaded"))
    return rows.drop("cargo", "equipment_details", "packing_lists", "co2", "feed_missing_data")


def packing_list_uploads(tracker: DataFrame) -> DataFrame:
    """Per tracked shipment and upload (tracker update): packing-list presence and upload delay.

    An upload is a distinct (shipment, update time); the delay runs from the
    shipment's creation date to the update, in days and in rounded hours.
    """
    rows = tracker.filter(present(F.col("feed_id"))).select(
        "shipment_id", "job_no", "created", "updated_at",
        (F.size(parse_list(F.col("packing_lists"), PACKING_LISTS)) > 0).alias("_has"))
    per = rows.groupBy("shipment_id", "job_no", "updated_at").agg(
        F.min("created").alias("created"), F.bool_or("_has").alias("has_packing_list"))
    seconds = F.unix_timestamp("updated_at") - F.unix_timestamp(F.col("created").cast("timestamp"))
    return per.select("shipment_id", "job_no", "updated_at", "has_packing_list",
                      F.when(F.col("has_packing_list"), days(F.to_date("updated_at"), F.col("created")))
                      .alias("delay_days"),
                      F.when(F.col("has_packing_list"), F.round(seconds / 3600.0).cast("bigint")).alias("delay_hours"))
