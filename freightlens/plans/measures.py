"""Report measures over the tracking fact, evaluated under filters.

A report question such as "how many shipments does this client see?" is a
chain of DataFrame steps: ``tenant_filter`` -> ``tracker_scope`` ->
``date_role`` -> an aggregate. Measures are ``Column`` factories so any
grouping can use them; ``select_fields`` builds a grouped extract from labels.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.dates import as_date
from freightlens.functions.text import present
from freightlens.operators.relational import concat_agg
from freightlens.plans.tracking import cargo_columns, mode_of, sku_view, tracker_scope

DEC = "decimal(18,4)"
_ID = re.compile(r"^[0-9]+$")


def token_client_ids(token: str | None) -> list[int]:
    """Client ids written between two '|' characters of a caller's token; anything else is ignored."""
    if not token:
        return []
    return sorted({int(part) for part in token.split("|")[1:-1] if _ID.match(part)})


def tenant_filter(tracker: DataFrame, token: str | None) -> DataFrame:
    """Keep only rows of the clients named in the token; an empty token keeps nothing."""
    ids = token_client_ids(token)
    if not ids:
        return tracker.filter(F.lit(False))
    return tracker.filter(F.col("client_id").isin(ids))


DATE_CHOICES = ("arrival", "departure", "eta", "etd", "created")


def chosen_date(role: str, choice: str) -> Column:
    """The date a report filters on: role 'auto' prefers the feed's ETA and ETD, 'man' the manual ones."""
    if choice not in DATE_CHOICES:
        raise ValueError(f"date choice must be one of {DATE_CHOICES}")
    if role not in ("auto", "man"):
        raise ValueError("role must be 'auto' or 'man'")
    if choice == "created":
        return F.col("created")
    if choice == "arrival":
        return F.col("arrival")
    if choice == "departure":
        return F.col("loading")
    feed, manual = (F.col("eta_feed"), F.col("eta")) if choice == "eta" else (F.col("etd_feed"), F.col("etd"))
    return F.coalesce(feed, manual) if role == "auto" else manual


def date_role(tracker: DataFrame, role: str = "man", date_choice: str = "eta", date_from=config.TRACKER_SINCE,
              date_to=config.AS_OF) -> DataFrame:
    d = chosen_date(role, date_choice)
    return tracker.withColumn("chosen_date", d).filter(
        (F.col("chosen_date") >= as_date(date_from)) & (F.col("chosen_date") <= as_date(date_to)))


def shipment_count() -> Column:
    return F.count_distinct(F.col("job_no"))


def container_rows() -> Column:
    return F.count_if(present(F.col("container_no")))


def client_shipment_count(tracker: DataFrame, token: str | None, since=config.TRACKER_SINCE, role: str = "man",
                          date_choice: str = "eta", date_from=config.TRACKER_SINCE, date_to=config.AS_OF) -> DataFrame:
    rows = date_role(tenant_filter(tracker_scope(tracker, since), token), role, date_choice, date_from, date_to)
    return rows.groupBy("client_id").agg(shipment_count().alias("shipments"), container_rows().alias("containers"))


def container_counts(tracker: DataFrame, since=config.TRACKER_SINCE) -> DataFrame:
    boxes = present(F.col("container_no"))
    return tracker_scope(tracker, since).groupBy("office", "client_id").agg(
        container_rows().alias("containers"),
        F.count_if(boxes & F.coalesce(F.col("container_type").startswith("20"), F.lit(False))).alias("c20"),
        F.count_if(boxes & F.coalesce(F.col("container_type").startswith("40"), F.lit(False))).alias("c40"))


def cargo_totals(tracker: DataFrame, since=config.TRACKER_SINCE) -> DataFrame:
    c = cargo_columns()
    rows = tracker_scope(tracker, since).select("client_id", *[c[k].alias(k) for k in
                                                               ("weight", "volume", "chargeable", "packages")])
    totals = rows.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("weight").cast(DEC).alias("weight"),
        F.sum("volume").cast(DEC).alias("volume"), F.sum("chargeable").cast(DEC).alias("chargeable"),
        F.sum("packages").cast("bigint").alias("packages"))
    skus = sku_view(tracker, since).groupBy("client_id").agg(F.count(F.lit(1)).alias("sku_rows"))
    return totals.join(skus, "client_id", "left").withColumn(
        "sku_rows", F.coalesce(F.col("sku_rows"), F.lit(0)).cast("bigint"))


def list_measures(tracker: DataFrame, since=config.TRACKER_SINCE) -> DataFrame:
    """Semicolon lists per client; the distinct values of all lists are found first, in one pass."""
    lists = {"containers": "container_no", "container_types": "container_type", "jobs": "job_no", "vessels": "vessel"}
    offered = F.array(*[F.struct(F.lit(name).alias("list"), F.when(present(F.col(c)), F.col(c)).alias("value")) for name, c in lists.items()])
    values = tracker_scope(tracker, since).select("client_id", F.explode(offered).alias("v")).select("client_id", "v.*").distinct()
    return values.groupBy("client_id").agg(*[concat_agg(F.when(F.col("list") == name, F.col("value")), "; ", distinct=False).alias(name) for name in lists])


def scoped_subtotals(tracker: DataFrame, since=config.TRACKER_SINCE) -> DataFrame:
    """Shipments by office and client with office and grand totals; containers only at client level."""
    agg = tracker_scope(tracker, since).rollup("office", "client_id").agg(
        shipment_count().alias("shipments"), container_rows().alias("_containers"),
        F.grouping_id("office", "client_id").alias("_g"))
    level = F.when(F.col("_g") == 0, "client").when(F.col("_g") == 1, "office").otherwise("total")
    return agg.select(level.alias("level"), "office", "client_id", "shipments",
                      F.when(F.col("_g") == 0, F.col("_containers")).alias("containers"))


# Field catalogue of the shipment extract: label -> column (dimension) or measure.
DIMENSIONS: dict[str, str] = {
    "Job": "job_no", "Client ID": "client_id", "Office": "office", "Service": "service", "Status": "operational_status",
    "Line of business": "line_of_business", "Master bill": "master_no", "House bill": "house_no",
    "Carrier": "carrier", "Vessel": "vessel", "Container": "container_no", "Container type": "container_type",
    "Origin port": "origin_port", "Destination port": "destination_port", "Discharge port": "discharge_port",
    "Created": "created", "ETA": "eta", "ETD": "etd", "Feed ETA": "eta_feed", "Feed ETD": "etd_feed",
    "Loading": "loading", "Arrival": "arrival",
}


def measure_catalogue() -> dict[str, Column]:
    c = cargo_columns()
    return {
        "Shipments": shipment_count(),
        "Containers": container_rows(),
        "20ft containers": F.count_if(present(F.col("container_no")) & F.col("container_type").startswith("20")),
        "40ft containers": F.count_if(present(F.col("container_no")) & F.col("container_type").startswith("40")),
        "Weight": F.sum(c["weight"]).cast(DEC),
        "Volume": F.sum(c["volume"]).cast(DEC),
        "Chargeable weight": F.sum(c["chargeable"]).cast(DEC),
        "Packages": F.sum(c["packages"]).cast("bigint"),
        "Container list": concat_agg(F.when(present(F.col("container_no")), F.col("container_no")), "; "),
        "Vessel list": concat_agg(F.when(present(F.col("vessel")), F.col("vessel")), "; "),
        "First ETA": F.min(F.coalesce(F.col("eta_feed"), F.col("eta"))),
        "Latest arrival": F.max("arrival"),
    }


# Fields hidden per role: the manual role does not see feed-derived fields.
ROLE_HIDDEN = {"auto": frozenset(), "man": frozenset({"Feed ETA", "Feed ETD"})}


def role_fields(labels: Sequence[str], role: str) -> list[str]:
    """The requested labels the role may see, masked by name."""
    hidden = ROLE_HIDDEN[role]
    return [label for label in labels if label not in hidden]


def select_fields(tracker: DataFrame, labels: Sequence[str], role: str = "auto",
                  since=config.TRACKER_SINCE) -> DataFrame:
    """Group the in-scope fact by the chosen dimension labels and compute the chosen measures."""
    return picked_fields(tracker_scope(tracker, since), labels, DIMENSIONS, measure_catalogue(), role)


def picked_fields(rows: DataFrame, labels: Sequence[str], dimensions: dict[str, str], measures: dict[str, Column],
                  role: str = "auto") -> DataFrame:
    """``rows`` grouped by the dimensions among ``labels``, with the measures among them; distinct rows if there are none.

    Both catalogues go by label. Labels hidden from the role are left out, unknown ones are an error.
    """
    labels = role_fields(labels, role)
    unknown = [label for label in labels if label not in dimensions and label not in measures]
    if unknown:
        raise ValueError(f"unknown fields: {unknown}")
    dims = [F.col(dimensions[label]).alias(label) for label in labels if label in dimensions]
    aggs = [measures[label].alias(label) for label in labels if label in measures]
    if not aggs:
        return rows.select(*dims).distinct()
    return rows.groupBy(*dims).agg(*aggs) if dims else rows.agg(*aggs)


#: Columns that a report's user can search for a text, and what it picks and searches at first.
SEARCHED = ("job_no", "house_no", "master_no")
DEFAULT_VALUES = {"line_of_business": ("Freight Forwarding",), "mode": ("SEA", "AIR")}
DEFAULT_SEARCH = {"house_no": "hb"}


def pickers() -> dict[str, Column]:
    """The report's pickers: what each offers of a tracker row, as text."""
    names = ("line_of_business", "origin_port", "destination_port", "operational_status", "client_id")
    return {name: F.col(name).cast("string") for name in names} | {"mode": mode_of(F.col("service"))}


def searched_rows(tracker: DataFrame, search: dict[str, str], role: str, date_choice: str, date_from, date_to) -> DataFrame:
    """In-scope rows in the date range whose numbers contain the searched texts, ignoring case."""
    if not set(search) <= set(SEARCHED):
        raise ValueError(f"only {SEARCHED} can be searched")
    rows = date_role(tracker_scope(tracker), role, date_choice, date_from, date_to)
    for name, text in search.items():
        rows = rows.filter(present(F.col(name)) & F.contains(F.lower(F.col(name)), F.lit(text.lower())))
    return rows


def picked(values: dict[str, Sequence]) -> dict[str, Column]:
    """For each picker with a list of allowed values, whether a row has one of them."""
    offered = pickers()
    return {name: present(offered[name]) & offered[name].isin([str(v) for v in allowed]) for name, allowed in values.items()}


def slice_rows(tracker: DataFrame, values: dict[str, Sequence] = DEFAULT_VALUES, search: dict[str, str] = DEFAULT_SEARCH,
               role: str = "man", date_choice: str = "eta", date_from=config.SLICE_FROM, date_to=config.AS_OF) -> DataFrame:
    """Tracker rows that pass the dates, the searches and every picker's list."""
    rows = searched_rows(tracker, search, role, date_choice, date_from, date_to)
    for passes in picked(values).values():
        rows = rows.filter(passes)
    return rows


def slice_report(tracker: DataFrame, values: dict[str, Sequence] = DEFAULT_VALUES, search: dict[str, str] = DEFAULT_SEARCH,
                 role: str = "man", date_choice: str = "eta", date_from=config.SLICE_FROM, date_to=config.AS_OF) -> DataFrame:
    """The values that each picker still offers, with their shipment counts.

    A picker's own list never narrows what it offers; the lists of all others
    do. A row is read once: it counts for every picker if it passes all
    lists, and for one picker alone if it fails only that picker's list.
    """
    rows = searched_rows(tracker, search, role, date_choice, date_from, date_to)
    failed = F.array_compact(F.array(*[F.when(~passes, F.lit(name)) for name, passes in picked(values).items()],
                                     F.lit(None).cast("string")))
    offers = F.array(*[F.struct(F.lit(name).alias("picker"), value.alias("value")) for name, value in pickers().items()])
    shown = rows.select("job_no", failed.alias("failed"), F.explode(offers).alias("offer")).filter(
        present(F.col("offer")["value"]) & (F.size(F.array_remove("failed", F.col("offer")["picker"])) == 0))
    return shown.groupBy("offer.picker", "offer.value").agg(shipment_count().alias("shipments"))


def visibility_window(tracker: DataFrame, visibility: DataFrame, default_from=None) -> DataFrame:
    """Hide rows created before the client's earliest scope, organisation or company visibility date.

    ``visibility`` has client_id and any of scope_from, organisation_from,
    company_from. A client with no visibility row sees nothing unless
    ``default_from`` is given. The visibility table holds one row per client
    after aggregation, so it joins without multiplying rows.
    """
    cols = [c for c in ("scope_from", "organisation_from", "company_from") if c in visibility.columns]
    per_client = visibility.groupBy("client_id").agg(F.array_min(F.array(*[F.min(c) for c in cols])).alias("visible_from"))
    rows = tracker.join(per_client, "client_id", "left")
    cutoff = F.col("visible_from") if default_from is None else F.coalesce(F.col("visible_from"),
                                                                          as_date(default_from))
    return rows.filter(F.col("created") >= cutoff)


# --------------------------------------------------------------------------------------------
# Calendar
# --------------------------------------------------------------------------------------------


def calendar(tracker: DataFrame, start=config.CALENDAR_START, week_start: int = config.CALENDAR_WEEK_START
             ) -> DataFrame:
    """One row per day from ``start`` to the latest ETA of the tracker (feed first), for date roles.

    Weeks begin on ``week_start`` (Monday 0 ... Sunday 6) and are clamped to
    the year, so week 1 always holds 1 January: the week start is
    ``greatest(day - pmod(weekday - week_start, 7), 1 January)`` and the
    week end ``least(that + 6, 31 December)``. ``monday_week`` numbers
    Monday weeks the same way. ``week_no`` counts the calendar's weeks
    within each year, starting at 1. The day range is one row exploded into
    at most a few thousand days; the latest ETA is a single aggregate.
    """
    last = tracker.select(F.max(F.coalesce(F.col("eta_feed"), F.col("eta")))).scalar()
    span = tracker.sparkSession.range(1).select(
        F.explode(F.sequence(as_date(start), F.greatest(last, as_date(start)))).alias("date"))
    d = F.col("date")
    year_start, year_end = F.trunc(d, "year"), F.last_day(F.make_date(F.year(d), F.lit(12), F.lit(1)))

    def start_of_week(first: int) -> Column:
        return F.date_sub(d, F.pmod(F.weekday(d) - F.lit(first), F.lit(7)).cast("int"))

    ws = start_of_week(week_start)
    jan1_offset = F.weekday(year_start)
    days = span.select(
        "date", F.year(d).alias("year"), F.month(d).alias("month"),
        F.upper(F.date_format(d, "MMM-yyyy")).alias("month_label"),
        (F.year(d) * 100 + F.month(d)).alias("month_key"),
        F.greatest(ws, year_start).alias("week_start"),
        F.least(F.date_add(ws, 6), year_end).alias("week_end"),
        (F.floor((F.dayofyear(d) - 1 + jan1_offset) / 7) + 1).cast("int").alias("monday_week"),
    )
    week_no = F.dense_rank().over(Window.partitionBy("year").orderBy("week_start"))
    return days.withColumn("week_no", week_no.cast("int")).withColumn(
        "week_key", (F.col("year") * 100 + F.col("week_no")).cast("int"))


# --------------------------------------------------------------------------------------------
# Attributes shown as measures, filter propagation and audit extracts
# --------------------------------------------------------------------------------------------


def first_non_blank(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group, the first non-blank value of each column in sort order (the minimum).

    Blank text counts as missing, so an empty string never hides a value.
    """
    def value(c: str) -> Column:
        col = F.col(c)
        return F.min(F.when(present(col), col)) if dict(df.dtypes)[c] == "string" else F.min(col)

    return df.groupBy(*by).agg(*[value(c).alias(c) for c in cols])


def propagate_filter(parent: DataFrame, child: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key appears among the (filtered) parent rows, never multiplied by repeats.

    A missing part of a key matches a missing one: an item without a container belongs to the parent row without one.
    """
    kept = parent.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    return child.join(kept, [child[k].eqNullSafe(kept[f"_{k}"]) for k in keys], "left_semi")


def sku_parent_attributes(skus: DataFrame, tracker: DataFrame) -> DataFrame:
    """SKU rows with their tracker row's house number and mode; the container is blank for air.

    The tracker is reduced to one row per (job, client, container) with the
    largest house number and mode before the join, so SKUs are not multiplied.
    """
    parent = tracker.groupBy("job_no", "client_id", "container_no").agg(
        F.max("house_no").alias("house_no"), F.max(F.substring_index("service", "_", 1)).alias("mode"))
    keys = [skus["job_no"].eqNullSafe(parent["job_no"]), skus["client_id"].eqNullSafe(parent["client_id"]),
            skus["container_no"].eqNullSafe(parent["container_no"])]
    joined = skus.join(parent, keys, "left")
    return joined.select(
        *[skus[c] for c in skus.columns if c != "container_no"],
        F.when(parent["mode"] == "AIR", F.lit("")).otherwise(skus["container_no"]).alias("container_no"),
        parent["house_no"], parent["mode"])


def tracker_flags(tracker: DataFrame, watchlist: Sequence[str] = ()) -> DataFrame:
    """Row flags of the tracking fact.

    Blank house or master number, watch-list membership (by job), a stable
    row id, a display status (feed first) and feed-first ETA and ETD with
    the manual date as fallback, and whether the feed tracks the row.
    """
    listed = F.col("job_no").isin(list(watchlist)) if watchlist else F.lit(False)
    key = F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
                                   ("shipment_id", "job_no", "container_no", "updated_at")])
    return tracker.select(
        "shipment_id", "job_no", "container_no",
        (~present(F.col("house_no"))).alias("blank_house_no"),
        (~present(F.col("master_no"))).alias("blank_master_no"),
        F.coalesce(listed, F.lit(False)).alias("watched"),
        F.sha2(key, 256).alias("row_id"),
        F.coalesce(F.col("operational_status"), F.lit("Initialized")).alias("display_status"),
        F.coalesce(F.col("eta_feed"), F.col("eta")).alias("eta_shown"),
        F.coalesce(F.col("etd_feed"), F.col("etd")).alias("etd_shown"),
        present(F.col("feed_id")).alias("tracked"),
    )


def date_audit(tracker: DataFrame, arrival_from=config.TRACKER_SINCE, arrival_to=config.AS_OF) -> DataFrame:
    """Manual against feed dates, and house against master booking numbers, for rows arriving in a range."""
    rows = tracker.filter((F.col("arrival") >= as_date(arrival_from)) & (F.col("arrival") <= as_date(arrival_to)))
    return rows.select(
        "shipment_id", "job_no", "container_no", "house_no", "master_no", "arrival",
        "eta", "eta_feed", F.datediff("eta_feed", "eta").alias("eta_gap"),
        "etd", "etd_feed", F.datediff("etd_feed", "etd").alias("etd_gap"),
    )
