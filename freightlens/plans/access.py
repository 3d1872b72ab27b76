"""Access: which rows and fields a user may see, and how users use the portal.

Entitlements are computed tables; they are not a security boundary for
someone who can read the files. Grant tables may repeat rows, so results are
deduplicated and applied with semi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.text import normalize_person_name, present
from freightlens.operators.relational import broadcast_if_bounded


def geo_entitlements(roles: DataFrame, offices: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """Offices each user may see.

    ``roles``: (email, level, regions array<string>, offices array<string>).
    Level 0 sees every office, level 1 the offices of its regions, level 2
    its listed offices. ``offices``: (office, region), the office dimension,
    bounded by the company's footprint and broadcast when it is
    small (``broadcast_if_bounded``). ``extra``: manual (email, office) grants. A global
    user is entitled to every office, so that block is the product of the
    global users and the office dimension, which is the result itself.
    """
    dim = broadcast_if_bounded(offices.select("office", "region").distinct())
    everyone = roles.filter(F.col("level") == 0).select("email").distinct().crossJoin(dim.select("office"))
    regional = (roles.filter(F.col("level") == 1).select("email", F.explode("regions").alias("region"))
                .join(dim, "region").select("email", "office"))
    listed = roles.filter(F.col("level") == 2).select("email", F.explode("offices").alias("office"))
    out = everyone.unionByName(regional).unionByName(listed)
    if extra is not None:
        out = out.unionByName(extra.select("email", "office"))
    return out.filter(F.col("office").isNotNull() & (F.col("office") != "")).distinct()


def ic_entities(ledger: DataFrame) -> DataFrame:
    """Group entities: every company code, and account codes of at most five characters."""
    companies = ledger.select(F.col("company").alias("entity"))
    accounts = ledger.filter(F.length("account") <= 5).select(F.col("account").alias("entity"))
    return companies.unionByName(accounts).filter(F.col("entity").isNotNull()).distinct()


def ic_entitlements(spark: SparkSession, ledger: DataFrame,
                    grants: Sequence[tuple[str, str]] | DataFrame = config.IC_GRANTS) -> DataFrame:
    """Ordered entity pairs each user may see in the intercompany report.

    The entity set is the group's legal entities (tens of codes, not a data
    volume), so it is broadcast when it is small (``broadcast_if_bounded``).
    The result is a set of ordered pairs by definition. Global users (entity 'ALL') get every ordered
    pair; a local user gets the pairs with its entity on either side, built as
    two equi-joins rather than a filtered product.
    """
    if not isinstance(grants, DataFrame):
        grants = spark.createDataFrame(list(grants), "email string, entity string")
    grants = grants.distinct()
    ent = broadcast_if_bounded(ic_entities(ledger))
    a = ent.select(F.col("entity").alias("entity_a"))
    b = ent.select(F.col("entity").alias("entity_b"))
    everyone = grants.filter(F.col("entity") == "ALL").select("email").crossJoin(a).crossJoin(b)
    local = grants.filter(F.col("entity") != "ALL")
    as_a = (local.join(a, local["entity"] == a["entity_a"]).crossJoin(b).select("email", "entity_a", "entity_b"))
    as_b = (local.join(b, local["entity"] == b["entity_b"]).crossJoin(a).select("email", "entity_a", "entity_b"))
    return everyone.unionByName(as_a).unionByName(as_b).distinct()


def user_activity(users: DataFrame, logins: DataFrame, internal_domains: Sequence[str] = ("example.com",),
                  test_marker: str = "test") -> DataFrame:
    """Per portal user, company and branch: logins banded 0, 1, 2+, internal/external, test marker.

    ``users``: (user_id, email, company, branch); ``logins``: (user_id, logged_in_at).
    Logins are counted per user before the join.
    """
    counts = logins.groupBy("user_id").agg(F.count(F.lit(1)).alias("logins"))
    rows = users.join(counts, "user_id", "left").withColumn("logins", F.coalesce(F.col("logins"), F.lit(0)))
    domain = F.lower(F.substring_index(F.col("email"), "@", -1))
    return rows.select(
        "user_id", "email", "company", "branch", "logins",
        F.when(F.col("logins") == 0, "0").when(F.col("logins") == 1, "1").otherwise("2+").alias("login_band"),
        F.when(domain.isin(*[d.lower() for d in internal_domains]), "internal").otherwise("external").alias("user_type"),
        F.coalesce(F.contains(F.lower(F.col("email")), F.lit(test_marker)), F.lit(False)).alias("test_account"),
    )


def ocr_turnaround(requests: DataFrame) -> DataFrame:
    """Per job: latest OCR request and response, success flags and hours between.

    ``requests``: (job_no, requested_at, responded_at, success). The text
    label gives days and hours (whole months are not shown).
    """
    per = requests.groupBy("job_no").agg(
        F.max("requested_at").alias("last_request"), F.max("responded_at").alias("last_response"),
        F.bool_or("success").alias("any_success"), F.count(F.lit(1)).alias("requests"))
    seconds = F.unix_timestamp("last_response") - F.unix_timestamp("last_request")
    hours = F.round(seconds / 3600.0, 2)
    label = F.concat(F.floor(seconds / 86400).cast("string"), F.lit(" days "),
                     F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("string"), F.lit(" hours"))
    return per.select("job_no", "requests", "last_request", "last_response", "any_success", hours.alias("hours"),
                      F.when(seconds.isNotNull(), label).alias("turnaround"))


def category_entitlements(roles: DataFrame, catalog: DataFrame, all_access: DataFrame | None = None) -> DataFrame:
    """Line-of-business (or service-group) names each user may see.

    ``roles``: (email, category_ids array<bigint>); ``catalog``:
    (category_id, name); ``all_access``: (email) of users who see every
    category. Ids expand by an equi-join on the catalog; the catalog is a
    short master, broadcast when it is small (``broadcast_if_bounded``).
    """
    names = broadcast_if_bounded(catalog.select("category_id", "name").distinct())
    listed = (roles.select("email", F.explode("category_ids").alias("category_id"))
              .join(names, "category_id").select("email", F.col("name").alias("category")))
    out = listed
    if all_access is not None:
        out = out.unionByName(all_access.select("email").distinct().crossJoin(
            names.select(F.col("name").alias("category"))))
    return out.filter(F.col("category").isNotNull()).distinct()


def portal_entitlements(users: DataFrame, offices: DataFrame) -> DataFrame:
    """Offices each portal user may see: global users every office, active listed users their own.

    ``users``: (email, office, active, is_global); ``offices``: (office).
    Inactive users get nothing.
    """
    dim = broadcast_if_bounded(offices.select("office").distinct())
    active = users.filter(F.coalesce(F.col("active"), F.lit(False)))
    everyone = active.filter(F.coalesce(F.col("is_global"), F.lit(False))).select("email").distinct().crossJoin(dim)
    own = active.filter(~F.coalesce(F.col("is_global"), F.lit(False))).select("email", "office")
    return everyone.unionByName(own).filter(present(F.col("office"))).distinct()


def sales_entitlements(roster: DataFrame, users: DataFrame, all_access: DataFrame | None = None) -> DataFrame:
    """Seller numbers each user may see in the gross-profit report.

    ``roster``: (normalized, seller_no) from ``sales_roster``; ``users``:
    (email, name). A seller sees its own number, matched on the normalised
    name; users in ``all_access`` (email) see every number.
    """
    own = (users.select("email", normalize_person_name(F.col("name")).alias("normalized"))
           .join(roster.select("normalized", "seller_no"), "normalized").select("email", "seller_no"))
    if all_access is None:
        return own.distinct()
    numbers = broadcast_if_bounded(roster.select("seller_no").distinct())
    return own.unionByName(all_access.select("email").distinct().crossJoin(numbers)).distinct()
