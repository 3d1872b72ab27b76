"""Sales gross profit, client lifecycle and commission inputs.

Revenue (4xxxxx) and cost (5xxxxx) journal entries are converted to USD,
credited to the account manager in force at posting, and tagged with the
client's lifecycle: NEW, MATURE 12-36 or MATURE 36+.

Scale notes: one client may own a third of all shipments. Lifecycle windows
therefore run on one row per (client, manager, day), which is bounded by the
calendar, and the results are joined back on all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.dates import as_date, completed_months
from freightlens.functions.text import normalize_person_name
from freightlens.operators.relational import broadcast_if_bounded, intervals, join_interval, left_join_spreading_nulls
from freightlens.plans.receivables import serial_list, settlement_lines_filter

DEC = "decimal(18,4)"
USD = "decimal(18,3)"


# --------------------------------------------------------------------------------------------
# Roster and currency
# --------------------------------------------------------------------------------------------


def sales_roster(journal: DataFrame) -> DataFrame:
    """Normalised seller names, numbered 1.. in ascending order.

    The distinct roster is small (one row per seller), so the global
    numbering window runs on a bounded input.
    """
    names = (journal.select(normalize_person_name(F.col("seller")).alias("normalized"))
             .filter(F.col("normalized").isNotNull() & (F.col("normalized") != "")).distinct())
    return names.select("normalized", F.row_number().over(Window.orderBy("normalized")).cast("int").alias("seller_no"))


def same_day_usd_rates(fx: DataFrame) -> DataFrame:
    """One rate to USD per currency and day (repeated identical rows once)."""
    return (fx.filter(F.col("to_currency") == "USD")
            .groupBy(F.col("from_currency").alias("currency"), F.col("rate_date").alias("accounting_date"))
            .agg(F.max("value").alias("rate")))


def with_usd(journal: DataFrame, fx: DataFrame) -> DataFrame:
    """Add ``usd`` (amount x same-day rate, else the reporting amount, 3 decimals) and ``rated``.

    The FX table is a daily series per currency, independent of the journal, so adaptive execution
    broadcasts it once it has measured it.
    """
    rates = same_day_usd_rates(fx)
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(18,8)")).otherwise(F.col("rate"))
    usd = F.when(rate.isNotNull(), F.round(F.col("amount") * rate, 3)).otherwise(F.round(F.col("amount_reporting"), 3))
    return (journal.join(rates, ["currency", "accounting_date"], "left")
            .withColumn("usd", usd.cast(USD)).withColumn("rated", rate.isNotNull()).drop("rate"))


def gl_to_usd(journal: DataFrame, fx: DataFrame) -> DataFrame:
    return with_usd(journal, fx).select("record_id", "usd", "rated")


# --------------------------------------------------------------------------------------------
# Managers
# --------------------------------------------------------------------------------------------


def shipment_per_job(shipments: DataFrame) -> DataFrame:
    """One shipment per job number (the lowest shipment id), so a journal join never multiplies rows."""
    first = F.min(F.struct("shipment_id", "client_id", "account_manager", "client"))
    return shipments.filter(F.col("job_no").isNotNull()).groupBy("job_no").agg(first.alias("s")).select(
        "job_no", F.col("s")["shipment_id"].alias("shipment_id"), F.col("s")["client_id"].alias("client_id"),
        F.col("s")["account_manager"].alias("account_manager"), F.col("s")["client"].alias("client"))


def with_manager_at_posting(journal: DataFrame, shipments: DataFrame, changes: DataFrame,
                            keep_unshipped: bool = False) -> DataFrame:
    """Join each entry to its shipment and to the manager in force at 00:00 of its accounting date.

    Entries without a shipment have no manager; they go unless ``keep_unshipped``.
    """
    jobs = shipment_per_job(shipments)
    rows = left_join_spreading_nulls(journal, jobs, "job_no", ["record_id"]) if keep_unshipped else journal.join(jobs, "job_no")
    rows = rows.withColumn("_posted_at", F.col("accounting_date").cast("timestamp_ntz"))
    log = intervals(changes.select("client_id", "change_id", "changed_at", "new_manager"), "client_id",
                    "changed_at", "change_id").select("client_id", "valid_from", "valid_to", "new_manager")
    joined = join_interval(rows, log, "client_id", "_posted_at", "valid_from", "valid_to")
    # a change to no manager is in force like any other; the shipment's own manager counts only where no change is
    manager = F.when(F.col("valid_from").isNotNull(), F.col("new_manager")).otherwise(F.col("account_manager"))
    return joined.withColumn("manager", manager).drop("_posted_at", "valid_from", "valid_to", "new_manager")


def manager_at_posting(journal: DataFrame, shipments: DataFrame, changes: DataFrame) -> DataFrame:
    return with_manager_at_posting(journal, shipments, changes).select("record_id", "client_id", "manager")


# --------------------------------------------------------------------------------------------
# Dormancy and lifecycle
# --------------------------------------------------------------------------------------------


def client_days(shipments: DataFrame) -> DataFrame:
    """One row per client, manager and shipping day, with the client's history up to that day.

    ``previous`` is the last earlier day under the same manager, ``trigger``
    marks a return after eight completed months, and ``recent`` a trigger in
    the trailing 12 calendar months. The windows run here, where the calendar
    bounds a client's rows, and not on the client's shipments.
    """
    rows = shipments.filter(F.col("client_id").isNotNull() & F.col("operational_date").isNotNull()).select(
        "client_id", "account_manager", "operational_date").distinct()
    rows = rows.withColumn("first_shipment", F.min("operational_date").over(Window.partitionBy("client_id")))
    manager = Window.partitionBy("client_id", "account_manager").orderBy("operational_date")
    rows = rows.withColumn("previous", F.lag("operational_date").over(manager))
    trigger = F.coalesce(completed_months(F.col("operational_date"), F.col("previous")) >= 8, F.lit(False))
    return rows.withColumn("trigger", trigger).withColumn("recent", F.expr(
        "max(trigger) over (partition by client_id order by operational_date "
        "range between interval 12 months preceding and current row)"))


def with_client_history(shipments: DataFrame) -> DataFrame:
    """Dated shipments with the history of their client on their day.

    Shipments meet it on client, manager and day together, so a client with
    a large share of all shipments is spread over its days.
    """
    days_ = client_days(shipments).withColumnsRenamed(
        {"client_id": "_c", "account_manager": "_m", "operational_date": "_d"})
    same = ((F.col("client_id") == F.col("_c")) & F.col("account_manager").eqNullSafe(F.col("_m"))
            & (F.col("operational_date") == F.col("_d")))
    return shipments.select("shipment_id", "client_id", "account_manager", "operational_date").join(days_, same).drop(
        "account_manager", "_c", "_m", "_d")


def client_dormancy(shipments: DataFrame) -> DataFrame:
    """First shipment per client, previous shipping day per (client, manager) and the 8-month trigger."""
    return with_client_history(shipments).drop("recent")


def client_lifecycle(shipments: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """NEW, MATURE 12-36, MATURE 36+ or NA per shipment (exactly 36 months is NA)."""
    rows = with_client_history(shipments)
    age = completed_months(as_date(as_of), F.col("first_shipment"))
    lifecycle = (F.when((age <= 12) | F.col("recent"), "NEW").when((age > 12) & (age < 36), "MATURE 12-36")
                 .when(age > 36, "MATURE 36+").otherwise("NA"))
    return rows.select("shipment_id", "client_id", "operational_date", age.cast("int").alias("age"), "trigger",
                       "recent", lifecycle.alias("lifecycle"))


# --------------------------------------------------------------------------------------------
# Gross profit
# --------------------------------------------------------------------------------------------


def revenue_or_cost() -> Column:
    lo, hi = config.REVENUE_ACCOUNTS[0], config.COST_ACCOUNTS[1]
    return (F.col("main_account") >= lo) & (F.col("main_account") <= hi)


def gp_per_shipment(journal: DataFrame, shipments: DataFrame, fx: DataFrame) -> DataFrame:
    """Gross profit per accounting date, shipment and manager (no roster filter)."""
    rows = with_usd(journal.filter(revenue_or_cost()), fx).join(
        shipment_per_job(shipments).select("job_no", "shipment_id", F.col("account_manager").alias("manager")),
        "job_no")
    revenue = F.col("main_account") < config.COST_ACCOUNTS[0]
    return rows.groupBy("accounting_date", "shipment_id", "manager").agg(
        F.coalesce(F.sum(F.when(revenue, F.col("usd"))), F.lit(0)).cast(USD).alias("revenue"),
        F.sum("usd").cast(USD).alias("gp"), F.count(F.lit(1)).alias("entries"))


def gp_contribution(journal: DataFrame, shipments: DataFrame, changes: DataFrame, fx: DataFrame,
                    since=config.GP_SINCE, as_of=config.AS_OF) -> DataFrame:
    """Revenue and cost entries since ``since`` credited to a rostered seller or manager, with lifecycle.

    The roster (one row per seller) is computed once, checkpointed and
    broadcast when within ``config.BROADCAST_MAX_BYTES``; both the seller and
    the manager look-up read that one result.
    """
    roster = broadcast_if_bounded(sales_roster(journal))
    rows = with_usd(journal.filter(revenue_or_cost() & (F.col("accounting_date") >= as_date(since))), fx)
    rows = with_manager_at_posting(rows, shipments, changes, keep_unshipped=True)
    rows = (rows.withColumn("seller_key", normalize_person_name(F.col("seller")))
            .withColumn("manager_key", normalize_person_name(F.col("manager"))))
    seller = roster.select(F.col("normalized").alias("seller_key"), F.col("seller_no"))
    manager = roster.select(F.col("normalized").alias("manager_key"), F.col("seller_no").alias("manager_no"))
    rows = rows.join(seller, "seller_key", "left").join(manager, "manager_key", "left")
    rows = rows.filter(F.col("seller_no").isNotNull() | F.col("manager_no").isNotNull())
    life = client_lifecycle(shipments, as_of).select("shipment_id", "lifecycle")
    rows = rows.join(life, "shipment_id", "left").withColumn("lifecycle", F.coalesce(F.col("lifecycle"), F.lit("NA")))
    return rows.select("record_id", "accounting_date", "voucher", "job_no", "shipment_id", "client_id", "client",
                       "main_account", F.when(F.col("main_account") < config.COST_ACCOUNTS[0], "revenue")
                       .otherwise("cost").alias("kind"), "currency", "amount", "usd", "rated", "seller",
                       "seller_no", "manager", "manager_no", "lifecycle")


def gp_by_lifecycle(gp: DataFrame, shipments: DataFrame) -> DataFrame:
    """Spread each amount into NEW / MATURE 12-36 / MATURE 36+ columns, with invoicing and closed flags."""
    status = shipments.select("shipment_id", "financial_status", "operational_status")
    rows = gp.join(status, "shipment_id", "left")
    spread = {label: F.when(F.col("lifecycle") == label, F.col("usd")).otherwise(F.lit(0)).cast(USD)
              for label in ("NEW", "MATURE 12-36", "MATURE 36+")}
    return rows.select(
        "*", spread["NEW"].alias("gp_new"), spread["MATURE 12-36"].alias("gp_mature_12_36"),
        spread["MATURE 36+"].alias("gp_mature_36"),
        F.coalesce(F.col("financial_status"), F.lit("Not Invoiced")).alias("invoicing_status"),
        F.coalesce(F.col("financial_status").isin("Invoiced", "Closed"), F.lit(False)).alias("invoiced"),
        F.coalesce(F.col("financial_status") == "Closed", F.lit(False)).alias("closed"),
    )


def commission_shipments(shipments: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """Invoiced shipments with lifecycle; dormancy and lifecycle are measured over all shipments first."""
    life = client_lifecycle(shipments, as_of)
    invoiced = shipments.filter(F.col("financial_status").isin("Invoiced", "Partially Invoiced", "Closed"))
    return invoiced.join(life.drop("client_id", "operational_date"), "shipment_id").select(
        "shipment_id", "job_no", "client_id", "client", "operational_date", "sales_user", "account_manager",
        "financial_status", "revenue", "profit", "age", "trigger", "lifecycle",
        (F.col("financial_status") == "Closed").alias("closed"))


# --------------------------------------------------------------------------------------------
# Settlement timing for commission
# --------------------------------------------------------------------------------------------


def settlement_lines(ledger: DataFrame) -> DataFrame:
    return ledger.filter(settlement_lines_filter()).select("record_id", "invoice", "amount", "last_settlement")


def commission_invoices(invoices: DataFrame, ledger: DataFrame, max_year: int = 2100, slim: bool = False) -> DataFrame:
    """Per issued invoice: fully settled, settled or paid within 60 days of due, intercompany, void."""
    from freightlens.functions.dates import guarded_date

    lines = settlement_lines(ledger).groupBy(F.col("invoice").alias("serial_no")).agg(
        F.sum("amount").alias("_settled"), F.max("last_settlement").alias("last_settled"),
        F.min("last_settlement").alias("_first_settled"))
    due = guarded_date(F.col("due_date"), max_year)
    rows = invoices.withColumn("due", due).join(lines, "serial_no", "left")
    settled_total = F.coalesce(F.col("_settled"), F.lit(0)).cast(DEC)
    fully = (F.col("total") + settled_total) == 0
    within = F.coalesce(fully & (F.datediff(F.col("last_settled"), F.col("due")) <= 60), F.lit(False))
    paid = F.coalesce(F.datediff(F.col("_first_settled"), F.col("due")) <= 60, F.lit(False))
    out = rows.select(
        "invoice_id", settled_total.alias("settled_total"), fully.alias("fully_settled"),
        within.alias("settled_within_60"), paid.alias("paid_within_60"),
        F.coalesce(F.length("account") <= 4, F.lit(False)).alias("intercompany"), F.col("voided").alias("void"),
    )
    return out if slim else out.join(invoices.select("invoice_id", "serial_no", "account", "total", "due_date"),
                                     "invoice_id")


def shipments_paid_in_time(shipments: DataFrame, invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per shipment with issued invoices: whether all of them were settled, and all paid, within sixty days of due.

    A shipment may have several invoices and an invoice several shipments; voided invoices don't count.
    """
    state = commission_invoices(invoices, ledger).filter(~F.coalesce("void", F.lit(False)))
    # invoices that share a number are judged together, so a number joins its shipments once
    state = state.groupBy("serial_no").agg(F.bool_and("settled_within_60").alias("settled"), F.bool_and("paid_within_60").alias("paid"))
    serials = shipments.select("shipment_id", F.explode(F.array_distinct(serial_list(F.col("invoice_serials")))).alias("serial_no"))
    return serials.join(state, "serial_no").groupBy("shipment_id").agg(F.bool_and("settled").alias("settled"), F.bool_and("paid").alias("paid"))


def commission_summary(journal: DataFrame, shipments: DataFrame, fx: DataFrame, invoices: DataFrame, ledger: DataFrame,
                       as_of=config.AS_OF) -> DataFrame:
    """Gross profit per account manager, month and client lifecycle, and how much of it was settled or paid in time.

    Each shipment's profit counts once, however many invoices it has; it is in time if all of them are.
    """
    month = F.trunc("accounting_date", "month")
    profit = gp_per_shipment(journal, shipments, fx).groupBy("shipment_id", "manager", month.alias("month")).agg(F.sum("gp").alias("gp"))
    rows = (profit.join(client_lifecycle(shipments, as_of).select("shipment_id", "lifecycle"), "shipment_id", "left")
            .join(shipments_paid_in_time(shipments, invoices, ledger), "shipment_id", "left"))

    def total(counts: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col("gp"))), F.lit(0)).cast("decimal(28,3)").alias(name)

    return rows.groupBy("manager", "month", F.coalesce("lifecycle", F.lit("NA")).alias("lifecycle")).agg(
        F.count_distinct("shipment_id").alias("shipments"), total(F.lit(True), "gp"), total(F.col("settled"), "gp_settled_60"),
        total(F.col("paid"), "gp_paid_60"))
