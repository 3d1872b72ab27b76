"""How well trade lanes and carriers perform, per month.

A shipment has several tracker rows (one for each container and update), so
both reports first reduce the tracker to one row per shipment with aggregates
that combine before the shuffle; repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.dates import as_date
from freightlens.functions.text import present
from freightlens.plans.masters import master_names
from freightlens.plans.tracking import mode_of

LANE = ("mode", "origin_port", "destination_port")


def lane_columns(mode: Column) -> list[Column]:
    """Mode and ports of a lane, upper-cased and without outer spaces."""
    columns = (mode, F.col("origin_port"), F.col("destination_port"))
    return [F.upper(F.trim(c)).alias(name) for c, name in zip(columns, LANE)]


def lane_performance(tracker: DataFrame, targets: DataFrame) -> DataFrame:
    """Transit days per lane, mode and month of arrival against the lane's target, with the share of late shipments.

    Transit runs from a shipment's earliest loading to its latest arrival on
    the lane; shipments without either are left out. ``targets``: (mode,
    origin_port, destination_port, days), of which the smallest counts.
    Lanes without a target have no late shipments to count (null).
    """
    shipments = tracker.groupBy("shipment_id", *lane_columns(mode_of(F.col("service")))).agg(
        F.min("loading").alias("departed"), F.max("arrival").alias("arrived"))
    # A busy lane shrinks to one row per month and number of days before it meets its target.
    counted = shipments.filter("departed is not null and arrived is not null").groupBy(
        *LANE, F.trunc("arrived", "month").alias("month"), F.datediff("arrived", "departed").alias("days")).agg(
        F.count(F.lit(1)).alias("n"))
    target = targets.groupBy(*lane_columns(F.col("mode"))).agg(F.min("days").alias("target_days"))
    late = F.sum(F.when(F.col("days") > F.col("target_days"), F.col("n")).when(F.col("target_days").isNotNull(), 0))
    return counted.join(target, list(LANE), "left").groupBy(*LANE, "month", "target_days").agg(
        F.sum("n").alias("shipments"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"),
        late.alias("late")).select(*LANE, "month", "shipments", "avg_days", "target_days", "late",
                                   (F.col("late") / F.col("shipments")).alias("late_share"))


def carrier_scorecard(tracker: DataFrame, carriers: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """Per master carrier and month of creation: shipments, tracked share, ETA slip and transit exceptions.

    The slip is the feed's ETA minus the manual one. A transit exception has
    departed, has not arrived by ``as_of`` and slips more than three days.
    ``carriers``: (carrier_id, code, name, master_carrier); an unlisted carrier
    stands for itself, a missing one is 'NA'.
    """
    code = F.when(present(F.col("carrier")), F.col("carrier"))
    shipments = tracker.join(master_names(carriers), "carrier", "left").groupBy(
        "shipment_id", F.coalesce("master", code, F.lit("NA")).alias("carrier"),
        F.trunc("created", "month").alias("month")).agg(
        F.datediff(F.max("eta_feed"), F.max("eta")).alias("slip"), F.bool_or(present(F.col("feed_id"))).alias("tracked"),
        F.min("loading").alias("departed"), F.max("arrival").alias("arrived"))
    slip, today = F.col("slip"), as_date(as_of)
    travelling = (F.col("departed") <= today) & (F.col("arrived").isNull() | (F.col("arrived") > today))
    return shipments.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("shipments"), (F.count_if("tracked") / F.count(F.lit(1))).alias("tracked_share"),
        F.count_if(slip <= 0).alias("on_time"), F.count_if(slip.between(1, 3)).alias("slip_1_3"),
        F.count_if(slip > 3).alias("slip_over_3"), F.count_if(slip.isNull()).alias("slip_unknown"),
        F.median(slip).alias("median_slip"), F.count_if(travelling & (slip > 3)).alias("transit_exceptions"))
