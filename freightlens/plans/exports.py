"""Extracts that are read page by page: all rows in one fixed order, numbered, with their total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.docs import PACKING_LISTS, parse_list
from freightlens.sources.sinks import materialize, refresh_target

ITEM = ["job_no", "client_id", "container_no", "sku", "po_number", "invoice_number"]


def numbered_in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` sorted by ``order`` (nulls last), with their ``position`` from 1 and the ``total`` number of rows.

    The sort deals the rows into ranges, and each row gets its place within its range as the ranges are
    stored in the checkpoint folder. The sizes of the ranges, one row for each, then give the positions, so no task ever sees all rows.
    """
    if not rows.sparkSession.sparkContext.getCheckpointDir():
        raise ValueError("set spark.checkpoint.dir: positions are only final once the sorted rows are stored")
    # the number holds the range in its upper bits and the place in the lower 33
    ranged = rows.orderBy(*[F.col(c).asc_nulls_last() for c in order]).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("_range", F.shiftright("_at", 33))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("_range", before.alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("total"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # one row for each range of the sort, of which there are at most as many as shuffle partitions
    return ranged.join(F.broadcast(sizes), "_range").select((F.col("_before") + place + 1).alias("position"), "total", *rows.columns)


def packing_list_items(tracker: DataFrame) -> DataFrame:
    """Every distinct packing-list item of all tracker rows, with what one of its rows says of it and its shipment."""
    lists = tracker.select("job_no", "client_id", "container_no", "office", "origin_port", "destination_port",
                           F.coalesce("operational_status", F.lit("NA")).alias("status"),
                           F.explode(parse_list(F.col("packing_lists"), PACKING_LISTS)).alias("list"))
    rows = lists.withColumn("item", F.explode("list.packing_list"))
    rows = rows.select("job_no", "client_id", "container_no", "item.sku", "item.po_number", "item.invoice_number",
                       F.struct("item.description", "item.quantity", "office", "origin_port", "destination_port", "status").alias("rest"))
    return rows.groupBy(*ITEM).agg(F.min("rest").alias("rest")).select(*ITEM, "rest.*")


def sku_export(spark: SparkSession, tracker: DataFrame, target: str | None = None) -> DataFrame:
    """Write the staff's packing-list export, in order of ``position``, as a new complete version and return it.

    ``target`` defaults to the shared folder named in ``spark.checkpoint.dir``.
    """
    export = numbered_in_order(packing_list_items(tracker), ITEM)
    return spark.read.parquet(materialize(export, refresh_target(spark, target, "sku_export")))
