"""Client shipment analysis: dated shipments, trade lanes, yearly counts and one volume figure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEC = "decimal(18,4)"

# Volume columns in order of preference; the first present one is the shipment's volume.
VOLUME_COLUMNS = ("air_weight", "part_load_weight", "trucks", "teu", "lcl_volume", "project_volume")


def volume_measure(shipments: DataFrame) -> DataFrame:
    value = F.coalesce(*[F.col(c).cast(DEC) for c in VOLUME_COLUMNS], F.lit(0).cast(DEC))
    source = F.lit("NA")
    for c in reversed(VOLUME_COLUMNS):
        source = F.when(F.col(c).isNotNull(), F.lit(c)).otherwise(source)
    return shipments.select("shipment_id", value.alias("value"), source.alias("source"))


def client_shipments(shipments: DataFrame) -> DataFrame:
    """Dated shipments with trade lane, year, the client's count that year, revenue, profit and margin.

    The yearly count is an aggregate joined back on (client, year), so a very
    large client does not become one window partition.
    """
    dated = shipments.filter(F.col("operational_date").isNotNull()).withColumn("year", F.year("operational_date"))
    per_year = dated.groupBy("client_id", "year").agg(F.count(F.lit(1)).alias("shipments_in_year"))
    margin = F.when(F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double"))
    return dated.join(per_year, ["client_id", "year"]).select(
        "shipment_id", "client_id", F.concat(F.col("origin"), F.lit("-"), F.col("destination")).alias("trade_lane"),
        F.col("year").cast("int").alias("year"), "shipments_in_year", "revenue", "profit", margin.alias("margin"))
