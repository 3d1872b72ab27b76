"""Do the two order views tell the same story? A check of the measures that both show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lead times, scores and gaps that both views show.
MEASURES = ("placement", "production", "booking", "transit", "customs", "end_to_end", "placement_score", "booking_score", "customs_score",
            "supplier_score", "transit_score", "end_to_end_score", "po_to_crd", "crd_to_dep", "dep_to_arr", "arr_to_delivery", "arr_vs_need_by",
            "need_by_vs_delivery", "gap_sum")


def measure_rows(view: DataFrame, line: str, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """A view's measures as one map per (line, freight order), from measure to value."""
    values = F.map_from_arrays(F.array(*[F.lit(m) for m in measures]), F.array(*[F.col(m).cast("double") for m in measures]))
    return view.select("fo_id", F.col(line).alias("line_id"), values.alias("values"))


def view_differences(po_view: DataFrame, freight_order_view: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """``fo_id``, ``line_id``, ``measure`` and both views' values, for each freight order and measure.

    A freight order stands for its primary line, so it is compared with the purchase-order row of that line. A row that one
    view lacks has only nulls there, and ``in_both`` is false.
    """
    po = measure_rows(po_view.filter("block = 'shipped'"), "line_id", measures).withColumnRenamed("values", "po")
    fo = measure_rows(freight_order_view.filter("block = 'order'"), "primary_line_id", measures).withColumnRenamed("values", "fo")
    # lines other than the primary one have no counterpart by design
    both = fo.join(po, ["fo_id", "line_id"], "left")
    return both.select("fo_id", "line_id", F.col("po").isNotNull().alias("in_both"), F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"), "po", "fo").select(
        "fo_id", "line_id", "in_both", "measure", F.col("po")[F.col("measure")].alias("po_value"), F.col("fo")[F.col("measure")].alias("fo_value"))


def view_alignment(po_view: DataFrame, freight_order_view: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Per measure: freight orders compared, how many agree or differ, the largest difference, and the first order that differs.

    Two missing values agree; a value and a missing one differ. ``missing`` counts freight orders that the purchase-order view lacks.
    """
    rows = view_differences(po_view, freight_order_view, measures)
    same = F.col("po_value").eqNullSafe(F.col("fo_value"))
    return rows.groupBy("measure").agg(
        F.count_if("in_both").alias("compared"), F.count_if(F.col("in_both") & same).alias("equal"), F.count_if(F.col("in_both") & ~same).alias("different"),
        F.count_if(~F.col("in_both")).alias("missing"), F.max(F.when(F.col("in_both"), F.abs(F.col("po_value") - F.col("fo_value")))).alias("largest_difference"),
        F.min(F.when(F.col("in_both") & ~same, F.col("fo_id"))).alias("first_fo_id"))
