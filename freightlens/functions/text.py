"""Text expressions with the null and padding rules the reports rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(col: Column, mapping: Mapping[str, object], default: object = None) -> Column:
    """Exact-text lookup in a small literal mapping, as a CASE chain (no join, no shuffle)."""
    expr = None
    for key, value in mapping.items():
        expr = F.when(col == F.lit(key), F.lit(value)) if expr is None else expr.when(col == F.lit(key), F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def before_first(col: Column, sep: str) -> Column:
    """Text before the first ``sep``; null when ``sep`` does not occur."""
    return F.when(F.instr(col, sep) > 0, F.substring_index(col, sep, 1))


def after_first(col: Column, sep: str) -> Column:
    """Text after the first ``sep``; null when ``sep`` does not occur."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, F.substr(col, pos + F.lit(len(sep))))


def present(col: Column) -> Column:
    """True when text is neither null nor empty."""
    return F.coalesce(col != F.lit(""), F.lit(False))


def plain_decimal(col: Column) -> Column:
    """Decimal as text without trailing zeros or exponent: 100.0000 -> '100', 12.5000 -> '12.5'."""
    text = col.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(F.instr(text, ".") > 0, trimmed).otherwise(text)


def sorted_join(values: Column, sep: str) -> Column:
    """Join an array's non-null items in ascending code-point order; null when none remain."""
    arr = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def join_in_order(values: Column, sep: str) -> Column:
    """Join an array's non-null items in array order; null when none remain."""
    arr = F.filter(values, lambda x: x.isNotNull())
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def normalize_person_name(col: Column) -> Column:
    """Roster key of a seller or manager name.

    Trim, delete every pair of consecutive spaces, turn each remaining space
    into ``_`` and upper-case: 'ann lee' -> 'ANN_LEE', 'ann  lee' -> 'ANNLEE'.
    """
    return F.upper(F.replace(F.replace(F.trim(col), F.lit("  "), F.lit("")), F.lit(" "), F.lit("_")))
