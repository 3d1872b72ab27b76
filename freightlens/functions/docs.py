"""JSON documents: declared schemas, parsing once, and named look-ups.

Shipment documents and tracker attributes arrive as JSON text. Each is parsed
once with ``from_json`` against a declared schema (Catalyst prunes the schema
to the fields a plan uses), then read with field access and higher-order
functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions.dates import text_date

_S = T.StringType()
_DEC = T.DecimalType(18, 4)

NAME_VALUE = T.ArrayType(T.StructType([T.StructField("name", _S), T.StructField("value", _S)]))

# Shipment document of a freight order; every scalar is read as text.
SHIPMENT_DOC = T.StructType(
    [T.StructField(name, _S) for name in (
        "id", "serial_no", "service", "operational_status", "shipping_terms", "house_no", "master_no", "carrier",
        "origin_port", "origin_country", "destination_port", "destination_country", "discharge_port",
        "gross_volume", "gross_weight", "chargeable_weight", "package_count",
        "ptd", "etd", "etd_feed", "etd_preference", "pta", "eta", "eta_feed", "eta_preference",
        "pickup_date", "loading_date", "arrival_date", "delivery_date",
        # equipment is an array of text or a string holding one; text accepts both.
        "equipment",
    )]
    + [
        T.StructField("equipment_details", T.ArrayType(T.StructType([T.StructField("equipment_no", _S)]))),
        T.StructField("cargo", T.ArrayType(T.StructType([T.StructField("package_type", _S)]))),
        T.StructField("status_updates", T.ArrayType(T.StructType(
            [T.StructField("status", _S), T.StructField("date", _S), T.StructField("comments", _S)]))),
        T.StructField("date_templates", NAME_VALUE),
        T.StructField("custom_dates", NAME_VALUE),
        T.StructField("customs_declarations", T.ArrayType(T.StructType(
            [T.StructField("value", _S), T.StructField("currency", _S), T.StructField("date", _S)]))),
    ]
)

CARGO = T.ArrayType(T.StructType([
    T.StructField("gross_weight", _DEC), T.StructField("gross_volume", _DEC),
    T.StructField("chargeable_weight", _DEC), T.StructField("package_count", T.IntegerType()),
]))

EQUIPMENT = T.ArrayType(T.StructType([
    T.StructField("equipment_no", _S), T.StructField("volume", _DEC), T.StructField("weight", _DEC),
    T.StructField("packages", T.IntegerType()), T.StructField("container_type", _S),
    T.StructField("container_type_code", _S), T.StructField("feed_volume", _DEC), T.StructField("feed_weight", _DEC),
]))

PACKING_LISTS = T.ArrayType(T.StructType([
    T.StructField("serial_number", _S), T.StructField("container_number", _S),
    T.StructField("packing_list", T.ArrayType(T.StructType([
        T.StructField("sku", _S), T.StructField("quantity", T.IntegerType()), T.StructField("po_number", _S),
        T.StructField("description", _S), T.StructField("invoice_number", _S),
    ]))),
]))

CO2 = T.StructType([T.StructField("co2e", T.DoubleType()), T.StructField("co2e_gptkm", T.DoubleType())])

FEED_ERRORS = T.ArrayType(T.StructType([T.StructField("field", _S), T.StructField("reason", _S)]))

_OPTIONS = {"mode": "PERMISSIVE"}


def parse(col: Column, schema: T.DataType) -> Column:
    """Parse JSON text; invalid text gives null."""
    return F.from_json(col, schema, _OPTIONS)


def parse_list(col: Column, schema: T.ArrayType) -> Column:
    """Parse a JSON array of objects; a bare object is a list of one; anything else is empty."""
    return F.coalesce(F.from_json(col, schema, _OPTIONS), F.array().cast(schema))


def is_json_object(col: Column) -> Column:
    """True for text holding a JSON object (``json_object_keys`` is null for anything else)."""
    return F.json_object_keys(col).isNotNull()


def text_array(col: Column) -> Column:
    """An array of text read from a JSON array, or from a string that holds one."""
    return F.from_json(col, T.ArrayType(_S), _OPTIONS)


def first_named(arr: Column, name: str) -> Column:
    """``value`` of the first element of a name/value array whose name equals ``name`` exactly."""
    return F.get(F.filter(arr, lambda x: x["name"] == F.lit(name)), 0)["value"]


def milestone(doc: Column, name: str, custom_first: bool = False) -> Column:
    """Date of a named milestone.

    The searched array is the templates (or, with ``custom_first``, the custom
    dates) when present, else the other one. Present means the key exists and
    is not JSON null: an empty array is present and stops the fallback.
    """
    templates, custom = doc["date_templates"], doc["custom_dates"]
    arr = F.coalesce(custom, templates) if custom_first else F.coalesce(templates, custom)
    return text_date(first_named(arr, name))


def leading_int(col: Column) -> Column:
    """Leading integer of a text, null if it does not start with digits."""
    return F.regexp_extract(col, r"^\s*([0-9]+)", 1).try_cast("int")
