"""Build small input tables with the declared schemas; unspecified columns are null."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from freightlens.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    cols = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(cols)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def doc(**fields) -> str:
    return json.dumps(fields)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def dec(text: str) -> Decimal:
    return Decimal(text)
