"""Declared schemas, table readers and the versioned publishing sink."""

from freightlens.sources.tables import SCHEMAS, conform, read_table, read_tables
from freightlens.sources.sinks import latest_version, materialize, read_latest

__all__ = ["SCHEMAS", "conform", "read_table", "read_tables", "materialize", "latest_version", "read_latest"]
