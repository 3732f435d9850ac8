"""Readers for the delivery tables: Parquet with declared schemas, and JDBC."""

from dwell.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
