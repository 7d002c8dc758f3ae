"""Readers for the store's tables, the JSON export and the message topic."""

from posy.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
