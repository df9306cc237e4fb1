"""Readers with fixed schemas."""

from eventlens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
