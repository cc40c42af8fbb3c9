"""Readers: catalog queries, CSV files, sales CSV lines and trip-event messages."""

from keyjoin.sources.tables import read_query, read_table, register_tables

__all__ = ["read_query", "read_table", "register_tables"]
