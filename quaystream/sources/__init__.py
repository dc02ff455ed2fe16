"""Readers and writers: terminal tables, topic records and the bronze/silver/gold lake."""

from quaystream.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
