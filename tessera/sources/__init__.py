"""Readers: named tables under a root folder, declared schemas, loose JSON records."""

from tessera.sources.tables import read_table, read_declared

__all__ = ["read_table", "read_declared"]
