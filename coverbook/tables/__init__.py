"""Versioned tables: DataFrame jobs over an append-only Parquet log of added and removed rows."""

from coverbook.tables.maintenance import back_up, compact, erase
from coverbook.tables.versioned import VersionedTable
from coverbook.tables.warehouse import Pin, Warehouse

__all__ = [
    "Pin",
    "VersionedTable",
    "Warehouse",
    "back_up",
    "compact",
    "erase",
]
