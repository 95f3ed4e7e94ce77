"""Readers and writers: raw tables, the versioned warehouse, CSV and JSON files."""

from barrelhouse.sources.blocks import BlockedTable
from barrelhouse.sources.raw import RAW_TABLES, read_raw
from barrelhouse.sources.warehouse import Warehouse

__all__ = ["BlockedTable", "RAW_TABLES", "read_raw", "Warehouse"]
