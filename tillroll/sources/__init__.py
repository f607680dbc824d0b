"""Readers for the delivered extract, the delivery log and the warehouse."""

from tillroll.sources.tables import (
    read_deliveries,
    read_extract,
    read_table,
    read_warehouse,
)

__all__ = ["read_deliveries", "read_extract", "read_table", "read_warehouse"]
