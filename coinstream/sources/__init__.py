"""Readers for the stored tables, landed API responses, the message topic and logs."""

from coinstream.sources.tables import read_table, read_prices

__all__ = ["read_table", "read_prices"]
