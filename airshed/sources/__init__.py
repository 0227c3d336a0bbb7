"""Input tables and external sources."""

from airshed.sources.tables import SCHEMAS, Tables, read_table, read_tables

__all__ = ["SCHEMAS", "Tables", "read_table", "read_tables"]
