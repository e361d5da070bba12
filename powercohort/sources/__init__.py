"""Table readers with declared schemas, and typed, idempotent loaders."""

from powercohort.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
