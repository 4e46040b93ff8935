"""Source tables: declared schemas and readers."""

from opskpi.sources.schemas import REQUIRED, SCHEMAS
from opskpi.sources.tables import SchemaMismatch, Tables, check_schema, read_table, stored_schema, table_path

__all__ = ["REQUIRED", "SCHEMAS", "SchemaMismatch", "Tables", "check_schema", "read_table", "stored_schema",
           "table_path"]
