"""Table sources: declared-schema readers for the academic tables and feeds."""

from gradebook.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
