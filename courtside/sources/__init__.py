"""Sources and sinks: stored tables, raw page tables, the warehouse writer."""

from courtside.sources.tables import Warehouse, read_table, table_path

__all__ = ["Warehouse", "read_table", "table_path"]
