"""Sources and sinks: declared schemas, table reads, the versioned store and streams."""

from tagloom.sources.catalog import read_table, table_path
from tagloom.sources.schemas import SCHEMAS
from tagloom.sources.store import Store, store_root

__all__ = ["read_table", "table_path", "SCHEMAS", "Store", "store_root"]
