"""Reading the landed tables and writing result tables."""

from quintet.sources.store import TableStore, shared_root
from quintet.sources.tables import RAW_TABLES, read_raw, read_raw_stream

__all__ = ["RAW_TABLES", "TableStore", "read_raw", "read_raw_stream", "shared_root"]
