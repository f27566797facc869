"""Readers for the raw exports and writers for cleaned tables."""
from ledgerline.sources.tables import RAW_SCHEMAS, RAW_TABLE_NAMES, RawTables, load_raw, read_table, table_path

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLE_NAMES",
    "RawTables",
    "load_raw",
    "read_table",
    "table_path",
]
