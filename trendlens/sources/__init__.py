"""Readers and writers for the article tables."""

from trendlens.sources.tables import (
    RAW_COLUMNS,
    RAW_EXPORT_SCHEMA,
    read_raw_export_csv,
    read_table,
    stop_word_list,
    write_raw_export_csv,
)

__all__ = [
    "RAW_COLUMNS",
    "RAW_EXPORT_SCHEMA",
    "read_raw_export_csv",
    "read_table",
    "stop_word_list",
    "write_raw_export_csv",
]
