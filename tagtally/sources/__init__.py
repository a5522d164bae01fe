"""Readers for the landing-zone tables and raw CSV exports."""

from tagtally.sources.tables import (LIST_ENTRY_SCHEMA, TITLE_LINE_SCHEMA, TITLE_ROW_SCHEMA,
                                     read_list_entries, read_title_lines, read_title_rows, table_path)

__all__ = ["LIST_ENTRY_SCHEMA", "TITLE_LINE_SCHEMA", "TITLE_ROW_SCHEMA", "read_list_entries",
           "read_title_lines", "read_title_rows", "table_path"]
