"""Readers. Every reader returns a lazy DataFrame; nothing is collected except a schema file."""

from fieldline.sources.files import (
    read_csv_lines,
    read_json_lines,
    read_schema_file,
    read_text_lines,
    schema_names_from_table,
)
from fieldline.sources.tables import read_table

__all__ = [
    "read_csv_lines",
    "read_json_lines",
    "read_schema_file",
    "read_table",
    "read_text_lines",
    "schema_names_from_table",
]
