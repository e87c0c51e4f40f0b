"""Writers: files, routed outputs, single named files and catalog tables."""

from fieldline.sinks.files import (
    json_line,
    list_files,
    move_path,
    path_exists,
    write_single_file,
)
from fieldline.sinks.tables import append_to_table, log_rows

__all__ = [
    "append_to_table",
    "json_line",
    "list_files",
    "log_rows",
    "move_path",
    "path_exists",
    "write_single_file",
]
