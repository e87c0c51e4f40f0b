"""Table sinks: append to a catalog table, creating it from the DataFrame's schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row


def append_to_table(df: DataFrame, table: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Append rows to ``table``; the first write creates it with the DataFrame's schema.

    A rerun appends again (append semantics are kept). ``path`` makes the table external,
    stored in a shared folder.
    """
    writer = df.write.format(fmt).mode("append")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def log_rows(df: DataFrame, logger_name: str = "fieldline", handler: Callable[[], logging.Handler] = logging.StreamHandler) -> None:
    """Log every row from the executor that holds it; nothing is collected to the driver.

    ``handler`` opens the log in each task; by default rows go to the executor's own log.
    """

    def write(rows: Iterator[Row]) -> None:
        log, out = logging.getLogger(logger_name), handler()
        log.setLevel(logging.INFO)
        log.addHandler(out)
        try:
            for row in rows:
                log.info("%s", row.asDict(recursive=True))
        finally:
            log.removeHandler(out)

    df.foreachPartition(write)
