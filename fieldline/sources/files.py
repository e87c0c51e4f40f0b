"""File sources: text lines, JSON lines, CSV lines with one header per file, schema files."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line, column ``value``, plus the source file name.

    Only a line feed ends a line. A carriage return stays in its line, as JSON allows one between tokens.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumn("file_name", F.input_file_name())


def read_json_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """JSON lines kept as raw text so that strict decoding can judge every line.

    Spark's JSON reader coerces types and tolerates single quotes, so the team
    pipeline decodes the text itself (see ``fieldline.functions.jsonlines``).
    """
    return read_text_lines(spark, path)


def read_csv_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw data lines of CSV files, dropping exactly one header line per file.

    Lines end at a line feed and are otherwise kept as they are, blank ones and any that
    equals the header included. A header is the first row of the split that starts at
    byte 0 of its file, so large files may be read by many tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start")
    )

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            first = [i for i, at in enumerate(batch.column("start").to_pylist()) if at == 0]
            keep = [True] * batch.num_rows
            for i in first:
                name = batch.column("file_name")[i].as_py()
                keep[i] = name in seen
                seen.add(name)
            yield batch.select(["value", "file_name"]).filter(pa.array(keep, pa.bool_()))

    return lines.mapInArrow(drop_headers, "value STRING, file_name STRING")


def read_schema_file(spark: SparkSession, path: str) -> list[str]:
    """Column names, in order, from a JSON schema file shaped ``[{"name": ..., "type": ...}]``.

    The file is small and read once on the driver; it defines the columns of the scan.
    """
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return [field["name"] for field in json.loads(text)]


def schema_names_from_table(schema_df: DataFrame, position: str = "position", name: str = "name") -> list[str]:
    """Column names in position order from a schema table (one row per field).

    A schema has a handful of rows, so collecting it is bounded by the schema width.
    """
    rows = schema_df.select(position, name).orderBy(position).collect()
    return [r[name] for r in rows]
