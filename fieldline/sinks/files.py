"""File sinks: JSON lines, routed outputs in one pass, a single named file, and folder moves.

File-system calls go through Hadoop's ``FileSystem`` of the session, so they work the
same on local disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly inside ``folder`` (names starting with ``_`` or ``.`` skipped)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def move_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, creating the parent of ``dst``."""
    fs, hsrc = _fs(spark, src)
    hdst = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(hdst.getParent())
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step: it is there or not, on object stores too."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging folder). Never call on user paths."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def json_line(cols: Mapping[str, Column] | list[Column], keep_nulls: bool = True) -> Column:
    """One JSON object per row, fields in the given order; nulls written as ``null``."""
    if isinstance(cols, Mapping):
        cols = [c.alias(name) for name, c in cols.items()]
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*cols), options)


def write_single_file(
    spark: SparkSession, df: DataFrame, line_col: str, folder: str, prefix: str, suffix: str
) -> str:
    """Write the lines as exactly one file ``<folder>/<prefix>-00000-of-00001<suffix>``.

    The rows are moved to one task by a shuffle (``repartition(1)``), so the work that
    produces them stays parallel; only the final write is a single task.
    """
    staging = f"{folder.rstrip('/')}/_staging-{prefix.rsplit('/', 1)[-1]}"
    df.select(line_col).repartition(1).write.mode("overwrite").text(staging)
    parts = list_files(spark, staging)
    target = f"{folder.rstrip('/')}/{prefix}-00000-of-00001{suffix}"
    if parts:
        move_path(spark, parts[0], target)
    else:
        fs, hpath = _fs(spark, target)
        fs.create(hpath, True).close()
    remove_own_path(spark, staging)
    return target
