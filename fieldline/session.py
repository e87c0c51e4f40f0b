"""Session helpers: a configured SparkSession, the shared work folder and run clocks."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clock, ANSI arithmetic, adaptive execution with
# skew handling, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Driver memory only applies when the session starts the JVM (local mode, tests).
LOCAL_CONF = {
    "spark.driver.memory": "16g",
}


def build_session(master: str | None = None, app_name: str = "fieldline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            settings.update(LOCAL_CONF)
    for key, value in {**settings, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their checkpoints, staged tables and default outputs below it, so the
    folder must be visible to every executor (HDFS, S3, a shared mount). A cluster must
    name it. A session whose executors are threads of this process (master ``local``)
    may leave it unset and then gets a new temporary folder of its own.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            root = tempfile.mkdtemp(prefix="run-")
        if root:
            context.setCheckpointDir(root)
            root = context.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows below the shared checkpoint folder and continue from those files.

    Cuts the lineage of a result that is used more than once or grows in a loop; a lost
    executor costs a reread, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def run_instant(as_of: _dt.datetime | None = None) -> _dt.datetime:
    """One UTC instant per run; every row of the run carries the same value."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)
