"""Micro-batch plumbing: exactly-once batch logs and running a stream to completion.

``foreachBatch`` may run a batch again after a failure with the same batch id. Every
write below goes to a folder named by the batch id in overwrite mode, so a rerun
replaces its own earlier attempt and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldline.sinks.files import path_exists

BATCH_COL = "batch_id"
#: Keeps state on disk beside the executor rather than in its memory. A batch saves only what it
#: changed, and rows are not counted, which would cost a lookup for each write.
STATE_STORE = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


class BatchLog:
    """A folder of Parquet rows written per micro-batch (``batch_id=<n>`` sub-folders)."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame | None:
        if not path_exists(spark, self.path):
            return None
        reader = spark.read
        if schema:
            reader = reader.schema(f"{schema}, {BATCH_COL} BIGINT")
        return reader.parquet(self.path)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows of one batch alone."""
        path = f"{self.path}/{BATCH_COL}={batch_id}"
        return spark.read.parquet(path) if path_exists(spark, path) else None

    def latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame | None:
        """Rows of the newest batch that wrote each key (all of that batch's rows for it)."""
        log = self.read(spark)
        if log is None:
            return None
        newest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
        return log.withColumn("_newest", newest).where(F.col(BATCH_COL) == F.col("_newest")).drop("_newest")


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
    query_name: str | None = None,
    stop_after_batches: int | None = None,
) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source gives.

    With ``handler`` each batch goes to ``foreachBatch``; with ``sink_path`` to a Parquet
    file sink (exactly-once through its metadata log). ``stop_after_batches`` stops the
    query early, as a failure would: the batch after so many has written its output but is
    not yet recorded as done, so a restart from the checkpoint runs it again.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if handler is not None:
        if stop_after_batches is not None:
            seen = {"n": 0}
            inner = handler

            def handler(df: DataFrame, batch_id: int, _inner=inner) -> None:
                _inner(df, batch_id)
                seen["n"] += 1
                if seen["n"] > stop_after_batches:
                    raise StreamStopped(f"stopped while batch {batch_id} was not yet recorded")

        writer = writer.foreachBatch(handler)
    elif sink_path:
        writer = writer.format("parquet").option("path", sink_path)
    conf, settings = stream.sparkSession.conf, {f"spark.sql.streaming.stateStore.{k}": v for k, v in STATE_STORE.items()}
    before = {k: conf.get(k, None) for k in settings}
    for k, v in settings.items():
        conf.set(k, v)  # a query keeps the settings that it started with
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)
    try:
        query.awaitTermination()
    except Exception as err:
        if stop_after_batches is None or "StreamStopped" not in str(err):
            raise
    return query


class StreamStopped(RuntimeError):
    """Raised inside a batch to stop a stream early (a simulated failure)."""
