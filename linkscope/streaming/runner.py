"""Run streaming queries into durable, exactly-once outputs.

``run_append`` uses the Parquet file sink, whose commit log makes every batch's
files appear exactly once even when a batch is replayed after a failure.
``run_changelog`` is for running aggregates (update mode): every batch's
changed rows are written to their own ``batch_id=<n>`` folder, overwritten on a
replay, and the current value of a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkscope.operators.relational import latest_per_key

#: How long a stream waits after it found no input.
POLLING_DELAY = "spark.sql.streaming.pollingDelay"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files) as a stream
    with the table's declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    # Spark lists the files, so the folder may be on any file system.
    if not all(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return reader.parquet(path)
    # A single-file table: stream its folder, admitting only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpointed
    incrementally) unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def start_polling(writer: DataStreamWriter, spark: SparkSession, poll_ms: int) -> StreamingQuery:
    """Start a stream whose batches follow each other while there is input.

    Only after a look that found nothing new does it wait ``poll_ms`` before the next one.
    """
    before = spark.conf.get(POLLING_DELAY, None)
    spark.conf.set(POLLING_DELAY, f"{poll_ms}ms")
    try:
        return writer.trigger(processingTime="0 seconds").start()
    finally:
        if before is None:
            spark.conf.unset(POLLING_DELAY)
        else:
            spark.conf.set(POLLING_DELAY, before)


def run_append(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
               partition_by=None, poll_ms: int | None = None) -> None:
    """Run until all available input is processed, appending to Parquet.

    ``poll_ms`` is for sources that are polled (see ``start_polling``) and replaces ``trigger``.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if poll_ms is not None:
        query = start_polling(writer, stream.sparkSession, poll_ms)
    else:
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
    _finish(query, polled=poll_ms is not None or "processingTime" in (trigger or {}))


def run_changelog(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Run an update-mode aggregation, writing each batch's changed rows to
    ``out/batch_id=<n>`` (idempotent on replay)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(**(trigger or {"availableNow": True})).start())
    _finish(query, polled="processingTime" in (trigger or {}))


def read_changelog(spark: SparkSession, out: str, keys) -> DataFrame:
    """Current rows of a changelog: per key, the row of the latest batch."""
    log = spark.read.parquet(out)
    cols = [c for c in log.columns if c not in (*keys, "batch_id")]
    return latest_per_key(log, keys, ["batch_id"], cols)


def _finish(query: StreamingQuery, polled: bool) -> None:
    if polled:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
