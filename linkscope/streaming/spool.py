"""Ingest finished log files, one row per line, each file exactly once.

Files are read by Spark's line-splitting text source, so a large file is
split over several tasks.  Line numbers are assigned per micro-batch: every
file split's rows keep their order inside a task, so a row's number is the
count of lines in the file's earlier splits plus its position in its split.
The per-split table has one row per file split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def spooled_stream(spark: SparkSession, directory: str, pattern: str = "*",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of finished files with their file and split position:
    file_path, block_start, value."""
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
              .option("pathGlobFilter", pattern))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    lines = reader.load(directory)
    return lines.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("block_start"),
                        "value")


def number_lines(lines: DataFrame, directory: str) -> DataFrame:
    """Batch step: file_name (relative to ``directory``), line_no (0-based),
    text.  A leading byte-order mark is removed, a CR before the LF is
    removed, and invalid UTF-8 becomes U+FFFD.  ``lines`` must come straight
    from the scan (no shuffle), so each task still holds its split in order."""
    lines = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = lines.groupBy("file_path", "block_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_path").orderBy("block_start")
    offsets = splits.select("file_path", "block_start", "_first",
                            (F.sum("_n").over(w) - F.col("_n")).alias("_before"))
    numbered = lines.join(offsets, ["file_path", "block_start"]).select(
        "file_path", (F.col("_before") + F.col("_row") - F.col("_first")).alias("line_no"), "value")
    root = directory.rstrip("/") + "/"
    text = F.when(F.col("line_no") == 0, F.regexp_replace("value", "^\\ufeff", "")).otherwise(F.col("value"))
    return numbered.select(F.substring_index("file_path", root, -1).alias("file_name"),
                           F.col("line_no").cast("long"),
                           F.make_valid_utf8(F.regexp_replace(text, r"\r\z", "")).alias("text"))


def spool_files(spark: SparkSession, directory: str, out: str, checkpoint: str,
                pattern: str = "*", files_per_trigger: int | None = None) -> None:
    """Ingest every finished file under ``directory`` not yet recorded in the
    checkpoint, writing numbered lines to ``out`` (one folder per batch,
    overwritten if a batch is replayed), then stop."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        number_lines(batch, directory).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (spooled_stream(spark, directory, pattern, files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(write_batch)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_spooled(spark: SparkSession, out: str) -> DataFrame:
    """All lines ingested so far: file_name, line_no, text."""
    return spark.read.parquet(out).select("file_name", "line_no", "text")
