"""Application logs: completed lines from stored chunks, and hourly health figures per node.

Lines may hold any bytes.  They are read as Latin-1, where each byte is one character,
so text functions work on them without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.sources.tables import read_table

BYTES = "ISO-8859-1"
#: The UTF-8 byte-order mark, read as Latin-1.
BOM = "ï»¿"
#: Chunks of a file whose line ends are summed up by one task.
SPAN = 4096

STAMP = "^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3} ([A-Za-z]+) "
COST = " cost=([0-9]{1,9})ms"


def numbered_pieces(chunks: DataFrame) -> DataFrame:
    """(file_name, seq, pieces, before): a chunk cut at its line ends, and the number of line ends
    before it in its file.  These are summed per span of chunks first, so that no task counts a
    whole long file."""
    cut = (chunks.select("file_name", "seq", "chunk").dropDuplicates(["file_name", "seq"])
           .select("file_name", "seq", F.floor(F.col("seq") / SPAN).alias("span"),
                   F.split(F.decode("chunk", BYTES), "\n").alias("pieces"))
           .withColumn("ends", F.size("pieces") - 1))
    by_file = Window.partitionBy("file_name").orderBy("span")
    by_span = Window.partitionBy("file_name", "span").orderBy("seq")
    spans = cut.groupBy("file_name", "span").agg(F.sum("ends").alias("all"))
    earlier = spans.select("file_name", "span", (F.sum("all").over(by_file) - F.col("all")).alias("earlier"))
    inside = cut.select("file_name", "span", "seq", (F.sum("ends").over(by_span) - F.col("ends")).alias("inside"))
    before = inside.join(earlier, ["file_name", "span"]).select("file_name", "seq", (F.col("earlier") + F.col("inside")).alias("before"))
    return cut.join(before, ["file_name", "seq"]).select("file_name", "seq", "pieces", "before")


def completed_lines(chunks: DataFrame) -> DataFrame:
    """Lines of files stored as chunks (file_name, seq, chunk) that may end anywhere: (file_name, line_no, line).

    A chunk's inner pieces are whole lines.  Only its first and last piece are moved, to be
    joined with those of the neighbouring chunks.  A last line without LF isn't complete, and a
    byte-order mark at the start of a file isn't part of its first line.
    """
    pieces = (numbered_pieces(chunks).select("file_name", "seq", "before", F.size("pieces").alias("n"), F.posexplode("pieces").alias("k", "piece"))
              .withColumn("line_no", F.col("before") + F.col("k")))
    inner = (F.col("k") > 0) & (F.col("k") < F.col("n") - 1)
    parts = F.array_sort(F.collect_list(F.struct("seq", "piece")))
    joined = (pieces.filter(~inner).groupBy("file_name", "line_no")
              .agg(F.array_join(parts["piece"], "").alias("line"), F.max(F.col("k") < F.col("n") - 1).alias("ended"))
              .filter("ended").select("file_name", "line_no", "line"))
    lines = pieces.filter(inner).select("file_name", "line_no", F.col("piece").alias("line")).unionByName(joined)
    unmarked = F.when((F.col("line_no") == 0) & F.col("line").startswith(BOM), F.substring("line", len(BOM) + 1, 1 << 30))
    return lines.withColumn("line", F.coalesce(unmarked, "line"))


def hourly_health(lines: DataFrame, percent: int = 95) -> DataFrame:
    """Lines, errors and a percentile of response times per node and UTC hour.

    ``lines`` has ``file_name`` and ``line``, bytes as Latin-1.  A line counts when it starts
    with a valid time and a level; others are ignored.  The percentile is exact: equal response
    times are counted first, and only these counts meet per hour.
    """
    parsed = lines.select(
        F.substring_index("file_name", "/", 1).alias("node"), F.regexp_extract("line", STAMP, 1).alias("day"),
        F.regexp_extract("line", STAMP, 2).alias("hour"), F.regexp_extract("line", STAMP, 3).alias("level"),
        F.nullif(F.regexp_extract("line", COST, 1), F.lit("")).cast("long").alias("cost"))
    day = F.unix_date(F.try_to_date("day", "yyyy-MM-dd"))
    timed = parsed.filter(F.col("level") != "").withColumn("hour", F.timestamp_seconds(day * 86400 + F.col("hour").cast("int") * 3600))
    counts = (timed.filter("hour is not null").groupBy("node", "hour", "cost")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "ERROR").alias("errors"))
              .withColumn("costs", F.when(F.col("cost").isNotNull(), F.col("n")).otherwise(0)))
    hours = Window.partitionBy("node", "hour")
    up_to = F.sum("costs").over(hours.orderBy("cost").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = 100 * up_to >= percent * F.sum("costs").over(hours)
    return (counts.withColumn("enough", F.when(reached, F.col("cost"))).groupBy("node", "hour")
            .agg(F.sum("n").alias("lines"), F.sum("errors").alias("errors"), F.min("enough").alias(f"p{percent}_ms")))


def app_log_hourly_health(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly health of every node from the stored log chunks."""
    return hourly_health(completed_lines(read_table(spark, folder, "tail_chunks", ["file_name", "seq", "chunk"])))
