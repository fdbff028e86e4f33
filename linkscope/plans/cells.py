"""Load of radio cells, from the switch's call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.relational import one_per_record
from linkscope.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def cell_hours(calls: DataFrame) -> DataFrame:
    """(cell_id, hour, busy, calls): occupied microseconds of each cell and UTC
    hour, and the calls that start there.  ``hour`` counts from 1970.

    calls: (cell_id, start_time, duration_s).  A missing or negative duration is 0.
    """
    start = F.unix_micros("start_time")
    spans = calls.select("cell_id", start.alias("s"),
                         (start + F.greatest(F.coalesce("duration_s", F.lit(0)), F.lit(0)).cast("long") * 1_000_000).alias("e"))
    first, last = F.floor(F.col("s") / HOUR_MICROS), F.floor(F.col("e") / HOUR_MICROS)
    hours = spans.withColumn("first", first).withColumn("hour", F.explode(F.sequence("first", last)))
    begins = F.col("hour") * HOUR_MICROS
    starts_here = F.col("hour") == F.col("first")
    # A call that ends on the hour leaves the next hour untouched.
    touched = hours.filter(starts_here | (begins < F.col("e")))
    busy = F.least("e", begins + HOUR_MICROS) - F.greatest("s", begins)
    return touched.groupBy("cell_id", "hour").agg(F.sum(busy).alias("busy"), F.count_if(starts_here).alias("calls"))


def cell_busy_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's busiest hour per UTC day: its load in erlangs and the calls that
    started in it; the earliest hour wins a tie."""
    calls = one_per_record(
        read_table(spark, folder, "call_records", ["cdr_id", "cell_id", "start_time", "duration_s"]), "cdr_id")
    best = F.max_by(F.struct("hour", "busy", "calls"), F.struct("busy", -F.col("hour"))).alias("best")
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return (cell_hours(calls).groupBy("cell_id", day.alias("day")).agg(best)
            .select("cell_id", "day", F.timestamp_micros(F.col("best.hour") * HOUR_MICROS).alias("busy_hour"),
                    (F.col("best.busy") / HOUR_MICROS).alias("erlangs"), F.col("best.calls").alias("calls")))
