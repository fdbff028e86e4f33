"""How subscribers call: mass callers, and how embedded their ties are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.operators.graph import shared_contacts
from linkscope.plans.contacts import merged_edges
from linkscope.plans.inputs import kept_calls

MINUTE = 60_000_000


def peak_reach(calls: DataFrame, hours: float = 24) -> DataFrame:
    """Per caller, the most distinct numbers called within any ``hours``, and the
    first call that opens such a window: (caller, reach, peak_start).

    calls: (caller, called, start_time).  A window opening at s holds a number when
    one of its calls lies in [s, s + length), that is, when s lies in (t - length, t]
    for a call at t.  These spans are merged per pair, so the reach at s is the
    number of spans open there: a running sum over their ends.

    A busy caller is never ordered as a whole.  Calls of a pair are first reduced
    to the first and last in each stretch of time, and the running sum is taken
    within minutes, with one row per minute to carry it on.
    """
    length = int(hours * 3_600_000_000)
    stretch = max(length // 24, 1)
    timed = calls.select("caller", "called", F.unix_micros("start_time").alias("t")).filter(F.col("t").isNotNull())
    pairs = (timed.groupBy("caller", "called", F.floor(F.col("t") / stretch).alias("stretch"))
             .agg(F.min("t").alias("first"), F.max("t").alias("last")))
    before = F.lag("last").over(Window.partitionBy("caller", "called").orderBy("stretch"))
    spans = pairs.select("caller", "last", F.greatest(before, F.col("first") - length).alias("after"))
    changes = spans.select("caller", F.inline(F.array(
        F.struct(F.col("after").alias("t"), F.lit(1).alias("change"), F.lit(False).alias("call")),
        F.struct(F.col("last").alias("t"), F.lit(-1).alias("change"), F.lit(False).alias("call")))))
    moments = (changes.unionByName(timed.select("caller", "t", F.lit(0).alias("change"), F.lit(True).alias("call")))
               .groupBy("caller", "t").agg(F.sum("change").alias("change"), F.max("call").alias("call"))
               .withColumn("minute", F.floor(F.col("t") / MINUTE)))
    earlier = Window.partitionBy("caller", "minute").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    within = moments.withColumn("open", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    minutes = moments.groupBy("caller", "minute").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("caller").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("caller", "minute", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("carried"))
    best = F.max(F.struct((F.col("open") + F.col("carried")).alias("reach"), (-F.col("t")).alias("earliest"))).alias("best")
    return (within.filter("call").join(carried, ["caller", "minute"]).groupBy("caller").agg(best)
            .select("caller", F.col("best.reach").alias("reach"), F.timestamp_micros(-F.col("best.earliest")).alias("peak_start")))


def caller_peak_reach(spark: SparkSession, folder: str, hours: float = 24) -> DataFrame:
    """For every calling number, the most different numbers it called within ``hours``."""
    calls = kept_calls(spark, folder, ["start_time"]).filter(F.col("a") != F.col("b"))
    return peak_reach(calls.select(F.col("a").alias("caller"), F.col("b").alias("called"), "start_time"), hours)


def contact_tie_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of contacts with the number of contacts they share, also as a part of all their contacts."""
    ties = shared_contacts(merged_edges(spark, folder))
    others = F.col("src_contacts") + F.col("dst_contacts") - 2 - F.col("shared")
    return ties.select("src", "dst", "weight", "shared",
                       F.when(others == 0, F.lit(0.0)).otherwise(F.col("shared") / others).alias("overlap"))
