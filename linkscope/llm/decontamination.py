"""Benchmark decontamination: documents that hold a near copy of a benchmark item.

An item is compared with windows of its own length by the multiset of their runs of
five words.  The steps, all in DataFrame functions:

1. Windows.  The best window for an item can start at a run that the item holds: a first
   run that it doesn't hold can be left out without loss.  So windows start where a run
   occurs in any item, with the lengths of the items that hold it.
2. SimHash.  Each window and each item gets a fingerprint of 64 bits.  An index over
   r + 1 blocks of bits names the items for a window: fingerprints that differ in at most r
   bits have a block in common.  The index is kept per first run.
3. The similarity of these windows and items is computed exactly.

The radius r lies ``DEVIATIONS`` above the bits in which a pair at the threshold differs on
average (20 against 10 bits at a similarity of 0.8), so under one such pair in 1,000 is
missed; closer pairs differ in fewer bits.

Words are split at ASCII white space and compared in lower case.  Items with fewer
than five words have no run and match nothing, nor do null or short texts.  Repeated
items and rows each count.  With an empty table on either side nothing matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.session import ensure_checkpoint_dir
from linkscope.sources.tables import read_table

WORDS_PER_RUN = 5
SIMILARITY = 0.8
#: Standard deviations between the mean distance of fingerprints at the threshold and the search radius.
DEVIATIONS = 3.7
#: Four counters of 16 bits in one number.
COUNTERS = 0x0001_0001_0001_0001
#: Most rows of a side that is broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def run_hashes(word_list: Column) -> Column:
    """Hash of each run of neighbouring words."""
    def hashed(listed: Column) -> Column:
        starts = F.when(F.size(listed) >= WORDS_PER_RUN, F.sequence(F.lit(0), F.size(listed) - WORDS_PER_RUN))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: F.xxhash64(*[F.get(listed, i + k) for k in range(WORDS_PER_RUN)]))

    return let(word_list, hashed)


def counted_runs(runs: str) -> Column:
    """The runs with the k-th occurrence of a hash made distinct, so that sets of them act as multisets."""
    return let(F.array_sort(runs), lambda ordered: F.transform(
        ordered, lambda x, i: F.xxhash64(x, i - F.array_position(ordered, x))))


def sized(df: DataFrame) -> DataFrame:
    """Store a table that is read more than once, and broadcast it if its row count allows."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def simhash(runs: Column) -> Column:
    """64 bits, each the majority of that bit in the hashes of up to 65,535 runs."""
    def counted(shift: int) -> Column:
        return F.aggregate(runs, F.lit(0).cast("long"),
                           lambda total, run: total + F.shiftrightunsigned(run, shift).bitwiseAND(F.lit(COUNTERS)))

    def bits(counts: Column) -> Column:
        ones = [F.when(2 * F.shiftrightunsigned(counts[f"c{shift}"], 16 * k).bitwiseAND(F.lit(0xFFFF)) > counts["n"],
                       F.shiftleft(F.lit(1).cast("long"), shift + 16 * k)).otherwise(0)
                for shift in range(16) for k in range(4)]
        return reduce(add, ones)

    return let(F.struct(F.size(runs).alias("n"), *[counted(shift).alias(f"c{shift}") for shift in range(16)]), bits)


def search_radius(similarity: float) -> int:
    """Most bits in which the fingerprints of a window and its item may differ.

    Two multisets of one size that share a part c of their runs differ in a bit with probability acos(c) / pi.
    """
    p = math.acos(2 * similarity / (1 + similarity)) / math.pi
    return math.floor(64 * p + DEVIATIONS * math.sqrt(64 * p * (1 - p)))


def blocks(fingerprint: str | Column, count: int) -> Column:
    """The fingerprint cut into blocks."""
    cuts = [64 * k // count for k in range(count + 1)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])])


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text_hash, item_id, similarity, start_word): the best window for each item found in a document."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    key, runs, radius = ["doc_id", "text_hash"], run_hashes(words(F.col("text"))), search_radius(similarity)
    items = benchmark.select(F.struct("item_id", F.xxhash64("text").alias("hash")).alias("item"), runs.alias("item_runs"))
    items = (items.filter(F.size("item_runs") > 0).distinct()
             .select("*", F.size("item_runs").alias("n"), simhash(F.col("item_runs")).alias("item_bits")).checkpoint())

    # Places in documents where a run of an item with n runs begins.
    lengths = sized(items.select(F.explode("item_runs").alias("run"), "n").distinct())
    hits = docs.select(*key, F.posexplode(runs).alias("start", "run")).join(lengths, "run")
    least = similarity * F.col("n") - 1e-9  # runs of its item that a window at the threshold holds
    starts = (hits.groupBy(*key, "n").agg(F.collect_list("start").alias("starts")).filter(F.size("starts") >= least)
              .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"}))

    # The windows there, with fingerprints.
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    windows = (docs.join(sized(starts), same).select(*key, "n", runs.alias("all"), "starts")
               .select(*key, "n", "all", F.explode(F.array_distinct("starts")).alias("start"))
               .select(*key, "n", "start", F.slice("all", F.col("start") + 1, F.col("n")).alias("runs"))
               .filter(F.size("runs") >= least).withColumn("bits", simhash(F.col("runs"))))

    # Items within the radius.  A pair with several equal blocks is taken from the first.
    index = sized(items.select("item", "n", "item_bits", F.explode(F.array_distinct("item_runs")).alias("run"))
                  .select("*", F.posexplode(blocks("item_bits", radius + 1)).alias("block", "value")))
    differing = F.col("bits").bitwiseXOR(F.col("item_bits"))
    first_equal = F.array_position(F.transform(blocks(differing, radius + 1), lambda bits: bits == 0), True) == F.col("block") + 1
    near = (windows.select("*", F.get("runs", F.lit(0)).alias("run"), F.posexplode(blocks("bits", radius + 1)).alias("block", "value"))
            .join(index, ["run", "n", "block", "value"]).filter((F.bit_count(differing) <= radius) & first_equal))

    exact = (near.select(*key, "item", "start", counted_runs("runs").alias("a"))
             .join(items.select("item", counted_runs("item_runs").alias("b")), "item")
             .withColumn("both", F.size(F.array_intersect("a", "b"))))
    scored = exact.withColumn("similarity", F.col("both") / (F.size("a") + F.size("b") - F.col("both")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return (scored.filter(F.col("similarity") >= similarity).groupBy(*key, "item").agg(best)
            .select(*key, "item.item_id", "best.similarity", (-F.col("best.start")).alias("start_word")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    found = find_leaks(docs, benchmark, similarity).select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(sized(found), same, "left_anti").select("row.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and similarity of its best window."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return find_leaks(docs, read_table(spark, folder, "benchmark")).drop("text_hash")
