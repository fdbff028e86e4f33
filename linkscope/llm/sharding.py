"""Reproducible global shuffle into shards of equal row counts.

Rows get global numbers in a fixed order (hash of the id and text, then id).  A
Feistel network with cycle walking permutes the numbers 0 to n - 1, and a row at
place p goes to shard ``p % shards``, slot ``p // shards``.  So shard sizes differ
by one row at most, slots have no gaps, the place of any row can be computed from
its number alone, and ``row_at`` gives the number of the row in any slot.

The order depends only on the rows, the seed and ``BUCKETS``, not on files, tasks
or the cluster.  Null ids and texts are ordinary values.  Rows with the same id and
text stay separate rows; which of them gets which of their slots is arbitrary.  An
empty table stays empty.  Extra columns are carried along; columns named like the
results are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.text import mix, random_words
from linkscope.sources.tables import read_table

SHARDS = 16
ROUNDS = 6
#: Groups that rows are numbered in; also the row count of the broadcast table of their first numbers.
BUCKETS = 1 << 14


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Apply a keyed permutation of 0 to n - 1, or undo it.

    The network permutes the numbers below 4 ** half, which are fewer than 4 n
    (or 4).  A number that leaves the range is permuted again until it returns.
    """
    half = np.uint64(max(1, ((int(n) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = random_words(ROUNDS, seed)
    found = numbers.astype(np.uint64)
    outside = np.ones(len(found), bool)
    while outside.any():
        left, right = found[outside] >> half, found[outside] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left + key) & mask), left
            else:
                left, right = right, left ^ (mix(right + key) & mask)
        found[outside] = left << half | right
        outside[outside] = found[outside] >= np.uint64(n)
    return found.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int = SHARDS, seed: int = 0) -> int:
    """Global number of the row in a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def number_rows(df: DataFrame, keys: list[Column], buckets: int = BUCKETS) -> DataFrame:
    """Add ``_row``, a gapless number from 0 in an order fixed by ``keys``, and ``_rows``, the row count.

    Rows are spread over ``buckets`` by the hash of their keys.  A first, narrow
    pass counts each bucket; then every bucket numbers its own rows from the total
    before it.  Both passes use only the rows' content, so lost tasks can be redone.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    totals = df.select(bucket.alias("_bucket")).groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = totals.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"),
                           F.sum("count").over(everything).alias("_rows"))
    order = Window.partitionBy("_bucket").orderBy(*keys)
    numbered = df.withColumn("_bucket", bucket).withColumn("_own", F.row_number().over(order))
    return (numbered.join(F.broadcast(firsts), "_bucket")  # at most ``buckets`` rows
            .withColumn("_row", F.col("_first") + F.col("_own") - 1).drop("_bucket", "_own", "_first"))


def shard_rows(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of a table with ``doc_id`` and ``text``."""
    def place(numbers: pa.Array, totals: pa.Array) -> pa.Array:
        if not len(numbers):
            return pa.array([], pa.int64())
        return pa.array(permute(numbers.to_numpy(), totals[0].as_py(), seed))

    keyed = docs.select(F.struct("*").alias("given"), "doc_id", F.xxhash64("text").alias("text_hash"))
    numbered = number_rows(keyed, [F.col("doc_id"), F.col("text_hash")])
    placed = numbered.withColumn("place", F.arrow_udf(place, "bigint")("_row", "_rows"))
    return placed.select(*[F.col("given")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")],
                         (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    ``grown_shard`` is null: with another shard count, rows are dealt anew.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    sized = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text"))
    return shard_rows(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
