"""Keyspace generation, digest dictionaries, key sampling and key-range layout.

Keyspaces are enumerated from ``spark.range`` row numbers: each output row
picks one row of every (small, bounded) part table by an equi-join on its
mixed-radix digit, so no cross join is planned, the planner sees the true
output size, and tasks are sized by ``ROWS_PER_TASK``.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.functions import digest_hex
from linkscope.functions.digests import CHECK_CHARS, CHECK_WEIGHTS
from linkscope.sources.keyed import range_index, sorted_splits

ROWS_PER_TASK = 200_000


def date_spine(start: _dt.date, end: _dt.date) -> F.Column:
    """Array of every day from ``start`` to ``end`` inclusive; only ``start``
    when ``end`` is earlier."""
    s = F.lit(start)
    return F.sequence(s, F.greatest(F.lit(end), s))


def weighted_digit_sum(text: F.Column, offset: int) -> F.Column:
    """Sum of digit * check weight for a text placed at 0-based ``offset`` of
    an identity number; NULL unless the text is all ASCII digits within the
    first 17 positions."""
    total = F.lit(0)
    width = F.length(text)
    for i in range(17 - offset):
        digit = F.ascii(F.substring(text, i + 1, 1)) - 48
        total = total + F.when(width > i, digit * CHECK_WEIGHTS[offset + i]).otherwise(0)
    return F.when(text.rlike("^[0-9]*$") & (width <= 17 - offset), total)


def enumerate_product(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    """Every combination of one row from each part, in mixed-radix order.

    Each part is a small, bounded table of (text, wsum).  Output rows are
    numbered with ``spark.range`` (so the planner knows the true output size and
    never broadcasts it) and each part is attached by an equi-join on its digit
    of the row number against the broadcast part.  Output: text (the parts
    concatenated), wsum (their sum).
    """
    sizes, indexed = [], []
    for p in parts:
        p = p.select("text", "wsum").distinct()
        sizes.append(p.count())
        indexed.append(p.withColumn("_i", F.row_number().over(Window.orderBy("text")) - 1))
    total = math.prod(sizes)
    out = spark.range(0, total, 1, max(1, math.ceil(total / ROWS_PER_TASK)))
    stride = total
    for k, (p, size) in enumerate(zip(indexed, sizes)):
        stride //= size
        out = out.withColumn(f"_i{k}", F.expr(f"(id div {stride}) % {size}"))
        out = out.join(F.broadcast(p.select(F.col("_i").alias(f"_i{k}"), F.col("text").alias(f"_t{k}"),
                                            F.col("wsum").alias(f"_w{k}"))), f"_i{k}")
    wsum = None
    for k in range(len(parts)):
        wsum = F.col(f"_w{k}") if wsum is None else wsum + F.col(f"_w{k}")
    return out.select(F.concat(*[F.col(f"_t{k}") for k in range(len(parts))]).alias("text"),
                      wsum.alias("wsum"))


def counter_part(spark: SparkSession, width: int, offset: int) -> DataFrame:
    """All ``width``-digit counters as a part table at ``offset``."""
    return (spark.range(10 ** width).select(F.lpad(F.col("id").cast("string"), width, "0").alias("text"))
            .withColumn("wsum", weighted_digit_sum(F.col("text"), offset)))


def id_numbers(regions: DataFrame, start: _dt.date, end: _dt.date, serial_width: int = 3) -> DataFrame:
    """Every identity number for the regions (column ``region``, 6 characters)
    and birth days: region, yyyyMMdd, serial, check character.
    Output: id_number."""
    spark = regions.sparkSession
    region_part = regions.select(F.col("region").alias("text")) \
        .withColumn("wsum", weighted_digit_sum(F.col("text"), 0))
    day_part = (spark.range(1).select(F.explode(date_spine(start, end)).alias("day"))
                .select(F.date_format("day", "yyyyMMdd").alias("text"))
                .withColumn("wsum", weighted_digit_sum(F.col("text"), 6)))
    serial_part = counter_part(spark, serial_width, 14)
    rows = enumerate_product(spark, [region_part, day_part, serial_part])
    chars = F.array(*[F.lit(ch) for ch in CHECK_CHARS])
    check = F.coalesce(F.element_at(chars, F.col("wsum") % 11 + 1), F.lit(" "))
    return rows.select(F.concat("text", check).alias("id_number"))


def prefix_numbers(prefixes: DataFrame, width: int = 4) -> DataFrame:
    """Every number of the prefixes (column ``prefix``) with a ``width``-digit
    suffix.  Output: phone."""
    spark = prefixes.sparkSession
    prefix_part = prefixes.select(F.col("prefix").alias("text"), F.lit(0).alias("wsum"))
    suffix_part = spark.range(10 ** width).select(
        F.lpad(F.col("id").cast("string"), width, "0").alias("text"), F.lit(0).alias("wsum"))
    return enumerate_product(spark, [prefix_part, suffix_part]).select(F.col("text").alias("phone"))


def digest_dictionary(values: DataFrame, column: str, algorithm: str = "md5") -> DataFrame:
    """(digest, value) pairs by algorithm name."""
    return values.select(digest_hex(column, algorithm).alias("digest"), column)


def sample_prefix_numbers(spark: SparkSession, prefixes: DataFrame, n: int, seed: int,
                          width: int = 4, partitions: int = 4) -> DataFrame:
    """Draw ``n`` members of the prefix keyspace uniformly with replacement,
    without generating the keyspace: a seeded index picks the prefix (an
    equi-join on its ordinal) and the suffix.  Output: phone."""
    size = 10 ** width
    indexed = (prefixes.select("prefix").distinct()
               .withColumn("pidx", F.row_number().over(Window.orderBy("prefix")) - 1))
    n_prefixes = indexed.count()
    draws = spark.range(0, n, 1, partitions).select(
        F.floor(F.rand(seed) * F.lit(n_prefixes * size)).cast("long").alias("i"))
    picked = draws.select((F.col("i") / size).cast("long").alias("pidx"),
                          (F.col("i") % size).alias("s"))
    return picked.join(F.broadcast(indexed), "pidx").select(
        F.concat("prefix", F.lpad(F.col("s").cast("string"), width, "0")).alias("phone"))


def split_points(sample: DataFrame, key: str, ranges: int) -> DataFrame:
    """From a bounded key sample: sorted distinct keys, step = count // ranges,
    split i = the key at 0-based position i * step, i = 1..ranges-1.
    Output: range_no, split_key."""
    keys = sample.select(F.col(key).alias("k")).distinct()
    count = keys.count()
    step = count // ranges
    if step == 0:
        return sample.sparkSession.createDataFrame([], "range_no int, split_key string")
    pos = keys.withColumn("pos", F.row_number().over(Window.orderBy("k")) - 1)
    return (pos.filter((F.col("pos") % step == 0) & (F.col("pos") > 0) & (F.col("pos") < step * ranges))
            .select((F.col("pos") / step).cast("int").alias("range_no"), F.col("k").alias("split_key")))


def salted_keys(df: DataFrame, id_col: str, buckets: int = 20) -> DataFrame:
    """bucket = id mod buckets (non-negative); row_key = 16 bytes as 32 lower
    hex digits: bucket, then id, each 8-byte big-endian two's complement."""
    bucket = F.pmod(F.col(id_col), F.lit(buckets))
    key = F.lower(F.concat(F.lpad(F.hex(bucket.cast("long")), 16, "0"),
                           F.lpad(F.hex(F.col(id_col).cast("long")), 16, "0")))
    return df.select(id_col, bucket.cast("int").alias("bucket"), key.alias("row_key"))


def range_skew(keys: DataFrame, key: str, splits) -> DataFrame:
    """Rows per key range for the split points (the range below the first
    split is ''), empty ranges included, with ratio to the smallest range
    (NULL when that is 0) and the total."""
    pts = sorted_splits(splits)
    spark = keys.sparkSession
    counts = keys.select(range_index(key, pts).alias("idx")).groupBy("idx").agg(
        F.count(F.lit(1)).alias("rows"))
    ranges = spark.createDataFrame([(i, s) for i, s in enumerate([""] + pts)],
                                   "idx int, range_start string")
    per_range = ranges.join(counts, "idx", "left").select(
        "idx", "range_start", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    everything = Window.partitionBy()
    return per_range.select(
        "range_start", "rows",
        F.try_divide(F.col("rows").cast("double"), F.min("rows").over(everything).cast("double")).alias("ratio"),
        F.sum("rows").over(everything).cast("long").alias("total"))
