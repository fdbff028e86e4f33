"""Near-duplicate embeddings: sign hashing in several tables, exact cosines, components.

Equal vectors are collapsed first, so copies cost nothing further.  Each other vector
gets a sketch: the sides of ``PLANES`` random hyperplanes it lies on.  A table hashes
some of these signs; vectors with equal signs there share a bucket.  The number of
tables is chosen so that a pair at the threshold misses all of them with probability
``MISS``; closer pairs miss far less often.  Then, bucket by bucket:

1. Sketches alone, a few bytes each, tell which vectors have a partner that may reach
   the threshold.
2. Only these vectors are fetched, and their cosines computed in double precision.

A pair that meets in several tables counts in the first.  Buckets with more than
``CELL`` vectors are cut into chunks whose pairs are compared in separate tasks.  Tasks
return counts and one link per vector, never all pairs.

Null vectors, zero vectors and ones with null or non-finite components have no link, and
vectors of different length have none with each other.  Repeated rows are copies of each
other.  Null ids come last when the smallest id of a group is chosen.  Other columns are
not looked at.  An empty table stays empty.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope.llm.vectors import finite, matrix
from linkscope.operators.graph import connected_components
from linkscope.session import ensure_checkpoint_dir
from linkscope.sources.tables import read_table

COSINE = 0.95
#: Probability at which a pair at the threshold may share no bucket.
MISS = 3e-3
PLANES = 256
WORDS = [f"s{k}" for k in range(PLANES // 64)]
#: Vectors that a bucket holds if they lie evenly.
BUCKET = 2048
#: Vectors of a bucket that one task compares with each other.
CELL = 4096
#: Most rows of a side that is broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_ROWS = 100_000

NO_ID = (1 << 63) - 1


@lru_cache
def planes(length: int) -> np.ndarray:
    return np.rint(np.random.default_rng(length).standard_normal((length, PLANES)) * 2**12)


def signs(vectors: np.ndarray) -> np.ndarray:
    """Sketch of each vector.  Whole numbers keep the sums exact, so a vector has the same signs everywhere."""
    _, powers = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    sides = np.rint(np.ldexp(vectors, 24 - powers)) @ planes(vectors.shape[1]) >= 0
    return np.packbits(sides, axis=1).view(np.uint64)


def sketch(vectors: pa.Array) -> pa.Array:
    lengths, found = vectors.value_lengths().to_numpy(), np.zeros((len(vectors), len(WORDS)), np.uint64)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        found[own] = signs(matrix(vectors.take(pa.array(own))))
    return pa.StructArray.from_arrays([pa.array(w) for w in found.view(np.int64).T], WORDS)


def sign_share(cosine: float) -> float:
    """Share of random hyperplanes that separate two vectors."""
    return math.acos(cosine) / math.pi


def tables_for(bits: int, cosine: float) -> int:
    """Tables of ``bits`` signs each that a pair at the threshold misses with probability ``MISS`` at most."""
    apart, p = np.arange(PLANES + 1), sign_share(cosine)
    chance = np.array([math.comb(PLANES, d) * p**d * (1 - p) ** (PLANES - d) for d in apart])
    met = np.array([math.comb(PLANES - d, bits) / math.comb(PLANES, bits) for d in apart])
    tables = 1
    while chance @ (1 - met) ** tables > MISS:
        tables += 1
    return tables


def masks(bits: int, tables: int) -> np.ndarray:
    """The signs that each table looks at, as bit masks of a sketch."""
    rng, chosen = np.random.default_rng(bits), np.zeros((tables, PLANES), np.uint8)
    for row in chosen:
        row[rng.choice(PLANES, bits, replace=False)] = 1
    return np.packbits(chosen, axis=1).view(np.uint64)


def apart_limit(cosine: float) -> int:
    """Most signs in which a pair at the threshold differs, five deviations above the mean."""
    p = sign_share(cosine)
    return math.floor(PLANES * p + 5 * math.sqrt(PLANES * p * (1 - p)))


class Cell:
    """The members of one bucket, or of two of its chunks, in blocks of rows against all later ones."""

    BLOCK = 256

    def __init__(self, table: int, members: pa.Table, tables: np.ndarray):
        self.size, self.earlier = len(members), tables[:table]
        self.signs = np.stack([members[w].to_numpy() for w in WORDS], axis=1).view(np.uint64)
        self.chunk = members["chunk"].to_numpy()
        self.across = bool((self.chunk != self.chunk[0]).any())

    def blocks(self):
        for first in range(0, self.size, self.BLOCK):
            yield first, slice(first, min(first + self.BLOCK, self.size))

    def new_pairs(self, first: int, rows: slice, near: np.ndarray) -> np.ndarray:
        """Of the marked pairs (block rows by rows from ``first`` on) those that this cell has to judge."""
        near &= np.arange(near.shape[1]) > np.arange(near.shape[0])[:, None]
        if self.across:  # pairs within a chunk have a cell of their own
            near &= self.chunk[rows, None] != self.chunk[None, first:]
        if near.any():
            differ = [self.signs[rows, None, w] ^ self.signs[None, first:, w] for w in range(len(WORDS))]
            for mask in self.earlier:
                near &= np.logical_or.reduce([(d & m) != 0 for d, m in zip(differ, mask, strict=True) if m])
        return near


def mark_partners(tables: np.ndarray, limit: int):
    """Keeps the members of a cell that may have a partner there."""
    def mark(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        cell = Cell(key[0].as_py(), members, tables)
        found = np.zeros(cell.size, bool)
        for first, rows in cell.blocks():
            apart = np.zeros((rows.stop - first, cell.size - first), np.uint8)
            for w in range(len(WORDS)):
                apart += np.bitwise_count(cell.signs[rows, None, w] ^ cell.signs[None, first:, w])
            near = cell.new_pairs(first, rows, apart <= limit)
            found[rows] |= near.any(axis=1)
            found[first:] |= near.any(axis=0)
        return members.filter(pa.array(found))

    return mark


def count_links(tables: np.ndarray, cosine: float):
    """Per member of a cell: how many rows it links with, and one member of its component, the same for all."""
    def count(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        cell, unit = Cell(key[0].as_py(), members, tables), matrix(members["vector"])
        unit = np.ldexp(unit, -np.frexp(np.abs(unit).max(axis=1, keepdims=True))[1])
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        copies = members["copies"].to_numpy()
        links, root = np.zeros(cell.size, np.int64), np.arange(cell.size)
        for first, rows in cell.blocks():
            near = cell.new_pairs(first, rows, unit[rows] @ unit[first:].T >= cosine)
            links[rows] += near @ copies[first:]
            links[first:] += copies[rows] @ near
            for i in np.flatnonzero(near.any(axis=1)):
                joined = np.unique(root[first:][near[i]])
                joined = joined[joined != root[first + i]]
                if len(joined):
                    least = min(joined[0], root[first + i])
                    root[np.isin(root, joined) | (root == root[first + i])] = least
        linked = np.flatnonzero(links)
        node = members["node"].combine_chunks()
        return pa.table({"node": node.take(pa.array(linked)), "links": links[linked], "root": node.take(pa.array(root[linked]))})

    return count


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` and ``component_id``, the smallest id that links reach."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    digest = [F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")]
    sketched = F.arrow_udf(sketch, f"struct<{','.join(f'{w}:bigint' for w in WORDS)}>")
    node = F.struct(F.coalesce(F.min("vec_id"), F.lit(NO_ID)).alias("id"), "a")
    nodes = (rows.filter("vector is not null").select("*", *digest).groupBy("a", "b")
             .agg(node.alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
             .select("*", sketched("vector").alias("s")).select("a", "b", "node", "copies", "vector", "s.*").checkpoint())

    bits = max(4, math.ceil(math.log2(max(nodes.count(), 1) / BUCKET)))
    tables = masks(bits, tables_for(bits, cosine))
    listed = F.array(*[F.struct(F.lit(t).alias("table"), F.xxhash64(
        F.size("vector"), *[F.col(w).bitwiseAND(F.lit(int(m))) for w, m in zip(WORDS, mask.view(np.int64), strict=True)])
        .alias("bucket")) for t, mask in enumerate(tables)])
    placed = nodes.select("node", *WORDS, F.inline(listed))

    large = placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > CELL).checkpoint()
    large = F.broadcast(large) if large.count() <= MAX_BROADCAST_ROWS else large
    chunks = F.coalesce(F.ceil(F.col("size") / CELL), F.lit(1)).cast("int")
    chunked = (placed.join(large, ["table", "bucket"], "left")
               .withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(7)), chunks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
               .select("table", "bucket", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                       "chunk", "node", *WORDS))
    cell = ["table", "bucket", "low", "high"]
    marked = chunked.groupBy(*cell).applyInArrow(mark_partners(tables, apart_limit(cosine)), chunked.schema)
    member = nodes.schema["node"].dataType
    counted = T.StructType().add("node", member).add("links", "long").add("root", member)
    linked = (marked.join(nodes.select("node", "vector", "copies"), "node").groupBy(*cell)
              .applyInArrow(count_links(tables, cosine), counted).checkpoint())

    labels = connected_components(linked.select("node", "root")).select("node", F.col("component.id").alias("root"))
    found = (nodes.select("a", "b", "node", "copies")
             .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(labels, "node", "left")
             .filter((F.col("copies") > 1) | F.col("links").isNotNull())
             .select("a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.nullif(F.coalesce("root", "node.id"), F.lit(NO_ID)).alias("root")).checkpoint())
    named = rows.select("vec_id", *[F.when(F.col("vector").isNotNull(), d).alias(n) for d, n in zip(digest, "ab", strict=True)])
    return named.join(found, ["a", "b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every row of the embeddings table; ``kept`` marks one row of each group."""
    found = link_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
