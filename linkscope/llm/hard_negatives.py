"""Hard negatives for contrastive training: rows of another label that score high, but not too high.

An anchor's positives are its best other rows of the same label.  For each positive,
the best rows of other labels are returned whose score lies within a range given in
percent of the positive's.  Scores are inner products of whole numbers, hence exact.

Rows are compared in cells, each some anchors against some rows, that return their best
only.  Within a cell, most scores need not be computed.  Each vector is stored with the
mean and deviation of its segments.  For one segment, the product of two vectors is the
product of their means, more or less at most that of their deviations.  These bounds are
tried on few long segments, then on short ones, and only rows whose score may still matter
are scored exactly.

Rows take no part with a null id, label or vector, or with a null or non-finite
component; nor do vectors of different length with each other.  Of rows that share an id,
the least by label and vector counts.  Ties go to the smaller id.  Components are held
within ``LARGEST`` after scaling, so that scores fit 64 bits.  Columns other than
``vec_id``, ``embedding`` and ``label`` are not looked at.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.vectors import finite, matrix
from linkscope.operators.relational import rank_within
from linkscope.session import ensure_checkpoint_dir

LARGEST = 2**24
#: Segments of the stored summary, and of the one derived from it that is tried first.
SEGMENTS = 16
COARSE = 4
#: Components that one side of a cell holds at most, and rows at least if there are as many.
CELL_VALUES = 4_000_000
LEAST_ROWS = 4096
#: Anchors that are scored together.
ANCHORS = 512

STORED = "vec_id bigint, label bigint, length int, vector array<int>, means array<double>, spreads array<double>"


def summarise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length; zeros fill up the last."""
    width = -(-vectors.shape[1] // SEGMENTS)
    filled = np.zeros((len(vectors), SEGMENTS * width))
    filled[:, : vectors.shape[1]] = vectors
    parts = filled.reshape(len(vectors), SEGMENTS, width)
    means = parts.sum(axis=2) / max(width, 1)
    return means * width**0.5, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def merged(means: np.ndarray, spreads: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The summary for fewer, longer segments."""
    parts = means.reshape(len(means), segments, -1)
    joined = parts.sum(axis=2) / parts.shape[2] ** 0.5
    energy = (parts**2).sum(axis=2) + (spreads.reshape(parts.shape) ** 2).sum(axis=2)
    return joined, np.sqrt(np.maximum(energy - joined**2, 0))


def store(scale: int):
    """Whole-number vectors with their summaries."""
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                whole = np.clip(np.floor(matrix(own["vector"]) * scale), -LARGEST, LARGEST)
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1)))
                         for x in (whole.astype(np.int32), *summarise(whole))]
                yield pa.RecordBatch.from_arrays([own["vec_id"], own["label"], own["length"], *lists],
                                                 ["vec_id", "label", "length", "vector", "means", "spreads"])

    return convert


class Side:
    """Rows of a cell as arrays."""

    def __init__(self, rows: pa.Table):
        self.id, self.label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vector = matrix(rows["vector"])
        fine = matrix(rows["means"]), matrix(rows["spreads"])
        self.levels = [merged(*fine, COARSE), fine]


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: by doubles while these hold every sum, else by 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def may_matter(anchors: Side, own: np.ndarray, rows: Side, tile: np.ndarray, low: np.ndarray, high: np.ndarray):
    """The anchors and rows of a tile left after each level of bounds: those in a pair that may score within low to high."""
    for level in range(2):
        (am, ad), (rm, rd) = anchors.levels[level], rows.levels[level]
        middle, reach = am[own] @ rm[tile].T, ad[own] @ rd[tile].T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-3  # rounding
        open_ = (middle + reach >= low[own, None]) & (middle - reach <= high[own, None])
        own, tile = own[open_.any(axis=1)], tile[open_.any(axis=0)]
    return own, tile


def best_in_ranges(anchors: Side, rows: Side, low: np.ndarray, high: np.ndarray, same_label: bool, limit: int):
    """(anchor, range, row, score) of the best rows for each range of each anchor.

    ``low`` and ``high`` hold a column per range.  ``low`` rises to the last score that still counts.
    """
    low, ranges = low.copy(), low.shape[1]
    best = np.zeros((4, 0), np.int64)
    first, size = 0, 256
    while first < len(rows.id):
        tile = np.arange(first, min(first + size, len(rows.id)))
        first, size = first + size, min(2 * size, LEAST_ROWS)  # early tiles pass many rows, as low is still low
        own, tile = may_matter(anchors, np.arange(len(anchors.id)), rows, tile, low.min(axis=1), high.max(axis=1))
        found = scores(anchors.vector[own], rows.vector[tile])
        fits = (anchors.label[own, None] == rows.label[tile]) == same_label
        fits &= anchors.id[own, None] != rows.id[tile]
        new = [best]
        for r in range(ranges):
            i, j = np.nonzero(fits & (found >= low[own, r, None]) & (found <= high[own, r, None]))
            new.append(np.stack([own[i], np.full(len(i), r), tile[j], found[i, j].astype(np.int64)]))
        best = np.concatenate(new, axis=1)
        best = best[:, np.lexsort((rows.id[best[2]], -best[3], best[1], best[0]))]
        group = best[0] * ranges + best[1]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        last = best[:, place == limit - 1]
        low[last[0], last[1]] = last[3]
        best = best[:, place < limit]
    return best


def cut(side: pa.Table, size: int) -> Iterator[pa.Table]:
    for first in range(0, len(side), size):
        yield side.slice(first, size)


def find_positives(limit: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(anchors) and len(rows):
            side = Side(rows)
            for part in cut(anchors, ANCHORS):
                own = Side(part)
                every = np.full((len(part), 1), np.inf)
                a, _, j, score = best_in_ranges(own, side, -every, every, True, limit)
                found.append(np.stack([own.id[a], side.id[j], score]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score"])

    return find


def find_negatives(limit: int, low_percent: int, high_percent: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if len(anchors) and len(rows):
            side = Side(rows)
            for part in cut(anchors, ANCHORS):
                own, listed = Side(part), part["positives"].combine_chunks()
                counts = listed.value_lengths().to_numpy()
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                ids, given = np.zeros((2, len(part), counts.max()), np.int64)
                low, high = np.full(ids.shape, np.inf), np.full(ids.shape, -np.inf)
                at = np.repeat(np.arange(len(part)), counts), place
                ids[at], given[at] = (listed.flatten().field(k).to_numpy() for k in range(2))
                low[at], high[at] = -(-given[at] * low_percent // 100), given[at] * high_percent // 100
                a, r, j, score = best_in_ranges(own, side, low, high, False, limit)
                found.append(np.stack([own.id[a], ids[a, r], given[a, r], side.id[j], score]))
        return pa.table(list(np.concatenate(found, axis=1)),
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return find


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` marks.

    A component x counts as floor(scale * x).  A negative scores ``low_percent`` to ``high_percent`` of its positive.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = finite("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    given = (vectors.filter(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
             .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("row"))
             .select("vec_id", "row.*", F.size("row.vector").alias("length")))
    rows = given.mapInArrow(store(scale), STORED).checkpoint()
    anchors = rows.filter(is_anchor)

    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max("length").alias("length")).first()
    most = max(1, CELL_VALUES // max(size.length or 1, SEGMENTS))
    even = size.rows // int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_parts, anchor_parts = -(-size.rows // min(max(even, LEAST_ROWS), most)), -(-size.anchors // most)

    def compare(left: DataFrame, key: list[str], find, schema: str) -> DataFrame:
        """Every part of the anchors against every part of the rows."""
        def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
            return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)))))

        a = dealt(left.toDF(*left.columns), "anchor_part", anchor_parts, "row_part", row_parts)
        b = dealt(rows, "row_part", row_parts, "anchor_part", anchor_parts)
        cell = [*key, "row_part", "anchor_part"]
        return a.groupBy(*cell).cogroup(b.groupBy(*cell)).applyInArrow(find, schema)

    scored = "anchor_id bigint, positive_id bigint, positive_score bigint"
    best = rank_within(compare(anchors, ["length", "label"], find_positives(positives), scored), "anchor_id",
                       [F.desc("positive_score"), F.asc("positive_id")], limit=positives)
    ranged = (best.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = compare(anchors.join(ranged, "vec_id"), ["length"], find_negatives(negatives, low_percent, high_percent),
                    f"{scored}, negative_id bigint, negative_score bigint")
    ranked = rank_within(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], limit=negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
