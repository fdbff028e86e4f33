"""Near-duplicate documents: banded MinHash, Bayesian pruning, exact verification.

A document's set holds the hashes of its distinct word runs.  Documents with equal
sets are collapsed first, so copies cost nothing further.  The others meet in
buckets of equal MinHash bands.  Within a bucket, signatures are compared a batch of
hashes at a time; a pair is dropped as soon as the posterior probability that it
reaches the threshold falls below ``MISS``.  Survivors are verified on the full sets,
and pairs that are already connected are skipped.  Buckets with more than ``CELL``
documents are cut into chunks whose pairs are compared in separate tasks, so every
pair of a bucket is covered whatever its size.

Words are split at ASCII white space and compared with A-Z in lower case.  A text
with fewer words than a run is one run as a whole.  A null or blank text has an
empty set and no duplicate.  Repeated rows are copies of each other.  Null ids come
last when the smallest id of a group is chosen.  An empty table stays empty.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.text import (
    ASCII_LOWER, SPACE, Block, blocks, counts_per_row, mix, random_words, row_of, run_hashes, runs, sliding)
from linkscope.operators.graph import connected_components
from linkscope.session import ensure_checkpoint_dir
from linkscope.sources.tables import read_table

WORDS_PER_RUN = 5
#: Least similarity of near duplicates in percent: shared runs to all runs of both.
SIMILARITY = 80
#: Probability at which a pair at the threshold may share no band.
BAND_MISS = 1e-4
#: Posterior probability of reaching the threshold below which a pair is dropped unverified.
MISS = 1e-6
ROWS_PER_BAND = 5
SIGNATURE = 128
BATCH = 16
#: Documents of a bucket that one task compares with each other.
CELL = 2048

NO_ID = (1 << 63) - 1
FACTORS = random_words(SIGNATURE, 11)


def bands_for(similarity: int) -> int:
    """Bands needed so that a pair at the threshold misses all of them with probability ``BAND_MISS``."""
    return math.ceil(math.log(BAND_MISS) / math.log(1 - (similarity / 100) ** ROWS_PER_BAND))


def run_sets(block: Block, words_per_run: int) -> list[np.ndarray]:
    """The sorted distinct run hashes of each text."""
    data = ASCII_LOWER[block.data]
    starts, ends = runs(~SPACE[data], block.bounds)
    hashes, rows = run_hashes(data, starts, ends), row_of(starts, block.bounds)
    found, first = sliding(hashes, rows, words_per_run)
    cuts = np.searchsorted(rows[first], np.arange(block.rows + 1))
    n_words = counts_per_row(rows, block.rows)
    ordered = np.concatenate([[0], np.cumsum(n_words)])
    sets = []
    for i in range(block.rows):
        own = np.sort(found[cuts[i] : cuts[i + 1]])
        if len(own):
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif n_words[i]:
            whole = hashes[ordered[i] : ordered[i + 1]] * random_words(int(n_words[i]), 4)
            own = mix(whole.sum(keepdims=True))
        sets.append(own)
    return sets


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """MinHash values, a row per set; an empty set has zeros."""
    found = np.zeros((len(sets), size), np.uint32)
    filled = np.flatnonzero([len(x) > 0 for x in sets])
    if len(filled):
        joined = np.concatenate([sets[i] for i in filled])
        firsts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in filled])[:-1]])
        for k in range(size):
            found[filled, k] = np.minimum.reduceat(joined * FACTORS[k], firsts) >> np.uint64(32)
    return found


def sketch_udf(words_per_run: int, bands: int):
    """Size and digest of each text's set, and its band values."""
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, values = [], [], [np.zeros((0, bands), np.uint64)]
        for block in blocks(texts):
            sets = run_sets(block, words_per_run)
            sizes += [len(x) for x in sets]
            digests += [f"{int(x.sum()):016x}{int(mix(x).sum()):016x}" for x in sets]
            rows = signatures(sets, bands * ROWS_PER_BAND).reshape(len(sets), bands, ROWS_PER_BAND)
            joined = (rows * FACTORS[:ROWS_PER_BAND]).sum(axis=2, dtype=np.uint64)
            values.append(mix(joined + np.arange(bands, dtype=np.uint64) * FACTORS[-1]))
        flat = np.concatenate(values).reshape(-1).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands), pa.array(flat))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), lists], ["n_shingles", "digest", "bands"])

    return F.arrow_udf(sketch, "struct<n_shingles:bigint,digest:string,bands:array<bigint>>")


def least_matches(similarity: int) -> list[int]:
    """Per batch: the fewest equal hashes so far with which a pair may still reach the threshold.

    With a uniform prior, the posterior probability after m of n equal hashes is
    that of at most m successes in n + 1 trials at the threshold.
    """
    t, least = similarity / 100, []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        least.append(m)
    return least


def links(sets: list[np.ndarray], chunks: np.ndarray, similarity: int, least: list[int]) -> list[tuple[int, int]]:
    """Verified pairs that connect all similar sets of a cell.

    In a cell of two chunks only pairs across them count, as each chunk has a cell of its own.
    """
    across = bool((chunks != chunks[0]).any())
    hashes = signatures(sets, SIGNATURE)
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(x) for x in sets])
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    label, marked, found = np.arange(len(sets)), np.zeros(len(numbers) + 1, bool), []
    for i in range(1, len(sets)):
        open_ = label[:i] != label[i]
        if across:
            open_ &= chunks[:i] != chunks[i]
        near = np.flatnonzero(open_)
        equal = np.zeros(len(near), np.int64)
        for k, fewest in enumerate(least):
            part = slice(k * BATCH, (k + 1) * BATCH)
            equal += (hashes[near, part] == hashes[i, part]).sum(axis=1)
            near, equal = near[equal >= fewest], equal[equal >= fewest]
            if not len(near):
                break
        if not len(near):
            continue
        own = numbers[firsts[i] : firsts[i + 1]]
        marked[own] = True
        for j in near[np.argsort(-equal, kind="stable")]:
            if label[j] == label[i]:
                continue
            shared = int(np.count_nonzero(marked[numbers[firsts[j] : firsts[j + 1]]]))
            if 100 * shared >= similarity * (sizes[i] + sizes[j] - shared):
                found.append((int(j), i))
                label[label == label[i]] = label[j]
        marked[own] = False
    return found


def whole_cells(batches):
    """Join Arrow batches so that each holds only whole cells; rows come sorted by cell."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch["cell"].to_pylist()
        cut = len(cell)
        while cut and cell[cut - 1] == cell[-1]:
            cut -= 1
        if cut:
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks()
            rest = []
        elif rest and rest[-1]["cell"][-1].as_py() != cell[0]:
            yield pa.Table.from_batches(rest).combine_chunks()
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def compare_cells(words_per_run: int, similarity: int):
    def compare(batches):
        least = least_matches(similarity)
        for table in whole_cells(batches):
            cell, text = table["cell"].to_pylist(), table["text"].combine_chunks()
            chunk = table["chunk"].to_numpy()
            pairs, first = [], 0
            while first < len(cell):
                last = first
                while last < len(cell) and cell[last] == cell[first]:
                    last += 1
                sets = [x for block in blocks(text.slice(first, last - first)) for x in run_sets(block, words_per_run)]
                pairs += [(a + first, b + first) for a, b in links(sets, chunk[first:last], similarity, least)]
                first = last
            if pairs:
                a, b = (table["node"].take(pa.array(x)).combine_chunks() for x in zip(*pairs, strict=True))
                yield pa.RecordBatch.from_arrays([a, b], ["u", "v"])

    return compare


def buckets(nodes: DataFrame) -> DataFrame:
    """(node, key, size) of the band buckets with two nodes or more; of equal buckets one is kept."""
    member = nodes.select("node", F.explode("bands").alias("key"))
    sizes = (member.groupBy("key")
             .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("a"),
                  F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("b"))
             .filter(F.col("size") > 1).groupBy("size", "a", "b").agg(F.min("key").alias("key"))
             .select("key", "size").checkpoint())
    return member.join(sizes, "key")


def near_duplicate_groups(docs: DataFrame, words_per_run: int = WORDS_PER_RUN, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``, the
    smallest id that near-duplicate links reach, its own included."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    sketch = sketch_udf(words_per_run, bands_for(similarity))
    sketched = docs.select("doc_id", "text_hash", sketch("text").alias("s")).select("doc_id", "text_hash", "s.*").checkpoint()

    # Nodes order by id, so that the smallest node of a component has its smallest id.
    node = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "digest", "text_hash")
    nodes = (sketched.filter(F.col("n_shingles") > 0).groupBy("digest")
             .agg(F.min(F.struct(node.alias("node"), "bands")).alias("m"), F.count(F.lit(1)).alias("copies"))
             .select("digest", "m.node", "m.bands", "copies").checkpoint())

    chunks = F.ceil(F.col("size") / CELL).cast("int")
    member = buckets(nodes).withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(7)), chunks).cast("int"))
    placed = member.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1))).select(
        "node", "chunk", F.concat_ws(":", "key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("cell"))
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("text_hash").alias("_hash"), "text")
    at_node: Column = (F.col("node.id") == F.col("_id")) & (F.col("node.text_hash") == F.col("_hash"))
    cells = placed.join(texts, at_node).select("cell", "chunk", "node", "text")
    edges = (cells.repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(compare_cells(words_per_run, similarity), f"u {dict(nodes.dtypes)['node']}, v {dict(nodes.dtypes)['node']}"))

    labels = connected_components(edges).select("node", F.col("component.id").alias("root"))
    grouped = (nodes.join(labels, "node", "left").filter((F.col("copies") > 1) | F.col("root").isNotNull())
               .select("digest", F.coalesce("root", "node.id").alias("root")).checkpoint())
    root = F.when(F.col("n_shingles") > 0, F.nullif("root", F.lit(NO_ID)))
    return sketched.drop("bands").join(grouped, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce(root, "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words_per_run: int = WORDS_PER_RUN, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, each once; blank texts stay."""
    # Both steps after this one use the same key, so the texts are shuffled once.
    kept = (near_duplicate_groups(docs, words_per_run, similarity)
            .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.struct("doc_id", "text_hash").alias("key")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document at 85 % shared three-word runs; ``kept`` marks one document of each."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return near_duplicate_groups(docs, words_per_run=3, similarity=85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
