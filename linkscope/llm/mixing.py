"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix.
Running totals of these expectations, shifted by one random offset per source,
cross an integer each time a copy is due.  Of ``OFFSETS`` evenly spaced offsets, the first
of them random, the one is used whose taken words come nearest the target.  Documents are taken in order of size, so
copies spread evenly over short and long documents and the taken words come near
the target.  A document's copies never exceed its expectation rounded up.

Sources in code point order, null last, have the given weights in turn.  Targets
share the total size by weight, but a source gives at most ``MAX_REPEATS`` times its
size; what it can't give is shared again by weight among the others.

A null text has size 0.  Repeated rows count as separate documents.  A source
without words gets target 0 and no copies.  An empty table stays empty.  Extra
columns are carried along; columns named like the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.session import ensure_checkpoint_dir
from linkscope.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Documents of a size class differ by less than this factor.
CLASS_FACTOR = 1.25
#: A size class of a source is cut into parts, and these again, so that no task counts through many rows.
PARTS, SUBPARTS = 16, 256
OFFSETS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with columns ``source`` and ``source_size``.

    In order of ``limit / weight``, sources fill up one after the other while the
    total is dealt out by weight.  The first that isn't filled sets the level for
    itself and all after it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    listed = listed.withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    ranked = listed.withColumn("_level", left / F.sum("_weight").over(onwards))
    unfilled = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    level = F.first(unfilled, ignorenulls=True).over(everything)
    return (ranked.withColumn("_share", level * F.col("_weight"))
            .withColumn("target", F.least("_share", "_limit").cast("double"))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row.

    Counts are added up in two levels, over the parts of a source and over the
    subparts of a part; the documents themselves are shuffled once, evenly.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Given columns travel in one struct, so their names can't clash with those used here.
    keyed = (docs.select(F.struct("*").alias("given"), "source", "doc_id", size.alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("hash"))
             .withColumn("key", F.when(F.col("source").isNotNull(), F.concat(F.lit("="), "source")).otherwise(""))
             .withColumn("class", F.floor(F.log(F.col("size") + 1.0) / F.log(F.lit(CLASS_FACTOR))).cast("int"))
             .withColumn("part", F.pmod("hash", F.lit(PARTS)).cast("int"))
             .withColumn("sub", F.pmod(F.shiftright("hash", 32), F.lit(SUBPARTS)).cast("int")))
    narrow = keyed.drop("given").checkpoint()
    part = ["key", "class", "part"]
    group = [*part, "sub"]
    count, words, name = F.sum("n").alias("n"), F.sum("words").alias("words"), F.first("source").alias("source")
    groups = narrow.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"), name)
    parts = groups.groupBy(*part).agg(count, words, name)
    sizes = parts.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sizes.drop("key"), weights, max_repeats).withColumnRenamed("source", "name")

    def before(over: list[str], order: list[str]) -> Column:
        earlier = Window.partitionBy(*over).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    rate = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0))
    part_starts = (parts.withColumn("before", before(["key"], ["class", "part"]))
                   .join(targets, F.col("source").eqNullSafe(F.col("name")))
                   .select(*part, "before", "source_size", "target", rate.alias("rate")))
    starts = (groups.withColumn("within", before(part, ["sub"])).join(part_starts, part)
              .select(*group, (F.col("before") + F.col("within")).alias("first"), "source_size", "target", "rate").checkpoint())

    order = Window.partitionBy(*group).orderBy("size", "hash", "doc_id")

    def placed(rows: DataFrame, starts: DataFrame) -> DataFrame:
        """Rows with their number within their source."""
        return rows.withColumn("own", F.row_number().over(order)).join(starts, group).withColumn("place", F.col("first") + F.col("own"))

    crossed = F.floor(F.col("place") * F.col("rate") + F.col("offset")) - F.floor((F.col("place") - 1) * F.col("rate") + F.col("offset"))
    copies = F.least(crossed, F.ceil("rate")).cast("int")  # rounding of large products must not add a copy

    # The words that each offset would take, and the offset that comes nearest the target.
    random = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    tried = F.explode(F.transform(F.sequence(F.lit(0), F.lit(OFFSETS - 1)), lambda k: (random + k / OFFSETS) % 1.0)).alias("offset")
    taken = placed(narrow, starts).select("key", "target", "place", "rate", "size", tried).groupBy("key", "target", "offset").agg(F.sum(copies * F.col("size")).alias("taken"))
    offsets = taken.groupBy("key").agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "offset")).alias("best")).select("key", "best.offset")

    results = ("size", "source_size", "target", "copies")
    # Offsets join the starts, not the documents, which would meet by source.
    return (placed(keyed, starts.join(offsets, "key")).withColumn("copies", copies)
            .select(*[F.col("given")[c].alias(c) for c in docs.columns if c not in results], *results))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says."""
    return (mixed.filter(F.col("copies") > 0)
            .select(F.explode(F.array_repeat(F.struct("*"), F.col("copies"))).alias("row")).select("row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    counted = docs.select("doc_id", "source", word_count(F.col("text")).alias("_words"), F.xxhash64("text").alias("text"))
    return mix_sources(counted, F.col("_words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))
