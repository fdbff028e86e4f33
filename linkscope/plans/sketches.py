"""Analytics with a stated error bound: heavy hitters, distinct counts and
quantiles.  Distinct counts and quantiles use mergeable sketches.  Everything
aggregates map-side first, so hot keys never meet in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.graph import list_degrees, merge_edges
from linkscope.plans.inputs import HUB_LIMIT, period_edges, traffic
from linkscope.sources.tables import read_table

SKETCH_BITS = 14


def approx_top_hosts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of all records, with their counts.

    Counts are exact (a partial aggregate per host); the total is a scalar
    subquery, not a join, and only hosts over the threshold are returned.
    """
    counts = traffic(spark, folder, ["host"]).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= F.lit(share) * total)
            .select("host", F.col("n").cast("double").alias("approx_n")))


def distinct_per_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Distinct ``value`` count per ``key`` from mergeable HLL sketches.

    Each task sends one sketch per key, so no pairs are shuffled.  Small sets are
    held as lists and counted exactly; with 2^14 registers the standard error of
    large ones is under 1%.
    """
    sketch = F.hll_sketch_agg(value, F.lit(SKETCH_BITS))
    return (df.filter(F.col(value).isNotNull()).groupBy(key)
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias(name)))


def approx_distinct_subscribers_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subscribers per host (NULL, empty and 'none' ignored); repeated
    rows cannot change a distinct count, so no record de-duplication."""
    t = read_table(spark, folder, "web_traffic", ["host", "subscriber"])
    ok = F.col("subscriber").isNotNull() & ~F.col("subscriber").isin("", "none")
    return distinct_per_key(t.filter(ok), "host", "subscriber", "approx_subscribers")


def approx_distinct_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct call partners per subscriber over the per-period edges."""
    return distinct_per_key(period_edges(spark, folder), "src", "dst", "approx_contacts")


def approx_degree_quantiles(spark: SparkSession, folder: str,
                            quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of contact-list lengths (rank error at
    most 1/accuracy), from one mergeable quantile sketch."""
    degrees = list_degrees(merge_edges(period_edges(spark, folder)), HUB_LIMIT)
    qs = list(quantiles)
    row = degrees.agg(F.percentile_approx("degree", qs, accuracy).alias("v"))
    return row.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                             F.col("v").alias("degree"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.degree").cast("long").alias("degree"))
