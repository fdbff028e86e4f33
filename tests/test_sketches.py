"""Approximate jobs stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from linkscope.plans.contacts import contact_degrees, merge_contact_edges
from linkscope.plans.sketches import (approx_degree_quantiles, approx_distinct_contacts,
                                      approx_distinct_subscribers_per_host, approx_top_hosts)
from linkscope.plans.traffic import host_hit_counts
from linkscope.sources.tables import read_table


def test_distinct_contacts_within_5_percent(spark, sf001):
    exact = {r.src: r.n for r in merge_contact_edges(spark, sf001).groupBy("src").agg(F.count("*").alias("n")).collect()}
    got = {r.src: r.approx_contacts for r in approx_distinct_contacts(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_distinct_subscribers_within_5_percent(spark, sf001):
    t = read_table(spark, sf001, "web_traffic").filter(
        F.col("subscriber").isNotNull() & ~F.col("subscriber").isin("", "none"))
    exact = {r.host: r.n for r in t.groupBy("host").agg(F.count_distinct("subscriber").alias("n")).collect()}
    got = {r.host: r.approx_subscribers for r in approx_distinct_subscribers_per_host(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_heavy_hitters(spark, sf001):
    counts = {r.host: r.n for r in host_hit_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.host: r.approx_n for r in approx_top_hosts(spark, sf001).collect()}
    assert {h for h, n in counts.items() if n >= 0.012 * total} <= set(got)
    assert all(counts[h] >= 0.008 * total and abs(v - counts[h]) <= 0.02 * counts[h] for h, v in got.items())


def test_degree_quantiles_within_rank_error(spark, sf001):
    degrees = sorted(r.degree for r in contact_degrees(spark, sf001).collect())
    n = len(degrees)
    for r in approx_degree_quantiles(spark, sf001).collect():
        lo = sum(d < r.degree for d in degrees) / n
        hi = sum(d <= r.degree for d in degrees) / n
        assert lo - 0.01 <= r.q <= hi + 0.01
