"""Seeded graph analytics for case requests: contact degrees, two-hop paths,
shared-neighbour similarity, identifier links, k-hop reach, plus whole-graph
PageRank and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import contains_any, normalise_phone, uin_param
from linkscope.operators.graph import (connected_components, drop_hubs, invert_lists,
                                       k_hop_reach, linked_owners, list_degrees, merge_edges,
                                       neighbour_degrees, ranked_lists, seed_neighbours,
                                       shared_neighbour_scores, two_hop_paths,
                                       weighted_pagerank)
from linkscope.operators.relational import count_by, rank_groups, rank_within
from linkscope.plans import inputs
from linkscope.plans.inputs import HUB_LIMIT, cases, period_edges, seeds, uin_pairs
from linkscope.session import ensure_checkpoint_dir
from linkscope.sources.tables import read_table

HISTORY_PERIODS = (1, 2)
RECENT_PERIODS = (3,)


def request_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Usable case request lines: line_no, case_id, id_number, phone, received_at."""
    return inputs.requests(spark, folder)


class SeedGraph:
    """The inputs the seeded jobs share, computed once per run.

    The history graph (merged edges) and the seeds are each read by several steps, so
    they are checkpointed (written once to the shared checkpoint folder) instead of
    being recomputed from the raw records.
    """

    def __init__(self, history: DataFrame, seeds: DataFrame):
        ensure_checkpoint_dir(history.sparkSession)
        self.seeds, self.history = seeds.checkpoint(), history.checkpoint()

    def history_lists(self) -> DataFrame:
        return ranked_lists(self.history, HUB_LIMIT)

    def contact_degrees(self) -> DataFrame:
        lists = drop_hubs(self.history, HUB_LIMIT)
        return neighbour_degrees(seed_neighbours(lists, self.seeds), list_degrees(self.history, HUB_LIMIT))

    def two_hop(self) -> DataFrame:
        lists = self.history_lists()
        return two_hop_paths(seed_neighbours(lists, self.seeds), invert_lists(lists, HUB_LIMIT))


def graph_of(edges: DataFrame, periods) -> DataFrame:
    """Merged edges of the listed periods."""
    return merge_edges(edges.filter(F.col("period").isin(list(periods))))


def seed_graph(spark: SparkSession, folder: str) -> SeedGraph:
    return SeedGraph(graph_of(period_edges(spark, folder), HISTORY_PERIODS), seeds(spark, folder))


def seed_contact_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Every seed's history contacts with their own list length."""
    return seed_graph(spark, folder).contact_degrees()


def seed_two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths seed -> via -> candidate through the history lists."""
    return seed_graph(spark, folder).two_hop()


def similar_subscribers(history: DataFrame, recent: DataFrame, cases: DataFrame, weights: DataFrame,
                        top: int = 3) -> DataFrame:
    """Per case, the ``top`` subscribers whose recent contacts best overlap the history
    contacts of the case's phone: (case_id, rank, candidate, overlap, score).

    history, recent: merged edges; cases: (case_id, phone); weights: (degree, w), the
    weight of a shared contact by its number of contacts.
    """
    g = SeedGraph(history, cases.select(F.col("phone").alias("seed")).distinct())
    candidates = (g.two_hop().filter(F.col("candidate") != F.col("seed"))
                  .select("seed", "candidate").distinct())
    scores = shared_neighbour_scores(g.contact_degrees(), candidates, ranked_lists(recent, HUB_LIMIT), weights)
    per_case = cases.join(scores.withColumnRenamed("seed", "phone"), "phone")
    ranked = rank_within(per_case, "case_id", [F.col("score").desc(), F.col("candidate").asc()],
                         "rank", limit=top)
    return ranked.select("case_id", "rank", "candidate", "overlap", "score")


def similar_subscribers_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Per case, the three subscribers whose recent contacts best overlap the
    seed's history contacts, low-degree shared contacts weighing more."""
    # Staged: both graphs are made of the per-period edges.
    ensure_checkpoint_dir(spark)
    edges = period_edges(spark, folder).checkpoint()
    return similar_subscribers(graph_of(edges, HISTORY_PERIODS), graph_of(edges, RECENT_PERIODS), cases(spark, folder),
                               read_table(spark, folder, "score_weights", ["degree", "w"]))


def seed_identifier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each seed's messaging ids ranked by use."""
    pairs = count_by(uin_pairs(spark, folder), ["subscriber", "uin"])
    mine = pairs.join(seeds(spark, folder).select(F.col("seed").alias("subscriber")),
                      "subscriber", "left_semi")
    # A seed can be a very active subscriber with many ids: hot seeds are
    # ranked across tasks.
    ranked = rank_groups(mine, "subscriber", [("n", True), ("uin", False)], "position")
    return ranked.select(F.col("subscriber").alias("seed"), "position", "uin", "n")


def identifier_linked_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Per case, other subscribers sharing the seed's messaging ids; the seed's
    least-used id first."""
    # Staged: the pairs feed both the seeds' id positions and the ids' owners.
    ensure_checkpoint_dir(spark)
    pairs = count_by(uin_pairs(spark, folder), ["subscriber", "uin"]) \
        .withColumnRenamed("uin", "ident").checkpoint()
    links = linked_owners(pairs, seeds(spark, folder))
    return (cases(spark, folder).join(links.withColumnRenamed("seed", "phone"), "phone")
            .select("case_id", "rank", "linked"))


def uin_owner_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per messaging id, its subscribers ranked by use."""
    pairs = count_by(uin_pairs(spark, folder), ["subscriber", "uin"])
    # No hub limit applies, so an id shared by very many subscribers must not
    # be ranked in one task: hot ids are split off and ranked across tasks.
    ranked = rank_groups(pairs, "uin", [("n", True), ("subscriber", False)])
    return ranked.select("uin", "rank", "subscriber", "n")


def seed_k_hop_reach(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Subscribers within ``k`` call hops of each seed, hubs removed."""
    merged = merge_edges(period_edges(spark, folder)).select("src", "dst")
    hub_keys = (merged.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > HUB_LIMIT).select("src"))
    graph = (merged.join(hub_keys, "src", "left_anti")
             .join(hub_keys.withColumnRenamed("src", "dst"), "dst", "left_anti"))
    return k_hop_reach(graph, seeds(spark, folder), k)


def contact_rank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Call-weighted PageRank of every subscriber in the merged contact graph."""
    merged = merge_edges(period_edges(spark, folder)).select("src", "dst", "weight")
    return weighted_pagerank(merged)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers grouped transitively by shared handsets or messaging ids.

    One pass over the traffic emits (subscriber, handset) and (subscriber, id)
    facts plus a presence fact per subscriber; the distinct facts are staged
    once and feed both the subscriber list and the link graph.  The graph is
    bipartite (subscriber - handset, subscriber - id), so no subscriber pairs
    are ever enumerated.  Subscriber nodes sort before all attribute nodes, so
    a component's smallest node is its smallest subscriber.
    """
    ensure_checkpoint_dir(spark)
    t = inputs.traffic(spark, folder, ["subscriber", "device_id", "host", "referer"])
    dev = F.when(F.col("device_id") != "", F.concat(F.lit("\u0002d"), F.upper("device_id")))
    uin = F.when(contains_any(F.col("host"), inputs.CHAT_MEDIA_HOSTS),
                 F.concat(F.lit("\u0002u"), uin_param("referer")))
    facts = (t.select(normalise_phone("subscriber").alias("sub"),
                      F.explode(F.array(F.lit("\u0001"), dev, uin)).alias("attr"))
             .filter(F.col("sub").isNotNull() & F.col("attr").isNotNull())
             .distinct().checkpoint())
    people = facts.filter(F.col("attr") == "\u0001").select(F.col("sub").alias("subscriber"))
    links = facts.filter(F.col("attr") != "\u0001") \
        .select(F.concat(F.lit("\u0001"), F.col("sub")).alias("u"), F.col("attr").alias("v"))
    labels = connected_components(links)
    sub_labels = (labels.filter(F.col("node").startswith("\u0001"))
                  .select(F.substring("node", 2, 1 << 20).alias("subscriber"),
                          F.substring("component", 2, 1 << 20).alias("cluster_id")))
    everyone = (people.join(sub_labels, "subscriber", "left")
                .withColumn("cluster_id", F.coalesce("cluster_id", "subscriber")))
    sizes = count_by(everyone, "cluster_id", "size")
    return everyone.join(sizes, "cluster_id").select("subscriber", "cluster_id", "size")
