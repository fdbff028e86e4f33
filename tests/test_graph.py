"""Contact-graph operators: a hand-traced golden graph, laws, and brute-force
checks of the iterative algorithms."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.operators.graph import (connected_components, contact_edges, drop_hubs,
                                       invert_lists, k_hop_reach, linked_owners, list_degrees,
                                       merge_edges, neighbour_degrees, ranked_lists,
                                       seed_neighbours, shared_neighbour_scores, two_hop_paths,
                                       weighted_pagerank)
from linkscope.operators.relational import first_n_distinct, with_group_count
from linkscope.plans.cases import result_lines

# Made-up phone numbers for the test.
NUM = {k: f"133000000{i:02d}" for i, k in enumerate("ABCDSTUV", start=1)}
CALLS = ["SA"] * 3 + ["SB"] * 2 + ["SC", "SD", "TA", "TB", "TC", "UA", "UB", "UC", "UD", "VA", "VB"]


@pytest.fixture(scope="module")
def graph(spark):
    calls = spark.createDataFrame([(NUM[c[0]], NUM[c[1]], 1) for c in CALLS], "a string, b string, period int")
    merged = merge_edges(contact_edges(calls))
    return calls, merged


def test_ranked_list_and_hub_limit(spark, graph):
    _, merged = graph
    lists = ranked_lists(merged, 200)
    s = [(r.rank, r.dst, r.weight) for r in lists.filter(F.col("src") == NUM["S"]).orderBy("rank").collect()]
    assert s == [(1, NUM["A"], 3), (2, NUM["B"], 2), (3, NUM["C"], 1), (4, NUM["D"], 1)]
    assert ranked_lists(merged, 3).filter(F.col("src") == NUM["S"]).count() == 0


def test_degrees(spark, graph):
    _, merged = graph
    got = {r.node: r.degree for r in list_degrees(merged, 200).collect()}
    want = dict(A=4, B=4, C=3, D=2, S=4, T=3, U=4, V=2)
    assert got == {NUM[k]: v for k, v in want.items()}


def test_two_hop_and_similarity(spark, graph):
    _, merged = graph
    lists = ranked_lists(merged, 200)
    seeds = spark.createDataFrame([(NUM["S"],)], "seed string")
    contacts = seed_neighbours(lists, seeds)
    paths = two_hop_paths(contacts, invert_lists(lists, 200))
    assert paths.count() == 13
    assert {r.candidate for r in paths.collect()} == {NUM[k] for k in "STUV"}
    with_deg = neighbour_degrees(contacts, list_degrees(merged, 200))
    cands = paths.filter("candidate != seed").select("seed", "candidate").distinct()
    weights = spark.createDataFrame([(0, 1.0), (1, 1.0), (2, 2.0), (3, 4.0)], "degree int, w double")
    scores = shared_neighbour_scores(with_deg, cands, lists, weights)
    got = sorted((r.candidate, r.overlap, r.score) for r in scores.collect())
    assert got == [(NUM["T"], 3, 0.25), (NUM["U"], 4, 0.75)]


def test_self_call_and_merge(spark):
    calls = spark.createDataFrame([("A", "A", 1)], "a string, b string, period int")
    assert [tuple(r) for r in contact_edges(calls).collect()] == [(1, "A", "A", 2, 1)]
    e = spark.createDataFrame([("A", "B", 3, 1), ("A", "B", 2, 1), ("A", "C", 1, None)],
                              "src string, dst string, weight long, periods long")
    assert sorted(tuple(r) for r in merge_edges(e).collect()) == [("A", "B", 5, 2), ("A", "C", 1, None)]


def test_edges_are_symmetric_and_merge_is_associative(spark):
    rnd = random.Random(7)
    rows = [(f"n{rnd.randrange(12)}", f"n{rnd.randrange(12)}", rnd.randrange(1, 4)) for _ in range(300)]
    calls = spark.createDataFrame(rows, "a string, b string, period int")
    per = contact_edges(calls)
    e = {(r.period, r.src, r.dst): r.weight for r in per.collect()}
    assert all(e[(p, d, s)] == w for (p, s, d), w in e.items())
    whole = {(r.src, r.dst): (r.weight, r.periods) for r in merge_edges(per).collect()}
    part = merge_edges(per.filter("period < 3")).unionByName(merge_edges(per.filter("period = 3")))
    assert {(r.src, r.dst): (r.weight, r.periods) for r in merge_edges(part).collect()} == whole


def test_invert_twice_is_identity(spark):
    rnd = random.Random(3)
    rows = {(f"s{rnd.randrange(20)}", f"d{rnd.randrange(20)}"): rnd.randrange(1, 9) for _ in range(120)}
    edges = spark.createDataFrame([(s, d, w) for (s, d), w in rows.items()], "src string, dst string, weight long")
    lists = ranked_lists(edges, None)
    back = invert_lists(invert_lists(lists, None).select(
        F.col("key").alias("src"), "rank", F.col("item").alias("dst"), "weight"), None)
    got = {(r.key, r.item): r.weight for r in back.collect()}
    assert got == rows


def test_drop_hubs_counts_rows(spark):
    e = spark.createDataFrame([("h", str(i), 1) for i in range(5)] + [("x", "1", 1)],
                              "src string, dst string, weight long")
    assert {r.src for r in drop_hubs(e, 4).collect()} == {"x"}


def test_linked_owners_golden(spark):
    pairs = spark.createDataFrame(
        [("S", "i1", 3), ("T", "i1", 1), ("U", "i2", 5), ("S", "i2", 2), ("S", "i3", 1)],
        "subscriber string, ident string, n long")
    seeds = spark.createDataFrame([("S",)], "seed string")
    got = sorted((r.rank, r.linked) for r in linked_owners(pairs, seeds).collect())
    assert got == [(0, "U"), (1, "T")]


def test_group_count_and_first_n(spark):
    df = spark.createDataFrame([("h1", 1), ("h1", 2), ("h2", 3), ("h2", 4)], "host string, id int")
    assert sorted(r.n for r in with_group_count(df, "host").collect()) == [2, 2, 2, 2]
    vals = spark.createDataFrame([("g1", v, i) for i, v in enumerate("abacdef")], "case_id string, phone string, t int")
    five = first_n_distinct(vals, "case_id", "phone", ["t"], 5, "ordinal")
    empty = spark.createDataFrame([], "case_id string, rank int, linked string")
    similar = spark.createDataFrame([], "case_id string, rank int, candidate string")
    lines = sorted(r.line for r in result_lines(five, empty, similar).collect())
    assert lines == ["g1101\ta", "g1102\tb", "g1103\tc", "g1104\td", "g1105\te"]


def _bfs(adj, seed, k):
    dist, frontier = {seed: 0}, [seed]
    for h in range(1, k + 1):
        nxt = []
        for u in frontier:
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = h
                    nxt.append(v)
        frontier = nxt
    return {v: d for v, d in dist.items() if v != seed}


def test_k_hop_reach_matches_bfs(spark):
    rnd = random.Random(11)
    und = {(f"v{rnd.randrange(40)}", f"v{rnd.randrange(40)}") for _ in range(70)}
    und = {(a, b) for a, b in und if a != b}
    sym = und | {(b, a) for a, b in und}
    edges = spark.createDataFrame(sorted(sym), "src string, dst string")
    seeds = spark.createDataFrame([("v1",), ("v2",), ("nobody",)], "seed string")
    got = {(r.seed, r.subscriber): r.hops for r in k_hop_reach(edges, seeds, 3).collect()}
    adj = {}
    for a, b in sym:
        adj.setdefault(a, []).append(b)
    want = {(s, v): d for s in ["v1", "v2", "nobody"] for v, d in _bfs(adj, s, 3).items()}
    assert got == want


def test_pagerank_matches_linear_solve(spark):
    rnd = random.Random(5)
    w = {}
    for _ in range(60):
        a, b = rnd.randrange(15), rnd.randrange(15)
        if a != b:
            w[(a, b)] = w[(b, a)] = w.get((a, b), 0) + rnd.randrange(1, 5)
    nodes = sorted({a for a, _ in w})
    edges = spark.createDataFrame([(f"n{a:02d}", f"n{b:02d}", x) for (a, b), x in w.items()],
                                  "src string, dst string, weight long")
    got = {r.node: r.score for r in weighted_pagerank(edges).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {a: sum(x for (s, _), x in w.items() if s == a) for a in nodes}
    m = np.zeros((n, n))
    for (a, b), x in w.items():
        m[idx[b], idx[a]] += x / out[a]
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    for a in nodes:
        assert math.isclose(got[f"n{a:02d}"], exact[idx[a]], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)


def test_pagerank_stops_once_every_score_is_exact_enough(spark):
    n = 200
    pairs = [(i, i % (n - 1) + 1) for i in range(1, n)] + [(0, i) for i in range(1, n, 2)]
    edges = spark.createDataFrame([(f"n{a}", f"n{b}", 1) for p in pairs for a, b in (p, p[::-1])],
                                  "src string, dst string, weight long")
    got = {r.node: r.score for r in weighted_pagerank(edges, max_iter=29).collect()}
    w = np.zeros((n, n))
    for a, b in pairs:
        w[a, b] = w[b, a] = 1
    exact = np.linalg.solve(np.eye(n) - 0.85 * (w / w.sum(axis=1)[:, None]).T, np.full(n, 0.15 / n))
    assert len(got) == n and all(math.isclose(got[f"n{i}"], exact[i], rel_tol=2e-8) for i in range(n))


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(9)
    pairs = [(f"s{rnd.randrange(60):02d}", f"d{rnd.randrange(30):02d}") for _ in range(50)]
    pairs += [(f"s{i:02d}", f"s{i + 1:02d}") for i in range(40, 55)]  # a long chain
    edges = spark.createDataFrame(pairs, "u string, v string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {x: find(x) for p in pairs for x in p}
    assert got == want


def test_rank_unbounded_matches_row_number(spark):
    from pyspark.sql import Window
    from linkscope.operators.relational import rank_unbounded
    rnd = random.Random(2)
    # one hot key holding most rows, plus many small keys
    rows = [("hot", rnd.randrange(50), f"s{i:05d}") for i in range(3000)]
    rows += [(f"k{rnd.randrange(200)}", rnd.randrange(5), f"t{i:05d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "uin string, n long, subscriber string")
    got = {(r.uin, r.subscriber): r.rank for r in
           rank_unbounded(df, "uin", [("n", True), ("subscriber", False)], partitions=7).collect()}
    w = Window.partitionBy("uin").orderBy(F.col("n").desc(), F.col("subscriber"))
    want = {(r.uin, r.subscriber): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_rank_groups_splits_hot_groups(spark):
    from pyspark.sql import Window
    from linkscope.operators.relational import rank_groups
    rnd = random.Random(4)
    rows = [("hot", rnd.randrange(30), f"s{i:05d}") for i in range(1500)]
    rows += [(f"k{rnd.randrange(100)}", rnd.randrange(5), f"t{i:05d}") for i in range(800)]
    df = spark.createDataFrame(rows, "uin string, n long, subscriber string")
    w = Window.partitionBy("uin").orderBy(F.col("n").desc(), F.col("subscriber"))
    want = {(r.uin, r.subscriber): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    for threshold in (100, 10_000):  # with and without a hot group
        got = {(r.uin, r.subscriber): r.rank for r in
               rank_groups(df, "uin", [("n", True), ("subscriber", False)], hot_rows=threshold).collect()}
        assert got == want
