"""Calling communities, split hubs, and tables that are published together."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkscope.operators.graph import label_communities, weighted_pagerank
from linkscope.plans import contacts
from linkscope.sources.versioned import TableRelease


@pytest.fixture(scope="module")
def edges():
    """A hub, dense groups with few links between them, a lone pair, and a number that only calls itself."""
    rng, weight = random.Random(8), {}
    for i in range(60):
        weight["hub", f"n{i:02}"] = 1
        for j in range(i + 1, 60):
            if rng.random() < (0.5 if i // 12 == j // 12 else 0.01):
                weight[f"n{i:02}", f"n{j:02}"] = rng.randint(1, 9)
    weight |= {("x", "y"): 3}
    return [(a, b, w) for a, b, w in [(a, b, w) for (a, b), w in weight.items()] + [(b, a, w) for (a, b), w in weight.items()]] + [("z", "z", 4)]


def plain_labels(edges, rounds):
    edges = [e for e in edges if e[0] != e[1]]
    label, own = {a: a for a, _, _ in edges}, {}
    for a, _, w in edges:
        own[a] = max(own.get(a, 0), w)
    for _ in range(rounds):
        votes = {a: Counter({label[a]: own[a]}) for a in label}
        for a, b, w in edges:
            votes[b][label[a]] += w
        label = {a: min(v, key=lambda x: (-v[x], x)) for a, v in votes.items()}
    return label


@pytest.mark.parametrize("part_edges", [7, 1_000_000])
def test_communities_equal_brute_force(spark, edges, part_edges):
    table = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.label for r in label_communities(table, 10, part_edges).collect()}
    assert got == plain_labels(edges, 10) and 2 < len(set(got.values())) < 30
    scaled = label_communities(table.withColumn("weight", F.col("weight") * 1000), 10, part_edges)
    assert {r.node: r.label for r in scaled.collect()} == got


def test_split_hubs_keep_their_rank(spark, edges):
    table = spark.createDataFrame(edges, "src string, dst string, weight long")
    whole, split = ({r.node: r.score for r in weighted_pagerank(table, part_edges=n).collect()} for n in (1_000_000, 7))
    assert split == pytest.approx(whole, rel=1e-9) and max(whole, key=whole.get) != "x"
    assert not [t for t in spark.catalog.listTables() if "edges" in t.name]


def test_a_failed_release_leaves_the_previous_one(spark, sf0001, tmp_path, monkeypatch):
    release = contacts.publish_contact_graph(spark, sf0001, str(tmp_path))
    before = {name: release.table(name).count() for name in contacts.RELEASE_TABLES}
    monkeypatch.setattr(contacts, "invert_lists", lambda *_: 1 / 0)  # the fourth table
    with pytest.raises(ZeroDivisionError):
        contacts.publish_contact_graph(spark, sf0001, str(tmp_path), hub_limit=3)
    reader = TableRelease(spark, str(tmp_path))
    assert reader.current_version() == 1
    assert {name: reader.table(name).count() for name in contacts.RELEASE_TABLES} == before
    monkeypatch.undo()
    contacts.publish_contact_graph(spark, sf0001, str(tmp_path), hub_limit=3)
    assert reader.current_version() == 2 and reader.table("lists").count() < before["lists"] == reader.table("lists", 1).count()
