"""Contact-graph operators over edge rows.

Edges are always rows ``(src, dst, weight[, periods])``; packed adjacency text
exists only at the edges of the system (see ``linkscope.sources.packed``).

Scale notes.  Call graphs have a few "dispatch" numbers that touch a large share
of all edges.  Every ranking here drops such hubs *before* its window, so window
groups are bounded by the hub limit; hub detection is a partial aggregate, and
removal is an anti join against the (small) hub set, which adaptive execution
broadcasts at runtime when its measured size allows, so hub edges are discarded
map-side instead of being shuffled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.relational import HOT_GROUP_ROWS, rank_groups, rank_within
from linkscope.operators.stored_edges import PART_EDGES, StoredEdges
from linkscope.session import ensure_checkpoint_dir


# ---------------------------------------------------------------- building edges

def contact_edges(calls: DataFrame, a: str = "a", b: str = "b", keys=("period",)) -> DataFrame:
    """Count each call in both directions: (keys..., src, dst, weight, periods=1).

    A self-call adds 2 to (a, a).  Partial aggregation combines repeated pairs
    before the shuffle.
    """
    keys = list(keys)
    both = F.explode(F.array(
        F.struct(F.col(a).alias("src"), F.col(b).alias("dst")),
        F.struct(F.col(b).alias("src"), F.col(a).alias("dst")),
    )).alias("e")
    return (calls.select(*keys, both)
            .select(*keys, "e.src", "e.dst")
            .groupBy(*keys, "src", "dst")
            .agg(F.count(F.lit(1)).alias("weight"))
            .withColumn("periods", F.lit(1).cast("long")))


def merge_edges(edges: DataFrame) -> DataFrame:
    """Sum weight and periods per (src, dst) across runs (64-bit sums).

    A NULL ``periods`` (three-field input) stays out of the periods sum.
    Merging is associative and commutative, so partial merges compose.
    """
    return (edges.groupBy("src", "dst")
            .agg(F.sum("weight").cast("long").alias("weight"),
                 F.sum("periods").cast("long").alias("periods")))


# ------------------------------------------------------------------ hubs, lists

def node_counts(edges: DataFrame, key: str = "src") -> DataFrame:
    """Per node: number of edges and total weight (partial aggregate)."""
    return edges.groupBy(key).agg(F.count(F.lit(1)).alias("contacts"),
                                  F.sum("weight").cast("long").alias("calls"))


def hubs(edges: DataFrame, limit: int, key: str = "src") -> DataFrame:
    """Nodes with more than ``limit`` edges: (node, contacts, calls)."""
    return (node_counts(edges, key).filter(F.col("contacts") > limit)
            .withColumnRenamed(key, "node"))


def drop_hubs(edges: DataFrame, limit: int | None, key: str = "src") -> DataFrame:
    """Drop every row of a key that has more than ``limit`` rows."""
    if limit is None:
        return edges
    hub_keys = hubs(edges, limit, key).select(F.col("node").alias(key))
    return edges.join(hub_keys, key, "left_anti")


def ranked_lists(edges: DataFrame, limit: int | None = 200, key: str = "src",
                 item: str = "dst", weight: str = "weight") -> DataFrame:
    """Each key's items ranked by weight descending, then item ascending.

    Keys with more than ``limit`` items are dropped entirely first, so every
    window group holds at most ``limit`` rows.  Without a limit, large groups are
    ranked across tasks.  Output: key, rank, item, weight.
    """
    kept = drop_hubs(edges.select(key, item, weight), limit, key)
    if limit is None:
        ranked = rank_groups(kept, key, [(weight, True), (item, False)])
    else:
        ranked = rank_within(kept, key, [F.col(weight).desc(), F.col(item).asc()])
    return ranked.select(key, "rank", item, weight)


def list_degrees(edges: DataFrame, limit: int | None = 200) -> DataFrame:
    """Length of each key's ranked list: (node, degree); hubs have no row."""
    counts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    if limit is not None:
        counts = counts.filter(F.col("degree") <= limit)
    return counts.select(F.col("src").alias("node"), "degree")


def invert_lists(lists: DataFrame, limit: int | None = 200) -> DataFrame:
    """Swap (src, dst) of ranked lists into (key, item) and rank again, dropping
    keys listed by more than ``limit`` lists.  Output: key, rank, item, weight."""
    swapped = lists.select(F.col("dst").alias("key"), F.col("src").alias("item"), "weight")
    return ranked_lists(swapped, limit, key="key", item="item")


# ------------------------------------------------------------- seeded expansion

def seed_neighbours(lists: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seeds' list entries: (seed, contact, weight).  ``seeds`` has a ``seed``
    column of distinct values."""
    return (lists.join(seeds.select(F.col("seed").alias("src")), "src", "left_semi")
            .select(F.col("src").alias("seed"), F.col("dst").alias("contact"), "weight"))


def neighbour_degrees(seed_contacts: DataFrame, degrees: DataFrame) -> DataFrame:
    """Give seed contacts their own degree; contacts without one drop out."""
    d = degrees.select(F.col("node").alias("contact"), "degree")
    return seed_contacts.join(d, "contact").select("seed", "contact", "degree")


def two_hop_paths(seed_contacts: DataFrame, inverse: DataFrame) -> DataFrame:
    """Every path seed -> via -> candidate where the candidate's list holds via.

    ``inverse`` is the inverted history lists (key = via, item = candidate,
    weight = via's weight in the candidate's list).  Both hops are bounded by the
    hub limits, so a seed has at most limit^2 paths.
    """
    inv = inverse.select(F.col("key").alias("via"), F.col("item").alias("candidate"), "weight")
    return (seed_contacts.select("seed", F.col("contact").alias("via"))
            .join(inv, "via")
            .select("seed", "via", "candidate", "weight"))


def shared_neighbour_scores(seed_contacts: DataFrame, candidates: DataFrame,
                            recent: DataFrame, weights: DataFrame,
                            min_overlap: int = 3) -> DataFrame:
    """Overlap and inverse-weight score per (seed, candidate).

    seed_contacts: (seed, contact, degree), the seed's history contacts N(s).
    candidates: (seed, candidate) pairs to score.  recent: ranked lists
    (src, dst) of the recent period.  weights: (degree, w).
    overlap counts the candidate's recent entries that are in N(s); score sums
    1/w[degree] over them, skipping degrees without a positive weight.
    The expansion starts from the bounded candidate set and the candidate's
    bounded recent list, never from a contact's unbounded in-lists.
    """
    cand_recent = (candidates.select("seed", "candidate")
                   .join(recent.select(F.col("src").alias("candidate"), F.col("dst").alias("contact")),
                         "candidate"))
    shared = cand_recent.join(seed_contacts.select("seed", "contact", "degree"), ["seed", "contact"])
    w = weights.filter(F.col("w") > 0).select("degree", (1.0 / F.col("w")).alias("inv_w"))
    scored = (shared.join(w, "degree", "left")
              .groupBy("seed", "candidate")
              .agg(F.count(F.lit(1)).alias("overlap"),
                   F.coalesce(F.sum("inv_w"), F.lit(0.0)).alias("score")))
    return (scored.filter((F.col("overlap") >= min_overlap) & (F.col("score") > 0))
            .withColumn("score", F.round("score", 6)))


def linked_owners(pairs: DataFrame, seeds: DataFrame, owners_per_id: int = 2,
                  hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Subscribers sharing a seed's identifiers.

    pairs: (subscriber, ident, n).  A seed's identifiers are numbered 1..k by n
    descending then ident; an identifier's owners are ordered the same way.  For
    each seed identifier the first of its top ``owners_per_id`` owners that is
    not the seed is linked; per (seed, linked) the largest position is kept, and
    links are numbered from 0 by that position descending, then linked.
    A seed may hold very many ids and links, so both are numbered by ``rank_groups``,
    which shares groups of more than ``hot_rows`` rows among tasks; an identifier's
    owners need only its top few, which a group limit keeps map-side.
    Output: seed, rank, linked, position.
    """
    seed_ids = rank_groups(
        pairs.join(seeds.select(F.col("seed").alias("subscriber")), "subscriber", "left_semi"),
        "subscriber", [("n", True), ("ident", False)], "position", hot_rows)
    owners = rank_within(pairs, "ident", [F.col("n").desc(), F.col("subscriber").asc()], "orank",
                         limit=owners_per_id)
    joined = (seed_ids.select(F.col("subscriber").alias("seed"), "ident", "position")
              .join(owners.select("ident", F.col("subscriber").alias("owner"), "orank"), "ident")
              .filter(F.col("owner") != F.col("seed")))
    first_other = joined.groupBy("seed", "position").agg(
        F.min_by("owner", "orank").alias("linked"))
    best = first_other.groupBy("seed", "linked").agg(F.max("position").alias("position"))
    ranked = rank_groups(best, "seed", [("position", True), ("linked", False)], hot_rows=hot_rows)
    return ranked.select("seed", (F.col("rank") - 1).alias("rank"), "linked", "position")


def k_hop_reach(edges: DataFrame, seeds: DataFrame, k: int = 3) -> DataFrame:
    """Nodes within 1..k hops of each seed with the shortest hop count.

    Level h is the set of (seed, node) reachable by a walk of exactly h edges;
    the shortest distance is the smallest level holding the pair.  Each level
    is de-duplicated before it expands, so work is bounded by reach size.  The
    graph and every level are checkpointed, since each is read more than once.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    adj = edges.select("src", "dst").checkpoint()
    level = seeds.select("seed", F.col("seed").alias("node")).distinct()
    found = None
    for h in range(1, k + 1):
        level = (level.join(adj, level["node"] == adj["src"])
                 .select("seed", F.col("dst").alias("node")).distinct()).checkpoint()
        tagged = level.withColumn("hops", F.lit(h))
        found = tagged if found is None else found.unionByName(tagged)
    return (found.filter(F.col("node") != F.col("seed"))
            .groupBy("seed", "node").agg(F.min("hops").alias("hops"))
            .select("seed", F.col("node").alias("subscriber"), "hops"))


# ------------------------------------------------------------ iterative graphs

def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 2e-8,
                      max_iter: int = 300, check_every: int = 3,
                      checkpoint_every: int = 1, part_edges: int = PART_EDGES) -> DataFrame:
    """Call-weighted PageRank: s = (1-d)/N + d * P^T s, P(u,v) = w(u,v)/W(u).

    Solves s = (1-d)/N + d P^T s with Chebyshev semi-iteration.  With symmetric edges
    the eigenvalues of d P^T are real and lie in [-d, d], so the iteration needs no
    inner products and converges at about 0.56 per step for d = 0.85, against 0.85
    for power iteration: roughly a third of the steps.  Each step is one join of the
    scores with the transition rows (``StoredEdges``: not moved, and hubs are split)
    and a single aggregation by node that also carries the node's state: its last two
    scores (Pregel-style).  Nodes are numbered first, so a step moves no names.  The
    state is checkpointed to shared storage every ``checkpoint_every`` steps, which cuts
    lineage and bounds recomputation after an executor loss.

    Stops when each score is within ``tol`` relative, however many nodes there are.
    With q(v) = W(v) / sum W, (I - d P^T)^-1 has no negative entry and turns
    (1-d)/N + (1-d) q into s + q.  So if no residual is above m times the former,
    no error is above m (s + q).  Output: node, score.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst", "weight").checkpoint()
    nodes = (edges.groupBy("src").agg(F.sum("weight").alias("_out"))
             .select(F.col("src").alias("name"), "_out", F.monotonically_increasing_id().alias("node")).checkpoint())
    # The transition rows never change: they are stored once, and each step
    # shuffles only the nodes' state and what they pass on.
    source = nodes.select(F.col("name").alias("src"), "_out", F.col("node").alias("_from"))
    target = nodes.select(F.col("name").alias("dst"), F.col("node").alias("_to"))
    trans = StoredEdges(edges.join(target, "dst").join(source, "src").select(
        F.col("_from").alias("src"), F.col("_to").alias("dst"), (F.col("weight") / F.col("_out")).alias("p")), "p", part_edges)
    n, total_w = nodes.agg(F.count(F.lit(1)), F.sum("_out")).first()
    if n == 0:
        trans.drop()
        return nodes.select(F.col("name").alias("node"), F.lit(0.0).alias("score"))
    b = (1.0 - damping) / n
    none = F.lit(None).cast("double")

    def received(state: DataFrame) -> DataFrame:
        """The state (node, x, before) with ``_pt``, the sum of p(u,v) * x(u) over the edges u -> v."""
        contrib = (trans.join(state.select(F.col("node").alias("src"), "x"))
                   .select(F.col("dst").alias("node"), none.alias("x"), none.alias("before"),
                           (F.col("p") * F.col("x")).alias("_pt")))
        own = state.select("node", "x", "before", F.lit(0.0).alias("_pt"))
        return own.unionByName(contrib).groupBy("node").agg(
            F.max("x").alias("x"), F.max("before").alias("before"), F.sum("_pt").alias("_pt"))

    # Warm start: with symmetric weights the random walk's stationary
    # distribution is W(v) / sum W, and (1-d)/N + d * W(v) / sum W is
    # the first-order blend of it with the teleport term.
    state = nodes.select("node", (F.lit(b) + damping * F.col("_out") / F.lit(float(total_w))).alias("x"),
                         F.lit(0.0).alias("before"))
    omega = 1.0
    for step in range(max_iter + 1):
        stored = step % checkpoint_every == 0
        checked = stored and step > 0 and step % check_every == 0
        power = F.lit(b) + damping * F.col("_pt")
        moved = F.col("before") + omega * (power - F.col("before"))
        residual = [F.abs(power - F.col("x")).alias("residual")] if checked else []
        state = received(state).select("node", moved.alias("x"), F.col("x").alias("before"), *residual)
        if stored:
            # The state is referenced twice per step, so without a checkpoint the plan
            # doubles and earlier steps are recomputed (measured slower than writing every step).
            state = state.checkpoint()
        if checked:
            share = F.col("_out") / F.lit(float(total_w))
            most, heaviest = state.join(nodes, "node").agg(
                F.max(F.col("residual") / (b + (1.0 - damping) * share)), F.max(share / F.col("before"))).first()
            if most * (1.0 + heaviest) < tol:
                break
        omega = 1.0 / (1.0 - damping ** 2 * omega / (4.0 if step else 2.0))
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
    trans.drop()
    # The residual is that of the scores before the last step.
    return state.join(nodes, "node").select(F.col("name").alias("node"), F.col("before").alias("score"))


def label_communities(edges: DataFrame, rounds: int = 10, part_edges: int = PART_EDGES) -> DataFrame:
    """Communities of a weighted graph by synchronous label propagation: (node, label).

    Every node starts with itself as its label.  In a round, each neighbour votes for its
    own label with the weight of the shared edge, and the node for its own label with that
    of its heaviest edge; the label with most votes wins, the smallest one in a tie.
    Without the node's own vote, two halves of a star would swap labels for ever.

    ``edges`` holds each edge in both directions; edges from a node to itself don't count.
    Votes are summed per node and label before they meet, so a hub's are spread over tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter(F.col("src") != F.col("dst")).select("src", "dst", "weight").checkpoint()
    own = edges.groupBy("src").agg(F.max("weight").alias("weight")).select("src", F.col("src").alias("dst"), "weight")
    voters = StoredEdges(edges.unionByName(own), "weight", part_edges)
    labels = own.select(F.col("src").alias("node"), F.col("src").alias("label")).checkpoint()
    for _ in range(rounds):
        votes = (voters.join(labels.select(F.col("node").alias("src"), "label"))
                 .groupBy(F.col("dst").alias("node"), "label").agg(F.sum("weight").alias("votes")))
        first = F.min(F.struct((-F.col("votes")).alias("votes"), "label")).alias("first")
        labels = votes.groupBy("node").agg(first).select("node", "first.label").checkpoint()
    voters.drop()
    return labels


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its
    connected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
    few partial aggregates and joins, rounds are logarithmic in the component
    size, and no step emits all pairs of a group.  Edges are checkpointed each
    round.  Input: (u, v); output: (node, component).  Isolated nodes must be
    added by the caller.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)

    def norm(df: DataFrame, a: str, b: str) -> DataFrame:
        return (df.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
                .filter(F.col("u") != F.col("v")).distinct())

    def large_star(e: DataFrame) -> DataFrame:
        both = e.select(F.col("u").alias("n"), F.col("v").alias("nb")).unionByName(
            e.select(F.col("v").alias("n"), F.col("u").alias("nb")))
        low = both.groupBy("n").agg(F.min("nb").alias("mn")) \
            .select("n", F.least("n", "mn").alias("m"))
        out = both.filter(F.col("nb") > F.col("n")).join(low, "n") \
            .select(F.col("nb").alias("a"), F.col("m").alias("b"))
        return norm(out, "a", "b")

    def small_star(e: DataFrame) -> DataFrame:
        low = e.groupBy("v").agg(F.min("u").alias("m"))
        out = e.join(low, "v").select(F.col("u").alias("a"), F.col("m").alias("b")).unionByName(
            low.select(F.col("v").alias("a"), F.col("m").alias("b")))
        return norm(out, "a", "b")

    def fingerprint(e: DataFrame):
        row = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return tuple(row)

    e = norm(edges, edges.columns[0], edges.columns[1]).checkpoint()
    last = fingerprint(e)
    for _ in range(max_rounds):
        e = small_star(large_star(e)).checkpoint()
        now = fingerprint(e)
        if now == last:
            break
        last = now
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    leaves = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return roots.unionByName(leaves)


# ---------------------------------------------------------------- embedded ties

def shared_contacts(edges: DataFrame) -> DataFrame:
    """Per tie, how many nodes are contacts of both its ends:
    (src, dst, weight, src_contacts, dst_contacts, shared), with src < dst.

    edges: (src, dst, weight), both directions present; self-edges are ignored.  Every
    tie is directed from the end with fewer contacts to the one with more.  A node
    then points to at most sqrt(2 * ties) others, however many contacts it has, and
    each triangle is found once, where the lists of a directed tie's ends meet.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter(F.col("src") != F.col("dst")).select("src", "dst", "weight").checkpoint()
    contacts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    ties = (edges.filter(F.col("src") < F.col("dst"))
            .join(contacts.withColumnRenamed("n", "src_contacts"), "src")
            .join(contacts.select(F.col("src").alias("dst"), F.col("n").alias("dst_contacts")), "dst")
            .select("src", "dst", "weight", "src_contacts", "dst_contacts").checkpoint())
    up = F.col("src_contacts") <= F.col("dst_contacts")
    directed = ties.select(F.when(up, F.col("src")).otherwise(F.col("dst")).alias("low"),
                           F.when(up, F.col("dst")).otherwise(F.col("src")).alias("high"))
    lists = directed.groupBy("low").agg(F.collect_list("high").alias("highs"))
    # An end with one tie upwards closes no triangle as the lowest corner.
    meeting = (directed.join(lists.filter(F.size("highs") > 1), "low")
               .join(lists.select(F.col("low").alias("high"), F.col("highs").alias("others")), "high")
               .select("low", "high", F.array_intersect("highs", "others").alias("third")).filter(F.size("third") > 0))
    sides = meeting.select(F.explode(F.concat(
        F.array(F.struct(F.col("low").alias("a"), F.col("high").alias("b"), F.size("third").alias("n"))),
        F.transform("third", lambda x: F.struct(F.col("low").alias("a"), x.alias("b"), F.lit(1).alias("n"))),
        F.transform("third", lambda x: F.struct(F.col("high").alias("a"), x.alias("b"), F.lit(1).alias("n"))))).alias("s"))
    shared = (sides.groupBy(F.least("s.a", "s.b").alias("src"), F.greatest("s.a", "s.b").alias("dst"))
              .agg(F.sum("s.n").alias("shared")))
    return ties.join(shared, ["src", "dst"], "left").withColumn("shared", F.coalesce("shared", F.lit(0)).cast("long"))
