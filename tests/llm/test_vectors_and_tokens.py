"""Similar vectors, hard negatives and token alignment against plain versions."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.llm import hard_negatives, similar_vectors, token_alignment

SCHEMA = "vec_id long, embedding array<float>, label int, node string, chunk int"


def components(ids, linked):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    for i, j in linked:
        low, high = sorted((root[i], root[j]))
        root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.fixture(scope="module")
def vectors():
    """Groups of near copies, exact copies, and rows that link with nothing."""
    rng, rows = np.random.default_rng(3), []
    for group in range(60):
        base = rng.standard_normal(24)
        for _ in range(rng.choice([1, 2, 9])):
            rows.append((base + 0.15 * rng.standard_normal(24) * rng.random()).astype(np.float32).tolist())
    rows += [rows[0], [2 * x for x in rows[1]], None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0], [], [3e38] * 24]
    return [(i, v, i % 3 if i % 11 else None, "clash", 1) for i, v in enumerate(rows)]


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def test_links_equal_brute_force(spark, vectors):
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.link_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()}
    kept = {i: np.array(v, float) / np.linalg.norm(v) for i, v, *_ in vectors if usable(v) and any(v)}
    linked = [(i, j) for i, a in kept.items() for j, b in kept.items() if i != j and len(a) == len(b) and a @ b >= 0.95]
    counts, root = Counter(i for i, _ in linked), components([r[0] for r in vectors], linked)
    assert len(linked) > 500 and got == {i: (counts[i], root[i]) for i, *_ in vectors}


def test_a_bucket_cut_into_chunks_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "CELL", 7)
    rng = np.random.default_rng(1)
    rows = [(i, (np.ones(16) + 0.05 * rng.standard_normal(16)).tolist()) for i in range(60)]
    found = similar_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(59, 0)}


def test_repeated_rows_and_null_ids_are_copies(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.1]), (None, [0.0, 1.0]), (7, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(str, map(tuple, similar_vectors.link_vectors(table).collect())))
    assert found == sorted(map(str, [(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 0, None), (7, 0, 7)]))
    assert similar_vectors.link_vectors(table.limit(0)).count() == 0


def test_few_pairs_at_the_threshold_are_missed():
    rng, angle = np.random.default_rng(5), np.arccos(0.95)
    a, b = np.linalg.qr(rng.standard_normal((4000, 64, 2)))[0].transpose(2, 0, 1)
    near = np.cos(angle) * a + np.sin(angle) * b
    differ = similar_vectors.signs(a) ^ similar_vectors.signs(near)
    for bits in (5, 12):
        tables = similar_vectors.masks(bits, similar_vectors.tables_for(bits, 0.95))
        met = ((differ[:, None] & tables) == 0).all(axis=2).any(axis=1)
        assert met.mean() > 0.99
    assert (np.bitwise_count(differ).sum(axis=1, dtype=int) <= similar_vectors.apart_limit(0.95)).all()


def plain_negatives(rows, step):
    known = {i: (np.floor(np.array(v, float) * 256).clip(-2**24, 2**24).astype(int), label)
             for i, v, label, *_ in rows if usable(v) and label is not None}
    for a in known:
        if a % step:
            continue
        others = sorted((-int(known[a][0] @ v), i, label) for i, (v, label) in known.items() if i != a and len(v) == len(known[a][0]))
        for p, positive, _ in [x for x in others if x[2] == known[a][1]][:5]:
            fits = [x for x in others if x[2] != known[a][1] and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
            yield from ((a, positive, rank + 1, i, -p, -n) for rank, (n, i, _) in enumerate(fits))


def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 50)  # several cells
    table = spark.createDataFrame([*vectors, vectors[4], (None, [1.0] * 24, 1, "", 0)], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 4 == 0).collect()
    want = sorted(plain_negatives(vectors, 4))
    assert len(want) > 500 and sorted(map(tuple, found)) == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_and_skip_most_rows_of_smooth_vectors():
    # Vectors that change slowly from one component to the next.
    rng = np.random.default_rng(2)
    smooth = np.floor(np.repeat(rng.standard_normal((600, 8)), 8, axis=1) * 256 + rng.integers(0, 9, (600, 64)))
    means, spreads = hard_negatives.summarise(smooth)
    score = smooth @ smooth.T
    for segments in (4, 16):
        m, d = hard_negatives.merged(means, spreads, segments)
        assert (np.abs(score - m @ m.T) <= d @ d.T + 1e-3).all()
    side = object.__new__(hard_negatives.Side)
    side.levels = [hard_negatives.merged(means, spreads, 4), (means, spreads)]
    low = np.sort(score, axis=1)[:, -5]
    _, left = hard_negatives.may_matter(side, np.array([0]), side, np.arange(600), low, np.full(600, np.inf))
    assert set(np.flatnonzero(score[0] >= low[0])) <= set(left) and len(left) < 60


@pytest.fixture(scope="module")
def texts():
    made = ["plain words, and more words", " two  spaces \n\n and\ttabs ", "<|endoftext|> <s> x</s>", "naïve café 語り 🙂🙂", "▁ odd", None, "",
            " ", "a", "don't 12345 ---- 'tis", "x" * 5000, "words and words " * 2000, "plain words, and more words", "\x00 nul\x00"]
    return [(i, t, "clash") for i, t in enumerate(made)] + [(3, made[3], "again"), (None, "no id", None)]


def plain_alignment(rows, folder):
    """Whole texts, by the first tokenizer's own library, and links by comparing every pair in a group."""
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL))
    whole.encode_special_tokens = True
    left, right = token_alignment.tokenizers_in(folder)
    links, figures = [], []
    for _, text, _ in rows:
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode([text])[0] if text else []
        spans = []
        for ids, side in ((a, left), (b, right)):
            ends = np.cumsum([len(side.bytes[i]) for i in ids], dtype=int).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        if text and any(b"".join(s.bytes[i] for i in ids) != f" {text}".encode() for ids, s in ((a, left), (b, right))):
            a, b, spans = [], [], [[], []]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        listed = [[[s for s in side if first <= s[0] < last] for side in spans] for first, last in zip([0, *cuts], cuts)]
        links.append([(x[2], y[2]) for own, other in listed for x in own for y in other if x[0] < y[1] and y[0] < x[1]])
        line = ";".join("|".join(",".join(str(s[2]) for s in side) for side in group) for group in listed)
        figures.append((len(a), len(b), len(cuts), len(links[-1]), hashlib.sha256(line.encode()).hexdigest() if line else ""))
    counts = Counter(x for own in links for x in own)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(i, *f, sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own))
            for (i, _, _), f, own in zip(rows, figures, links, strict=True)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_alignment_equals_plain_version(spark, texts):
    found, counts = token_alignment.align_tokenizers(spark.createDataFrame(texts, "doc_id long, text string, pairs string"))
    want = plain_alignment(texts, os.environ["TOKENIZER_DIR"])
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert counts.agg(F.sum("n")).first()[0] == sum(w[4] for w in want)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(empty)[0].count() == 0
