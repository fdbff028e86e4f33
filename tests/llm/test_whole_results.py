"""Leaks, secrets and the pipeline against plain versions; columns whose names the operators might use."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from linkscope.llm import decontamination, mixing, near_duplicates, personal_data, secrets, sharding
from tests.llm.test_corpus import WORD, prose


def runs(text):
    words = WORD.findall((text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best_window(text, item):
    """Highest similarity of any window of the item's length."""
    own, item = runs(text), Counter(runs(item))
    n = sum(item.values())
    windows = [Counter(own[i : i + n]) for i in range(len(own))] if n else []
    return max((sum((w & item).values()) / sum((w | item).values()) for w in windows), default=0)


def test_leaks_equal_brute_force(spark):
    rng, items, rows = random.Random(6), [], []
    stock = prose(999, 8)  # a phrase that many items and documents share
    for i in range(25):
        listed = f"{prose(2000 + i, rng.randint(20, 90))} {stock}".split()
        items.append((i, " ".join(listed)))
        half = len(listed) // 2
        edited = [w for w in listed if rng.random() > 0.01]
        for _ in range(rng.randint(0, 2)):
            edited.insert(rng.randrange(len(edited)), "inserted")
        for text in (listed, listed[half:] + listed[:half], edited, listed[: int(len(listed) * 0.9)], listed[:half]):
            rows.append((len(rows), f"{prose(len(rows), rng.randint(0, 60))} {' '.join(text)}"))
            rows.append((len(rows), f"{' '.join(text)} {stock.upper()} {prose(len(rows), 30)}"))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(d, i): similarity for d, text in rows for i, item in items if (similarity := best_window(text, item)) >= 0.8}
    assert len(want) > 150 and {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(want)


def plain_secrets(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_strong_secrets_equal_the_plain_patterns(spark):
    # Made-up credentials in random order.
    rng = random.Random(2)
    parts = ["token", "=", ": ", '"', "abc", "-_/x", "AKIA", "A1B2C3D4", "0af19c", "0123456789abcdef", " ", "\n", "é\U0001F600", "Api_Key", "passwd"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [" ".join(f"token=abcdefg{i}" for i in range(20_000)), "", None]
    found = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: [(s.start, s.rank, s.end) for s in r.strong] for r in found.select("doc_id", "strong").collect()}
    assert got == {i: plain_secrets(text or "") for i, text in enumerate(texts)}


def test_addresses_with_thousands_of_zeros():
    assert personal_data.exact_spans("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]
    assert personal_data.exact_spans("7" * 5000 + ".1.1.1") == []


NAMES = ("_id", "_hash", "_part", "_row", "_text", "id", "hash", "row", "given", "n", "key", "place", "runs")


def test_given_columns_keep_their_values(spark):
    rows = [(i, prose(i % 9, 40), "s", *[f"{name} {i}" for name in NAMES]) for i in range(20)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'{n} string' for n in NAMES)}")
    bench = spark.createDataFrame([(1, prose(3, 40))], "item_id long, text string")
    results = {
        "distinct": near_duplicates.drop_near_duplicates(table), "clean": decontamination.drop_leaks(table, bench),
        "mixed": mixing.mix_sources(table, mixing.word_count(table["text"])), "sharded": sharding.shard_rows(table)}
    counts = {"distinct": 9, "clean": 18, "mixed": 20, "sharded": 20}
    for name, result in results.items():
        found = result.select(*table.columns).collect()
        assert len(found) == counts[name] and {tuple(r) for r in found} <= set(rows), name


def test_a_small_source_comes_near_its_target(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([5, 50, 200, 900]), f"s{i % 12}") for i in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), mixing.word_count(mixing.F.col("text")))
    taken, target = Counter(), {}
    for r in mixed.collect():
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) < 0.1 * target[s] for s in target)


def test_pipeline_stages_on_odd_and_on_empty_tables(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    result = corpus_pipeline.run(spark, odd).select("doc_id", "shard", "slot").collect()
    assert 0.3 * len(ids) < len({r.doc_id for r in result}) and {r.doc_id for r in result} <= ids
    assert len({(r.shard, r.slot) for r in result}) == len(result)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
