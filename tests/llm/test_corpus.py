"""Corpus operators against plain versions, on small made-up rows and odd ones."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.llm import (
    chat, decontamination, language, mixing, near_duplicates, personal_data, quality, secrets, sharding, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, _x int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("amber birch cedar delta ember fjord grove heath inlet jetty knoll lagoon".split())
                    + rng.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long_text = prose(9, 30_000)
    texts = [prose(1, 60), prose(1, 60), prose(1, 58) + " new end", prose(2, 60), None, "", " \n\t", "one", long_text,
             prose(3, 30) + "\n" + prose(3, 30), "## " * 40]
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", 0, "clash", 1) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "null id " + prose(4, 30), None, "s1", 0, None, 2)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_chats_round_trip(spark):
    turns = [(1, 0, "us\\er\n", "x<\\|<|im_end|>\n"), (1, 1, "us\\er\n", "<|im_sep|>"), (1, 2, "assistant", "<|im_start|>a"),
             (1, 3, "assistant", None), (1, 4, None, "")]
    made = chat.format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    row = made.select(chat.parse_chats(F.col("formatted")).alias("t"), chat.learned_text(F.col("pieces")).alias("l"), "formatted").first()
    assert [tuple(t) for t in row.t] == [(r or "", t or "") for _, _, r, t in turns]
    assert row.l == "<|im_start|>a"
    assert row.formatted.count("<|im_start|>") == 3  # neighbouring turns of one role share a message


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_and_its_inverse(n):
    numbers = np.arange(n)
    moved = sharding.permute(numbers, n, 7)
    assert sorted(moved) == list(numbers)
    assert (sharding.permute(moved, n, 7, inverse=True) == numbers).all()


def test_shards_are_even_gapless_and_repeatable(docs, empty):
    placed = sharding.shard_rows(docs, shards=4)
    rows = placed.select("doc_id", "shard", "slot").collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, sharding.shard_rows(docs.repartition(5), shards=4).select("doc_id", "shard", "slot").collect()))
    assert sharding.shard_rows(empty).count() == 0


def test_mix_comes_near_its_targets(spark, empty):
    rows = [(i, prose(i, 5 + i % 40), ["a", "b", "c", None][i % 4 if i % 5 else 0]) for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, mixing.word_count(F.col("text"))).collect()
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    # Weights 5, 2, 1, 5 for a, b, c and null; what a source can't give is dealt again.
    weights, limits, open_ = {"a": 5, "b": 2, "c": 1, None: 5}, {s: 3 * n for s, n in sizes.items()}, set(sizes)
    want, total = {}, sum(sizes.values())
    while open_:
        left = total - sum(want.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > limits[s]}
        want |= {s: limits[s] for s in full} or share
        open_ = open_ - full if full else set()
    assert all(abs(target[s] - want[s]) < 1e-6 * total for s in sizes)
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in sizes) and max(r.copies for r in mixed) <= 3
    assert mixing.mix_sources(empty, mixing.word_count(F.col("text"))).count() == 0


def shingles(text, k):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_brute_force(spark, empty):
    rng, rows = random.Random(5), []
    for group in range(30):
        base = prose(group, 80).split()
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(80)] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "two words"), (903, "Two  WORDS"), (904, None)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()}
    sets, root = [(i, shingles(t, 3)) for i, t in rows], {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if j < i and a and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert got == root
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_dropping_near_duplicates_shuffles_the_texts_once(spark):
    text = prose(6, 80)
    rows = [(2, text), (1, text), (1, text), (None, "no id " + prose(7, 40)), (3, None), (4, ""), (3, None)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4], rows[5]], key=str)
    finally:
        spark.conf.unset(threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan.split("SortMergeJoin")[0]


def test_large_buckets_are_compared_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 3)
    base = prose(1, 100).split()
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(0, 100, 5)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in groups.collect()} == {0}


def test_leaks_are_found_and_clean_documents_left(spark, docs, empty):
    item = prose(77, 80)
    edited = item.split()
    edited[20:20] = ["inserted"]
    rows = [(1, prose(5, 50) + " " + item + " " + prose(6, 50)), (2, prose(7, 30) + " " + " ".join(edited)), (3, prose(8, 90)),
            (4, " ".join(item.split()[:20])), (5, None)]
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} >= {(1, 7, 50)} and {r.doc_id for r in found} == {1, 2}
    assert decontamination.drop_leaks(docs, bench).count() == docs.count()
    assert decontamination.drop_leaks(empty, bench).count() == 0


def test_every_leak_over_the_threshold_is_found(spark):
    items, rows = [], []
    for i in range(40):
        listed = prose(500 + i, 80).split()
        items.append((i, " ".join(listed)))
        listed[10:70:12] = ["changed"] * 5  # leaves 51 of 76 runs, a similarity of 51 / 101
        rows.append((i, " ".join(listed)))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"), 0.5).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(40)}


def test_classifiers_take_odd_rows_and_empty_tables(spark, docs, empty):
    labels = spark.createDataFrame([(i, int(i != 10), int(i == 3)) for i in range(11)] + [(None, 1, 0), (1, None, None)],
                                   "doc_id long, quality int, toxic int")
    n = docs.count()
    model = quality.train_quality(docs, labels)
    assert quality.judge_quality(docs, model).filter("doc_id in (4, 5, 6) and not kept").count() == 3
    assert quality.judge_quality(empty, quality.train_quality(empty, labels)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).filter("score between 0 and 1").count() == n
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(empty, labels)).filter("predicted = 0").count() == n
    found = language.identify_languages(docs, language.train_languages(docs))
    assert {r.lang_pred for r in found.filter("doc_id in (4, 5, 6, 10)").collect()} == {"und"}
    assert language.identify_languages(docs, language.train_languages(empty)).filter("lang_pred = 'und'").count() == n


def test_a_small_language_is_kept_beside_one_with_many_runs(spark):
    # Made-up texts: random ideographs and a few short lines of random letters, so that hardly a run comes twice.
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(0x4E00, 0x9FA0, 20_000, np.uint32).tobytes().decode("utf-32-le"), "aa") for i in range(100)]
    rows += [(1000 + i, chr(97 + i) + "".join(map(chr, rng.integers(97, 123, 30))), "zz") for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8)
    models = language.train_languages(table)
    assert models.languages == ["aa", "zz"]
    found = language.identify_languages(table.filter("lang = 'zz'"), models)
    assert {r.lang_pred for r in found.collect()} == {"zz"}


def test_text_statistics(spark):
    text = "a b c d e f g h x\na b c d e f g h y\n#é|\n#é|\n\n"
    row = quality.judge_quality(spark.createDataFrame([(1, text)], "doc_id int, text string"),
                                quality.QualityModel(np.zeros(quality.FEATURES + 1, np.float32))).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (20, 24, 4, 1, 16)
    assert row.base_failed and not row.kept


def test_secrets(spark):
    # Made-up credentials.
    rows = [(1, "user=bob1 \U0001F600 secret: hunter22 at https://db.example/x"), (2, "user=bob1 alone https://db.example/x"),
            (3, None), (None, "token=ab token=abcdefg"), (4, "AKIA" + "A1" * 8 + " " + "0af" * 9)]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.s for r in found.select("doc_id", secrets.listed("spans").alias("s")).collect()}
    assert got == {1: "login:0:9,assign:12:28,endpoint:32:52", 2: "", 3: "", None: "assign:9:22", 4: "access:0:20,hex:21:48"}


def test_exact_personal_data_equals_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("a.@@12 -+(9") for _ in range(rng.randint(0, 50)))
        want = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits)
                        or kind == 3 and 10 <= len(digits) <= 15):
                    want.append((m.start(), kind, m.end()))
        assert personal_data.exact_spans(text) == sorted(want)


def test_field_adds_phone_numbers_without_country_code(spark):
    # Made-up numbers and addresses.
    rng = random.Random(1)
    rows = [(i, f"call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} or mail u{i}@mail.example, id {rng.randrange(10**8, 10**9)}")
            for i in range(300)]
    field = personal_data.train_field(spark.createDataFrame(rows, "doc_id long, text string"))
    test = spark.createDataFrame([(1, "ring (412) 555-0199 now"), (2, "id 123456789"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(test, field).collect()}
    assert got == {1: [("phone", 5, 19)], 2: [], 3: [], 4: []}


def test_field_reads_long_runs_of_numbers_whole(spark):
    # Made-up numbers of nine digits.
    rng = random.Random(2)

    def number():
        return f"{rng.randrange(600, 699)}-{rng.randrange(100, 999)}-{rng.randrange(100, 999)}"

    rows = [(i, f"call +34 {number()} now, id {rng.randrange(10**8, 10**9)}") for i in range(300)]
    field = personal_data.train_field(spark.createDataFrame(rows, "doc_id long, text string"))
    numbers = [number() for _ in range(200)]
    numbers[100] = "+34 " + numbers[100]  # an exact span amid the run stays, and so do its neighbours
    line = " ".join(numbers)
    got = personal_data.find_personal_data(spark.createDataFrame([(1, line)], "doc_id long, text string"), field).first()
    assert [line[s.start : s.end] for s in got.spans] == numbers and {s.kind for s in got.spans} == {"phone"}


def test_digests_of_a_conversation(spark):
    row = chat.chat_digests(spark.createDataFrame([(1, 1, "assistant", "é<|x"), (1, 0, "user", None)],
                                                  "conv_id int, turn int, role string, text string")).first()
    assert row.turns_sha256 == hashlib.sha256("user\n\nassistant\né<|x\n".encode()).hexdigest() and row.loss_chars == 4
