"""Groups that one task can't hold, and lookups and upserts that touch part of a table."""

import random

from pyspark.sql import functions as F

from linkscope import cli
from linkscope.operators.graph import linked_owners
from linkscope.session import scratch_path
from linkscope.sources.keyed import KeyedTable, even_hex_splits
from linkscope.sources.packed import pack_lists, unpack_lists


def test_long_lists_continue_on_further_lines(spark):
    rows = [("hot", i, f"item{i}", 2000 - i) for i in range(1, 1001)] + [("small", 1, "a", 5), ("small", 2, "b", 5)]
    lines = pack_lists(spark.createDataFrame(rows, "src string, rank int, dst string, weight long"), line_items=64)
    assert lines.groupBy("src").count().orderBy("src").collect() == [("hot", 16), ("small", 1)]
    assert lines.filter("src = 'small'").first().line == "small\ta:5|b:5|"
    back = unpack_lists(lines.repartition(5)).select("key", "pos", "item", "weight").collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_links_of_a_very_active_seed_are_ranked_across_tasks(spark):
    rng = random.Random(3)
    pairs = [("seed", f"id{i:03}", rng.randint(1, 9)) for i in range(300)]
    pairs += [(f"other{rng.randrange(200):03}", f"id{i:03}", rng.randint(1, 9)) for i in range(300)]
    pairs += [("calm", "id001", 1), ("calm", "id002", 3)]
    table = spark.createDataFrame(sorted(set(pairs)), "subscriber string, ident string, n long").dropDuplicates(["subscriber", "ident"])
    table = table.checkpoint()
    seeds = spark.createDataFrame([("seed",), ("calm",)], "seed string")
    whole, split = (sorted(map(tuple, linked_owners(table, seeds, hot_rows=n).collect())) for n in (10**6, 20))
    assert whole == split and len(whole) > 100
    assert [r[1] for r in whole if r[0] == "seed"] == list(range(sum(r[0] == "seed" for r in whole)))


def rows(spark, keys, value):
    return spark.createDataFrame([(k, value) for k in keys], "key string, value string")


def test_upsert_writes_only_ranges_with_incoming_keys(spark):
    table = KeyedTable(spark, scratch_path(spark, "ranges"), even_hex_splits(16, 1))
    keys = [f"{i:03x}" for i in range(0, 4096, 7)]
    table.write(rows(spark, keys, "old"))
    before = set(table.scan().inputFiles())
    again = KeyedTable(spark, table.table.path)  # knows the split points from the table
    again.upsert(rows(spark, ["300", "3ff", keys[-1]], "new"))
    after = set(again.scan().inputFiles())
    assert len(before - after) == 2 and {f.split("range_id=")[1][0] for f in before - after} == {"3", "1"}  # ranges 3 and 15
    got = {r.key: r.value for r in again.scan().collect()}
    assert got == dict.fromkeys(keys, "old") | dict.fromkeys(["300", "3ff", keys[-1]], "new")
    assert {r.value for r in again.scan(version=1).collect()} == {"old"}


def test_lookup_reads_only_ranges_and_row_groups_that_may_match(spark, tmp_path, capfd):
    table = KeyedTable(spark, str(tmp_path / "table"), even_hex_splits(16, 1))
    keys = [f"{i:03x}" for i in range(4096)]
    table.write(rows(spark, keys, "v"))
    few = table.lookup(rows(spark, ["abc", "abd", "nothing", "abc", None], ""))
    assert sorted(r.key for r in few.collect()) == ["abc", "abd"]
    assert all("range_id=10" in f or "range_id=15" in f for f in few.inputFiles())
    few.explain()
    assert "EqualTo(key,abc)" in capfd.readouterr().out
    many = table.lookup(rows(spark, [*keys[:2000:2], "nothing"], ""))
    assert sorted(r.key for r in many.collect()) == keys[:2000:2]
    assert table.lookup(rows(spark, ["abc"], "").limit(0)).count() == 0
    (tmp_path / "keys.txt").write_text("abc\n 00a \n\nzzz\n")
    cli.lookup_from_text(spark, str(tmp_path / "keys.txt"), table.table.path, str(tmp_path / "found"))
    assert [r.value for r in spark.read.text(str(tmp_path / "found")).orderBy("value").collect()] == ["00a\tv", "abc\tv"]
