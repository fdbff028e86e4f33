"""Keyspace generation, key layout, keyed tables and versioned upserts.

Region codes, identity numbers and keys here are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from linkscope.operators.keyspace import (id_numbers, prefix_numbers, range_skew, salted_keys,
                                          split_points)
from linkscope.plans.contacts import EdgeAccumulator
from linkscope.session import scratch_path
from linkscope.sources.keyed import KeyedTable, range_index, sorted_splits
from linkscope.sources.versioned import VersionedTable


def _check(body):
    w = [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2]
    return "10X98765432"[sum(int(c) * x for c, x in zip(body, w)) % 11]


def test_id_numbers_golden(spark):
    regions = spark.createDataFrame([("990001",), ("990001",)], "region string")
    rows = [r.id_number for r in id_numbers(regions, dt.date(2020, 2, 28), dt.date(2020, 3, 1)).collect()]
    want = {f"990001{d}{s:03d}" for d in ("20200228", "20200229", "20200301") for s in range(1000)}
    assert sorted(rows) == sorted(b + _check(b) for b in want)
    one_day = {r.id_number for r in id_numbers(regions, dt.date(2020, 1, 1), dt.date(2019, 1, 1)).collect()}
    assert len(one_day) == 1000
    assert "99000120200101000X" in one_day and "990001202001010018" in one_day


def test_prefix_numbers(spark):
    prefixes = spark.createDataFrame([("1330000",), ("1330000",), ("1890000",)], "prefix string")
    phones = [r.phone for r in prefix_numbers(prefixes).collect()]
    assert len(phones) == 20000 and "13300009999" in phones and "18900000000" in phones


def test_salted_key_golden(spark):
    df = spark.createDataFrame([(21,), (-1,)], "id long")
    rows = {r.id: (r.bucket, r.row_key) for r in salted_keys(df, "id", 20).collect()}
    assert rows[21] == (1, "00000000000000010000000000000015")
    assert rows[-1] == (19, "0000000000000013ffffffffffffffff")


def test_split_points_and_skew(spark):
    keys = spark.createDataFrame([(f"{i:02d}",) for i in range(10)], "k string")
    assert [(r.range_no, r.split_key) for r in split_points(keys, "k", 3).orderBy("range_no").collect()] == \
        [(1, "03"), (2, "06")]
    report = {r.range_start: (r.rows, r.ratio, r.total) for r in range_skew(keys, "k", ["03", "06"]).collect()}
    assert report == {"": (3, 1.0, 10), "03": (3, 1.0, 10), "06": (4, 4 / 3, 10)}
    empty = {r.range_start: r.ratio for r in range_skew(keys, "k", ["03", "x"]).collect()}
    assert empty["x"] is None and empty[""] is None


def test_repeated_split_points_are_an_error(spark):
    import pytest
    with pytest.raises(ValueError):
        sorted_splits(["a", "b", "a"])
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    assert [r[0] for r in df.select(range_index("k", ["b"])).collect()] == [0, 1, 1]


def test_keyed_table_versions_and_upsert(spark):
    path = scratch_path(spark, "keyed-test")
    table = KeyedTable(spark, path, ["4", "8", "c"])
    rows = spark.createDataFrame([(f"{i:x}{i}", f"v{i}") for i in range(16)], "key string, value string")
    table.write(rows)
    assert table.scan().count() == 16
    v1 = table.table.current_version()
    newer = spark.createDataFrame([("00", "new"), ("zz", "added")], "key string, value string")
    table.upsert(newer)
    table.upsert(newer)  # the same rows again change nothing
    got = {r.key: r.value for r in table.scan().collect()}
    assert got["00"] == "new" and got["zz"] == "added" and len(got) == 17
    # the first version is still readable as it was
    assert table.table.read(v1).filter(F.col("key") == "00").first().value == "v0"


def test_owner_table_loaded_in_halves_equals_whole(spark, sf001):
    from linkscope.plans.cases import crm_phone_current_owner, load_owners, owner_table
    from linkscope.sources.tables import read_table
    crm = read_table(spark, sf001, "crm_records")
    table = owner_table(spark, scratch_path(spark, "owners-test"))
    # the later half first: order of loads must not matter
    load_owners(table, crm.filter("crm_id % 2 = 0"))
    load_owners(table, crm.filter("crm_id % 2 = 1"))
    got = sorted(tuple(r) for r in table.read().select("phone", "crm_id", "id_number", "active").collect())
    want = sorted(tuple(r) for r in crm_phone_current_owner(spark, sf001).collect())
    assert got == want


def test_edge_accumulator_is_idempotent(spark):
    acc = EdgeAccumulator(spark, scratch_path(spark, "acc-test"))
    p1 = spark.createDataFrame([("a", "b", 2), ("b", "a", 2)], "src string, dst string, weight long")
    p2 = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("a", "c", 5), ("c", "a", 5)],
                               "src string, dst string, weight long")
    assert acc.apply(1, p1) and acc.apply(2, p2)
    assert not acc.apply(2, p2)
    got = {(r.src, r.dst): (r.weight, r.periods, r.last_period) for r in acc.read().collect()}
    assert got == {("a", "b"): (3, 2, 2), ("b", "a"): (3, 2, 2), ("a", "c"): (5, 1, 2), ("c", "a"): (5, 1, 2)}
