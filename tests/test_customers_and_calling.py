"""Erasure, usage, caller reach and shared contacts on rows made up for the tests."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linkscope import exports
from linkscope.operators.graph import shared_contacts
from linkscope.plans import customers
from linkscope.plans.calling import peak_reach
from linkscope.plans.cases import phones_by_source
from linkscope.session import scratch_path
from linkscope.sources.versioned import TableRelease
from tests.test_exports import text_of, write_tables

LEFT, BACK, OTHER = "13900000001", "13900000002", "13900000003"
TABLES = {
    "crm_records": ("phone string, removed string", [
        (f"86{LEFT}", "1"), (LEFT, "1"), (BACK, "1"), (BACK, "0"), (OTHER, None), ("123", "1")]),
    "call_records": ("cdr_id long, calling string, called string", [
        (1, LEFT, OTHER), (1, LEFT, OTHER), (2, OTHER, f"86{LEFT}"), (3, LEFT, LEFT), (4, BACK, None), (5, BACK, "123")]),
    "web_traffic": ("log_id long, subscriber string", [(1, LEFT), (2, None), (3, "123"), (4, OTHER)]),
    "contact_snapshots": ("snapshot int, line string", [
        (1, f"{LEFT}\t{OTHER}:1|"), (1, f"{BACK}\t{OTHER}:3|{LEFT}:2|86{LEFT}:1|"), (1, f"{OTHER}\t{LEFT}:2"),
        (2, f"{OTHER}\t{BACK}:2|{LEFT}|x"), (2, f"{LEFT} has no list"), (2, "")]),
}


def test_erasure_keeps_all_else(spark):
    path = scratch_path(spark, "erased")
    release = customers.erase_departed(spark, write_tables(spark, TABLES), path)
    assert [tuple(r) for r in release.table("erasures.parquet").collect()] == [(LEFT, 4, 1, 1, 3)]
    assert sorted(r.cdr_id for r in release.table("call_records.parquet").collect()) == [4, 5]
    assert sorted(r.log_id for r in release.table("web_traffic.parquet").collect()) == [2, 3, 4]
    assert sorted(tuple(r) for r in release.table("contact_snapshots.parquet").collect()) == [
        (1, f"{BACK}\t{OTHER}:3|"), (1, f"{OTHER}\t"), (2, ""), (2, f"{LEFT} has no list"), (2, f"{OTHER}\t{BACK}:2|{LEFT}|x")]


def test_nothing_is_left_to_erase(spark, odd, monkeypatch):
    path = scratch_path(spark, "erased")
    release = customers.erase_departed(spark, odd, path)
    first = release.table("erasures.parquet")
    assert first.agg(F.sum("calls"), F.sum("traffic"), F.sum("entries")).first()[0] > 0
    cleaned = release.version_path(1)
    spark.read.parquet(f"{odd}/crm_records.parquet").write.parquet(f"{cleaned}/crm_records.parquet")
    again = customers.departed_subscriber_erasure(spark, cleaned)
    assert again.count() == first.count() and again.filter("calls + traffic + lists + entries > 0").isEmpty()
    for name in ("call_records", "web_traffic", "contact_snapshots"):
        assert spark.read.parquet(f"{cleaned}/{name}.parquet").schema == spark.read.parquet(f"{odd}/{name}.parquet").schema
    monkeypatch.setattr(customers.ContactLines, "cleaned", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        customers.erase_departed(spark, odd, path)
    assert TableRelease(spark, path).current_version() == 1


def test_peak_reach_equals_brute_force(spark):
    """One caller makes most calls; some fall on the very ends of a window."""
    rng, start = random.Random(3), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    calls = [("hot" if rng.random() < 0.7 else f"c{rng.randrange(9)}", f"n{rng.randrange(25)}",
              start + dt.timedelta(minutes=rng.choice([1, 15]) * rng.randrange(600))) for _ in range(900)]
    for hours in (24, 2):
        length, want = dt.timedelta(hours=hours), {}
        for caller in {c[0] for c in calls}:
            own = [c for c in calls if c[0] == caller]
            reach = {s: len({b for _, b, t in own if s <= t < s + length}) for _, _, s in own}
            want[caller] = min(((-n, s) for s, n in reach.items()))
        got = peak_reach(spark.createDataFrame(calls, "caller string, called string, start_time timestamp"), hours)
        assert {r.caller: (-r.reach, r.at) for r in got.withColumn("at", F.unix_micros("peak_start")).collect()} == {
            caller: (n, round(s.timestamp() * 1_000_000)) for caller, (n, s) in want.items()}


def test_shared_contacts_equal_brute_force(spark):
    rng = random.Random(5)
    ties = {(a, b) for a, b in combinations(range(40), 2) if a == 0 or rng.random() < 0.15}
    edges = [(f"n{a:02}", f"n{b:02}", a + b) for x in ties for a, b in (x, x[::-1])] + [("n03", "n03", 4)]
    of = {}
    for a, b, _ in edges:
        if a != b:
            of.setdefault(a, set()).add(b)
    got = shared_contacts(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()
    assert {(r.src, r.dst): (r.src_contacts, r.dst_contacts, r.shared) for r in got} == {
        (a, b): (len(of[a]), len(of[b]), len(of[a] & of[b])) for a, b, _ in edges if a < b}


def test_phones_of_three_sources_in_order(spark):
    def source(*rows):
        return spark.createDataFrame(rows, "case_id string, ordinal int, phone string")

    found = phones_by_source({"b": source(("c", 2, "2"), ("c", 1, "1")), "a": source(("c", 1, "2"), ("c", 2, "3"), ("d", 7, "1")),
                              "z": source(("c", 1, "4"), ("d", 1, "1"))}, n=3)
    assert sorted(tuple(r) for r in found.collect()) == [("c", 1, "1", "b"), ("c", 2, "2", "b"), ("c", 3, "3", "a"), ("d", 1, "1", "a")]


def test_exports_with_short_records(spark, odd):
    files = spark.createDataFrame([("1/a.log", None, "x\t20260301010203\nshort\ny\t20260301010203")],
                                  "file_name string, record_separator string, content string")
    folder = scratch_path(spark, "files")
    files.write.parquet(f"{folder}/record_files.parquet")
    spark.createDataFrame([("a.log", ["name", "ts"])], "base_name string, fields array<string>").write.parquet(f"{folder}/file_layouts.parquet")
    out = scratch_path(spark, "counts")
    assert exports.EXPORTS["named_field_counts"](spark, folder, out) == 1
    assert sorted(text_of(f"{out}/counts").splitlines()) == ["x\t1", "y\t1"]
    out = scratch_path(spark, "records")
    exports.EXPORTS["delimited_traffic_load"](spark, folder, out)
    assert spark.read.parquet(f"{out}/records").count() == 2
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [("1/a.log", 1, "short")]
    out = scratch_path(spark, "phones")
    n_cases, n_phones = exports.EXPORTS["case_phones_by_source"](spark, odd, out)
    lines = text_of(out).split("\r\n")[:-1]
    assert len(lines) == n_phones >= n_cases > 0 and all("10" in line.split("\t")[0] for line in lines)
