"""Raw text inputs, text outputs and the command-line job."""

import os
import tempfile

import pytest

from linkscope.cli import call_edges_from_text
from linkscope.exports import first_five_lines
from linkscope.sources.packed import pack_lists, unpack_lists
from linkscope.sources.text import (Layout, read_delimited, read_keys, read_lines, read_named,
                                    read_weights, with_snapshot)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_call_edges_from_text(spark):
    base = tempfile.mkdtemp(prefix="calls-")
    # Made-up switch records for the test: time, calling, called, record id.
    _write(f"{base}/in/day1/a.log", "2026-03-02 10:00:00\t8613300000001\t13300000002\tr1\n"
                                    "2026-03-02 11:00:00\t13300000002\t13300000001\tr2\n"
                                    "2026-03-25 09:00:00\t13300000001\t12000000001\tr3\n"
                                    "short\n")
    # a re-delivered copy of r2 in another folder
    _write(f"{base}/in/day2/b.log", "2026-03-02 11:00:00\t13300000002\t13300000001\tr2\n")
    _write(f"{base}/settings.properties", "# column positions\nidIndex=3\ncallingIndex=1\ncalledIndex=2\n"
                                          "timeIndex=0\npartitions=2\n")
    call_edges_from_text(spark, [f"{base}/in"], f"{base}/out", f"{base}/settings.properties")
    lines = spark.read.text(f"{base}/out").collect()
    got = sorted((r.period, r.value) for r in lines)
    assert got == [(1, "13300000001\t13300000002\t2\t1"), (1, "13300000002\t13300000001\t2\t1")]


def test_bad_settings_fail_before_output(spark):
    base = tempfile.mkdtemp(prefix="calls-")
    _write(f"{base}/settings.properties", "idIndex=3\ncallingIndex=1\ncalledIndex=two\ntimeIndex=0\n")
    with pytest.raises(ValueError):
        call_edges_from_text(spark, [f"{base}/in"], f"{base}/out", f"{base}/settings.properties")
    assert not os.path.exists(f"{base}/out")


def test_delimited_named_keys_weights(spark):
    base = tempfile.mkdtemp(prefix="text-")
    _write(f"{base}/d/x.txt", "a|b|c||\n1|2\n")
    lines = read_lines(spark, f"{base}/d")
    rows = read_delimited(lines, Layout(r"\|", {"first": 0, "last": -1})).collect()
    assert sorted((r.first, r.last) for r in rows) == [("1", "2"), ("a", "c")]
    _write(f"{base}/n/in", "ann\t31\textra\n")
    _write(f"{base}/n/other", "zzz\n")
    named = read_named(read_lines(spark, f"{base}/n"), {"in": ["name", "age"]}).collect()
    assert [(r.name, r.age) for r in named] == [("ann", "31")]
    _write(f"{base}/k/keys.txt", ' AB \n"x",2\n\n')
    assert sorted(r.key for r in read_keys(read_lines(spark, f"{base}/k")).collect()) == ['"x",2', "AB"]
    _write(f"{base}/w/weights.txt", "0.5\n1.5\n2\n")
    assert [(r.degree, r.w) for r in read_weights(spark, f"{base}/w").orderBy("degree").collect()] == \
        [(0, 0.5), (1, 1.5), (2, 2.0)]
    _write(f"{base}/s/10/part", "k\tx\n")
    _write(f"{base}/s/9/part", "k\ty\n")
    snaps = with_snapshot(read_lines(spark, f"{base}/s")).collect()
    assert sorted((r.snapshot, r.value) for r in snaps) == [(9, "k\ty"), (10, "k\tx")]


def test_pack_unpack_round_trip(spark):
    lists = spark.createDataFrame([("s", 1, "a", 3), ("s", 2, "b", 2), ("t", 1, "a", 1)],
                                  "src string, rank int, dst string, weight long")
    packed = pack_lists(lists)
    assert sorted(r.line for r in packed.collect()) == ["s\ta:3|b:2|", "t\ta:1|"]
    back = unpack_lists(packed, "line").select("key", "pos", "item", "weight")
    assert sorted(tuple(r) for r in back.collect()) == [("s", 1, "a", 3), ("s", 2, "b", 2), ("t", 1, "a", 1)]
    bad = spark.createDataFrame([("s", 1, "a:b", 3)], "src string, rank int, dst string, weight long")
    with pytest.raises(Exception):
        pack_lists(bad).collect()


def test_first_five_lines_end_in_crlf(spark, sf0001):
    out = tempfile.mkdtemp(prefix="five-") + "/out"
    first_five_lines(spark, sf0001, out)
    raw = b"".join(open(os.path.join(out, f), "rb").read() for f in os.listdir(out) if f.startswith("part-"))
    assert raw.endswith(b"\r\n") and b"10" in raw.split(b"\t")[0]


def test_merge_edge_files(spark):
    from linkscope.cli import merge_edge_files
    base = tempfile.mkdtemp(prefix="edges-")
    _write(f"{base}/r1/part-0", "a\tb\t3\t1\na\tc\tx\t1\n")
    _write(f"{base}/r2/part-0", "a\tb\t2\na\tc\t4\t1\nbad line\n")
    merge_edge_files(spark, [f"{base}/r1", f"{base}/r2"], f"{base}/out", 2)
    got = sorted(r.value for r in spark.read.text(f"{base}/out").collect())
    assert got == ["a\tb\t5\t1", "a\tc\t4\t1"]


def test_case_matches_from_text(spark):
    from linkscope.cli import case_matches_from_text
    base = tempfile.mkdtemp(prefix="cases-")
    # Made-up requests and register lines for the test.
    _write(f"{base}/req.json", '{"guid": "g1", "sfz": "ID1"}\n{"guid": 5}\nnot json\n{"guid": "g2", "sfz": "ID2"}\n')
    _write(f"{base}/crm/part", "13300000001\t0\tID1\n13300000002\t1\tID1\n13300000003\t0\tID2\t\n")
    _write(f"{base}/settings", "phoneIndex=0\nremovedIndex=1\n")
    skipped = case_matches_from_text(spark, f"{base}/req.json", [f"{base}/crm"], f"{base}/out",
                                     f"{base}/settings")
    assert skipped == 2
    got = sorted(r.value for r in spark.read.text(f"{base}/out").collect())
    assert got == ["g1\t13300000001", "g2\t13300000003"]
