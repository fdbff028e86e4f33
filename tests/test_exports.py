"""Every export, read back from its files.  All rows, numbers and ids here are made up for the tests."""

import base64
import glob
import hashlib

import pytest
from pyspark.sql import functions as F

from linkscope import cli, exports
from linkscope.plans import cases
from linkscope.session import scratch_path
from linkscope.sources.keyed import KeyedTable

A, B, C, D = (f"1390000000{i}" for i in range(1, 5))
PERSON = "11010120010101123X"
DIGEST = hashlib.md5(PERSON.encode()).hexdigest()
MAC = "AA:BB:CC:DD:EE:FF"
NOON = "2026-03-02 12:00:00"


def encoded(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def traffic_row(log_id, subscriber, device, url):
    return (log_id, NOON, NOON, subscriber, device, "pics.chatmedia.example", url, "http://q.example/?uin=77", "", "", 1)


TABLES = {
    "call_records": ("cdr_id long, calling string, called string, start_time string", [
        (1, A, B, NOON), (2, A, B, NOON), (3, A, C, NOON), (3, A, C, NOON), (4, A, None, NOON), (5, D, B, "2026-03-25 12:00:00")]),
    "web_traffic": ("log_id long, ts string, received_at string, subscriber string, device_id string, host string, url string, "
                    "referer string, cookie string, user_agent string, bytes_down long", [
                        traffic_row(1, A, "DEVICE1", f"http://h.example/?mac={MAC}"),
                        traffic_row(1, A, "DEVICE1", f"http://h.example/?mac={MAC}"),
                        traffic_row(2, B, "DEVICE2", "http://h.example/"), traffic_row(3, "none", "", "http://h.example/")]),
    "case_requests": ("line_no long, body string, received_at string", [
        (0, f'{{"guid":"g1","sfz":"{PERSON}","tel":"{A}"}}', NOON), (1, "junk", NOON)]),
    "crm_records": ("crm_id long, phone string, removed string, id_number string, updated_at string", [
        (1, B, "0", PERSON, NOON), (2, B, "1", None, "2026-01-01 00:00:00")]),
    "mac_watchlist": ("mac string", [(f" {MAC} ",)]),
    "score_weights": ("degree int, w double", [(i, float(i)) for i in range(18)]),
    "region_codes": ("region_code int", [(110101,)]),
    "phone_blocks": ("block_id int, prefix string", [(1, "1390000")]),
    "digest_probes": ("probe_id long, digest string, submitted_at string", [(1, DIGEST, NOON), (2, "junk", NOON)]),
    "account_lines": ("file_name string, line_no long, line string", [
        ("f", 0, "\t".join(["20260302120000", "acc", "10.0.0.1", encoded("http://h.example/"), encoded("http://r.example/"), "agent"])),
        ("f", 1, "only\tthree\tfields")]),
}


def write_tables(spark, tables: dict) -> str:
    folder = scratch_path(spark, "tables")
    for name, (schema, rows) in tables.items():
        df = spark.createDataFrame(rows, schema)
        times = {c: F.to_timestamp(c) for c in df.columns if c in ("start_time", "ts", "received_at", "updated_at", "submitted_at")}
        df.withColumns(times).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, TABLES)


def text_of(folder: str) -> str:
    """All part files, joined in order."""
    return "".join(open(path, newline="", encoding="utf-8").read() for path in sorted(glob.glob(f"{folder.removeprefix('file:')}/part-*")))


PACKED = [f"{A}\t{B}:2|{C}:1|", f"{B}\t{A}:2|{D}:1|", f"{C}\t{A}:1|", f"{D}\t{B}:1|"]
LINES = {
    "ranked_contact_lists": PACKED,
    "inverted_contact_lists": PACKED,  # calls count in both directions
    "uin_owner_lists": [f"77\t{A}:1|{B}:1|"],  # "none" is no owner
    "merge_contact_edges": [f"{A}\t{B}\t2\t1", f"{A}\t{C}\t1\t1", f"{B}\t{A}\t2\t1", f"{B}\t{D}\t1\t1", f"{C}\t{A}\t1\t1", f"{D}\t{B}\t1\t1"],
    "contact_degrees": [f"{A}\t2", f"{B}\t2", f"{C}\t1", f"{D}\t1"],
    "identifier_linked_subscribers": [f"g1200\t{B}"],  # links are numbered from 0
    "case_result_lines": [f"g1101\t{B}", f"g1200\t{B}"],
    "subscriber_device_pairs": [f"{A}\tDEVICE1\t1", f"{B}\tDEVICE2\t1"],
    "watchlist_mac_sightings": [f"1\t{A}\t{MAC}"],
}
IN_ORDER = ("contact_degrees", "case_result_lines")


@pytest.mark.parametrize("name", LINES)
def test_lines(spark, tables, name):
    out = scratch_path(spark, name)
    exports.EXPORTS[name](spark, tables, out)
    lines = text_of(out).splitlines()
    assert (lines if name in IN_ORDER else sorted(lines)) == LINES[name]


def test_similar_subscriber_shares_three_contacts(spark):
    shared = [f"1390000001{i}" for i in range(3)]
    calls = [(who, x, when) for x in shared for who, when in ((A, NOON), (D, NOON), (D, "2026-03-25 12:00:00"))]
    calls += [(B, x, "2026-03-25 12:00:00") for x in shared[:2]]
    schema, _ = TABLES["call_records"]
    tables = write_tables(spark, TABLES | {"call_records": (schema, [(i, *call) for i, call in enumerate(calls)])})
    out = scratch_path(spark, "similar")
    exports.EXPORTS["similar_subscribers_top3"](spark, tables, out)
    assert text_of(out) == f"g131\t{D}\n"


def test_first_five_lines_end_in_cr_lf(spark, tables):
    out = scratch_path(spark, "five")
    exports.EXPORTS["case_first_five_phones"](spark, tables, out)
    assert text_of(out) == f"g1101\t{B}\r\n"


def test_hub_limit(spark, tables):
    for limit, want in ((1, PACKED[2:]), (None, PACKED)):
        out = scratch_path(spark, "lists")
        exports.ranked_lists_packed(spark, tables, out, hub_limit=limit)
        assert sorted(text_of(out).splitlines()) == want


def test_hub_limit_from_the_command_line(spark, tables, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    out = scratch_path(spark, "degrees")
    cli.main(["export", "contact_degrees", "--tables", tables, "--output", out, "--hub-limit", "1"])
    assert text_of(out) == f"{C}\t1\n{D}\t1\n"


def test_dictionary_and_probes(spark, tables):
    out = scratch_path(spark, "dictionary")
    exports.EXPORTS["id_number_md5_dictionary"](spark, tables, out)
    lines = text_of(out).splitlines()
    assert len(lines) == 31 * 1000 and f"{DIGEST}\t{PERSON}" in lines
    out = scratch_path(spark, "probes")
    exports.EXPORTS["digest_probe_split"](spark, tables, out)
    assert (text_of(f"{out}/hits"), text_of(f"{out}/misses")) == (f"{DIGEST}\t{PERSON}\n", "junk\t2\n")


@pytest.mark.parametrize(("name", "key", "good", "bad"), [
    ("traffic_quarantine", "log_id", [1, 2], [(3, "no_subscriber")]),
    ("call_record_validation", "cdr_id", [1, 2, 3, 5], [(4, "short_called")])])
def test_clean_and_quarantine(spark, tables, name, key, good, bad):
    out = scratch_path(spark, name)
    exports.EXPORTS[name](spark, tables, out)
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/clean").select(key).collect()) == good
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").select(key, "reason").collect()] == bad


def test_parsed_lines_and_requests(spark, tables):
    out = scratch_path(spark, "accounts")
    exports.EXPORTS["account_line_parse"](spark, tables, out)
    assert (spark.read.parquet(f"{out}/records").count(), spark.read.parquet(f"{out}/quarantine").count()) == (1, 1)
    out = scratch_path(spark, "requests")
    assert exports.EXPORTS["request_parse"](spark, tables, out) == 1
    assert [r.case_id for r in spark.read.parquet(out).collect()] == ["g1"]


def test_keyed_tables(spark, tables):
    for name, value, rows in (("phone_key_split_points", A, 10_000), ("id_keyed_table_load", PERSON, 31_000)):
        out = scratch_path(spark, name)
        exports.EXPORTS[name](spark, tables, out)
        table = KeyedTable(spark, out).scan()
        assert table.count() == rows
        assert table.filter(F.col("key") == hashlib.md5(value.encode()).hexdigest()).first().value == value


def test_phone_owner_table(spark, tables):
    out = scratch_path(spark, "owners")
    exports.EXPORTS["crm_phone_current_owner"](spark, tables, out)
    assert [(r.phone, r.crm_id, r.active) for r in cases.owner_table(spark, out).read().collect()] == [(B, 1, True)]
