"""Tailing, spooled ingest and incremental jobs over streams."""

import os
import tempfile
import time

import pytest

from linkscope.streaming.jobs import contact_edge_totals, host_totals
from linkscope.streaming.runner import read_changelog, run_append, run_changelog, table_stream
from linkscope.streaming.spool import read_spooled, spool_files
from linkscope.streaming.tail import decode_lines, ingest_counts, tail_lines, with_text

POLL = {"processingTime": "200 milliseconds"}


def _tail_once(spark, base, cap=100):
    lines = with_text(tail_lines(spark, f"{base}/logs", max_lines_per_file=cap,
                                 positions_dir=f"{base}/positions"))
    run_append(lines, f"{base}/out", f"{base}/ckpt", trigger=POLL)
    return sorted((r.file_name, r.line_offset, bytes(r.raw), r.text)
                  for r in spark.read.parquet(f"{base}/out").collect())


def _append(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "ab") as fh:
        fh.write(data)


def test_tail_delivers_completed_lines_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="tail-")
    os.makedirs(f"{base}/logs")
    _append(f"{base}/logs/a.log", b"1\n2")
    assert _tail_once(spark, base) == [("a.log", 0, b"1", "1")]
    _append(f"{base}/logs/a.log", b"\n3\n")
    assert _tail_once(spark, base) == [("a.log", 0, b"1", "1"), ("a.log", 2, b"2", "2"),
                                       ("a.log", 4, b"3", "3")]
    # a restart with nothing new changes nothing
    assert len(_tail_once(spark, base)) == 3


def test_tail_bom_crlf_bad_bytes_cap_and_new_files(spark):
    base = tempfile.mkdtemp(prefix="tail-")
    # Made-up log lines for the test, with a byte-order mark, CRLF endings,
    # one invalid UTF-8 line and an unterminated last line.
    body = b"\xef\xbb\xbf" + b"".join(b"line %d\r\n" % i for i in range(250)) + b"bad \xff\n" + b"tail"
    _append(f"{base}/logs/n1/app.log", body)
    rows = _tail_once(spark, base, cap=100)
    assert len(rows) == 251
    assert rows[0][1] == 3 and rows[0][2] == b"line 0\r" and rows[0][3] == "line 0\r"
    assert [r for r in rows if r[3] is None][0][2] == b"bad \xff"
    _append(f"{base}/logs/n2/app.log", b"x\n")
    rows = _tail_once(spark, base, cap=100)
    assert len(rows) == 252 and ("n2/app.log", 0, b"x", "x") in rows


def test_tail_waits_for_missing_folder(spark):
    base = tempfile.mkdtemp(prefix="tail-")
    assert _tail_once(spark, base) == []
    _append(f"{base}/logs/late.log", b"ok\n")
    assert _tail_once(spark, base) == [("late.log", 0, b"ok", "ok")]


def test_decode_policies_and_counters(spark):
    df = spark.createDataFrame([("f", 0, bytearray(b"ok\r")), ("f", 4, bytearray(b"\xff")),
                                ("f", 6, bytearray("é".encode()))], "file_name string, line_offset long, raw binary")
    skip = sorted((r.line_offset, r.text) for r in decode_lines(df, "UTF-8", "skip").collect())
    assert skip == [(0, "ok"), (6, "é")]
    replace = sorted((r.line_offset, r.text) for r in decode_lines(df, "UTF-8", "replace").collect())
    assert replace[1] == (4, "�")
    counts = ingest_counts(df).collect()[0]
    assert (counts.received, counts.accepted, counts.bytes) == (3, 2, 6)


def test_decode_policies_of_another_charset(spark):
    # Made-up lines for the test: GBK text, then bytes that are not GBK.
    df = spark.createDataFrame([("f", 0, bytearray("日志".encode("gbk"))), ("f", 5, bytearray(b"a\xff"))],
                               "file_name string, line_offset long, raw binary")
    assert [r.text for r in decode_lines(df, "GBK", "skip").collect()] == ["日志"]
    assert [r.text for r in decode_lines(df, "GBK", "replace").orderBy("line_offset").collect()] == ["日志", "a\ufffd"]
    with pytest.raises(Exception, match="decode"):
        decode_lines(df, "GBK", "fail").collect()


def test_tail_restart_without_positions_repeats_nothing(spark):
    base = tempfile.mkdtemp(prefix="tail-")
    _append(f"{base}/logs/a.log", b"".join(b"%d\n" % i for i in range(250)))
    for _ in range(2):
        run_append(tail_lines(spark, f"{base}/logs"), f"{base}/out", f"{base}/ckpt", trigger=POLL)
        assert spark.read.parquet(f"{base}/out").count() == 250


def test_spooled_files_ingested_once(spark):
    base = tempfile.mkdtemp(prefix="spool-")
    # Made-up finished log files for the test.
    _append(f"{base}/in/a.log", b"\xef\xbb\xbfone\r\ntwo\n\nthree")
    _append(f"{base}/in/b.log", b"bad \xff\n")
    spool_files(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt")
    _append(f"{base}/in/c.log", b"new\n")
    spool_files(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt")
    rows = sorted((r.file_name, r.line_no, r.text) for r in read_spooled(spark, f"{base}/out").collect())
    assert rows == [("a.log", 0, "one"), ("a.log", 1, "two"), ("a.log", 2, ""), ("a.log", 3, "three"),
                    ("b.log", 0, "bad �"), ("c.log", 0, "new")]


def _split_table(spark, folder, name, parts, base):
    """Write a table as several files, each also repeating some rows of the
    previous one, so copies arrive in different batches."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    target = f"{base}/{name}.parquet"
    pieces = df.randomSplit([1.0] * parts, seed=1)
    for i, piece in enumerate(pieces):
        extra = pieces[i - 1].limit(20) if i else piece.limit(0)
        piece.unionByName(extra).coalesce(1).write.mode("append").parquet(target)
    return base


def test_stream_counts_equal_batch_counts_across_batches(spark, sf0001):
    base = _split_table(spark, sf0001, "web_traffic", 4, tempfile.mkdtemp(prefix="stream-"))
    run_changelog(host_totals(table_stream(spark, base, "web_traffic", files_per_trigger=1)), f"{base}/out", f"{base}/ckpt")
    got = {r.host: r.n for r in read_changelog(spark, f"{base}/out", ["host"]).collect()}
    from linkscope.plans.traffic import host_hit_counts
    assert got == {r.host: r.n for r in host_hit_counts(spark, sf0001).collect()}
    assert len(os.listdir(f"{base}/out")) >= 4


def test_streamed_edges_equal_merged_edges(spark, sf0001):
    base = _split_table(spark, sf0001, "call_records", 3, tempfile.mkdtemp(prefix="stream-"))
    run_changelog(contact_edge_totals(table_stream(spark, base, "call_records", files_per_trigger=1)), f"{base}/out", f"{base}/ckpt")
    got = {(r.src, r.dst): r.weight for r in read_changelog(spark, f"{base}/out", ["src", "dst"]).collect()}
    from linkscope.plans.contacts import merge_contact_edges
    assert got == {(r.src, r.dst): r.weight for r in merge_contact_edges(spark, sf0001).collect()}


def test_ingest_metrics_per_batch(spark):
    from linkscope.streaming.tail import ingest_metrics, observed_counts
    base = tempfile.mkdtemp(prefix="tail-")
    _append(f"{base}/logs/a.log", b"ok\n\xff\n")
    lines = observed_counts(tail_lines(spark, f"{base}/logs"))
    query = (lines.writeStream.format("parquet").option("path", f"{base}/out")
             .option("checkpointLocation", f"{base}/ckpt").trigger(processingTime="200 milliseconds").start())
    query.processAllAvailable()
    query.stop()
    got = [m for m in ingest_metrics(query) if m["received"]]
    assert got and got[0]["received"] == 2 and got[0]["accepted"] == 1


def test_spooled_line_numbers_across_splits(spark):
    base = tempfile.mkdtemp(prefix="spool-")
    # A made-up file large enough to be read as several splits.
    body = b"".join(b"row %06d\n" % i for i in range(60000))
    _append(f"{base}/in/big.log", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        spool_files(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = read_spooled(spark, f"{base}/out").collect()
    assert len(rows) == 60000
    assert all(r.text == "row %06d" % r.line_no for r in rows)


def test_tail_reads_no_log_on_the_driver_and_keeps_the_cap(tmp_path, monkeypatch):
    from linkscope.streaming import tail
    log = tmp_path / "logs" / "a.log"
    _append(str(log), b"".join(b"%d\n" % i for i in range(250)) + b"rest")
    reader = tail.TailReader({"path": str(log.parent), "maxLinesPerFile": "100", "positionsDir": str(tmp_path / "positions")})

    def opened(path, *args, **kwargs):
        assert str(path) != str(log)
        return open(path, *args, **kwargs)

    def poll():
        with monkeypatch.context() as patch:
            patch.setattr(tail, "open", opened, raising=False)
            return reader.latestOffset()

    start, sizes, seen = reader.initialOffset(), [], []
    while (end := poll()) != start:
        for attempt in range(2):  # a repeated batch delivers the same lines
            rows = [row for part in reader.partitions(start, end) for row in reader.read(part)]
            seen += rows if attempt else []
        sizes.append(len(rows))
        start = end
    assert sizes == [100, 100, 50] and [bytes(raw) for _, _, raw in seen] == [b"%d" % i for i in range(250)]
    _append(str(log), b" of it\n")
    part, = reader.partitions(start, poll())
    assert [bytes(raw) for _, _, raw in reader.read(part)] == [b"rest of it"]


def test_capped_batch_reads_many_files_in_one_task(tmp_path):
    from linkscope.streaming import tail
    for i in range(150):
        _append(str(tmp_path / "logs" / f"{i:03}.log"), b"%d\nrest" % i)
    reader = tail.TailReader({"path": str(tmp_path / "logs"), "maxLinesPerFile": "100", "positionsDir": str(tmp_path / "positions")})
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(parts) == 2
    assert [row for part in parts for row in reader.read(part)] == [(f"{i:03}.log", 0, b"%d" % i) for i in range(150)]


def test_polled_stream_waits_only_when_nothing_is_new(spark, tmp_path):
    _append(str(tmp_path / "logs" / "a.log"), b"".join(b"%d\n" % i for i in range(5)))
    lines = tail_lines(spark, str(tmp_path / "logs"), max_lines_per_file=1, positions_dir=str(tmp_path / "positions"))
    before = time.monotonic()
    run_append(lines, str(tmp_path / "out"), str(tmp_path / "ckpt"), poll_ms=60_000)
    assert time.monotonic() - before < 60
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(bytes(r.raw) for r in rows) == [b"%d" % i for i in range(5)]
    assert spark.conf.get("spark.sql.streaming.pollingDelay", None) in (None, "10ms")


def test_decoded_lines_of_many_files_come_from_one_part_per_batch(spark, tmp_path):
    for i in range(12):
        _append(str(tmp_path / "logs" / f"{i:02}.log"), "zeile ü{}\r\n".format(i).encode() + b"bad \xff\n")  # made up for the test
    lines = tail_lines(spark, str(tmp_path / "logs"), positions_dir=str(tmp_path / "positions"))
    run_append(lines, str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger=POLL)
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert len(stored.inputFiles()) == 1
    assert sorted(tuple(r) for r in decode_lines(stored).collect()) == [(f"{i:02}.log", 0, f"zeile ü{i}") for i in range(12)]


def test_tail_takes_folders_named_by_file_uris(spark, tmp_path):
    _append(str(tmp_path / "logs" / "a.log"), b"one\ntwo\nrest")
    assert _tail_once(spark, f"file://{tmp_path}") == [("a.log", 0, b"one", "one"), ("a.log", 4, b"two", "two")]
    assert len(os.listdir(tmp_path / "positions")) == 1
