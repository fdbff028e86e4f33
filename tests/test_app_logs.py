"""Lines from chunks and hourly health figures against plain versions."""

import datetime as dt
import random
import re

import duckdb
import pytest

from linkscope.plans import app_logs


def plain_lines(files):
    """Completed lines of whole files, without an opening byte-order mark."""
    for name, data in files.items():
        yield from ((name, line) for line in data.removeprefix(b"\xef\xbb\xbf").split(b"\n")[:-1])


def plain_health(files):
    hours = {}
    for name, line in plain_lines(files):
        m = re.match(rb"(\d{4}-\d\d-\d\d \d\d):[0-5]\d:[0-5]\d\.\d{3} ([A-Za-z]+) ", line)
        if not m:
            continue
        try:
            hour = dt.datetime.strptime(m[1].decode(), "%Y-%m-%d %H")
        except ValueError:
            continue
        figures = hours.setdefault((name.split("/")[0], hour), [0, 0, []])
        cost = re.search(rb" cost=(\d{1,9})ms", line)
        figures[0] += 1
        figures[1] += m[2] == b"ERROR"
        figures[2] += [int(cost[1])] if cost else []
    return {key: (n, errors, sorted(costs)[-(-95 * len(costs) // 100) - 1] if costs else None)
            for key, (n, errors, costs) in hours.items()}


def found(df):
    return {(r.node, r.hour): (r.lines, r.errors, r.p95_ms) for r in df.collect()}


@pytest.fixture(scope="module")
def made():
    # Made-up log lines, some of them with bytes that are no UTF-8 or with no valid time.
    rng, files = random.Random(4), {}
    for name in ("a/one.log", "a/two.log", "b/one.log", "alone.log"):
        data = rng.choice([b"", b"\xef\xbb\xbf"])
        for _ in range(400):
            stamp = f"2026-0{rng.choice([2, 3])}-{rng.randint(1, 31):02} {rng.randint(0, 25):02}:{rng.randint(0, 63):02}:00.{rng.choice(['123', '12'])}"
            data += f"{stamp} {rng.choice(['ERROR', 'error', 'INFO', '1'])} ".encode() + rng.choice([b"\xff\xfe", b"", b"\xd6\xd0 "])
            data += rng.choice([b"", b" cost=%dms cost=7ms" % rng.randint(0, 99), b" cost=1234567890ms", b"\r"]) + rng.choice([b"\n", b"\n\n"])
        files[name] = data + b"2026-03-01 00:00:00.000 ERROR never ended"
    return files


@pytest.mark.parametrize("span", [2, 4096])
def test_chunk_borders_do_not_matter(spark, made, monkeypatch, span):
    monkeypatch.setattr(app_logs, "SPAN", span)
    rng, rows = random.Random(span), []
    for name, data in made.items():
        seq = 0
        while data:
            size = rng.choice([1, 2, 50, 3000])
            rows.append((name, seq, data[:size]))
            data, seq = data[size:], seq + 1
    chunks = spark.createDataFrame([*rows, rows[3]], "file_name string, seq long, chunk binary").repartition(5)
    lines = app_logs.completed_lines(chunks).collect()
    assert sorted((r.file_name, r.line.encode("latin-1")) for r in lines) == sorted(plain_lines(made))
    want = plain_health(made)
    assert len(want) > 300 and found(app_logs.hourly_health(app_logs.completed_lines(chunks))) == want


def test_health_of_the_stored_logs(spark, sf001):
    files = {}
    for name, chunk in duckdb.sql(f"SELECT file_name, chunk FROM (SELECT DISTINCT file_name, seq, chunk FROM '{sf001}/tail_chunks.parquet') "
                                  "ORDER BY file_name, seq").fetchall():
        files[name] = files.get(name, b"") + chunk
    assert found(app_logs.app_log_hourly_health(spark, sf001)) == plain_health(files)


def test_no_chunks_no_hours(spark):
    empty = spark.createDataFrame([], "file_name string, seq long, chunk binary")
    assert app_logs.hourly_health(app_logs.completed_lines(empty)).count() == 0
