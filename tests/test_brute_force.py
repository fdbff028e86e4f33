"""Jobs without reference SQL, checked against plain-Python versions."""

import datetime as dt
import hashlib
import math
import re

import duckdb
import numpy as np

from linkscope.jobs_index import JOBS

MAC_ANY = re.compile(r"(?s).(?:[0-9a-fA-F]{2}[:,-]){5}[0-9a-fA-F]{2}")
MAC_LAST = re.compile(r"(?s)^.+((?:[0-9a-fA-F]{2}[:,-]){5}[0-9a-fA-F]{2})")
MOBILE = re.compile(r"(?s).[^0-9]1[0-9]{10}[^0-9]")


def table(folder, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM '{folder}/{name}.parquet'").fetchall()


def records(folder, cols):
    seen, out = set(), []
    for row in table(folder, "web_traffic", "log_id, " + cols):
        if row[0] not in seen:
            seen.add(row[0])
            out.append(row)
    return out


def url_decode(s):
    """Percent-decoding as java.net.URLDecoder does, but failing (None) on
    bytes that are not UTF-8."""
    out, i, n = [], 0, len(s)
    while i < n:
        c = s[i]
        if c == "%":
            buf = bytearray()
            while i < n and s[i] == "%":
                h = s[i + 1:i + 3]
                if len(h) < 2 or not all(x in "0123456789abcdefABCDEF" for x in h):
                    return None
                buf.append(int(h, 16))
                i += 3
            try:
                out.append(buf.decode("utf-8"))
            except UnicodeDecodeError:
                return None
        else:
            out.append(" " if c == "+" else c)
            i += 1
    return "".join(out)


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_traffic_quarantine(spark, odd):
    want = {}
    for log_id, sub, url, ts, rec in records(odd, "subscriber, url, ts, received_at"):
        stripped = sub[2:] if sub is not None and sub.startswith("86") else sub
        valid = stripped is not None and re.fullmatch(r"1[0-9]{10}", stripped) is not None
        if sub is None or sub in ("", "none"):
            reason = "no_subscriber"
        elif not valid:
            reason = "bad_subscriber"
        elif url_decode(url) is None:
            reason = "bad_url"
        elif rec > ts + dt.timedelta(hours=1):
            reason = "late"
        else:
            reason = "ok"
        want[log_id] = (stripped if valid else sub, reason)
    got = {r.log_id: (r.subscriber, r.reason) for r in JOBS["traffic_quarantine"](spark, odd).collect()}
    assert got == want


def test_hosts_by_mac_evidence(spark, odd):
    kept = []
    for log_id, host, url, ref, cookie in records(odd, "host, url, referer, cookie"):
        u, r = url_decode(url), url_decode(ref)
        if any(x is not None and MAC_ANY.match(x) is None and MAC_ANY.search(x) for x in (u, r, cookie)):
            kept.append((log_id, host, "|".join([u or "", r or "", cookie or ""])))
    counts = {}
    for _, h, _ in kept:
        counts[h] = counts.get(h, 0) + 1
    want = sorted((i, h, counts[h], e) for i, h, e in kept)
    rows = JOBS["hosts_by_mac_evidence"](spark, odd).collect()
    assert sorted(tuple(r) for r in rows) == want
    keys = [(-r.n, r.host) for r in rows]
    assert keys == sorted(keys)


def test_watchlist_sightings_and_stream(spark, odd):
    keys = {re.sub(r"^\s+|\s+$", "", m) for (m,) in table(odd, "mac_watchlist", "mac")}
    want = set()
    for log_id, sub, url in records(odd, "subscriber, url"):
        u = url_decode(url)
        m = MAC_LAST.match(u) if u is not None else None
        if m and m.group(1) in keys:
            want.add((log_id, sub, m.group(1)))
    assert {tuple(r) for r in JOBS["watchlist_mac_sightings"](spark, odd).collect()} == want
    assert {tuple(r) for r in JOBS["streaming_mac_sightings"](spark, odd).collect()} == want


def test_phone_url_hosts_and_alerts(spark, odd):
    want = {log_id: url for log_id, url in records(odd, "url") if MOBILE.match(url) is None and MOBILE.search(url)}
    rows = JOBS["hosts_by_phone_urls"](spark, odd).collect()
    assert {r.log_id: r.url for r in rows} == want
    counts = {}
    for r in rows:
        counts[r.host] = counts.get(r.host, 0) + 1
    assert all(r.n == counts[r.host] for r in rows)
    simple = re.compile(r"(?i)(?:https?://)?([a-z0-9.-]+)(?::[0-9]+)?/[A-Za-z0-9/?=&._-]*")
    for r in rows:
        m = simple.fullmatch(r.url)
        if m and not m.group(1).lower().endswith((".htm", ".html")) and ".." not in m.group(1):
            assert r.host == m.group(1), r.url
    alerts = {r.log_id: (r.host, r.url) for r in JOBS["streaming_phone_url_alerts"](spark, odd).collect()}
    assert alerts == {r.log_id: (r.host, r.url) for r in rows}


def test_identity_clusters(spark, odd):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted([ra, rb], key=lambda v: (v[0], v[1].encode()))
            parent[hi] = lo

    people = set()
    for _, sub, dev, host, ref in records(odd, "subscriber, device_id, host, referer"):
        if sub is None or len(sub) < 11:
            continue
        s = ("a", sub[-11:])
        people.add(s)
        find(s)
        if dev:
            union(s, ("d", dev.upper()))
        if host and ("pics.chatmedia.example" in host or "biz.chatmedia.example" in host) \
                and ref and "uin=" in ref and "uin=&" not in ref:
            uin = ref.split("uin=", 1)[1].split("&", 1)[0]
            if uin:
                union(s, ("u", uin))
    groups = {}
    for p in people:
        groups.setdefault(find(p), []).append(p[1])
    want = {}
    for members in groups.values():
        low = min(members, key=lambda v: v.encode())
        for m in members:
            want[m] = (low, len(members))
    got = {r.subscriber: (r.cluster_id, r.size) for r in JOBS["identity_clusters"](spark, odd).collect()}
    assert got == want


def test_contact_rank_scores(spark, sf001):
    edges = duckdb.sql(JOBS_SQL_MERGED.format(folder=sf001)).fetchall()
    nodes = sorted({s for s, _, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0) + w
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.node: r.score for r in JOBS["contact_rank_scores"](spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert all(math.isclose(got[n], exact[idx[n]], rel_tol=1e-6) for n in nodes)


def test_sm3_dictionary(spark, sf0001):
    rows = JOBS["id_number_sm3_dictionary"](spark, sf0001)
    md5_ids = JOBS["id_number_md5_dictionary"](spark, sf0001).select("id_number")
    assert rows.count() == 1_240_000
    assert rows.select("id_number").exceptAll(md5_ids).count() == 0
    for r in rows.sample(fraction=0.001, seed=3).collect():
        assert r.digest == hashlib.new("sm3", r.id_number.encode()).hexdigest().upper()


def test_phone_split_points(spark, sf0001):
    splits = [r.split_key for r in JOBS["phone_key_split_points"](spark, sf0001).orderBy("range_no").collect()]
    again = [r.split_key for r in JOBS["phone_key_split_points"](spark, sf0001).orderBy("range_no").collect()]
    assert splits == again and len(splits) == 9 and splits == sorted(set(splits))
    digests = sorted(r.digest for r in JOBS["phone_md5_dictionary"](spark, sf0001).select("digest").collect())
    import bisect
    for i, s in enumerate(splits, start=1):
        assert abs(bisect.bisect_left(digests, s) / len(digests) - i / 10) <= 0.03


def test_windowed_stream_counts_closed_windows(spark, odd):
    rows = JOBS["windowed_host_counts_stream"](spark, odd).collect()
    counts = {}
    for _, ts, host in records(odd, "ts, host"):
        if host is None:
            continue
        start = utc(ts).replace(minute=0, second=0, microsecond=0)
        counts[(start, host)] = counts.get((start, host), 0) + 1
    assert rows and all(counts[(r.window_start, r.host)] == r.n for r in rows)
    assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in rows)


PREFIXES = ("('133','153','180','181','189','177','130','131','132','155','156','185','186','176','170',"
            "'134','135','136','137','138','139','150','151','152','157','158','159','178','182','183','184',"
            "'187','188')")
KEPT = f"""(SELECT DISTINCT cdr_id, right(calling, 11) AS a, right(called, 11) AS b
  FROM '{{folder}}/call_records.parquet'
  WHERE length(calling) >= 11 AND length(called) >= 11
    AND substr(right(calling, 11), 1, 3) IN {PREFIXES} AND substr(right(called, 11), 1, 3) IN {PREFIXES})"""
JOBS_SQL_MERGED = f"""
SELECT src, dst, sum(w) FROM (
  SELECT a AS src, b AS dst, count(*) AS w FROM {KEPT} GROUP BY ALL
  UNION ALL SELECT b, a, count(*) FROM {KEPT} GROUP BY ALL) GROUP BY ALL"""
