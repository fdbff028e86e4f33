"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names; the tests run it next to the Spark job and compare
rows.  Shared steps are written once as CTE fragments and composed.  The SQL is
a specification: it favours plain joins and windows over efficiency.
"""

from __future__ import annotations

from linkscope.functions.digests import CHECK_CHARS, CHECK_WEIGHTS
from linkscope.functions.phones import ALLOWED_PREFIXES

_P = "(" + ", ".join(f"'{p}'" for p in ALLOWED_PREFIXES) + ")"
_HOSTS = "(contains(host, 'pics.chatmedia.example') OR contains(host, 'biz.chatmedia.example'))"
_MAC = "^(?s:.+)((?:[0-9a-fA-F]{2}[:-]){5}[0-9a-fA-F]{2})"
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _check(expr: str) -> str:
    terms = " + ".join(f"(ascii(substr({expr}, {i + 1}, 1)) - 48) * {w}"
                       for i, w in enumerate(CHECK_WEIGHTS))
    return (f"CASE WHEN regexp_full_match(substr({expr}, 1, 17), '[0-9]{{17}}') "
            f"THEN substr('{CHECK_CHARS}', (({terms}) % 11) + 1, 1) ELSE ' ' END")


CALL_CTES = f"""
rec AS (SELECT DISTINCT cdr_id, calling, called, start_time FROM call_records),
kept AS (
  SELECT cdr_id, right(calling, 11) AS a, right(called, 11) AS b,
         CASE WHEN day(start_time AT TIME ZONE 'UTC') <= 10 THEN 1
              WHEN day(start_time AT TIME ZONE 'UTC') <= 20 THEN 2 ELSE 3 END AS period
  FROM rec
  WHERE length(calling) >= 11 AND length(called) >= 11
    AND substr(right(calling, 11), 1, 3) IN {_P} AND substr(right(called, 11), 1, 3) IN {_P}),
pedges AS (
  SELECT period, src, dst, count(*)::BIGINT AS weight, 1::BIGINT AS periods
  FROM (SELECT period, a AS src, b AS dst FROM kept UNION ALL SELECT period, b, a FROM kept)
  GROUP BY period, src, dst),
merged AS (SELECT src, dst, sum(weight)::BIGINT AS weight, count(*)::BIGINT AS periods
           FROM pedges GROUP BY src, dst),
lists AS (
  SELECT src, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst)::INTEGER AS rank, dst, weight
  FROM merged WHERE src NOT IN (SELECT src FROM merged GROUP BY src HAVING count(*) > 200))"""

REQUEST_CTES = """
rq AS (SELECT line_no, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM case_requests),
req AS (
  SELECT line_no, json_extract_string(j, '$.guid') AS case_id,
         CASE WHEN json_type(j, '$.sfz') = 'VARCHAR' THEN json_extract_string(j, '$.sfz') END AS id_number,
         CASE WHEN json_type(j, '$.tel') = 'VARCHAR' THEN json_extract_string(j, '$.tel') END AS phone,
         received_at
  FROM rq
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.guid') = 'VARCHAR'),
seeds AS (SELECT DISTINCT phone AS seed FROM req WHERE phone IS NOT NULL),
cases AS (
  SELECT case_id, phone FROM (
    SELECT case_id, phone, row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC, line_no DESC) AS rn
    FROM req WHERE phone IS NOT NULL) WHERE rn = 1)"""

HISTORY_CTES = """
hmerged AS (SELECT src, dst, sum(weight)::BIGINT AS weight FROM pedges WHERE period IN (1, 2) GROUP BY src, dst),
hdeg AS (SELECT src AS node, count(*)::BIGINT AS degree FROM hmerged GROUP BY src HAVING count(*) <= 200),
hlists AS (SELECT * FROM hmerged WHERE src IN (SELECT node FROM hdeg)),
nd AS (SELECT l.src AS seed, l.dst AS contact, d.degree FROM hlists l JOIN hdeg d ON d.node = l.dst
       WHERE l.src IN (SELECT seed FROM seeds)),
hinv AS (SELECT dst AS via, src AS candidate, weight FROM hlists
         WHERE dst NOT IN (SELECT dst FROM hlists GROUP BY dst HAVING count(*) > 200)),
paths AS (SELECT l.src AS seed, l.dst AS via, i.candidate, i.weight FROM hlists l JOIN hinv i ON i.via = l.dst
          WHERE l.src IN (SELECT seed FROM seeds))"""

SIMILAR_CTES = """
rmerged AS (SELECT src, dst, sum(weight)::BIGINT AS weight FROM pedges WHERE period = 3 GROUP BY src, dst),
rlists AS (SELECT * FROM rmerged WHERE src NOT IN (SELECT src FROM rmerged GROUP BY src HAVING count(*) > 200)),
cand AS (SELECT DISTINCT seed, candidate FROM paths WHERE candidate <> seed),
scored AS (
  SELECT c.seed, c.candidate, count(*)::BIGINT AS overlap,
         coalesce(sum(CASE WHEN w.w > 0 THEN 1.0 / w.w END), 0) AS score
  FROM cand c JOIN rlists r ON r.src = c.candidate
       JOIN nd ON nd.seed = c.seed AND nd.contact = r.dst
       LEFT JOIN score_weights w ON w.degree = nd.degree
  GROUP BY c.seed, c.candidate),
similar_top AS (
  SELECT case_id, rank, candidate, overlap, score FROM (
    SELECT k.case_id, s.candidate, s.overlap, round(s.score, 6) AS score,
           row_number() OVER (PARTITION BY k.case_id ORDER BY round(s.score, 6) DESC, s.candidate)::INTEGER AS rank
    FROM cases k JOIN scored s ON s.seed = k.phone WHERE s.overlap > 2 AND s.score > 0)
  WHERE rank <= 3)"""

TRAFFIC_UIN_CTES = f"""
tr AS (SELECT DISTINCT log_id, subscriber, host, referer FROM web_traffic),
up AS (SELECT subscriber, regexp_extract(referer, 'uin=([^&]*)', 1) AS uin FROM tr
       WHERE subscriber IS NOT NULL AND subscriber NOT IN ('', 'none') AND {_HOSTS}
         AND contains(referer, 'uin=') AND NOT contains(referer, 'uin=&')),
pairs AS (SELECT subscriber, uin, count(*)::BIGINT AS n FROM up WHERE uin <> '' GROUP BY subscriber, uin)"""

LINK_CTES = """
seed_ids AS (SELECT subscriber AS seed, uin, row_number() OVER (PARTITION BY subscriber ORDER BY n DESC, uin) AS p
             FROM pairs WHERE subscriber IN (SELECT seed FROM seeds)),
owners AS (SELECT uin, subscriber AS owner, row_number() OVER (PARTITION BY uin ORDER BY n DESC, subscriber) AS orank
           FROM pairs),
firsts AS (SELECT s.seed, s.p, arg_min(o.owner, o.orank) AS linked
           FROM seed_ids s JOIN owners o ON o.uin = s.uin AND o.orank <= 2 AND o.owner <> s.seed
           GROUP BY s.seed, s.p),
best AS (SELECT seed, linked, max(p) AS p FROM firsts GROUP BY seed, linked),
links AS (SELECT k.case_id, (row_number() OVER (PARTITION BY r.seed, k.case_id ORDER BY r.p DESC, r.linked) - 1)::INTEGER AS rank,
                 r.linked
          FROM cases k JOIN best r ON r.seed = k.phone)"""

MATCH_CTES = """
ids AS (SELECT id_number, case_id FROM (
          SELECT id_number, case_id, row_number() OVER (PARTITION BY id_number ORDER BY received_at DESC, line_no DESC) AS rn
          FROM req WHERE id_number IS NOT NULL) WHERE rn = 1),
ml AS (SELECT i.case_id, c.phone, c.updated_at FROM crm_records c JOIN ids i ON i.id_number = c.id_number
       WHERE c.removed = '0'),
firstseen AS (SELECT case_id, phone, min(updated_at) AS t FROM ml GROUP BY case_id, phone),
five AS (SELECT case_id, ordinal, phone FROM (
           SELECT case_id, phone, row_number() OVER (PARTITION BY case_id ORDER BY t, phone)::INTEGER AS ordinal
           FROM firstseen) WHERE ordinal <= 5)"""

DICT_CTES = f"""
regions AS (SELECT DISTINCT lpad(CAST(region_code AS VARCHAR), 6, '0') AS region FROM region_codes),
days AS (SELECT strftime(d, '%Y%m%d') AS day FROM range(DATE '2001-01-01', DATE '2001-02-01', INTERVAL 1 DAY) t(d)),
serials AS (SELECT lpad(CAST(i AS VARCHAR), 3, '0') AS s FROM range(1000) t(i)),
bodies AS (SELECT region || day || s AS b FROM regions, days, serials),
dict AS (SELECT md5(b || {_check('b')}) AS digest, b || {_check('b')} AS id_number FROM bodies),
keyed AS (SELECT digest AS key, max(id_number) AS value FROM dict GROUP BY digest)"""

ACCOUNT_CTES = """
al AS (SELECT DISTINCT file_name, line_no, line FROM account_lines),
split AS (SELECT file_name, line_no, line,
                 string_split(regexp_replace(regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', ''), '\\t+$', ''), chr(9)) AS f
          FROM al),
good AS (SELECT * FROM split WHERE len(f) >= 5),
b64 AS (SELECT file_name, line_no, line, f,
               regexp_replace(translate(f[4], '-_', '+/'), '[^A-Za-z0-9+/]', '', 'g') AS u,
               regexp_replace(translate(f[5], '-_', '+/'), '[^A-Za-z0-9+/]', '', 'g') AS r
        FROM good),
parsed AS (
  SELECT file_name, line_no, line,
         try_strptime(f[1], '%Y%m%d%H%M%S') AS ts, f[2] AS account, f[3] AS ip,
         CASE WHEN length(u) % 4 <> 1 THEN try(decode(from_base64(u || repeat('=', (4 - length(u) % 4) % 4)))) END AS url,
         CASE WHEN length(r) % 4 <> 1 THEN try(decode(from_base64(r || repeat('=', (4 - length(r) % 4) % 4)))) END AS referer,
         CASE WHEN len(f) >= 6 THEN f[6] END AS agent
  FROM b64)"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(fragments) + "\n"


CALL_CONTACT_EDGES = _with(CALL_CTES) + "SELECT period, src, dst, weight, periods FROM pedges"
MERGE_CONTACT_EDGES = _with(CALL_CTES) + "SELECT src, dst, weight, periods FROM merged"
RANKED_CONTACT_LISTS = _with(CALL_CTES) + "SELECT src, rank, dst, weight FROM lists"
PACKED_CONTACT_LISTS = _with(CALL_CTES) + """
SELECT src, src || chr(9) || string_agg(dst || ':' || CAST(weight AS VARCHAR) || '|', '' ORDER BY rank) AS line
FROM lists GROUP BY src"""
CONTACT_DEGREES = _with(CALL_CTES) + """
SELECT src AS node, count(*)::BIGINT AS degree FROM merged GROUP BY src HAVING count(*) <= 200"""
TOP_CONTACTS_PER_SUBSCRIBER = _with(CALL_CTES) + """
SELECT src, rank, dst, weight FROM (
  SELECT src, dst, weight, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst)::INTEGER AS rank FROM merged)
WHERE rank <= 3"""
NEW_CONTACTS_RECENT = _with(CALL_CTES) + """
SELECT src, dst, weight FROM pedges p WHERE period = 3
  AND NOT EXISTS (SELECT 1 FROM pedges q WHERE q.src = p.src AND q.dst = p.dst AND q.period < 3)"""
HUB_NUMBERS = _with(CALL_CTES) + """
SELECT src AS node, count(*)::BIGINT AS contacts, sum(weight)::BIGINT AS calls FROM merged
GROUP BY src HAVING count(*) > 200"""
INVERTED_CONTACT_LISTS = _with(CALL_CTES, """
inv AS (SELECT dst AS key, src AS item, weight FROM lists)""") + """
SELECT key, row_number() OVER (PARTITION BY key ORDER BY weight DESC, item)::INTEGER AS rank, item, weight
FROM inv WHERE key NOT IN (SELECT key FROM inv GROUP BY key HAVING count(*) > 200)"""
ACCUMULATE_CONTACT_EDGES = _with(CALL_CTES) + """
SELECT src, dst, sum(weight)::BIGINT AS weight, count(*)::BIGINT AS periods, max(period)::INTEGER AS last_period
FROM pedges GROUP BY src, dst"""
STREAMING_CONTACT_EDGES = _with(CALL_CTES) + "SELECT src, dst, weight FROM merged"

LATE_CALL_AUDIT = """
SELECT batch_date, (batch_date - CAST(start_time AT TIME ZONE 'UTC' AS DATE))::INTEGER AS delay_days,
       count(*)::BIGINT AS records, count(*) FILTER (WHERE called IS NULL OR called = '')::BIGINT AS null_called
FROM (SELECT DISTINCT cdr_id, called, start_time, batch_date FROM call_records)
GROUP BY ALL"""

CALL_RECORD_VALIDATION = f"""
SELECT cdr_id,
       CASE WHEN length(calling) >= 11 THEN right(calling, 11) ELSE calling END AS calling,
       CASE WHEN length(called) >= 11 THEN right(called, 11) ELSE called END AS called,
       CASE WHEN calling IS NULL OR length(calling) < 11 THEN 'short_calling'
            WHEN called IS NULL OR length(called) < 11 THEN 'short_called'
            WHEN substr(right(calling, 11), 1, 3) NOT IN {_P} OR substr(right(called, 11), 1, 3) NOT IN {_P} THEN 'prefix'
            WHEN NOT regexp_full_match(right(calling, 11), '[0-9]{{11}}')
              OR NOT regexp_full_match(right(called, 11), '[0-9]{{11}}') THEN 'not_digits'
            ELSE 'ok' END AS reason
FROM (SELECT DISTINCT cdr_id, calling, called FROM call_records)"""

SNAPSHOT_CTES = """
sl AS (SELECT snapshot, split_part(line, chr(9), 1) AS key, substr(line, strpos(line, chr(9)) + 1) AS value
       FROM contact_snapshots WHERE strpos(line, chr(9)) > 0)"""

SNAPSHOT_EDGE_TOTALS = _with(SNAPSHOT_CTES, """
pieces AS (SELECT snapshot, key, unnest(string_split(value, '|')) AS piece FROM sl),
ent AS (SELECT snapshot, key, split_part(piece, ':', 1) AS item, substr(piece, strpos(piece, ':') + 1) AS w
        FROM pieces WHERE piece <> '' AND strpos(piece, ':') > 0),
ok AS (SELECT snapshot, key, item, max(CAST(w AS BIGINT)) AS weight FROM ent
       WHERE regexp_full_match(w, '[0-9]+') GROUP BY snapshot, key, item)""") + """
SELECT key, item, sum(weight)::BIGINT AS weight, count(*)::BIGINT AS snapshots FROM ok GROUP BY key, item"""

SEED_CONTACT_LOOKUP = _with(REQUEST_CTES, SNAPSHOT_CTES) + """
SELECT key, snapshot, value FROM (
  SELECT key, snapshot, value, row_number() OVER (PARTITION BY key ORDER BY snapshot, value) AS rn
  FROM sl WHERE key IN (SELECT seed FROM seeds)) WHERE rn = 1"""
SEED_CONTACT_HISTORY = _with(REQUEST_CTES, SNAPSHOT_CTES) + """
SELECT snapshot, key, value FROM sl WHERE key IN (SELECT seed FROM seeds)"""

REQUEST_PARSE = _with(REQUEST_CTES) + "SELECT line_no, case_id, id_number, phone, received_at FROM req"
SEED_CONTACT_DEGREES = _with(CALL_CTES, REQUEST_CTES, HISTORY_CTES) + "SELECT seed, contact, degree FROM nd"
SEED_TWO_HOP_PATHS = _with(CALL_CTES, REQUEST_CTES, HISTORY_CTES) + "SELECT seed, via, candidate, weight FROM paths"
SIMILAR_SUBSCRIBERS_TOP3 = _with(CALL_CTES, REQUEST_CTES, HISTORY_CTES, SIMILAR_CTES) + \
    "SELECT case_id, rank, candidate, overlap, score FROM similar_top"

SUBSCRIBER_UIN_PAIRS = _with(TRAFFIC_UIN_CTES) + "SELECT subscriber, uin, n FROM pairs"
SEED_IDENTIFIER_LOOKUP = _with(REQUEST_CTES, TRAFFIC_UIN_CTES) + """
SELECT subscriber AS seed, row_number() OVER (PARTITION BY subscriber ORDER BY n DESC, uin)::INTEGER AS position, uin, n
FROM pairs WHERE subscriber IN (SELECT seed FROM seeds)"""
UIN_OWNER_LISTS = _with(TRAFFIC_UIN_CTES) + """
SELECT uin, row_number() OVER (PARTITION BY uin ORDER BY n DESC, subscriber)::INTEGER AS rank, subscriber, n FROM pairs"""
IDENTIFIER_LINKED_SUBSCRIBERS = _with(REQUEST_CTES, TRAFFIC_UIN_CTES, LINK_CTES) + \
    "SELECT case_id, rank, linked FROM links"

SEED_K_HOP_REACH = _with(CALL_CTES, REQUEST_CTES, """
hubs AS (SELECT src FROM merged GROUP BY src HAVING count(*) > 200),
g AS (SELECT src, dst FROM merged WHERE src NOT IN (SELECT src FROM hubs) AND dst NOT IN (SELECT src FROM hubs)),
l1 AS (SELECT DISTINCT s.seed, g.dst AS node FROM seeds s JOIN g ON g.src = s.seed),
l2 AS (SELECT DISTINCT l1.seed, g.dst AS node FROM l1 JOIN g ON g.src = l1.node),
l3 AS (SELECT DISTINCT l2.seed, g.dst AS node FROM l2 JOIN g ON g.src = l2.node),
alls AS (SELECT seed, node, 1 AS hops FROM l1 UNION ALL SELECT seed, node, 2 FROM l2
         UNION ALL SELECT seed, node, 3 FROM l3)""") + """
SELECT seed, node AS subscriber, min(hops)::INTEGER AS hops FROM alls WHERE node <> seed GROUP BY seed, node"""

CASE_PHONE_MATCHES = _with(REQUEST_CTES, MATCH_CTES) + "SELECT DISTINCT case_id, phone FROM ml"
STREAMING_CASE_MATCHES = CASE_PHONE_MATCHES
CASE_FIRST_FIVE_PHONES = _with(REQUEST_CTES, MATCH_CTES) + "SELECT case_id, ordinal, phone FROM five"
CASE_MATCH_SUMMARY = _with(REQUEST_CTES, MATCH_CTES) + \
    "SELECT count(DISTINCT case_id)::BIGINT AS cases, count(*)::BIGINT AS phones FROM five"
CASE_RESULT_LINES = _with(CALL_CTES, REQUEST_CTES, HISTORY_CTES, SIMILAR_CTES, TRAFFIC_UIN_CTES, LINK_CTES,
                          MATCH_CTES, """
coded AS (SELECT case_id, '10' AS code, ordinal, phone AS value FROM five
          UNION ALL SELECT case_id, '20', rank, linked FROM links
          UNION ALL SELECT case_id, '3', rank, candidate FROM similar_top)""") + """
SELECT case_id, code, ordinal, value, case_id || code || CAST(ordinal AS VARCHAR) || chr(9) || value AS line FROM coded"""

CRM_PHONE_CURRENT_OWNER = """
SELECT phone, crm_id, id_number, coalesce(trim(removed) = '0', false) AS active FROM (
  SELECT right(phone, 11) AS phone, crm_id, id_number, removed,
         row_number() OVER (PARTITION BY right(phone, 11) ORDER BY updated_at DESC, crm_id DESC) AS rn
  FROM (SELECT DISTINCT crm_id, phone, removed, id_number, updated_at FROM crm_records)
  WHERE length(phone) >= 11) WHERE rn = 1"""

ID_CHECK_DIGIT_AUDIT = f"""
SELECT id_number, expected, (length(id_number) = 18 AND substr(id_number, 18, 1) = expected) AS ok FROM (
  SELECT id_number, {_check('id_number')} AS expected
  FROM (SELECT DISTINCT id_number FROM crm_records WHERE id_number IS NOT NULL))"""

SALTED_ROW_KEYS = """
SELECT crm_id, ((crm_id % 20 + 20) % 20)::INTEGER AS bucket,
       lower(lpad(hex((crm_id % 20 + 20) % 20), 16, '0') || lpad(hex(crm_id), 16, '0')) AS row_key
FROM (SELECT DISTINCT crm_id FROM crm_records)"""

ID_NUMBER_MD5_DICTIONARY = _with(DICT_CTES) + "SELECT digest, id_number FROM dict"
PHONE_MD5_DICTIONARY = """
SELECT md5(prefix || lpad(CAST(i AS VARCHAR), 4, '0')) AS digest, prefix || lpad(CAST(i AS VARCHAR), 4, '0') AS phone
FROM (SELECT DISTINCT prefix FROM phone_blocks), range(10000) t(i)"""
ID_KEYED_TABLE_LOAD = _with(DICT_CTES) + "SELECT key, value FROM keyed"
ID_KEYED_TABLE_ADD_REGION = _with(DICT_CTES, f"""
abodies AS (SELECT '990999' || day || s AS b FROM days, serials),
added AS (SELECT md5(b || {_check('b')}) AS key, max(b || {_check('b')}) AS value FROM abodies GROUP BY 1)""") + """
SELECT key, value FROM keyed WHERE key NOT IN (SELECT key FROM added) UNION ALL SELECT key, value FROM added"""

PROBE_CTES = f"""
pk AS (SELECT key, digest FROM (
         SELECT lower(regexp_replace(digest, {_TRIM}, '', 'g')) AS key, digest,
                row_number() OVER (PARTITION BY lower(regexp_replace(digest, {_TRIM}, '', 'g'))
                                   ORDER BY submitted_at DESC, probe_id DESC) AS rn
         FROM digest_probes) WHERE rn = 1 AND key <> '')"""
DIGEST_LOOKUP_HITS = _with(DICT_CTES, PROBE_CTES) + \
    "SELECT p.digest, d.id_number FROM pk p JOIN dict d ON d.digest = p.key"
PHONE_DIGEST_LOOKUP = _with(PROBE_CTES, """
phones AS (SELECT md5(prefix || lpad(CAST(i AS VARCHAR), 4, '0')) AS digest,
                  prefix || lpad(CAST(i AS VARCHAR), 4, '0') AS phone
           FROM (SELECT DISTINCT prefix FROM phone_blocks), range(10000) t(i))""") + \
    "SELECT p.digest, d.phone FROM pk p JOIN phones d ON d.digest = p.key"
DIGEST_LOOKUP_ALL = _with(DICT_CTES, PROBE_CTES) + \
    "SELECT p.digest, coalesce(d.id_number, '') AS id_number FROM pk p LEFT JOIN dict d ON d.digest = p.key"
DIGEST_PROBE_SPLIT = _with(DICT_CTES) + """
SELECT p.probe_id, p.digest, d.id_number IS NOT NULL AS hit, coalesce(d.id_number, CAST(p.probe_id AS VARCHAR)) AS value
FROM (SELECT DISTINCT probe_id, digest FROM digest_probes) p LEFT JOIN dict d ON d.digest = p.digest"""
KEYED_SCAN_BY_KEYS = _with(DICT_CTES) + f"""
SELECT key, value FROM keyed WHERE key IN (SELECT regexp_replace(digest, {_TRIM}, '', 'g') FROM digest_probes)"""
KEY_RANGE_SKEW_REPORT = _with(DICT_CTES, """
r AS (SELECT CASE WHEN digest < '2' THEN '' WHEN digest < '4' THEN '2' WHEN digest < '6' THEN '4'
                  WHEN digest < '8' THEN '6' WHEN digest < 'a' THEN '8' WHEN digest < 'c' THEN 'a'
                  WHEN digest < 'e' THEN 'c' ELSE 'e' END AS range_start FROM dict),
ranges AS (SELECT * FROM (VALUES (''), ('2'), ('4'), ('6'), ('8'), ('a'), ('c'), ('e')) t(range_start)),
c AS (SELECT ranges.range_start, count(r.range_start)::BIGINT AS rows
      FROM ranges LEFT JOIN r ON r.range_start = ranges.range_start GROUP BY ranges.range_start)""") + """
SELECT range_start, rows,
       CASE WHEN min(rows) OVER () = 0 THEN NULL ELSE rows / min(rows) OVER () END AS ratio,
       sum(rows) OVER ()::BIGINT AS total FROM c"""

HOST_CTES = """
hc AS (SELECT host, count(*)::BIGINT AS n FROM (SELECT DISTINCT log_id, host FROM web_traffic)
       WHERE host IS NOT NULL GROUP BY host)"""
HOST_HIT_COUNTS = _with(HOST_CTES) + "SELECT host, n FROM hc"
STREAMING_HOST_COUNTS = HOST_HIT_COUNTS
TOP_HOSTS = _with(HOST_CTES) + """
SELECT rank, host, n FROM (SELECT row_number() OVER (ORDER BY n DESC, host)::INTEGER AS rank, host, n FROM hc)
WHERE rank <= 100000"""
DAILY_HOST_HITS = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, lower(host) AS host, count(*)::BIGINT AS records,
       count(DISTINCT CASE WHEN subscriber NOT IN ('', 'none') THEN subscriber END)::BIGINT AS subscribers,
       sum(bytes_down)::BIGINT AS bytes
FROM (SELECT DISTINCT log_id, ts, host, subscriber, bytes_down FROM web_traffic) WHERE host IS NOT NULL
GROUP BY ALL"""
HOURLY_HOST_TRAFFIC = """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, lower(host) AS host, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR)::BIGINT AS late
FROM (SELECT DISTINCT log_id, ts, received_at, host FROM web_traffic) WHERE host IS NOT NULL
GROUP BY ALL"""

DEVICE_CTES = """
dp AS (SELECT subscriber, device_id, count(*)::BIGINT AS n
       FROM (SELECT DISTINCT log_id, subscriber, device_id FROM web_traffic)
       WHERE subscriber IS NOT NULL AND subscriber <> '' AND device_id IS NOT NULL AND device_id <> ''
       GROUP BY subscriber, device_id)"""
SUBSCRIBER_DEVICE_PAIRS = _with(DEVICE_CTES) + "SELECT subscriber, device_id, n FROM dp"
SHARED_DEVICE_SUBSCRIBERS = _with(DEVICE_CTES) + """
SELECT device_id, count(*)::BIGINT AS subscribers, sum(n)::BIGINT AS records FROM dp
GROUP BY device_id HAVING count(*) >= 2"""

SUBSCRIBER_MAC_PAIRS = f"""
WITH m AS (SELECT subscriber, regexp_extract(url, '{_MAC}', 1) AS m1, regexp_extract(referer, '{_MAC}', 1) AS m2
           FROM web_traffic WHERE subscriber IS NOT NULL)
SELECT DISTINCT subscriber, lower(regexp_replace(mac, '[:-]', '', 'g')) AS mac
FROM (SELECT subscriber, m1 AS mac FROM m UNION ALL SELECT subscriber, m2 FROM m) WHERE mac <> ''"""

SUBSCRIBER_ACTIVITY_PROFILE = _with(CALL_CTES, f"""
cf AS (SELECT a AS subscriber, b AS other FROM kept UNION ALL SELECT b, a FROM kept WHERE a <> b),
calls AS (SELECT subscriber, count(*)::BIGINT AS calls, count(DISTINCT CASE WHEN other <> subscriber THEN other END)::BIGINT AS contacts
          FROM cf GROUP BY subscriber),
tw AS (SELECT right(subscriber, 11) AS subscriber, device_id, host, url, referer
       FROM (SELECT DISTINCT log_id, subscriber, device_id, host, url, referer FROM web_traffic)
       WHERE length(subscriber) >= 11),
web AS (SELECT subscriber, count(*)::BIGINT AS records,
               count(DISTINCT CASE WHEN device_id <> '' THEN upper(device_id) END)::BIGINT AS devices
        FROM tw GROUP BY subscriber),
uins AS (SELECT subscriber, count(DISTINCT regexp_extract(referer, 'uin=([^&]*)', 1))::BIGINT AS uins FROM tw
         WHERE {_HOSTS} AND contains(referer, 'uin=') AND NOT contains(referer, 'uin=&')
           AND regexp_extract(referer, 'uin=([^&]*)', 1) <> '' GROUP BY subscriber),
macs AS (SELECT subscriber, count(DISTINCT mac)::BIGINT AS macs FROM (
           SELECT subscriber, lower(regexp_replace(regexp_extract(url, '{_MAC}', 1), '[:-]', '', 'g')) AS mac FROM tw
           UNION ALL
           SELECT subscriber, lower(regexp_replace(regexp_extract(referer, '{_MAC}', 1), '[:-]', '', 'g')) FROM tw)
         WHERE mac <> '' GROUP BY subscriber),
people AS (SELECT subscriber FROM calls UNION SELECT subscriber FROM web)""") + """
SELECT p.subscriber, coalesce(calls, 0)::BIGINT AS calls, coalesce(contacts, 0)::BIGINT AS contacts,
       coalesce(records, 0)::BIGINT AS records, coalesce(devices, 0)::BIGINT AS devices,
       coalesce(uins, 0)::BIGINT AS uins, coalesce(macs, 0)::BIGINT AS macs
FROM people p LEFT JOIN calls USING (subscriber) LEFT JOIN web USING (subscriber)
     LEFT JOIN uins USING (subscriber) LEFT JOIN macs USING (subscriber)"""

ACCOUNT_LINE_PARSE = _with(ACCOUNT_CTES) + \
    "SELECT file_name, line_no, ts, account, ip, url, referer, agent FROM parsed"
ACCOUNT_LOG_STREAM_PARSE = ACCOUNT_LINE_PARSE
ACCOUNT_UIN_PAIRS = _with(ACCOUNT_CTES) + """
SELECT account, regexp_extract(referer, 'uin=([^&]*)', 1) AS uin, count(*)::BIGINT AS n FROM parsed
WHERE account IS NOT NULL AND account NOT IN ('', 'none') AND url IS NOT NULL AND referer IS NOT NULL
  AND len(string_split(url, '/')) >= 3
  AND (contains(string_split(url, '/')[3], 'pics.chatmedia.example')
       OR contains(string_split(url, '/')[3], 'biz.chatmedia.example'))
  AND contains(referer, 'uin=') AND NOT contains(referer, 'uin=&')
  AND regexp_extract(referer, 'uin=([^&]*)', 1) <> ''
GROUP BY ALL"""
ACCOUNT_LINE_COUNTS = _with(ACCOUNT_CTES) + """
SELECT account, count(*)::BIGINT AS n FROM parsed WHERE octet_length(encode(line)) + 1 < 2147483647 GROUP BY account"""


ACCOUNT_TOP_HOSTS = _with(ACCOUNT_CTES, """
hosts AS (SELECT string_split(url, '/')[3] AS host, count(*)::BIGINT AS n FROM parsed
          WHERE url IS NOT NULL AND len(string_split(url, '/')) >= 3 GROUP BY 1)""") + """
SELECT rank, host, n FROM (SELECT row_number() OVER (ORDER BY n DESC, host)::INTEGER AS rank, host, n FROM hosts)
WHERE rank <= 100000"""

SNAPSHOT_NEW_CONTACTS = _with(SNAPSHOT_CTES, """
pieces AS (SELECT snapshot, key, unnest(string_split(value, '|')) AS piece FROM sl),
ent AS (SELECT snapshot, key, split_part(piece, ':', 1) AS item, substr(piece, strpos(piece, ':') + 1) AS w
        FROM pieces WHERE piece <> '' AND strpos(piece, ':') > 0),
ok AS (SELECT snapshot, key, item, max(CAST(w AS BIGINT)) AS weight FROM ent
       WHERE regexp_full_match(w, '[0-9]+') GROUP BY snapshot, key, item),
latest AS (SELECT max(snapshot) AS s FROM contact_snapshots)""") + """
SELECT key, item, weight FROM ok WHERE snapshot = (SELECT s FROM latest)
  AND NOT EXISTS (SELECT 1 FROM ok o WHERE o.key = ok.key AND o.item = ok.item AND o.snapshot < (SELECT s FROM latest))"""


RECORD_FILE_CTES = r"""
rf AS (SELECT file_name, string_split(file_name, '/')[-1] AS base_name, record_separator AS sep,
              CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS body FROM record_files),
cut AS (SELECT file_name, base_name, CASE WHEN coalesce(sep, '') = '' THEN regexp_split_to_array(body, '\r\n|\r|\n')
                                          ELSE string_split(body, sep) END AS pieces FROM rf),
numbered AS (SELECT file_name, base_name, len(pieces) AS n, unnest(pieces) AS record,
                    unnest(range(len(pieces))) AS record_no FROM cut),
recs AS (SELECT file_name, record_no, list_reverse(fields) AS names, len(fields) AS width,
                string_split(regexp_replace(record, '\t+$', ''), chr(9)) AS v
         FROM numbered JOIN file_layouts USING (base_name) WHERE record <> '' OR record_no < n - 1),
full_recs AS (SELECT * FROM recs WHERE len(v) >= width)"""
NAMED_FIELD_COUNTS = _with(RECORD_FILE_CTES) + """
SELECT v[width + 1 - list_position(names, 'name')] AS name, count(*)::BIGINT AS n FROM full_recs
WHERE list_contains(names, 'name') GROUP BY 1"""
DELIMITED_TRAFFIC_LOAD = _with(RECORD_FILE_CTES, """
picked AS (SELECT file_name, record_no, """ + ", ".join(
    f"CASE WHEN list_contains(names, '{c}') THEN v[width + 1 - list_position(names, '{c}')] END AS {c}"
    for c in ("ts", "subscriber", "device_id", "host", "url", "referer")) + " FROM full_recs)") + """
SELECT file_name, record_no, CASE WHEN regexp_full_match(ts, '[0-9]{14}') THEN try_strptime(ts, '%Y%m%d%H%M%S') END AS ts,
       subscriber, device_id, host, url, referer FROM picked"""

CELL_BUSY_HOURS = """
WITH c AS (SELECT DISTINCT cdr_id, cell_id, epoch_us(start_time) AS s,
                  epoch_us(start_time) + greatest(coalesce(duration_s, 0), 0)::BIGINT * 1000000 AS e FROM call_records),
h AS (SELECT cell_id, s, e, unnest(generate_series(s // 3600000000, e // 3600000000)) AS hour FROM c),
l AS (SELECT cell_id, hour, sum(least(e, (hour + 1) * 3600000000) - greatest(s, hour * 3600000000))::BIGINT AS busy,
             count(*) FILTER (WHERE s // 3600000000 = hour)::BIGINT AS calls
      FROM h WHERE hour * 3600000000 < e OR hour = s // 3600000000 GROUP BY cell_id, hour),
r AS (SELECT *, row_number() OVER (PARTITION BY cell_id, hour // 24 ORDER BY busy DESC, hour) AS rn FROM l)
SELECT cell_id, DATE '1970-01-01' + (hour // 24)::INTEGER AS day, make_timestamp(hour * 3600000000) AS busy_hour,
       busy / 3600000000.0 AS erlangs, calls FROM r WHERE rn = 1"""

SUBSCRIBER_WEB_SESSIONS = """
WITH t AS (SELECT DISTINCT log_id, right(subscriber, 11) AS subscriber, ts, lower(host) AS host, bytes_down
           FROM web_traffic WHERE length(subscriber) >= 11 AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY subscriber ORDER BY ts, log_id) <= INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS opens FROM t),
s AS (SELECT *, sum(opens) OVER (PARTITION BY subscriber ORDER BY ts, log_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT subscriber, min(ts) AS started_at, max(ts) AS ended_at, count(*)::BIGINT AS records,
       count(DISTINCT host)::BIGINT AS hosts, sum(bytes_down)::BIGINT AS bytes FROM s GROUP BY subscriber, session"""


CONTACT_COMMUNITIES = _with(CALL_CTES).replace("WITH", "WITH RECURSIVE", 1) + """,
links AS (SELECT src, dst, weight FROM merged WHERE src <> dst),
voters AS (SELECT * FROM links UNION ALL SELECT src, src, max(weight) FROM links GROUP BY src),
rounds AS (
  SELECT 0 AS round, src AS node, src AS label FROM (SELECT DISTINCT src FROM links)
  UNION ALL
  SELECT round + 1, node, label FROM (
    SELECT round, dst AS node, label, row_number() OVER (PARTITION BY dst ORDER BY sum(weight) DESC, label) AS rn
    FROM rounds JOIN voters ON src = node WHERE round < 10 GROUP BY round, dst, label) WHERE rn = 1)
SELECT node AS subscriber, label AS community, count(*) OVER (PARTITION BY label)::BIGINT AS size
FROM rounds WHERE round = 10"""

CONTACT_GRAPH_RELEASE = _with(CALL_CTES, """
inverted AS (SELECT dst AS key, src AS item, weight FROM lists
             WHERE dst NOT IN (SELECT dst FROM lists GROUP BY dst HAVING count(*) > 200)),
degrees AS (SELECT src AS node, count(*) AS degree FROM merged GROUP BY src HAVING count(*) <= 200)""") + """
SELECT 'edges' AS table_name, count(*)::BIGINT AS records, count(DISTINCT src)::BIGINT AS keys, coalesce(sum(weight), 0)::BIGINT AS total FROM pedges
UNION ALL SELECT 'merged', count(*), count(DISTINCT src), coalesce(sum(weight), 0) FROM merged
UNION ALL SELECT 'lists', count(*), count(DISTINCT src), coalesce(sum(weight), 0) FROM lists
UNION ALL SELECT 'inverse', count(*), count(DISTINCT key), coalesce(sum(weight), 0) FROM inverted
UNION ALL SELECT 'degrees', count(*), count(DISTINCT node), coalesce(sum(degree), 0) FROM degrees"""


HOST_USER_RETENTION = """
WITH d AS (SELECT DISTINCT lower(host) AS host, right(subscriber, 11) AS u, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
           FROM web_traffic WHERE length(subscriber) >= 11),
f AS (SELECT *, min(day) OVER (PARTITION BY host, u) AS first_day FROM d)
SELECT host, first_day, (day - first_day)::INTEGER AS days_after, count(*)::BIGINT AS users FROM f GROUP BY ALL"""

EXPORTED_IDENTIFIER_PAIRS = f"""
WITH t AS ({DELIMITED_TRAFFIC_LOAD}),
found AS (
  SELECT file_name, record_no, 'device' AS kind, subscriber, device_id AS identifier FROM t WHERE subscriber <> ''
  UNION
  SELECT file_name, record_no, 'uin', subscriber, regexp_extract(referer, 'uin=([^&]*)', 1) FROM t
  WHERE subscriber NOT IN ('', 'none') AND ({_HOSTS} OR contains(host, 'cdnhub.example'))
    AND contains(referer, 'uin=') AND NOT contains(referer, 'uin=&')
  UNION
  SELECT file_name, record_no, 'mac', subscriber, lower(regexp_replace(regexp_extract(url, '{_MAC}', 1), '[:-]', '', 'g')) FROM t
  UNION
  SELECT file_name, record_no, 'mac', subscriber, lower(regexp_replace(regexp_extract(referer, '{_MAC}', 1), '[:-]', '', 'g')) FROM t)
SELECT kind, subscriber, identifier, count(*)::BIGINT AS n FROM found
WHERE subscriber IS NOT NULL AND identifier <> '' GROUP BY ALL"""

CASE_PHONES_BY_SOURCE = _with(REQUEST_CTES, MATCH_CTES, """
named AS (SELECT case_id, phone, row_number() OVER (PARTITION BY case_id ORDER BY received_at, line_no) AS place
          FROM req WHERE phone <> ''),
every AS (SELECT case_id, phone, 1 AS s, ordinal AS place FROM five UNION ALL SELECT case_id, phone, 2, place FROM named),
once AS (SELECT *, row_number() OVER (PARTITION BY case_id, phone ORDER BY s, place) AS seen FROM every),
numbered AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY s, place)::INTEGER AS ordinal FROM once WHERE seen = 1)""") + """
SELECT case_id, ordinal, phone, CASE s WHEN 1 THEN 'register' ELSE 'request' END AS source FROM numbered WHERE ordinal <= 5"""

CALLER_PEAK_REACH = f"""
WITH c AS (SELECT DISTINCT right(calling, 11) AS a, right(called, 11) AS b, start_time AS t FROM call_records
           WHERE length(calling) >= 11 AND length(called) >= 11 AND right(calling, 11) <> right(called, 11)
             AND substr(right(calling, 11), 1, 3) IN {_P} AND substr(right(called, 11), 1, 3) IN {_P}),
opened AS (SELECT w.a, w.t, count(DISTINCT c.b) AS reach
           FROM (SELECT DISTINCT a, t FROM c) w JOIN c ON c.a = w.a AND c.t >= w.t AND c.t < w.t + INTERVAL 24 HOUR
           GROUP BY w.a, w.t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY reach DESC, t) AS rn FROM opened)
SELECT a AS caller, reach::BIGINT AS reach, t AS peak_start FROM ranked WHERE rn = 1"""

CONTACT_TIE_OVERLAP = _with(CALL_CTES, """
ties AS (SELECT src, dst, weight FROM merged WHERE src <> dst),
sizes AS (SELECT src AS node, count(*) AS n FROM ties GROUP BY src),
common AS (SELECT p.src AS a, q.src AS b, count(*) AS shared FROM ties p JOIN ties q ON p.dst = q.dst AND p.src < q.src GROUP BY ALL)""") + """
SELECT t.src, t.dst, t.weight, coalesce(c.shared, 0)::BIGINT AS shared,
       CASE WHEN s.n + d.n - 2 - coalesce(c.shared, 0) = 0 THEN 0.0::DOUBLE
            ELSE coalesce(c.shared, 0)::DOUBLE / (s.n + d.n - 2 - coalesce(c.shared, 0)) END AS overlap
FROM ties t JOIN sizes s ON s.node = t.src JOIN sizes d ON d.node = t.dst
     LEFT JOIN common c ON c.a = t.src AND c.b = t.dst WHERE t.src < t.dst"""

CUSTOMER_MONTHLY_USAGE = f"""
WITH owner AS ({CRM_PHONE_CURRENT_OWNER}),
line AS (SELECT phone, translate(regexp_replace(id_number, {_TRIM}, '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer
         FROM owner WHERE active),
used AS (
  SELECT right(calling, 11) AS phone, start_time AS t, 1 AS calls, greatest(coalesce(duration_s, 0), 0) AS seconds, 0 AS records, 0 AS bytes
  FROM (SELECT DISTINCT cdr_id, calling, start_time, duration_s FROM call_records) WHERE length(calling) >= 11
  UNION ALL
  SELECT right(subscriber, 11), ts, 0, 0, 1, coalesce(bytes_down, 0)
  FROM (SELECT DISTINCT log_id, subscriber, ts, bytes_down FROM web_traffic) WHERE length(subscriber) >= 11)
SELECT customer, CAST(date_trunc('month', t AT TIME ZONE 'UTC') AS DATE) AS month, count(DISTINCT phone)::BIGINT AS phones,
       sum(calls)::BIGINT AS calls, sum(seconds)::BIGINT AS seconds, sum(records)::BIGINT AS records, sum(bytes)::BIGINT AS bytes
FROM used JOIN line USING (phone) WHERE customer <> '' GROUP BY ALL"""

DEPARTED_SUBSCRIBER_ERASURE = """
WITH gone AS (SELECT right(phone, 11) AS phone FROM crm_records WHERE length(phone) >= 11
              GROUP BY 1 HAVING bool_and(coalesce(removed = '1', false))),
c AS (SELECT CASE WHEN length(calling) >= 11 THEN right(calling, 11) END AS a,
             CASE WHEN length(called) >= 11 THEN right(called, 11) END AS b FROM call_records),
l AS (SELECT split_part(line, chr(9), 1) AS k, substr(line, strpos(line, chr(9)) + 1) AS rest
      FROM contact_snapshots WHERE strpos(line, chr(9)) > 0),
lk AS (SELECT CASE WHEN length(k) >= 11 THEN right(k, 11) END AS k, rest FROM l),
e AS (SELECT unnest(string_split(rest, '|')) AS entry FROM lk WHERE k IS NULL OR k NOT IN (SELECT phone FROM gone)),
i AS (SELECT split_part(entry, ':', 1) AS item FROM e WHERE contains(entry, ':'))
SELECT phone, (SELECT count(*) FROM c WHERE a = phone OR b = phone)::BIGINT AS calls,
       (SELECT count(*) FROM web_traffic WHERE length(subscriber) >= 11 AND right(subscriber, 11) = phone)::BIGINT AS traffic,
       (SELECT count(*) FROM lk WHERE k = phone)::BIGINT AS lists,
       (SELECT count(*) FROM i WHERE length(item) >= 11 AND right(item, 11) = phone)::BIGINT AS entries
FROM gone"""


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every job the SQL can state exactly."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and isinstance(sql, str) and sql.lstrip().startswith(("WITH", "SELECT"))
            and not name.endswith("_CTES")}
