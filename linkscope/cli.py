"""Command-line entry points.

    python -m linkscope.cli call-edges --input DIR [DIR ...] --output DIR --settings FILE
    python -m linkscope.cli merge-edges --input DIR [DIR ...] --output DIR
    python -m linkscope.cli case-matches --requests FILE --register DIR --output DIR --settings FILE
    python -m linkscope.cli similar --history DIR [DIR ...] --recent DIR [DIR ...] --requests FILE --weights FILE --output DIR [--settings FILE]
    python -m linkscope.cli traffic-pairs --input DIR [DIR ...] --output DIR --settings FILE
    python -m linkscope.cli find-lists --keys FILE --snapshots DIR --output DIR
    python -m linkscope.cli lookup --keys FILE --table DIR --output DIR
    python -m linkscope.cli export NAME --tables DIR --output DIR
    python -m linkscope.cli run NAME --tables DIR --output DIR

``call-edges`` builds per-period contact edges from raw delimited call logs;
its settings file (``key=value`` lines) names the column positions, the
delimiter regex, the time format and the number of output files.  Settings and
input layout are validated before any output is touched.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.exports import EXPORTS, write_identifier_pairs, write_similar
from linkscope.functions import has_allowed_prefix, normalise_phone
from linkscope.functions.times import parse_utc
from linkscope.operators.graph import contact_edges, merge_edges
from linkscope.operators.relational import latest_per_key
from linkscope.plans.contacts import first_snapshot
from linkscope.plans.inputs import CHAT_MEDIA_HOSTS, period_of
from linkscope.plans.seeds import similar_subscribers
from linkscope.plans.traffic import identifier_pairs
from linkscope.session import build_session, ensure_checkpoint_dir
from linkscope.sources.keyed import KeyedTable
from linkscope.sources.packed import split_key_line
from linkscope.sources.requests import parse_requests, read_requests, skipped_requests
from linkscope.sources.sinks import write_delimited
from linkscope.sources.text import (Layout, java_split, read_delimited, read_keys, read_lines, read_weights,
                                    short_lines, with_snapshot)

CALL_SETTINGS = ("idIndex", "callingIndex", "calledIndex", "timeIndex")


def read_settings(path: str) -> dict[str, str]:
    """``key=value`` lines; blank lines and ``#`` comments ignored."""
    out = {}
    with open(path, encoding="utf-8") as fh:
        for raw in fh:
            line = raw.strip()
            if not line or line.startswith("#"):
                continue
            if "=" not in line:
                raise ValueError(f"bad settings line: {raw!r}")
            key, value = line.split("=", 1)
            out[key.strip()] = value.strip()
    return out


def call_layout(settings: dict[str, str]) -> tuple[Layout, str, int]:
    missing = [k for k in CALL_SETTINGS if k not in settings]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    try:
        fields = {"cdr_id": int(settings["idIndex"]), "calling": int(settings["callingIndex"]),
                  "called": int(settings["calledIndex"]), "time": int(settings["timeIndex"])}
        parts = int(settings.get("partitions", "8"))
    except ValueError as exc:
        raise ValueError(f"settings must be integers: {exc}") from exc
    if parts <= 0:
        raise ValueError("partitions must be positive")
    delimiter = settings.get("delimiter", "\\t").encode().decode("unicode_escape")
    layout = Layout(delimiter, fields)
    layout.validate()
    return layout, settings.get("timeFormat", "yyyy-MM-dd HH:mm:ss"), parts


def call_edges_from_text(spark: SparkSession, inputs, output: str, settings_path: str) -> None:
    """Per-period edges from raw call logs, written as ``src TAB dst TAB weight
    TAB 1`` lines under ``period=<p>``, replacing only the periods produced.
    A record delivered more than once (same record id) counts once."""
    layout, time_format, parts = call_layout(read_settings(settings_path))
    recs = read_delimited(read_lines(spark, inputs), layout, on_short="drop")
    recs.schema  # resolves the input paths: a missing input fails here, before any write
    a, b = normalise_phone("calling"), normalise_phone("called")
    calls = (recs.select("cdr_id", a.alias("a"), b.alias("b"),
                         period_of(parse_utc("time", time_format)).alias("period"))
             .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("period").isNotNull()
                     & has_allowed_prefix("a") & has_allowed_prefix("b"))
             .dropDuplicates(["cdr_id"]))
    edges = contact_edges(calls)
    write_delimited(edges, output, columns=["src", "dst", "weight", "periods"], partitions=parts,
                    key=["src"], partition_by=["period"])


def read_edge_files(spark: SparkSession, inputs) -> DataFrame:
    """Edge lines ``src TAB dst TAB weight [TAB periods]``.  A missing periods
    field is NULL; a line with a non-numeric count or a wrong field count is
    dropped on its own (the rest of its pair's lines still merge)."""
    lines = read_lines(spark, inputs)
    parts = java_split(F.col("value"), "\t")
    n = F.size(parts)
    w, p = F.get(parts, 2), F.get(parts, 3)
    ok = ((n == 3) | (n == 4)) & w.rlike("^[0-9]+$") & (p.isNull() | p.rlike("^[0-9]+$"))
    return (lines.select(parts.alias("_f"), ok.alias("_ok")).filter("_ok")
            .select(F.get("_f", 0).alias("src"), F.get("_f", 1).alias("dst"),
                    F.get("_f", 2).try_cast("long").alias("weight"),
                    F.get("_f", 3).try_cast("long").alias("periods"))
            .filter(F.col("weight").isNotNull()))


def merge_edge_files(spark: SparkSession, inputs, output: str, partitions: int = 8) -> None:
    """Merge edge files of several runs into ``src TAB dst TAB weight TAB periods``."""
    merged = merge_edges(read_edge_files(spark, inputs))
    write_delimited(merged, output, columns=["src", "dst", "weight", "periods"],
                    partitions=partitions, key=["src"])


REGISTER_SETTINGS = ("phoneIndex", "removedIndex")


def case_matches_from_text(spark: SparkSession, requests_path: str, register_paths, output: str,
                           settings_path: str) -> int:
    """Case/phone matches from JSON request lines and a delimited customer
    register.  Settings: request field names (``caseField``, default guid;
    ``idField``, default sfz), register positions (``phoneIndex``,
    ``removedIndex``; the identity number is the last field) and
    ``delimiter``.  Lines that are not usable requests are skipped and counted.
    Returns the number of skipped request lines."""
    settings = read_settings(settings_path)
    missing = [k for k in REGISTER_SETTINGS if k not in settings]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    layout = Layout(settings.get("delimiter", "\\t").encode().decode("unicode_escape"),
                    {"phone": int(settings["phoneIndex"]), "removed": int(settings["removedIndex"]),
                     "id_number": -1})
    layout.validate()
    case_field, id_field = settings.get("caseField", "guid"), settings.get("idField", "sfz")
    raw = read_lines(spark, requests_path).withColumnRenamed("value", "body") \
        .withColumn("line_no", F.monotonically_increasing_id())
    reqs = parse_requests(raw, "body", case_field, id_field, keep=("line_no",))
    register = read_delimited(read_lines(spark, register_paths), layout)
    ids = reqs.filter(F.col("id_number").isNotNull()).groupBy("id_number").agg(
        F.max_by("case_id", "line_no").alias("case_id"))
    matches = (register.filter(F.col("removed") == "0").join(ids, "id_number")
               .select("case_id", "phone").distinct())
    write_delimited(matches, output)
    skipped = skipped_requests(raw, "body", case_field).count()
    print(f"request lines skipped: {skipped}")
    return skipped


def lookup_from_text(spark: SparkSession, keys, table: str, output: str) -> None:
    """Look up the keys of a text file, one a line, in a stored keyed table; writes ``key TAB value`` lines."""
    found = KeyedTable(spark, table).lookup(read_keys(read_lines(spark, keys)))
    write_delimited(found, output, columns=["key", "value"], sort_by=["key"])


def similar_from_text(spark: SparkSession, history, recent, requests: str, weights: str, output: str,
                      settings_path: str | None = None) -> None:
    """Similar subscribers per case from edge files, as ``case_id 3 rank TAB candidate`` lines.

    history, recent: edge lines as ``call-edges`` writes them; requests: JSON lines;
    weights: one number per line.  Settings: ``top`` (3), ``caseField`` (guid) and
    ``phoneField`` (tel).  The last line of a case counts.
    """
    settings = read_settings(settings_path) if settings_path else {}
    top = int(settings.get("top", "3"))
    if top <= 0:
        raise ValueError("top must be positive")
    named = read_requests(spark, requests, settings.get("caseField", "guid"), phone_field=settings.get("phoneField", "tel"))
    cases = latest_per_key(named.filter(F.col("phone").isNotNull()), "case_id", ["line_no"], ["phone"])
    found = similar_subscribers(merge_edges(read_edge_files(spark, history)), merge_edges(read_edge_files(spark, recent)),
                                cases, read_weights(spark, weights), top)
    write_similar(found, output)


#: Setting -> column of a traffic record; a log may lack any of them but the first.
TRAFFIC_SETTINGS = {"subscriberIndex": "subscriber", "deviceIndex": "device_id", "hostIndex": "host",
                    "urlIndex": "url", "refererIndex": "referer"}


def traffic_pairs_from_text(spark: SparkSession, inputs, output: str, settings_path: str) -> int:
    """Handsets, messaging ids and MACs per subscriber from delimited traffic logs, a folder of
    ``subscriber TAB identifier TAB n`` lines for each.

    Settings: column positions, ``delimiter``, ``hosts`` (parts of host names whose
    referers carry messaging ids, separated by commas) and ``base64Referers``.  Lines too
    short for these positions go to ``short``; their number is returned and printed.
    """
    settings = read_settings(settings_path)
    if "subscriberIndex" not in settings:
        raise ValueError("missing settings: subscriberIndex")
    layout = Layout(settings.get("delimiter", "\\t").encode().decode("unicode_escape"),
                    {column: int(settings[key]) for key, column in TRAFFIC_SETTINGS.items() if key in settings})
    layout.validate()
    hosts = [host.strip() for host in settings["hosts"].split(",")] if "hosts" in settings else CHAT_MEDIA_HOSTS
    lines = read_lines(spark, inputs)
    missing = {column: F.lit(None).cast("string") for column in TRAFFIC_SETTINGS.values() if column not in layout.fields}
    records = read_delimited(lines, layout).withColumns(missing)
    ensure_checkpoint_dir(spark)
    write_identifier_pairs(identifier_pairs(records, hosts, settings.get("base64Referers", "false") == "true"), output)
    short_lines(lines, layout).select("value").write.mode("overwrite").text(f"{output}/short")
    skipped = spark.read.text(f"{output}/short").count()
    print(f"short lines: {skipped}")
    return skipped


def find_lists_from_text(spark: SparkSession, keys: str, snapshots: str, output: str) -> None:
    """The stored contact-list lines of the keys, each from the lowest-numbered snapshot folder that holds it."""
    key, value = split_key_line("value")
    lines = with_snapshot(read_lines(spark, snapshots)).select("snapshot", key.alias("key"), value.alias("value"))
    write_delimited(first_snapshot(lines, read_keys(read_lines(spark, keys))), output, columns=["key", "value"], sort_by=["key"])


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="linkscope")
    sub = parser.add_subparsers(dest="cmd", required=True)
    ce = sub.add_parser("call-edges")
    ce.add_argument("--input", nargs="+", required=True)
    ce.add_argument("--output", required=True)
    ce.add_argument("--settings", required=True)
    lo = sub.add_parser("lookup")
    lo.add_argument("--keys", required=True)
    lo.add_argument("--table", required=True)
    lo.add_argument("--output", required=True)
    me = sub.add_parser("merge-edges")
    me.add_argument("--input", nargs="+", required=True)
    me.add_argument("--output", required=True)
    me.add_argument("--partitions", type=int, default=8)
    si = sub.add_parser("similar")
    si.add_argument("--history", nargs="+", required=True)
    si.add_argument("--recent", nargs="+", required=True)
    for name in ("--requests", "--weights", "--output"):
        si.add_argument(name, required=True)
    si.add_argument("--settings")
    tp = sub.add_parser("traffic-pairs")
    tp.add_argument("--input", nargs="+", required=True)
    tp.add_argument("--output", required=True)
    tp.add_argument("--settings", required=True)
    fl = sub.add_parser("find-lists")
    for name in ("--keys", "--snapshots", "--output"):
        fl.add_argument(name, required=True)
    cm = sub.add_parser("case-matches")
    cm.add_argument("--requests", required=True)
    cm.add_argument("--register", nargs="+", required=True)
    cm.add_argument("--output", required=True)
    cm.add_argument("--settings", required=True)
    for name in ("export", "run"):
        p = sub.add_parser(name)
        p.add_argument("job")
        p.add_argument("--tables", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--hub-limit", type=int, help="contacts beyond which a number is left out; 0: no limit")
    args = parser.parse_args(argv)
    spark = build_session()
    hubs = {} if getattr(args, "hub_limit", None) is None else {"hub_limit": args.hub_limit or None}
    if args.cmd == "call-edges":
        call_edges_from_text(spark, args.input, args.output, args.settings)
    elif args.cmd == "lookup":
        lookup_from_text(spark, args.keys, args.table, args.output)
    elif args.cmd == "similar":
        similar_from_text(spark, args.history, args.recent, args.requests, args.weights, args.output, args.settings)
    elif args.cmd == "traffic-pairs":
        traffic_pairs_from_text(spark, args.input, args.output, args.settings)
    elif args.cmd == "find-lists":
        find_lists_from_text(spark, args.keys, args.snapshots, args.output)
    elif args.cmd == "merge-edges":
        merge_edge_files(spark, args.input, args.output, args.partitions)
    elif args.cmd == "case-matches":
        case_matches_from_text(spark, args.requests, args.register, args.output, args.settings)
    elif args.cmd == "export":
        EXPORTS[args.job](spark, args.tables, args.output, **hubs)
    else:
        from linkscope import jobs_index
        jobs_index.JOBS[args.job](spark, args.tables, **hubs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
