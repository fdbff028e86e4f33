"""Account-keyed log: parsing, quarantine, messaging-id pairs and line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import contains_any, slash_host, uin_param
from linkscope.operators.relational import count_by, one_per_record, top_overall
from linkscope.plans.inputs import CHAT_MEDIA_HOSTS
from linkscope.sources.account_log import malformed_account_lines, parse_account_lines
from linkscope.sources.tables import read_table

MAX_RECORD_BYTES = 2_147_483_647


def account_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines, one row per (file_name, line_no)."""
    raw = read_table(spark, folder, "account_lines", ["file_name", "line_no", "line"])
    return one_per_record(raw, ["file_name", "line_no"])


def account_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of well-formed lines, Base64 fields decoded."""
    return parse_account_lines(account_lines(spark, folder))


def account_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with fewer than five fields: file_name, line_no, line."""
    return malformed_account_lines(account_lines(spark, folder))


def account_uin_pairs(spark: SparkSession, folder: str, needles=CHAT_MEDIA_HOSTS) -> DataFrame:
    """Account and messaging-id pairs from chat-media requests, counted."""
    recs = account_line_parse(spark, folder)
    host = slash_host("url")
    host_ok = contains_any(host, needles)
    # A NULL url or referer fails the host test or yields no uin.
    ok = F.col("account").isNotNull() & ~F.col("account").isin("", "none") & host_ok
    pairs = recs.filter(ok).select("account", uin_param("referer").alias("uin")) \
        .filter(F.col("uin").isNotNull())
    return count_by(pairs, ["account", "uin"])


def account_line_counts(spark: SparkSession, folder: str,
                        max_record_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Lines per account value, skipping records of ``max_record_bytes`` or more
    (terminator byte included)."""
    lines = account_lines(spark, folder).filter(F.octet_length("line") + 1 < max_record_bytes)
    recs = parse_account_lines(lines)
    return count_by(recs, "account")


def account_top_hosts(spark: SparkSession, folder: str, n: int = 100_000) -> DataFrame:
    """The ``n`` busiest hosts of the account-keyed log: host = third
    '/'-separated piece of the decoded URL (port kept), counted over good lines,
    ranked by count then host."""
    recs = account_line_parse(spark, folder).select(slash_host("url").alias("host")) \
        .filter(F.col("host").isNotNull())
    ranked = top_overall(count_by(recs, "host"), [F.col("n").desc(), F.col("host").asc()], n)
    return ranked.select("rank", "host", "n")
