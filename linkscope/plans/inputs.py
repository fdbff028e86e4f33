"""Cleaned inputs shared by many jobs.

Every input table may carry re-delivered copies of a record; they are removed
here, after the projection and row filters (copies are identical, so filtering
first is safe and shrinks the de-duplication shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import contains_any, has_allowed_prefix, normalise_phone, uin_param
from linkscope.functions.times import utc_day_of_month
from linkscope.operators.graph import contact_edges
from linkscope.operators.relational import latest_per_key, one_per_record
from linkscope.sources.requests import parse_requests
from linkscope.sources.tables import read_table

# Host needles of the chat-media services whose referers carry messaging ids.
CHAT_MEDIA_HOSTS = ("pics.chatmedia.example", "biz.chatmedia.example")

HUB_LIMIT = 200


def period_of(ts) -> F.Column:
    """Third of the month: days 1-10 -> 1, 11-20 -> 2, later -> 3 (UTC)."""
    day = utc_day_of_month(ts)
    return F.when(day <= 10, 1).when(day <= 20, 2).otherwise(3)


def kept_calls(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Call records usable for the contact graph, one row per cdr_id:
    (cdr_id, a, b, period, *keep) with both numbers normalised to 11 characters and
    carrying an allowed carrier prefix."""
    raw = read_table(spark, folder, "call_records", ["cdr_id", "calling", "called", "start_time"])
    a = normalise_phone("calling")
    b = normalise_phone("called")
    calls = raw.select("cdr_id", a.alias("a"), b.alias("b"), period_of("start_time").alias("period"), *keep)
    ok = (F.col("a").isNotNull() & F.col("b").isNotNull()
          & has_allowed_prefix("a") & has_allowed_prefix("b"))
    return one_per_record(calls.filter(ok), "cdr_id")


def period_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Per-period contact edges: (period, src, dst, weight, periods)."""
    return contact_edges(kept_calls(spark, folder), "a", "b", keys=("period",))


def traffic(spark: SparkSession, folder: str, columns) -> DataFrame:
    """web_traffic, one row per log_id, with only ``columns`` read."""
    cols = list(dict.fromkeys(["log_id", *columns]))
    return one_per_record(read_table(spark, folder, "web_traffic", cols), "log_id")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed case requests: line_no, case_id, id_number, phone, received_at."""
    return parse_requests(read_table(spark, folder, "case_requests"))


def seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null seed phones of the requests: (seed)."""
    return (requests(spark, folder).filter(F.col("phone").isNotNull())
            .select(F.col("phone").alias("seed")).distinct())


def cases(spark: SparkSession, folder: str) -> DataFrame:
    """One seed per case: for a repeated case_id the line with the latest
    received_at (then larger line_no) wins.  (case_id, phone)"""
    req = requests(spark, folder).filter(F.col("phone").isNotNull())
    return latest_per_key(req, "case_id", ["received_at", "line_no"], ["phone"])


def uin_pairs(spark: SparkSession, folder: str, needles=CHAT_MEDIA_HOSTS) -> DataFrame:
    """Subscriber and messaging-id pairs from chat-media referers:
    (subscriber, uin) per record, before counting."""
    t = traffic(spark, folder, ["subscriber", "host", "referer"])
    host_ok = contains_any(F.col("host"), needles)
    sub_ok = F.col("subscriber").isNotNull() & ~F.col("subscriber").isin("", "none")
    return (t.filter(sub_ok & host_ok)
            .select("subscriber", uin_param("referer").alias("uin"))
            .filter(F.col("uin").isNotNull()))
