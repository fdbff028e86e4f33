"""Web-log mining on the phone-keyed HTTP log: identifier pairs, MAC and
embedded-number detection, host rankings, validation and subscriber profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.functions import (base64_text, contains_any, embeds_mobile, has_mac, last_mac, normalise_mac,
                                 normalise_phone, uin_param, uri_host, url_decode_strict)
from linkscope.functions.times import utc_date, utc_hour_start
from linkscope.operators.relational import count_by, top_overall, with_group_count
from linkscope.plans.inputs import CHAT_MEDIA_HOSTS, kept_calls, traffic, uin_pairs
from linkscope.session import ensure_checkpoint_dir
from linkscope.sources.tables import read_table


def subscriber_device_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each subscriber appears with each handset id (values as stored)."""
    t = traffic(spark, folder, ["subscriber", "device_id"])
    ok = (F.col("subscriber").isNotNull() & (F.col("subscriber") != "")
          & F.col("device_id").isNotNull() & (F.col("device_id") != ""))
    return count_by(t.filter(ok), ["subscriber", "device_id"])


def subscriber_uin_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber and messaging-id pairs from chat-media referers, counted."""
    return count_by(uin_pairs(spark, folder, CHAT_MEDIA_HOSTS), ["subscriber", "uin"])


def shared_device_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Handsets used by at least two subscribers, with subscriber and record counts."""
    pairs = subscriber_device_pairs(spark, folder)
    return (pairs.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("subscribers"), F.sum("n").cast("long").alias("records"))
            .filter(F.col("subscribers") >= 2))


def subscriber_mac_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (subscriber, mac) from URLs and referers, MACs normalised.

    One scan: the two fields are exploded into candidates side by side.
    """
    t = read_table(spark, folder, "web_traffic", ["subscriber", "url", "referer"]) \
        .filter(F.col("subscriber").isNotNull())
    found = t.select("subscriber", F.explode(F.array(last_mac("url"), last_mac("referer"))).alias("m"))
    return (found.filter(F.col("m").isNotNull())
            .select("subscriber", normalise_mac("m").alias("mac")).distinct())


def hosts_by_mac_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Records carrying a MAC in URL, referer or cookie, with per-host counts and
    the evidence, largest hosts first."""
    t = traffic(spark, folder, ["host", "url", "referer", "cookie"])
    dec = t.select("log_id", "host", url_decode_strict("url").alias("u"),
                   url_decode_strict("referer").alias("r"), "cookie")
    kept = dec.filter(F.coalesce(has_mac("u"), F.lit(False)) | F.coalesce(has_mac("r"), F.lit(False))
                      | F.coalesce(has_mac("cookie"), F.lit(False)))
    evidence = F.concat_ws("|", F.coalesce("u", F.lit("")), F.coalesce("r", F.lit("")),
                           F.coalesce("cookie", F.lit("")))
    # Staged: the rows are read twice (counted per host, then joined back).
    ensure_checkpoint_dir(spark)
    rows = kept.select("log_id", "host", evidence.alias("evidence")).checkpoint()
    return (with_group_count(rows, "host", "n")
            .select("log_id", "host", "n", "evidence")
            .orderBy(F.col("n").desc(), F.col("host").asc(), F.col("log_id").asc()))


def watchlist_mac_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose decoded URL carries a watch-listed MAC (exact spelling)."""
    watch = (read_table(spark, folder, "mac_watchlist", ["mac"])
             .select(F.regexp_replace("mac", r"^\s+|\s+$", "").alias("mac")).distinct())
    t = traffic(spark, folder, ["subscriber", "url"])
    found = (t.select("log_id", "subscriber", last_mac(url_decode_strict("url"), ":,-").alias("mac"))
             .filter(F.col("mac").isNotNull()))
    return found.join(watch, "mac", "left_semi").select("log_id", "subscriber", "mac")


def hosts_by_phone_urls(spark: SparkSession, folder: str) -> DataFrame:
    """URLs embedding an 11-digit mobile number, with their host and per-host
    counts, largest hosts first."""
    t = traffic(spark, folder, ["url"])
    ensure_checkpoint_dir(spark)
    rows = t.filter(embeds_mobile("url")).select("log_id", uri_host("url").alias("host"), "url").checkpoint()
    return (with_group_count(rows, "host", "n")
            .select("log_id", "host", "n", "url")
            .orderBy(F.col("n").desc(), F.col("host").asc(), F.col("log_id").asc()))


def host_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per host, host exactly as stored."""
    t = traffic(spark, folder, ["host"]).filter(F.col("host").isNotNull())
    return count_by(t, "host")


def top_hosts(spark: SparkSession, folder: str, n: int = 100_000) -> DataFrame:
    """The ``n`` busiest hosts, ranked by record count then host."""
    ranked = top_overall(host_hit_counts(spark, folder), [F.col("n").desc(), F.col("host").asc()], n)
    return ranked.select("rank", "host", "n")


def daily_host_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct subscribers and bytes per host and UTC day."""
    t = traffic(spark, folder, ["ts", "host", "subscriber", "bytes_down"]).filter(F.col("host").isNotNull())
    sub = F.when(~F.col("subscriber").isin("", "none"), F.col("subscriber"))
    return (t.groupBy(utc_date("ts").alias("day"), F.lower("host").alias("host"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(sub).alias("subscribers"),
                 F.sum("bytes_down").cast("long").alias("bytes")))


def hourly_host_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Records per host and request hour, and how many arrived over an hour late."""
    t = traffic(spark, folder, ["ts", "received_at", "host"]).filter(F.col("host").isNotNull())
    late = F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")
    return (t.groupBy(utc_hour_start("ts").alias("hour"), F.lower("host").alias("host"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late")))


def host_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a host on one UTC day, how many are there again each later day.

    A user's days on a host are gathered as a set, which holds no more than the days of the log.
    """
    t = read_table(spark, folder, "web_traffic", ["subscriber", "host", "ts"])
    visits = t.select(F.lower("host").alias("host"), normalise_phone("subscriber").alias("user"), utc_date("ts").alias("day"))
    days = (visits.filter(F.col("user").isNotNull() & F.col("host").isNotNull() & F.col("day").isNotNull())
            .groupBy("host", "user").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days")))
    return (days.select("host", "first_day", F.explode("days").alias("day"))
            .groupBy("host", "first_day", F.date_diff("day", "first_day").alias("days_after"))
            .agg(F.count(F.lit(1)).alias("users")))


IDENTIFIER_KINDS = ("device", "uin", "mac")


def identifier_pairs(records: DataFrame, hosts=CHAT_MEDIA_HOSTS, encoded_referers: bool = False) -> DataFrame:
    """Handsets, messaging ids and MACs seen with each subscriber: (kind, subscriber, identifier, n).

    records: (subscriber, device_id, host, url, referer), each row one record.  Messaging
    ids come from referers of hosts that contain one of ``hosts``; with
    ``encoded_referers`` referers are Base64.  A record counts once per pair.
    """
    if encoded_referers:
        records = records.withColumn("referer", base64_text("referer"))
    named = F.col("subscriber") != ""
    uin = F.when(named & (F.col("subscriber") != "none") & contains_any("host", hosts), uin_param("referer"))
    device = F.when(named, F.nullif("device_id", F.lit("")))
    found = zip((*IDENTIFIER_KINDS, "mac"), (device, uin, normalise_mac(last_mac("url")), normalise_mac(last_mac("referer"))))
    each = [F.when(value.isNotNull(), F.struct(F.lit(kind).alias("kind"), value.alias("identifier"))) for kind, value in found]
    pairs = (records.filter(F.col("subscriber").isNotNull())
             .select("subscriber", F.explode(F.array_distinct(F.array_compact(F.array(*each)))).alias("found")))
    return count_by(pairs.select("found.kind", "subscriber", "found.identifier"), ["kind", "subscriber", "identifier"])


def subscriber_web_sessions(spark: SparkSession, folder: str, idle_minutes: int = 30) -> DataFrame:
    """Each subscriber's traffic in sessions separated by more than ``idle_minutes``.

    Records within one slot as long as the idle time always share a session, so
    they are first added up per slot and host.  Only slots are put in order, and a
    busy subscriber has no more of these than the time span holds.
    """
    idle = idle_minutes * 60_000_000
    t = traffic(spark, folder, ["subscriber", "ts", "host", "bytes_down"])
    slot = F.floor(F.unix_micros("ts") / idle)
    ensure_checkpoint_dir(spark)
    # Staged: the sums are put in order, then joined back.
    parts = (t.select(normalise_phone("subscriber").alias("subscriber"), slot.alias("slot"), F.lower("host").alias("host"),
                      "ts", "bytes_down")
             .filter(F.col("subscriber").isNotNull()).groupBy("subscriber", "slot", "host")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
                  F.sum("bytes_down").alias("bytes")).checkpoint())
    slots = parts.groupBy("subscriber", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("subscriber").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = slots.withColumn("opened", F.when(pause.isNull() | (pause > idle), F.col("first")))
    sessions = opened.select("subscriber", "slot", F.last("opened", ignorenulls=True).over(in_order).alias("started_at"))
    return (parts.join(sessions, ["subscriber", "slot"]).groupBy("subscriber", "started_at")
            .agg(F.max("last").alias("ended_at"), F.sum("n").alias("records"),
                 F.count_distinct("host").alias("hosts"), F.sum("bytes").alias("bytes")))


def traffic_checks(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """``columns`` (default: all) of each web_traffic record plus ``reason`` and the
    cleaned ``subscriber_norm``; the basis of the clean and quarantine tables."""
    t = traffic(spark, folder, columns or read_table(spark, folder, "web_traffic").columns)
    s = F.col("subscriber")
    stripped = F.when(s.startswith("86"), s.substr(F.lit(3), F.lit(1 << 30))).otherwise(s)
    valid = stripped.rlike(r"^1[0-9]{10}\z")
    late = F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")
    reason = (F.when(s.isNull() | s.isin("", "none"), "no_subscriber")
              .when(~valid, "bad_subscriber")
              .when(url_decode_strict("url").isNull(), "bad_url")
              .when(late, "late")
              .otherwise("ok"))
    return t.withColumn("reason", reason) \
        .withColumn("subscriber_norm", F.when(valid, stripped).otherwise(s))


def traffic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its first failing check, or 'ok'."""
    return traffic_checks(spark, folder, ["subscriber", "url", "ts", "received_at"]).select(
        "log_id", F.col("subscriber_norm").alias("subscriber"), "reason")


def subscriber_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber: calls, contacts, traffic records, handsets, messaging ids
    and MACs.

    All facts become rows (subscriber, kind, value, n); one aggregation collapses
    repeats per (subscriber, kind, value) and a second counts per subscriber, so
    the distinct counts need no per-measure joins.
    """
    calls = kept_calls(spark, folder)
    call_facts = calls.select(F.explode(F.when(
        F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("s"), F.col("b").alias("o"))))
        .otherwise(F.array(F.struct(F.col("a").alias("s"), F.col("b").alias("o")),
                           F.struct(F.col("b").alias("s"), F.col("a").alias("o"))))).alias("f")) \
        .select(F.col("f.s").alias("subscriber"), F.lit("contact").alias("kind"),
                F.col("f.o").alias("value"), F.lit(1).cast("long").alias("n"))
    t = traffic(spark, folder, ["subscriber", "device_id", "host", "url", "referer"])
    t = t.select(normalise_phone("subscriber").alias("subscriber"), "device_id", "host", "url", "referer") \
        .filter(F.col("subscriber").isNotNull())
    host_ok = contains_any(F.col("host"), CHAT_MEDIA_HOSTS)
    uin = F.when(host_ok, uin_param("referer"))
    dev = F.when(F.col("device_id") != "", F.upper("device_id"))
    mac_u, mac_r = last_mac("url"), last_mac("referer")
    facts = F.array(
        F.struct(F.lit("record").alias("kind"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("device").alias("kind"), dev.alias("value")),
        F.struct(F.lit("uin").alias("kind"), uin.alias("value")),
        F.struct(F.lit("mac").alias("kind"), F.when(mac_u.isNotNull(), normalise_mac(mac_u)).alias("value")),
        F.struct(F.lit("mac").alias("kind"), F.when(mac_r.isNotNull(), normalise_mac(mac_r)).alias("value")),
    )
    web_facts = (t.select("subscriber", F.explode(facts).alias("f"))
                 .filter((F.col("f.kind") == "record") | F.col("f.value").isNotNull())
                 .select("subscriber", "f.kind", "f.value", F.lit(1).cast("long").alias("n")))
    per_value = call_facts.unionByName(web_facts).groupBy("subscriber", "kind", "value") \
        .agg(F.sum("n").alias("n"))
    k = F.col("kind")
    return per_value.groupBy("subscriber").agg(
        F.coalesce(F.sum(F.when(k == "contact", F.col("n"))), F.lit(0)).cast("long").alias("calls"),
        F.count_if((k == "contact") & (F.col("value") != F.col("subscriber"))).alias("contacts"),
        F.coalesce(F.sum(F.when(k == "record", F.col("n"))), F.lit(0)).cast("long").alias("records"),
        F.count_if(k == "device").alias("devices"),
        F.count_if(k == "uin").alias("uins"),
        F.count_if(k == "mac").alias("macs"),
    )
