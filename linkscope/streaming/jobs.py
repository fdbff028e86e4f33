"""Incremental versions of batch jobs over tables read as streams.

Each job de-duplicates re-delivered records with keyed state (record ids seen
so far, held in RocksDB), so copies arriving in different batches count once,
and uses no watermark where late records must never be dropped.  The
``(spark, folder)`` functions run the stream to completion into a fresh folder
under the checkpoint root and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import (embeds_mobile, has_allowed_prefix, last_mac,
                                 normalise_phone, uri_host, url_decode_strict)
from linkscope.plans.cases import request_ids
from linkscope.session import ensure_checkpoint_dir, scratch_path
from linkscope.sources.account_log import malformed_account_lines, parse_account_lines
from linkscope.sources.tables import read_table
from linkscope.streaming.runner import (read_changelog, run_append, run_changelog,
                                        table_stream, use_disk_state)


# ------------------------------------------------------------ stream builders

def contact_edge_totals(calls: DataFrame) -> DataFrame:
    """Running (src, dst, weight) over a stream of call records."""
    a, b = normalise_phone("calling"), normalise_phone("called")
    kept = (calls.select("cdr_id", a.alias("a"), b.alias("b"))
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull()
                    & has_allowed_prefix("a") & has_allowed_prefix("b"))
            .dropDuplicates(["cdr_id"]))
    both = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                             F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    return (kept.select(both.alias("e")).select("e.src", "e.dst")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def host_totals(records: DataFrame) -> DataFrame:
    """Running per-host record counts, each log_id once."""
    return (records.select("log_id", "host").dropDuplicates(["log_id"])
            .filter(F.col("host").isNotNull())
            .groupBy("host").agg(F.count(F.lit(1)).alias("n")))


def mac_sightings(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Records whose decoded URL carries a watch-listed MAC, each log_id once.
    The list is read once, when the stream is built."""
    ensure_checkpoint_dir(watchlist.sparkSession)
    keys = watchlist.select(F.regexp_replace("mac", r"^\s+|\s+$", "").alias("mac")).distinct().checkpoint()
    found = (records.select("log_id", "subscriber", "url").dropDuplicates(["log_id"])
             .select("log_id", "subscriber", last_mac(url_decode_strict("url"), ":,-").alias("mac"))
             .filter(F.col("mac").isNotNull()))
    return found.join(keys, "mac", "left_semi").select("log_id", "subscriber", "mac")


def phone_url_alerts(records: DataFrame) -> DataFrame:
    """Records whose URL embeds a mobile number, with the URL's host."""
    return (records.select("log_id", "url", "ts").dropDuplicates(["log_id"])
            .filter(embeds_mobile("url"))
            .select("log_id", uri_host("url").alias("host"), "url", "ts"))


def windowed_host_counts(records: DataFrame, window: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Records per host in event-time windows; a window is emitted once the
    watermark (max event time minus ``delay``) passes its end."""
    return (records.select("log_id", "ts", "host").withWatermark("ts", delay)
            .dropDuplicatesWithinWatermark(["log_id"])
            .filter(F.col("host").isNotNull())
            .groupBy(F.window("ts", window), "host").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "host", "n"))


def case_matches(crm: DataFrame, requests_by_id: DataFrame) -> DataFrame:
    """New (case_id, phone) matches of active customer lines, each once.  The
    requests are read once, when the stream is built."""
    ensure_checkpoint_dir(requests_by_id.sparkSession)
    active = crm.filter(F.col("removed") == "0").select("id_number", "phone")
    return (active.join(requests_by_id.checkpoint(), "id_number").select("case_id", "phone")
            .dropDuplicates(["case_id", "phone"]))


# -------------------------------------------------------------- table jobs

def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_contact_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Running contact-edge totals over call records read as a stream."""
    use_disk_state(spark)
    out, ckpt = _paths(spark, "stream-contact-edges")
    run_changelog(contact_edge_totals(table_stream(spark, folder, "call_records")), out, ckpt)
    return read_changelog(spark, out, ["src", "dst"]).select("src", "dst", "weight")


def streaming_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-host record counts over the traffic log read as a stream."""
    use_disk_state(spark)
    out, ckpt = _paths(spark, "stream-host-counts")
    run_changelog(host_totals(table_stream(spark, folder, "web_traffic")), out, ckpt)
    return read_changelog(spark, out, ["host"]).select("host", "n")


def streaming_mac_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Watch-list MAC sightings as traffic streams in."""
    use_disk_state(spark)
    out, ckpt = _paths(spark, "stream-mac-sightings")
    watch = read_table(spark, folder, "mac_watchlist", ["mac"])
    run_append(mac_sightings(table_stream(spark, folder, "web_traffic"), watch), out, ckpt)
    return spark.read.parquet(out).select("log_id", "subscriber", "mac")


def streaming_phone_url_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic records whose URL embeds a mobile number, as they arrive."""
    use_disk_state(spark)
    out, ckpt = _paths(spark, "stream-phone-urls")
    run_append(phone_url_alerts(table_stream(spark, folder, "web_traffic")), out, ckpt)
    return spark.read.parquet(out).select("log_id", "host", "url", "ts")


def windowed_host_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-host counts with a two-hour watermark."""
    use_disk_state(spark)
    out, ckpt = _paths(spark, "stream-windowed-hosts")
    run_append(windowed_host_counts(table_stream(spark, folder, "web_traffic")), out, ckpt)
    return spark.read.parquet(out).select("window_start", "window_end", "host", "n")


def streaming_case_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Case and phone matches as customer lines stream in."""
    use_disk_state(spark)
    out, ckpt = _paths(spark, "stream-case-matches")
    run_append(case_matches(table_stream(spark, folder, "crm_records"), request_ids(spark, folder)),
               out, ckpt)
    return spark.read.parquet(out).select("case_id", "phone")


def account_log_stream(lines: DataFrame, out: str, quarantine: str, checkpoint: str,
                       trigger: dict | None = None) -> None:
    """Parse account-log lines as they arrive: typed records to ``out``,
    malformed lines to ``quarantine``, each (file_name, line_no) once."""
    unique = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parse_account_lines(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        malformed_account_lines(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    query = (unique.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()


def account_log_stream_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Account-log lines parsed as their files arrive in a stream."""
    use_disk_state(spark)
    base = scratch_path(spark, "stream-account-log")
    account_log_stream(table_stream(spark, folder, "account_lines"), f"{base}/records",
                       f"{base}/quarantine", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/records").drop("batch_id")
