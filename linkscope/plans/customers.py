"""Customers across all their lines: monthly usage, and the erasure of those who left."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import java_trim, normalise_phone
from linkscope.functions.times import utc_date
from linkscope.operators.relational import one_per_record
from linkscope.plans.cases import current_owners, owner_lines
from linkscope.plans.inputs import traffic
from linkscope.session import ensure_checkpoint_dir, scratch_path
from linkscope.sources.packed import split_key_line
from linkscope.sources.tables import read_table
from linkscope.sources.versioned import TableRelease

USAGE = ("calls", "seconds", "records", "bytes")


def line_usage(calls: DataFrame, web: DataFrame) -> DataFrame:
    """Calls, talk time, traffic records and bytes per phone and UTC month.

    calls: (calling, start_time, duration_s); web: (subscriber, ts, bytes_down).
    Missing amounts are 0, and so are negative durations.
    """
    def facts(df: DataFrame, phone: str, time: str, **amounts: Column) -> DataFrame:
        values = [amounts.get(name, F.lit(0)).cast("long").alias(name) for name in USAGE]
        month = F.trunc(utc_date(time), "month").alias("month")
        return df.select(normalise_phone(phone).alias("phone"), month, *values)

    talk = F.greatest(F.coalesce("duration_s", F.lit(0)), F.lit(0))
    both = facts(calls, "calling", "start_time", calls=F.lit(1), seconds=talk).unionByName(
        facts(web, "subscriber", "ts", records=F.lit(1), bytes=F.coalesce("bytes_down", F.lit(0))))
    return (both.filter(F.col("phone").isNotNull() & F.col("month").isNotNull())
            .groupBy("phone", "month").agg(*[F.sum(name).alias(name) for name in USAGE]))


def customer_monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's usage per month, over all lines that they hold now.

    Usage is added up per phone before it meets the register, so a busy line is one
    row per month in the join.
    """
    lines = current_owners(owner_lines(read_table(spark, folder, "crm_records"))).filter("active")
    customer = F.translate(java_trim("id_number"), string.ascii_lowercase, string.ascii_uppercase)
    owned = lines.select("phone", customer.alias("customer")).filter(F.col("customer") != "")
    calls = one_per_record(read_table(spark, folder, "call_records", ["cdr_id", "calling", "start_time", "duration_s"]), "cdr_id")
    usage = line_usage(calls, traffic(spark, folder, ["subscriber", "ts", "bytes_down"]))
    return (usage.join(owned, "phone").groupBy("customer", "month")
            .agg(F.count(F.lit(1)).alias("phones"), *[F.sum(name).alias(name) for name in USAGE]))


# ------------------------------------------------------------------------ erasure

def departed_phones(crm: DataFrame) -> DataFrame:
    """Phones whose every line in the register is marked as removed: (phone)."""
    gone = F.coalesce(F.col("removed") == "1", F.lit(False))
    return (crm.select(normalise_phone("phone").alias("phone"), gone.alias("gone"))
            .filter(F.col("phone").isNotNull())
            .groupBy("phone").agg(F.min("gone").alias("gone")).filter("gone").select("phone"))


def with_departed(rows: DataFrame, departed: DataFrame, columns) -> DataFrame:
    """Add ``gone``: the distinct departed phones that a row names in ``columns``."""
    found = []
    for i, column in enumerate(columns):
        found.append(f"_gone_{i}")
        rows = rows.join(departed.select(F.col("phone").alias(found[-1])), normalise_phone(column) == F.col(found[-1]), "left")
    return rows.withColumn("gone", F.array_compact(F.array_distinct(F.array(*found)))).drop(*found)


def without_departed(rows: DataFrame, departed: DataFrame, columns) -> DataFrame:
    return with_departed(rows, departed, columns).filter(F.size("gone") == 0).drop("gone")


def deletions(rows: DataFrame, departed: DataFrame, columns, name: str) -> DataFrame:
    """Rows deleted for each departed phone: (phone, name, n)."""
    gone = with_departed(rows.select(*columns), departed, columns).select(F.explode("gone").alias("phone"))
    return gone.groupBy("phone").agg(F.count(F.lit(1)).alias("n")).select("phone", F.lit(name).alias("name"), "n")


class ContactLines:
    """Stored contact lists, ``key TAB item:weight|item:weight|...``, without the departed.

    Lines are numbered and stored first, so that the places of deleted entries can
    be joined back to their lines.
    """

    def __init__(self, lines: DataFrame, departed: DataFrame):
        key, _ = split_key_line("line")
        self.lines = lines.withColumns({"_no": F.monotonically_increasing_id(), "_key": key}).checkpoint()
        self.kept = without_departed(self.lines, departed, ["_key"])
        entries = (self.kept.filter(F.col("_key").isNotNull()).select("_no", F.posexplode(self.entries()).alias("place", "entry"))
                   .filter(F.contains("entry", F.lit(":")))
                   .select("_no", "place", normalise_phone(F.substring_index("entry", ":", 1)).alias("phone")))
        self.deleted = entries.join(departed, "phone").checkpoint()

    @staticmethod
    def entries() -> Column:
        return F.split(split_key_line("line")[1], r"\|")

    def cleaned(self) -> DataFrame:
        places = self.deleted.groupBy("_no").agg(F.collect_list("place").alias("_places"))
        pieces = self.entries()
        left = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "_places")
        shorter = F.concat("_key", F.lit("\t"), F.array_join(F.transform(left, lambda i: F.get(pieces, i)), "|"))
        return (self.kept.join(places, "_no", "left")
                .withColumn("line", F.when(F.col("_places").isNull(), F.col("line")).otherwise(shorter))
                .drop("_no", "_key", "_places"))

    def entry_deletions(self) -> DataFrame:
        """Entries deleted for each departed phone: (phone, name, n)."""
        return self.deleted.groupBy("phone").agg(F.count(F.lit(1)).alias("n")).select("phone", F.lit("entries").alias("name"), "n")


def erase_departed(spark: SparkSession, folder: str, path: str) -> TableRelease:
    """Publish calls, web traffic and contact lists without departed subscribers at ``path``.

    The three tables appear together with ``departed`` and ``erasures``, the account
    of what was deleted for whom.  Until then, and if the run fails, readers keep the
    release before.  Tables are named like input tables, so jobs can read a release's
    folder directly.
    """
    ensure_checkpoint_dir(spark)
    calls, web, lists = (read_table(spark, folder, name) for name in ("call_records", "web_traffic", "contact_snapshots"))
    stored: dict[str, ContactLines] = {}

    def clean_lists(read) -> DataFrame:
        stored["lists"] = ContactLines(lists, read("departed.parquet"))
        return stored["lists"].cleaned()

    def account(read) -> DataFrame:
        departed = read("departed.parquet")
        parts = [deletions(calls, departed, ["calling", "called"], "calls"),
                 deletions(web, departed, ["subscriber"], "traffic"),
                 deletions(stored["lists"].lines, departed, ["_key"], "lists"), stored["lists"].entry_deletions()]
        counted = reduce(DataFrame.unionByName, parts)
        names = ("calls", "traffic", "lists", "entries")
        return (departed.join(counted, "phone", "left").groupBy("phone")
                .agg(*[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).alias(name) for name in names]))

    release = TableRelease(spark, path)
    release.publish({
        "departed.parquet": lambda read: departed_phones(read_table(spark, folder, "crm_records", ["phone", "removed"])),
        "call_records.parquet": lambda read: without_departed(calls, read("departed.parquet"), ["calling", "called"]),
        "web_traffic.parquet": lambda read: without_departed(web, read("departed.parquet"), ["subscriber"]),
        "contact_snapshots.parquet": clean_lists,
        "erasures.parquet": account,
    })
    return release


def departed_subscriber_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase departed subscribers into a new release; per phone, what was deleted for it."""
    return erase_departed(spark, folder, scratch_path(spark, "erasure")).table("erasures.parquet")
