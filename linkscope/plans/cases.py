"""Record matching of case requests against the customer register, and the
coded per-case result lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import normalise_phone
from linkscope.operators.relational import (first_n_distinct, latest_per_key,
                                            one_per_record, rank_within, union_sources)
from linkscope.plans.inputs import requests
from linkscope.plans.seeds import identifier_linked_subscribers, similar_subscribers_top3
from linkscope.session import scratch_path
from linkscope.sources.tables import read_table
from linkscope.sources.versioned import BucketedTable

MATCH_CODE, LINK_CODE, SIMILAR_CODE = "10", "20", "3"


def request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One case per identity number: the latest line naming it wins.
    (case_id, id_number)"""
    req = requests(spark, folder).filter(F.col("id_number").isNotNull())
    return latest_per_key(req, "id_number", ["received_at", "line_no"], ["case_id"])


def active_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lines whose removal flag is exactly '0'."""
    crm = read_table(spark, folder, "crm_records", ["crm_id", "phone", "removed", "id_number", "updated_at"])
    return crm.filter(F.col("removed") == "0")


def matched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Active customer lines matched to a case by exact identity number."""
    return active_lines(spark, folder).join(request_ids(spark, folder), "id_number")


def case_phone_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (case_id, phone) of active customer lines matching a request."""
    return matched_lines(spark, folder).select("case_id", "phone").distinct()


def case_first_five_phones(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per case, the first ``n`` distinct matched phones by earliest update time."""
    return first_n_distinct(matched_lines(spark, folder), "case_id", "phone",
                            ["updated_at"], n, "ordinal").select("case_id", "ordinal", "phone")


def case_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of matched cases and of phones kept after the per-case cap."""
    kept = case_first_five_phones(spark, folder)
    return kept.agg(F.count_distinct("case_id").alias("cases"), F.count(F.lit(1)).alias("phones"))


def phones_by_source(sources: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Per case, the first ``n`` distinct phones of several sources, taken in the given order:
    (case_id, ordinal, phone, source).

    Each source holds (case_id, ordinal, phone), numbered by its own order.  A phone
    counts for the first source that holds it.
    """
    names = F.array(*[F.lit(name) for name in sources])
    place = F.struct("source_rank", F.col("ordinal").alias("position"))
    first = (union_sources(*sources.values()).groupBy("case_id", "phone").agg(F.min(place).alias("first")))
    return (rank_within(first, "case_id", ["first", "phone"], "ordinal", limit=n)
            .select("case_id", "ordinal", "phone", F.get(names, F.col("first.source_rank")).alias("source")))


def case_phones_by_source(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """At most ``n`` phones per case, those of the customer register before those named in requests."""
    named = requests(spark, folder).filter(F.col("phone") != "")
    # The first n of each source are enough: at most that many are taken from it,
    # and a phone skipped as known already has its place.
    return phones_by_source({
        "register": case_first_five_phones(spark, folder, n),
        "request": first_n_distinct(named, "case_id", "phone", ["received_at", "line_no"], n),
    }, n)


def owner_lines(crm: DataFrame) -> DataFrame:
    """Customer lines keyed by normalised phone, one per crm_id, with the
    fields an owner table keeps: phone, crm_id, id_number, active, updated_at."""
    lines = one_per_record(crm.select("crm_id", "phone", "removed", "id_number", "updated_at"), "crm_id")
    return (lines.withColumn("phone", normalise_phone("phone")).filter(F.col("phone").isNotNull())
            .select("phone", "crm_id", "id_number",
                    F.coalesce(F.trim("removed") == "0", F.lit(False)).alias("active"), "updated_at"))


OWNER_ORDER = ["updated_at", "crm_id"]


def current_owners(lines: DataFrame) -> DataFrame:
    """Per phone, the line with the latest update (then larger crm_id)."""
    return latest_per_key(lines, "phone", OWNER_ORDER, ["crm_id", "id_number", "active", "updated_at"])


OWNER_SCHEMA = "phone STRING, crm_id BIGINT, id_number STRING, active BOOLEAN, updated_at TIMESTAMP"


def owner_table(spark: SparkSession, path: str, buckets: int | None = None) -> BucketedTable:
    """The phone-keyed owner table at ``path`` (versions bucketed on phone)."""
    return BucketedTable(spark, path, "phone", OWNER_SCHEMA, buckets)


def load_owners(table: BucketedTable, crm: DataFrame) -> int:
    """Upsert a load of customer lines into the owner table: a newer line for a
    phone (later update, then larger crm_id) replaces the stored one.

    The load is reduced to one line per phone, then full-outer-joined with the
    stored version on phone; the stored side is bucketed on phone, so only the
    load is shuffled.  Writes a new version; loading in parts in any order
    gives the same table.
    """
    incoming = current_owners(owner_lines(crm)).select(
        "phone", *[F.col(c).alias(f"_n_{c}") for c in ("crm_id", "id_number", "active", "updated_at")])
    stored = table.read()
    if stored is None:
        merged = incoming.select("phone", *[F.col(f"_n_{c}").alias(c)
                                            for c in ("crm_id", "id_number", "active", "updated_at")])
    else:
        joined = stored.join(incoming, "phone", "full")
        newer = F.col("crm_id").isNull() | (
            F.col("_n_crm_id").isNotNull()
            & (F.struct(F.col("_n_updated_at"), F.col("_n_crm_id")) > F.struct("updated_at", "crm_id")))
        merged = joined.select("phone", *[F.when(newer, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                                          for c in ("crm_id", "id_number", "active", "updated_at")])
    return table.write(merged, note="load")


def crm_phone_current_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised phone, the customer line holding it now (latest update,
    then larger crm_id), loaded into a new owner table."""
    table = owner_table(spark, scratch_path(spark, "phone-owners"))
    load_owners(table, read_table(spark, folder, "crm_records"))
    return table.read().select("phone", "crm_id", "id_number", "active")


def result_lines(matches: DataFrame, links: DataFrame, similar: DataFrame) -> DataFrame:
    """Union of the three typed results as coded lines:
    case_id || code || ordinal, a tab, then the value."""
    parts = [
        matches.select("case_id", F.lit(MATCH_CODE).alias("code"), "ordinal", F.col("phone").alias("value")),
        links.select("case_id", F.lit(LINK_CODE).alias("code"), F.col("rank").alias("ordinal"),
                     F.col("linked").alias("value")),
        similar.select("case_id", F.lit(SIMILAR_CODE).alias("code"), F.col("rank").alias("ordinal"),
                       F.col("candidate").alias("value")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    line = F.concat(F.col("case_id"), F.col("code"), F.col("ordinal").cast("string"), F.lit("\t"),
                    F.col("value"))
    return out.select("case_id", "code", F.col("ordinal").cast("int").alias("ordinal"), "value",
                      line.alias("line"))


def case_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per-case result lines combining phone matches, linked subscribers and
    similar subscribers."""
    return result_lines(case_first_five_phones(spark, folder),
                        identifier_linked_subscribers(spark, folder),
                        similar_subscribers_top3(spark, folder))
