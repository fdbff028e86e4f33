"""Identity-number and phone digest dictionaries, keyed tables, lookups and
key-range planning."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import check_char, java_trim
from linkscope.operators.keyspace import (digest_dictionary, id_numbers, prefix_numbers,
                                          range_skew, salted_keys, sample_prefix_numbers,
                                          split_points)
from linkscope.operators.relational import latest_per_key, lookup, one_per_record, split_hits
from linkscope.session import checkpoint_root, ensure_checkpoint_dir, scratch_path
from linkscope.sources.keyed import KeyedTable, even_hex_splits
from linkscope.sources.tables import read_table

BIRTH_START = _dt.date(2001, 1, 1)
BIRTH_END = _dt.date(2001, 1, 31)
ADDED_REGION = 990999
SKEW_SPLITS = ("2", "4", "6", "8", "a", "c", "e")
KEYED_RANGES = 10


def id_check_digit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Expected check character of every distinct identity number, and whether
    the stored 18th character equals it."""
    ids = read_table(spark, folder, "crm_records", ["id_number"]) \
        .filter(F.col("id_number").isNotNull()).distinct()
    expected = check_char("id_number")
    ok = (F.length("id_number") == 18) & (F.substring("id_number", 18, 1) == expected)
    return ids.select("id_number", expected.alias("expected"), ok.alias("ok"))


def salted_row_keys(spark: SparkSession, folder: str, buckets: int = 20) -> DataFrame:
    """Salted 16-byte row keys for customer lines over ``buckets`` key ranges."""
    ids = read_table(spark, folder, "crm_records", ["crm_id"]).distinct()
    return salted_keys(ids, "crm_id", buckets)


def regions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct region codes written as 6 digits: (region).  A longer code raises an error."""
    codes = read_table(spark, folder, "region_codes", ["region_code"])
    code = F.col("region_code").cast("string")
    too_long = F.raise_error(F.concat(F.lit("region code has more than 6 digits: "), code))
    return codes.select(F.when(F.length(code) > 6, too_long).otherwise(F.lpad(code, 6, "0")).alias("region")).distinct()


def id_dictionary(spark: SparkSession, folder: str, algorithm: str = "md5",
                  start: _dt.date = BIRTH_START, end: _dt.date = BIRTH_END) -> DataFrame:
    """(digest, id_number) for all regions and birth days."""
    return digest_dictionary(id_numbers(regions(spark, folder), start, end), "id_number", algorithm)


def id_number_md5_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every identity number of the listed regions and dates with its MD5."""
    return id_dictionary(spark, folder, "md5")


def id_number_sm3_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The same identity numbers keyed by upper-case SM3."""
    return id_dictionary(spark, folder, "sm3")


def phone_md5_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every phone number of the listed blocks with its MD5."""
    prefixes = read_table(spark, folder, "phone_blocks", ["prefix"])
    return digest_dictionary(prefix_numbers(prefixes), "phone", "md5")


def keyed_rows(dictionary: DataFrame) -> DataFrame:
    """Dictionary as keyed rows: one per digest, the larger value winning."""
    return dictionary.groupBy(F.col("digest").alias("key")).agg(
        F.max(dictionary.columns[1]).alias("value"))


def stored_dictionary(spark: SparkSession, dictionary: DataFrame, *made_from: object) -> KeyedTable:
    """A dictionary as a keyed table below the checkpoint folder, written by the first lookup that needs it.

    ``made_from`` are the small inputs that determine its rows; other inputs give another table.
    """
    tag = hashlib.md5(repr(made_from).encode()).hexdigest()
    table = KeyedTable(spark, f"{checkpoint_root(spark)}/dictionary-{tag}", even_hex_splits(KEYED_RANGES))
    if table.table.current_version() is None:
        table.write(keyed_rows(dictionary))
    return table


def stored_id_numbers(spark: SparkSession, folder: str) -> KeyedTable:
    """MD5 digest to identity number.  The region codes are a fixed, short list."""
    codes = sorted(r.region for r in regions(spark, folder).collect())
    return stored_dictionary(spark, id_number_md5_dictionary(spark, folder), "identity numbers", codes, BIRTH_START, BIRTH_END)


def stored_phones(spark: SparkSession, folder: str) -> KeyedTable:
    """MD5 digest to phone number.  The number blocks are a fixed, short list."""
    prefixes = sorted(r.prefix for r in read_table(spark, folder, "phone_blocks", ["prefix"]).distinct().collect())
    return stored_dictionary(spark, phone_md5_dictionary(spark, folder), "phones", prefixes)


def load_id_table(spark: SparkSession, folder: str, path: str) -> KeyedTable:
    """Write the MD5 identity dictionary as a keyed table at ``path``."""
    table = KeyedTable(spark, path, even_hex_splits(KEYED_RANGES))
    table.write(keyed_rows(id_dictionary(spark, folder, "md5")), note="load")
    return table


def id_keyed_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the identity dictionary into a keyed table and scan it back."""
    return load_id_table(spark, folder, scratch_path(spark, "id_keyed_table")).scan()


def id_keyed_table_add_region(spark: SparkSession, folder: str,
                              region: int = ADDED_REGION) -> DataFrame:
    """Add one region's identity numbers to the keyed table; an added key
    replaces the stored value."""
    table = load_id_table(spark, folder, scratch_path(spark, "id_keyed_table"))
    added = id_numbers(spark.createDataFrame([(f"{region:06d}",)], "region string"),
                       BIRTH_START, BIRTH_END)
    table.upsert(keyed_rows(digest_dictionary(added, "id_number", "md5")), note=f"add {region}")
    return table.scan()


def probe_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised probe keys with the spelling of the latest probe:
    (key, digest)."""
    probes = read_table(spark, folder, "digest_probes", ["probe_id", "digest", "submitted_at"])
    norm = probes.withColumn("key", F.lower(java_trim("digest"))).filter(F.col("key") != "")
    ensure_checkpoint_dir(spark)
    # Staged: read by the lookup and by the join with its result.
    return latest_per_key(norm, "key", ["submitted_at", "probe_id"], ["digest"]).checkpoint()


def digest_lookup_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted digests found in the identity dictionary, with the number."""
    probes = probe_keys(spark, folder)
    found = stored_id_numbers(spark, folder).lookup(probes)
    return lookup(probes, found).select("digest", F.col("value").alias("id_number"))


def digest_lookup_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted digest with its number, or '' for a miss."""
    probes = probe_keys(spark, folder)
    found = stored_id_numbers(spark, folder).lookup(probes)
    return lookup(probes, found, how="left").select("digest", F.col("value").alias("id_number"))


def digest_probe_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every probe tagged hit or miss by exact digest; a hit carries the
    number, a miss its probe id."""
    probes = one_per_record(read_table(spark, folder, "digest_probes", ["probe_id", "digest"]), "probe_id")
    found = stored_id_numbers(spark, folder).lookup(probes.select(F.col("digest").alias("key")))
    return split_hits(probes, found).select("probe_id", "digest", "hit", "value")


def keyed_scan_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the keyed identity table whose key is in the probe key list
    (trimmed, exact case)."""
    keys = read_table(spark, folder, "digest_probes", ["digest"]).select(java_trim("digest").alias("key"))
    return stored_id_numbers(spark, folder).lookup(keys)


def phone_split_points(spark: SparkSession, folder: str, samples: int = 5000, ranges: int = 10,
                       seed: int = 42) -> DataFrame:
    """Split points for the phone digest keyspace from a seeded sample."""
    prefixes = read_table(spark, folder, "phone_blocks", ["prefix"])
    sample = digest_dictionary(sample_prefix_numbers(spark, prefixes, samples, seed), "phone", "md5")
    return split_points(sample, "digest", ranges)


def phone_key_split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Nine split points cutting the phone digest keyspace into ten ranges."""
    return phone_split_points(spark, folder)


def key_range_skew_report(spark: SparkSession, folder: str, splits=SKEW_SPLITS) -> DataFrame:
    """How evenly the split points divide the identity dictionary's digests."""
    return range_skew(id_number_md5_dictionary(spark, folder), "digest", splits)


def phone_digest_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted digests found in the phone dictionary, with the phone number.

    Probes are normalised as for the identity lookup (surrounding characters
    up to U+0020 trimmed, lower case, empty ignored) and shown with the
    spelling of the latest probe.  Output: digest, phone.
    """
    probes = probe_keys(spark, folder)
    found = stored_phones(spark, folder).lookup(probes)
    return lookup(probes, found).select("digest", F.col("value").alias("phone"))
