"""Exported record files: whole files whose field names depend on the file's base name."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.plans.inputs import CHAT_MEDIA_HOSTS
from linkscope.plans.traffic import identifier_pairs
from linkscope.sources.tables import read_table
from linkscope.sources.text import java_split

MAX_RECORD_BYTES = 2_147_483_647
#: Exported files also hold traffic of a third chat-media service.
EXPORT_HOSTS = (*CHAT_MEDIA_HOSTS, "cdnhub.example")
TRAFFIC_TEXTS = ("subscriber", "device_id", "host", "url", "referer")


def file_records(files: DataFrame, layouts: DataFrame, delimiter: str = "\t",
                 max_record_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Records of files that have a layout: file_name, record_no, record, names,
    values, short.

    files: (file_name, record_separator, content); without a separator, records
    end at LF, CR or CRLF.  layouts: (base_name, fields).  ``record_no`` counts all
    records of a file from 0.  A record is skipped when its UTF-8 size plus the
    separator (one byte for a line end) reaches ``max_record_bytes``; ``short``
    marks one with fewer values than its layout has names.
    """
    own = F.nullif("record_separator", F.lit(""))
    literal = F.concat(F.lit(r"\Q"), F.replace(own, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    named = files.withColumn("base_name", F.substring_index("file_name", "/", -1)).join(layouts, "base_name")
    pieces = named.select(
        "file_name", F.col("fields").alias("names"), F.coalesce(F.octet_length(own), F.lit(1)).alias("_end"),
        F.split(F.regexp_replace("content", "^\ufeff", ""), F.coalesce(literal, F.lit(r"\r\n|\r|\n"))).alias("_pieces"))
    records = pieces.select("file_name", "names", "_end", F.size("_pieces").alias("_n"),
                            F.posexplode("_pieces").alias("record_no", "record"))
    after_last = (F.col("record_no") == F.col("_n") - 1) & (F.col("record") == "")
    fits = F.octet_length("record").cast("long") + F.col("_end") < max_record_bytes
    return (records.filter(~after_last & fits)
            .withColumn("values", java_split(F.col("record"), re.escape(delimiter)))
            .select("file_name", F.col("record_no").cast("long").alias("record_no"), "record", "names", "values",
                    (F.size("values") < F.size("names")).alias("short")))


def value_of(name: str) -> Column:
    """A record's value under ``name`` (the last field of that name), NULL without such a field."""
    place = F.size("names") - F.array_position(F.reverse("names"), name)
    return F.when(F.array_contains("names", name), F.get("values", place.cast("int")))


def records(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """``file_records`` of the tables of a folder."""
    return file_records(read_table(spark, folder, "record_files"), read_table(spark, folder, "file_layouts"), **settings)


def short_records(found: DataFrame) -> DataFrame:
    """Records with fewer values than names, for a quarantine."""
    return found.filter("short").select("file_name", "record_no", "record")


def count_values(found: DataFrame, field: str = "name") -> DataFrame:
    """Complete records per value of ``field``; layouts without the field add nothing."""
    return (found.filter(~F.col("short") & F.array_contains("names", field))
            .groupBy(value_of(field).alias("name")).agg(F.count(F.lit(1)).alias("n")))


def typed_traffic(found: DataFrame) -> DataFrame:
    """Complete records as traffic rows, whatever the order of their fields."""
    time = value_of("ts")

    def part(start: int, length: int = 2) -> Column:
        return F.substring(time, start, length).try_cast("int")

    parsed = F.try_make_timestamp(part(1, 4), part(5), part(7), part(9), part(11), part(13).cast("decimal(16,6)"), F.lit("UTC"))
    # Second 60 would pass as the next minute.
    valid = time.rlike(r"^[0-9]{12}[0-5][0-9]\z")
    return found.filter(~F.col("short")).select(
        "file_name", "record_no", F.when(valid, parsed).alias("ts"), *[value_of(c).alias(c) for c in TRAFFIC_TEXTS])


def named_field_counts(spark: SparkSession, folder: str, field: str = "name",
                       max_record_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """How many records of the exported files hold each value of a named field."""
    return count_values(records(spark, folder, max_record_bytes=max_record_bytes), field)


def delimited_traffic_load(spark: SparkSession, folder: str, delimiter: str = "\t") -> DataFrame:
    """Exported traffic files of any column order and record separator as one typed table."""
    return typed_traffic(records(spark, folder, delimiter=delimiter))


def exported_identifier_pairs(spark: SparkSession, folder: str, delimiter: str = "\t", hosts=EXPORT_HOSTS,
                              encoded_referers: bool = False) -> DataFrame:
    """Handsets, messaging ids and MACs seen with each subscriber in exported files, with counts."""
    return identifier_pairs(delimited_traffic_load(spark, folder, delimiter), hosts, encoded_referers)
