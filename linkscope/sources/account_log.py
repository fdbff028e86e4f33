"""Account-keyed traffic log lines: tab-separated, Base64 URL and referer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions import base64_text
from linkscope.functions.times import parse_utc

MIN_FIELDS = 5


def split_account_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_f`` (the fields) after removing a leading byte-order mark, one
    trailing CR and then trailing tabs, as Java's split would."""
    cleaned = F.regexp_replace(F.col(line), "^\ufeff", "")
    cleaned = F.regexp_replace(cleaned, r"\r\z", "")
    cleaned = F.regexp_replace(cleaned, r"\t+\z", "")
    return lines.withColumn("_f", F.split(cleaned, "\t"))


def parse_account_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed records of lines with at least five fields.

    Columns: file_name, line_no, ts (UTC, NULL if unparsable), account, ip,
    url and referer decoded from Base64 (NULL if undecodable or not UTF-8),
    agent (NULL if absent).
    """
    split = split_account_lines(lines, line)
    good = split.filter(F.size("_f") >= MIN_FIELDS)
    f = F.col("_f")
    return good.select(
        "file_name", "line_no",
        parse_utc(F.get(f, 0), "yyyyMMddHHmmss").alias("ts"),
        F.get(f, 1).alias("account"),
        F.get(f, 2).alias("ip"),
        base64_text(F.get(f, 3)).alias("url"),
        base64_text(F.get(f, 4)).alias("referer"),
        F.get(f, 5).alias("agent"),
    )


def malformed_account_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines with fewer than five fields: file_name, line_no, line."""
    split = split_account_lines(lines, line)
    return split.filter(F.size("_f") < MIN_FIELDS).select("file_name", "line_no", line)
