"""Packed adjacency text: ``key TAB item:weight|item:weight|...``.

Inside the engine lists are edge rows; packing happens only on export and
unpacking only on import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Entries of a list that one line holds.
LINE_ITEMS = 100_000


def split_key_line(line: Column | str) -> tuple[Column, Column]:
    """(key, rest) around the first tab; both NULL when the line has no tab."""
    c = F.col(line) if isinstance(line, str) else line
    pos = F.instr(c, "\t")
    key = F.when(pos > 0, F.substring_index(c, "\t", 1))
    rest = F.when(pos > 0, c.substr(pos + 1, F.lit(1 << 30)))
    return key, rest


def unpack_lists(df: DataFrame, line: str = "line", keep=()) -> DataFrame:
    """Turn packed lines into entry rows: (keep..., key, pos, item, weight).

    Lines without a tab are skipped; empty pieces are ignored; a piece splits at
    its first ':'.  A weight that is not non-empty ASCII digits drops only its
    own piece.  ``pos`` is the 1-based position in the key's list.  A line that
    continues a long list opens with a piece ``@n``, the number of entries before it.
    """
    key, rest = split_key_line(line)
    before = F.regexp_extract(rest, r"^@([0-9]{1,18})\|", 1).try_cast("long")
    pieces = df.select(*keep, key.alias("key"), F.coalesce(before, F.lit(1)).alias("first"),
                       F.posexplode(F.split(rest, r"\|")).alias("pos0", "piece"))
    colon = F.instr(F.col("piece"), ":")
    item = F.when(colon > 0, F.substring_index(F.col("piece"), ":", 1))
    wtxt = F.when(colon > 0, F.col("piece").substr(colon + 1, F.lit(1 << 30)))
    return (pieces.filter(F.col("piece") != "")
            .select(*keep, "key", (F.col("pos0") + F.col("first")).alias("pos"), item.alias("item"),
                    wtxt.alias("_w"))
            .filter(F.col("_w").rlike(r"^[0-9]+\z"))
            .withColumn("weight", F.col("_w").try_cast("long"))
            .filter(F.col("weight").isNotNull())
            .drop("_w"))


def pack_lists(lists: DataFrame, key: str = "src", item: str = "dst", weight: str = "weight",
               rank: str = "rank", line_items: int = LINE_ITEMS) -> DataFrame:
    """Lines of a key, a tab, then ``item:weight|`` entries in rank order (from 1, without gaps).

    Items containing ':' or '|' would corrupt the format, so they raise an error
    instead of being written.  A list of more than ``line_items`` entries continues on
    further lines, packed by other tasks; readers that don't know the piece ``@n``, with
    which these open, skip it as a piece without weight.
    """
    bad = F.col(item).contains(":") | F.col(item).contains("|")
    checked = lists.select(
        key, rank,
        F.when(bad, F.raise_error(F.concat(F.lit("cannot pack item "), F.col(item))))
        .otherwise(F.concat(F.col(item), F.lit(":"), F.col(weight).cast("string"), F.lit("|")))
        .alias("_entry"),
        (F.floor((F.col(rank) - 1) / line_items) * line_items).alias("_before"))
    grouped = checked.groupBy(key, "_before").agg(
        F.array_sort(F.collect_list(F.struct(rank, "_entry"))).alias("_entries"))
    return grouped.select(
        key,
        F.concat(F.col(key), F.lit("\t"), F.when(F.col("_before") > 0, F.format_string("@%d|", "_before")).otherwise(""),
                 F.array_join(F.transform("_entries", lambda e: e["_entry"]), "")).alias("line"))
