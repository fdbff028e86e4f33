"""Chat formatting: conversations as marked-up text with a mask of what to learn.

A conversation becomes messages, each marked like this::

    <|im_start|>role
    text<|im_end|>

Neighbouring turns of one role share a message, with ``<|im_sep|>`` between their
texts.  Control strings in texts and roles are escaped by a backslash after ``<``,
so the marks are unambiguous and ``parse_chats`` gets every turn back.

``pieces`` is the same text cut up, each piece with ``loss`` true or false; only the
assistant's own words are true.

Turns are ordered by ``turn`` (nulls first), then role and text, so ties and repeated
rows have a fixed order and all of them stay.  A null text or role is formatted as
an empty one.  Null conversation ids form one conversation.  An empty table gives
an empty result, and columns other than the four used are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Also keep the role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``pieces``."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    sorted_turns = (
        turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("row"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")))

    def pieces(row: Column, i: Column) -> Column:
        """A turn's marks and text; turns of one role are merged by the marks between them."""
        size = F.size("rows")
        opens = (i == 0) | (F.get("rows", i - 1)["role"] != row["role"])
        closes = (i == size - 1) | (F.get("rows", i + 1)["role"] != row["role"])
        head = F.when(opens, F.concat(F.lit(START), escape_role(row["role"]), F.lit("\n"))).otherwise(SEPARATOR)
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(row["text"]).alias("text"), (row["role"] == LEARNED_ROLE).alias("loss")),
            F.struct(F.when(closes, F.lit(END)).otherwise("").alias("text"), F.lit(False).alias("loss")))

    cut = sorted_turns.select("conv_id", F.flatten(F.transform("rows", pieces)).alias("pieces"))
    return cut.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def parse_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda m: m != "")

    def turns(message: Column) -> Column:
        break_at = F.instr(message, "\n")
        role = unescape_role(F.substring(message, F.lit(len(START) + 1), break_at - (len(START) + 1)))
        texts = F.split(F.substring(message, break_at + 1, F.length(message)), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped, in order with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the result and return sizes and digests of what was read."""
    read = format_chats(turns).select(
        "conv_id", "formatted", parse_chats(F.col("formatted")).alias("turns"), learned_text(F.col("pieces")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
