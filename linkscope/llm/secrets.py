"""Secret scan: strong patterns, and weak parts of credentials that stand together.

Three patterns count wherever they are found: assignments to secret-like names
(``assign``), access key ids (``access``) and long hexadecimal strings (``hex``).
A login name (``login``), a mixed token (``mixed``) or an address (``endpoint``)
alone is usually harmless.  Such a weak part is reported only when a part that
complements it stands within ``SCOPE`` characters: identifiers and endpoints need a
secret, secrets need an identifier or an endpoint.  Parts meet in an interval join
by document and stretch of text.

Spans are code points, end exclusive.  A null or empty text has no span.  Repeated
rows are scanned alike.  An empty table stays empty; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.decontamination import let
from linkscope.session import ensure_checkpoint_dir
from linkscope.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 6
#: Kind: pattern and role. A run too short for ``access`` or ``hex`` holds no shorter match either.
PATTERNS = {
    "assign": (ASSIGN, "secret"),
    "access": (r"AKIA[A-Z0-9]{16,}", "identifier"),
    "hex": (r"[0-9a-f]{24,}", "secret"),
    "login": (r"""\b(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", "identifier"),
    "mixed": (r"\b(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9/+]{32,}", "secret"),
    "endpoint": (r"\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ftp)://[^\x20\x09-\x0D\"'<>]+", "endpoint"),
}
STRONG = ("assign", "access", "hex")
SCOPE = 200

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def running_sums(lengths: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Spark copies an array to append to it.  Sums are therefore built in about sqrt(n) parts of sqrt(n)
    numbers, each from the sum of the parts before, so long arrays take far less than n * n steps.
    """
    numbers = F.array().cast("array<int>")

    def sums(part: Column, first: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            return F.struct((state["at"] + x).alias("at"), F.concat(state["listed"], F.array(state["at"])).alias("listed"))

        return F.aggregate(part, F.struct(first.alias("at"), numbers.alias("listed")), step, lambda state: state["listed"])

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + x))
        return let(sums(totals, F.lit(0)), lambda firsts: F.flatten(F.transform(parts, lambda part, k: sums(part, F.get(firsts, k)))))

    def cut(listed: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(listed))).cast("int")
        return let(F.transform(F.sequence(F.lit(0), width), lambda k: F.slice(listed, k * width + 1, F.greatest(width, F.lit(1)))), joined)

    return let(lengths, cut)


def spans(text: Column, kind: str) -> Column:
    """The matches of a kind's pattern as an array of (start, rank of the kind, kind, end).

    Splitting at the pattern gives the text between matches, so running lengths
    give the positions.
    """
    pattern, rank = PATTERNS[kind][0], list(PATTERNS).index(kind)
    none = F.array().cast(f"array<{SPAN}>")

    def locate(found: Column) -> Column:
        def placed(between: Column) -> Column:
            def span(before: Column) -> Callable[[Column, Column], Column]:
                def one(match: Column, i: Column) -> Column:
                    start = F.get(before, i) + F.length(F.get(between, i))
                    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                    (start + F.length(match)).alias("end"))
                return one

            lengths = F.transform(found, lambda match, i: F.length(F.get(between, i)) + F.length(match))
            listed = let(running_sums(lengths), lambda before: F.transform(found, span(before)))
            if kind != "assign":
                return listed
            return F.filter(listed, lambda _, i: F.length(F.regexp_extract(F.get(found, i), ASSIGN, 2)) >= SHORTEST_VALUE)

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), placed)).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), locate)


def linked_parts(scanned: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, text_hash, linked): the weak parts near a part that complements them."""
    key = ["doc_id", "text_hash"]
    roles = F.create_map(*[F.lit(x) for kind, (_, role) in PATTERNS.items() for x in (kind, role)])
    parts = (scanned.filter((F.size("weak") > 0) & (F.size("strong") + F.size("weak") > 1))
             .select(*key, F.explode(F.concat("strong", "weak")).alias("part")).distinct()
             .withColumn("role", roles[F.col("part.kind")]))
    # A part lies in the stretch of its start; a weak part looks in the stretches that its scope touches.
    near = parts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("part").alias("other"),
                        F.col("role").alias("other_role"), F.explode(F.sequence(
                            F.floor(F.col("part.start") / scope), F.floor(F.col("part.end") / scope))).alias("_stretch"))
    weak = parts.filter(~F.col("part.kind").isin(*STRONG)).withColumn("stretch", F.explode(F.sequence(
        F.floor((F.col("part.start") - scope) / scope), F.floor((F.col("part.end") + scope) / scope))))
    together = (
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")) & (F.col("stretch") == F.col("_stretch"))
        & (F.col("other.start") <= F.col("part.end") + scope) & (F.col("other.end") >= F.col("part.start") - scope)
        & ((F.col("role") == "secret") != (F.col("other_role") == "secret"))
        # Parts of one and the same text don't complement each other.
        & ((F.col("other.start") >= F.col("part.end")) | (F.col("other.end") <= F.col("part.start"))))
    return weak.join(near, together).groupBy(*key).agg(F.collect_set("part").alias("linked"))


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: ``doc_id``, ``strong`` spans and all ``spans``, both in text order."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.array_sort(F.concat(*[spans(text, kind) for kind in STRONG])).alias("strong"),
        F.concat(*[spans(text, kind) for kind in PATTERNS if kind not in STRONG]).alias("weak")).checkpoint()
    linked = linked_parts(scanned, scope).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    everything = F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")))
    return scanned.join(linked, same, "left").select("doc_id", "strong", F.array_sort(everything).alias("spans"))


def listed(found: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the strong spans, and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents", ["doc_id", "text"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRONG), F.sha2(listed("strong").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
