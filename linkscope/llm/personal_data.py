"""Personal data: exact patterns, and a semi-Markov random field for what they miss.

Four patterns find well-formed e-mail addresses, IP addresses, card numbers and
phone numbers; their spans always stay.  A semi-Markov conditional random field then
reads every stretch that holds an ``@`` or enough digits.  It scores whole candidate
spans (shape, length, separators, check digit, word in front), and dynamic programming over
spans of bounded length chooses boundaries and types together.  It adds spans that
overlap no exact one, such as phone numbers without a country code.

The field is trained on stretches from a bounded sample of documents.  The exact
spans are its labels, and made-over copies of them (a phone number without its
country code) teach it the looser forms.

Spans are code points, end exclusive.  A null or empty text has none.  Repeated rows
are read alike.  Extra columns of the input are carried along.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents whose stretches the field is trained on, at most.
SAMPLE_ROWS = 3000
#: Stretches used of them, and passes over these.
SAMPLE_STRETCHES, PASSES = 1500, 8
#: Pieces and characters a span can have, at most; an address has up to 64 before the ``@`` and 255 behind it.
MAX_PIECES, MAX_LENGTH = 16, 320
#: How much likelier than no span a span must be to be added, as a difference of log scores.
MARGIN = 2.0

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ADDRESS = r"[^\s@]{0,64}@[^\s@]{1,255}"
# A run of digits is read whole, however long, so that no number is cut in two.
STRETCH = re.compile(ADDRESS + r"|[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+")
# Training examples meet on the driver, so these are short.
EXAMPLE = re.compile(ADDRESS + r"|[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,59}")
PIECE = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return total % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def exact_spans(text: str) -> list[Span]:
    """Matches of the four patterns, in text order."""
    found, free = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            before = text[max(free, text.rfind("@", 0, m.start()) + 1) : m.start()]
            start = m.start() - (len(before) - len(before.rstrip(LOCAL_PART)))
            if start < m.start():
                found.append((start, 0, m.end()))
                free = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = only_digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(only_digits(m[0])) <= 15]
    return sorted(found)


def span_features(text: str, before: str) -> list[str]:
    """What a candidate span looks like as a whole."""
    digits = only_digits(text)
    groups = ".".join(str(len(g)) for g in re.findall("[0-9]+", text)[:8])
    signs = "".join(sorted(set(re.findall(r"[^\w]", text))))
    return ["any", f"groups {groups}", f"signs {signs}", f"digits {len(digits)}", f"ends {text[0].isalnum()}{text[-1].isalnum()}",
            f"check {len(digits) > 12 and luhn(digits)}", f"signs {signs} digits {len(digits)}",
            f"address {'@' in text[1:-1] and '.' in text.rpartition('@')[2]}", f"before {before}"]


def boundaries(text: str) -> list[int]:
    """Where the pieces of a stretch begin and end."""
    return [0, *(m.end() for m in PIECE.finditer(text))]


class Field:
    """Semi-Markov random field over the pieces of a stretch; kind -1 is a single piece outside any span."""

    def __init__(self) -> None:
        self.weights: dict[tuple[int, str], float] = defaultdict(float)

    def candidates(self, text: str, cuts: list[int]) -> Iterator[tuple[int, int, list[str]]]:
        """The spans between piece boundaries that may be an entity, with features, by start."""
        for i in range(len(cuts) - 1):
            before = "" if i == 0 else text[cuts[i - 1] : cuts[i]]
            before = before if not before.isalnum() else "9" if before.isdigit() else "a"
            for j in range(i + 1, min(i + MAX_PIECES, len(cuts) - 1) + 1):
                if cuts[j] - cuts[i] > MAX_LENGTH:
                    break
                part = text[cuts[i] : cuts[j]]
                if not part[0].isspace() and not part[-1].isspace() and ("@" in part or sum(c.isdigit() for c in part) >= 7):
                    yield i, j, span_features(part, before)

    def score(self, kind: int, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def learn(self, text: str, gold: set[Span], rate: float) -> None:
        """One gradient step on the log likelihood of a labelled stretch (forward and backward sums)."""
        cuts = boundaries(text)
        n = len(cuts) - 1
        scored = [(i, j, k, f, self.score(k, f)) for i, j, f in self.candidates(text, cuts) for k in range(len(KINDS))]
        ending, starting = defaultdict(list), defaultdict(list)
        for s in scored:
            ending[s[1]].append(s)
            starting[s[0]].append(s)
        forward, backward = np.zeros(n + 1), np.zeros(n + 1)
        for j in range(1, n + 1):
            forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[s[0]] + s[4] for s in ending[j])])
        for i in reversed(range(n)):
            backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[s[1]] + s[4] for s in starting[i])])
        for i, j, kind, features, score in scored:
            step = ((cuts[i], kind, cuts[j]) in gold) - np.exp(forward[i] + score + backward[j] - forward[n])
            if abs(step) > 1e-4:
                for f in features:
                    self.weights[kind, f] += rate * step

    def decode(self, text: str) -> list[Span]:
        """The best segmentation's spans."""
        cuts = boundaries(text)
        best, back, done = [0.0] + [-np.inf] * (len(cuts) - 1), [None] * len(cuts), 0

        def settle(end: int) -> None:
            """Let the boundaries up to ``end`` be reached by a single piece where that is no worse."""
            nonlocal done
            for j in range(done + 1, end + 1):
                if best[j - 1] >= best[j]:
                    best[j], back[j] = best[j - 1], None
            done = max(done, end)

        # Spans come by start and are dropped once scored, so a long stretch takes little memory.
        for i, j, features in self.candidates(text, cuts):
            settle(i)
            score, kind = max((self.score(k, features), -k) for k in range(len(KINDS)))
            if best[i] + score - MARGIN > best[j]:
                best[j], back[j] = best[i] + score - MARGIN, (i, -kind)
        settle(len(cuts) - 1)
        found, j = [], len(cuts) - 1
        while j:
            if back[j]:
                i, kind = back[j]
                found.append((cuts[i], kind, cuts[j]))
                j = i
            else:
                j -= 1
        return found[::-1]


def labelled_stretches(text: str) -> list[tuple[str, set[Span]]]:
    """Stretches with their exact spans, and copies of those with phone numbers without country codes."""
    exact, found = exact_spans(text), []
    for m in EXAMPLE.finditer(text):
        a, b = m.span()
        gold = {(s - a, k, e - a) for s, k, e in exact if a <= s and e <= b}
        found.append((m[0], gold))
        for s, kind, e in gold:
            local = re.fullmatch(r"\+[0-9]{1,3}[\x20-](.{9,})", m[0][s:e])
            if kind == 3 and local:
                found.append((local[1], {(0, 3, len(local[1]))}))
    return found


def train_field(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Field:
    """Fit the field on the documents with the smallest id hashes among those with digits."""
    ids = docs.filter(F.col("text").rlike("[0-9]{2}|@")).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def stretches(batches):
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = labelled_stretches(text or "")
                yield pa.RecordBatch.from_pydict({
                    "text": pa.array([t for t, _ in found], pa.string()),
                    "gold": pa.array([[x for s in sorted(g) for x in s] for _, g in found], pa.list_(pa.int32()))})

    # ``sample_rows`` bounds the broadcast side.
    sample = (docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id").select("text")
              .mapInArrow(stretches, "text string, gold array<int>")
              .distinct().orderBy(F.xxhash64("text"), "text").limit(SAMPLE_STRETCHES).collect())
    field = Field()
    for turn in range(PASSES):
        for row in sample:
            numbers = iter(row["gold"])
            field.learn(row["text"], set(zip(numbers, numbers, numbers, strict=True)), 0.3 / (1 + turn))
    field.weights = dict(field.weights)
    return field


def personal_data_udf(field: Field):
    def find(texts: pa.Array) -> pa.Array:
        exact, everything = [], []
        for text in texts.to_pylist():
            base = exact_spans(text) if text else []
            text, added = text or "", []
            taken = bytearray(len(text))
            for start, _, end in base:
                taken[start:end] = b"\1" * (end - start)
            for m in STRETCH.finditer(text):
                if taken.find(0, m.start(), m.end()) >= 0:
                    added += [(s + m.start(), k, e + m.start()) for s, k, e in field.decode(m[0])
                              if taken.find(1, s + m.start(), e + m.start()) < 0]
            exact.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in base])
            everything.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(base + added)])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(exact, kind), pa.array(everything, kind)], ["exact", "spans"])

    span = "array<struct<kind:string,start:int,end:int>>"
    return F.arrow_udf(find, f"struct<exact:{span},spans:{span}>")


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Add ``exact`` (pattern matches) and ``spans`` (these and the field's) to every row."""
    found = docs.withColumn("_p", personal_data_udf(field)("text"))
    return found.withColumn("exact", F.col("_p.exact")).withColumn("spans", F.col("_p.spans")).drop("_p")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the exact spans, and all spans."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = find_personal_data(docs, train_field(docs))

    def listed(name: str) -> Column:
        return F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("exact").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
