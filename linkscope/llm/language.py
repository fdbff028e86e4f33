"""Language identification with one character language model per language.

Each language gets an interpolated Kneser-Ney model over runs of four letters.
All models share sorted arrays of packed character runs, so one binary search
per distinct run finds it in every language.  A model keeps every run of its
language's sample, whatever the others hold.  The language with the lowest
cross-entropy per character wins.  How sure that is, and which texts look like
none of the languages, is calibrated on documents that the models were not
fitted on.

Text is compared in lower case with everything but letters as a single space.  A
null text, or one without a letter, is ``und`` with score 0; so is every text if
no labelled row exists.  Repeated rows are judged alike; extra columns are carried
along and columns named like the results are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm import linear
from linkscope.llm.decontamination import sized
from linkscope.llm.text import Block, blocks
from linkscope.session import ensure_checkpoint_dir
from linkscope.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"
#: Labelled documents that each language's model is fitted and calibrated on, at most.
SAMPLE_ROWS = 1000
DISCOUNT = 0.75
#: Confidence below which, and share of typical texts beyond whose entropy, a guess is not accepted.
MIN_CONFIDENCE = 0.6
TYPICAL = 0.995

SPACE = 32
#: Arrays of a fitted model and their types, and the row that carries them.
MODEL_ARRAYS = {"runs": np.uint64, "log_p": np.float32, "contexts": np.uint64, "log_backoff": np.float32}
MODEL = ", ".join(["lang string", *(f"{name} array<binary>" for name in MODEL_ARRAYS)])
RESULT = "struct<lang_pred:string,score:double,accepted:boolean,cross_entropy:double>"


@lru_cache(1)
def letter_codes() -> np.ndarray:
    """The 16-bit code of each basic character: its lower-case letter, or a space."""
    codes = np.full(0x10000, SPACE, np.uint16)
    for i in range(0x10000):
        if chr(i).isalpha():
            codes[i] = ord(chr(i).lower()[0]) & 0xFFFF
    return codes


def letters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts of a block with single spaces, and the texts' bounds."""
    chars = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.bounds]
    bounds = np.minimum(bounds, len(chars))
    codes = letter_codes()[np.minimum(chars, 0xFFFF)]
    high = np.flatnonzero(chars > 0xFFFF)
    for value in np.unique(chars[high]):
        if chr(value).isalpha():
            codes[high[chars[high] == value]] = 0xE000 + value % 0x1000  # a private-use code
    spaced = codes == SPACE
    keep = ~spaced
    keep[1:] |= ~spaced[:-1]
    inner = bounds[:-1][bounds[:-1] < len(chars)]
    keep[inner] = ~spaced[inner]  # no text starts with a space
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def packed_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each character with the three before it in its text (spaces before the first) as one number."""
    packed = codes.astype(np.uint64)
    for k in range(1, ORDER):
        before = np.full(len(codes), SPACE, np.uint64)
        before[k:] = codes[: max(len(codes) - k, 0)]
        for j in range(k):
            at = bounds[:-1][bounds[:-1] + j < bounds[1:]] + j
            before[at] = SPACE
        packed |= before << np.uint64(16 * k)
    return packed


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in a sorted array, and which are there."""
    if len(keys) == 0:
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


@dataclass
class KneserNey:
    """Log probabilities and back-off weights of one language; index k holds runs of k + 1."""

    runs: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    log_backoff: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, runs: np.ndarray, counts: np.ndarray) -> KneserNey:
        levels = []
        for k in reversed(range(ORDER)):
            context, own = np.unique(runs >> np.uint64(16), return_inverse=True)
            total = np.bincount(own, counts)
            discounted, backoff = np.maximum(counts - DISCOUNT, 0) / total[own], DISCOUNT * np.bincount(own) / total
            # A shorter run counts once for each character seen before it.
            shorter, ending, n = np.unique(runs & np.uint64((1 << 16 * k) - 1), return_inverse=True, return_counts=True)
            levels.append((runs, discounted, own, ending, context, backoff))
            runs, counts = shorter, n
        model, p = cls(), np.array([1 / (len(levels[-1][0]) + 1)])
        for runs, discounted, own, ending, context, backoff in reversed(levels):
            p = discounted + backoff[own] * p[ending]
            model.runs.append(runs)
            model.log_p.append(np.log(p).astype(np.float32))
            model.contexts.append(context)
            model.log_backoff.append(np.log(backoff).astype(np.float32))
        return model


@dataclass
class SharedKeys:
    """Values of sorted keys in the languages that have them; key i owns places bounds[i] to bounds[i + 1]."""

    keys: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    @classmethod
    def join(cls, keys: list[np.ndarray], values: list[np.ndarray]) -> SharedKeys:
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        distinct, first = np.unique(every[order], return_index=True)
        languages = np.repeat(np.arange(len(keys), dtype=np.int32), [len(x) for x in keys])
        return cls(distinct, np.append(first, len(every)), languages[order], np.concatenate(values)[order])

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the wanted key, language and value of everything found."""
        at, there = find(self.keys, wanted)
        rows, at = np.flatnonzero(there), at[there]
        count = self.bounds[at + 1] - self.bounds[at]
        places = np.arange(count.sum()) + np.repeat(self.bounds[at] - np.cumsum(count) + count, count)
        return np.repeat(rows, count), self.languages[places], self.values[places]


@dataclass
class LanguageModels:
    """All languages' models: a table of single letters, a column per language, and shared keys for longer runs."""

    languages: list[str]
    letters: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    log_letters: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    log_unseen: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    runs: list[SharedKeys] = field(default_factory=list)
    contexts: list[SharedKeys] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def join(cls, models: dict[str, KneserNey]) -> LanguageModels:
        joined = cls(sorted(models))
        each = [models[x] for x in joined.languages]
        joined.limits = np.full(len(each), np.inf)
        if not each:
            return joined
        joined.letters = np.unique(np.concatenate([m.runs[0] for m in each]))
        backoff = np.array([m.log_backoff[0][0] for m in each])
        joined.log_unseen = (backoff - np.log(len(joined.letters) + 1)).astype(np.float32)
        # A letter of other languages only is as likely as any that the language's own sample lacks.
        own_unseen = backoff - np.log([len(m.runs[0]) + 1 for m in each])
        joined.log_letters = np.tile(own_unseen.astype(np.float32), (len(joined.letters), 1))
        for i, m in enumerate(each):
            joined.log_letters[np.searchsorted(joined.letters, m.runs[0]), i] = m.log_p[0]
        for k in range(1, ORDER):
            joined.runs.append(SharedKeys.join([m.runs[k] for m in each], [m.log_p[k] for m in each]))
            joined.contexts.append(SharedKeys.join([m.contexts[k] for m in each], [m.log_backoff[k] for m in each]))
        return joined

    def log_probability(self, runs: np.ndarray) -> np.ndarray:
        """Log probability of each run's last character after the others, a column per language."""
        at, there = find(self.letters, runs & np.uint64(0xFFFF))
        found = np.where(there[:, None], self.log_letters[at], self.log_unseen)
        for k in range(1, ORDER):
            own = runs & np.uint64((1 << 16 * (k + 1)) - 1)
            row, language, log_backoff = self.contexts[k - 1].look_up(own >> np.uint64(16))
            found[row, language] += log_backoff
            row, language, log_p = self.runs[k - 1].look_up(own)
            found[row, language] = log_p
        return found

    def entropies(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and the texts' lengths."""
        codes, bounds = letters(block)
        runs, own = np.unique(packed_runs(codes, bounds), return_inverse=True)
        log_p, length = self.log_probability(runs), np.diff(bounds)
        entropy, sums = np.zeros((len(length), len(self.languages))), np.zeros(len(codes) + 1)
        for i in range(len(self.languages)):
            np.cumsum(log_p[:, i][own], dtype=np.float64, out=sums[1:])
            entropy[:, i] = (sums[bounds[:-1]] - sums[bounds[1:]]) / np.maximum(length, 1)
        return entropy, length

    def best(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best language's number, its entropy, its lead weighted by length, and the length."""
        entropy, length = self.entropies(block)
        first = entropy.argmin(axis=1)
        ordered = np.sort(entropy, axis=1)
        lead = ordered[:, 1] - ordered[:, 0] if len(self.languages) > 1 else np.ones(len(first))
        return first, ordered[:, 0], lead * np.sqrt(length), length


def count_runs(batches):
    """Counts of the packed runs of each language in a partition's texts."""
    for batch in batches:
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        for block in blocks(batch["text"]):
            codes, bounds = letters(block)
            runs = packed_runs(codes, bounds)
            own = langs[block.first : block.first + block.rows]
            for lang in set(own):
                chosen = np.repeat(own == lang, np.diff(bounds))
                found, counts = np.unique(runs[chosen], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(found), pa.string()), "run": found.view(np.int64), "n": counts})


def fit_language(counted: pa.Table) -> pa.Table:
    """One row with the arrays of the model of one language's counted runs."""
    runs = counted["run"].to_numpy().view(np.uint64)
    order = np.argsort(runs)
    model = KneserNey.fit(runs[order], counted["n"].to_numpy()[order])
    arrays = {name: pa.array([[x.tobytes() for x in part]], pa.list_(pa.binary())) for name, part in vars(model).items()}
    return pa.table({"lang": counted["lang"][:1].cast(pa.string()), **arrays})


def train_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModels:
    """Fit on ``text`` and ``lang`` of at most ``sample_rows`` documents a language outside the held-out fold."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (linear.fold() != linear.HELD_OUT_FOLD))
    ids = known.select("lang", "doc_id").distinct().withColumn("_hash", F.xxhash64("doc_id")).checkpoint()
    # One row a language, fewer than the models hold that the driver gathers below.
    sizes = F.broadcast(ids.groupBy("lang").agg(F.count(F.lit(1)).alias("_ids")))
    # Hashes are even, so the lowest share holds about twice the wanted ids. Only these are ranked, not a whole language.
    share = (2 * sample_rows + 100) / F.col("_ids")
    order = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    chosen = (ids.join(sizes, "lang").filter(F.col("_hash") / 2.0**63 < 2 * share - 1)
              .withColumn("_n", F.row_number().over(order))
              .filter(F.col("_n") <= sample_rows).select("doc_id").distinct())
    sample = known.select("doc_id", "lang", F.col("text").cast("binary").alias("text")).join(sized(chosen), "doc_id")
    calibrating = linear.fold() == linear.CALIBRATION_FOLD
    # Each language is fitted in its own group, so the driver holds finished models only.
    rows = (sample.filter(~calibrating).select("lang", "text")
            .mapInArrow(count_runs, "lang string, run bigint, n bigint")
            .groupBy("lang", "run").agg(F.sum("n").alias("n"))
            .groupBy("lang").applyInArrow(fit_language, MODEL).collect())
    fitted = {row["lang"]: KneserNey(*([np.frombuffer(x, kind) for x in row[name]] for name, kind in MODEL_ARRAYS.items()))
              for row in rows}
    models = LanguageModels.join(fitted)
    if not fitted:
        return models

    def guess(batches):
        for batch in batches:
            for block in blocks(batch["text"]):
                first, entropy, lead, length = models.best(block)
                named = np.array(models.languages, object)[first]
                own = batch["lang"].to_numpy(zero_copy_only=False)[block.first : block.first + block.rows]
                keep = length > 0
                yield pa.RecordBatch.from_pydict({"best": first[keep], "right": (named == own)[keep],
                                                  "entropy": entropy[keep], "lead": lead[keep]})

    seen = (sample.filter(calibrating).select("lang", "text")
            .mapInArrow(guess, "best bigint, right boolean, entropy double, lead double").toPandas())
    models.slope, models.offset = linear.fit_calibration(seen["lead"].to_numpy(), seen["right"].to_numpy().astype(int))
    for i in range(len(models.languages)):
        own = seen["entropy"][(seen["best"] == i) & seen["right"]]
        if len(own):
            models.limits[i] = own.quantile(TYPICAL)
    return models


def language_udf(models: LanguageModels):
    def identify(texts: pa.Array) -> pa.Array:
        names = np.array([*models.languages, UNKNOWN], object)
        parts = [[np.zeros(0, object)], [np.zeros(0)], [np.zeros(0, bool)], [np.zeros(0)]]
        for block in blocks(texts):
            if models.languages:
                first, entropy, lead, length = models.best(block)
            else:
                first, entropy, lead, length = np.zeros((4, block.rows), np.int64)
            none = length == 0
            score = np.where(none, 0.0, linear.sigmoid(models.slope * lead + models.offset))
            within = entropy <= models.limits[first] if models.languages else ~none
            found = names[np.where(none, -1, first)], score, ~none & within & (score >= MIN_CONFIDENCE), entropy
            for part, x in zip(parts, found, strict=True):
                part.append(x)
        lang, score, accepted, entropy = map(np.concatenate, parts)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(accepted), pa.array(entropy, pa.float64())],
            ["lang_pred", "score", "accepted", "cross_entropy"])

    return F.arrow_udf(identify, RESULT)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` (confidence), ``accepted`` and ``cross_entropy`` (nats a character)."""
    found = docs.withColumn("_l", language_udf(models)(F.col("text").cast("binary")))
    for name in ("lang_pred", "score", "accepted", "cross_entropy"):
        found = found.withColumn(name, F.col(f"_l.{name}"))
    return found.drop("_l")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; ``held_out`` marks those never learned from."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    models = train_languages(docs)
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id", (linear.fold() == linear.HELD_OUT_FOLD).alias("held_out"),
        "lang_pred", "score", "accepted", "cross_entropy")
