"""Toxicity of documents and the sentences that cause it, learned from document labels only.

Multiple-instance learning: every sentence gets a probability from the words in
it and their beginnings (so that inflected and compound forms count), and a document is toxic if at least one sentence is (noisy-or: one minus the
product of the sentences' complements).  Training maximises the likelihood of the
document labels, so sentences need no labels of their own.

A null or empty text has no sentence and scores 0.  Repeated rows score alike.
Without toxic examples every document scores 0.  Extra columns of the input are
carried along; columns named like the results are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm import linear
from linkscope.llm.text import (
    ASCII_LOWER, BYTE_VALUES, PLACE_VALUES, Block, blocks, mix, row_of, run_hashes, runs)
from linkscope.sources.tables import read_table

FEATURE_BITS = 20
#: Labelled rows to learn from, at most; toxic documents are rare, so more than for other models.
SAMPLE_ROWS = 6000
#: Words are features if they spread this unevenly over toxic and other documents (chi squared, one degree of freedom).
UNEVEN = 10.8
MIN_DOCUMENTS = 3
THRESHOLD = 0.5

#: Lengths, in bytes, of the word beginnings that are features besides whole words.
PREFIXES = (4, 5, 6, 7)

LETTERS = np.zeros(256, bool)
LETTERS[ord("a") : ord("z") + 1] = True
LETTERS[0x80:] = True
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))

RESULT = "struct<score:double,offending:array<struct<start:int,end:int,score:double>>>"


def prefix_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length in ``PREFIXES``: the words that are longer, and the hashes of their beginnings."""
    found, total, at = [], np.zeros(len(starts), np.uint64), np.arange(len(starts))
    for k in range(max(PREFIXES)):
        longer = starts[at] + k + 1 < ends[at]
        at = at[longer]
        total = total[longer] + BYTE_VALUES[data[starts[at] + k]] * PLACE_VALUES[k]
        if k + 1 in PREFIXES:
            found.append((at, mix(total + np.uint64(k << 56))))
    return found


@dataclass
class Sentences:
    """Words of a block and their beginnings as features, and the sentences they stand in."""

    features: np.ndarray
    sentence: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Sentences:
        starts, ends = runs(~SENTENCE_ENDS[block.data], block.bounds)
        data = ASCII_LOWER[block.data]
        first, last = runs(LETTERS[data], block.bounds)
        parts = [(np.arange(len(first)), run_hashes(data, first, last)), *prefix_hashes(data, first, last)]
        features = (np.concatenate([x for _, x in parts]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        sentence = (np.searchsorted(starts, first, "right") - 1)[np.concatenate([at for at, _ in parts])]
        return cls(features, sentence, starts, ends, row_of(starts, block.bounds))


def sentence_words(texts: pa.Array) -> pa.Array:
    """Each text's words as feature numbers, with the number of the sentence of each."""
    features, sentences = [], []
    for block in blocks(texts):
        found = Sentences.of(block)
        order = np.argsort(found.sentence, kind="stable")
        found.features, found.sentence = found.features[order], found.sentence[order]
        word_rows = found.rows[found.sentence] if len(found.sentence) else found.sentence
        cuts = np.searchsorted(word_rows, np.arange(block.rows + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            features.append(found.features[a:b])
            sentences.append(found.sentence[a:b] - (found.sentence[a] if b > a else 0))
    return pa.StructArray.from_arrays(
        [pa.array(features, pa.list_(pa.int32())), pa.array(sentences, pa.list_(pa.int32()))], ["words", "sentences"])


def uneven_features(words: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The features whose share of toxic documents differs most from that of others (chi-squared)."""
    seen, toxic = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    for own, label in zip(words, labels, strict=True):
        present = np.unique(own)
        seen[present] += 1
        toxic[present] += label
    rate = labels.mean()
    uneven = np.where(seen >= MIN_DOCUMENTS, (toxic - seen * rate) ** 2 / np.maximum(seen * rate * (1 - rate), 1e-9), 0)
    return np.flatnonzero(uneven >= UNEVEN)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, steps: int = 300,
                   decay: float = 2e-4) -> np.ndarray:
    """Word weights, the last one the intercept, from ``labels.toxic`` outside the held-out fold."""
    sample = linear.labelled_sample(docs, labels, "toxic", sample_rows)
    extract = F.arrow_udf(sentence_words, "struct<words:array<int>,sentences:array<int>>")
    found = sample.select("label", extract(F.col("text").cast("binary")).alias("x")).select("label", "x.*").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[-1] = -35.0
    label = found["label"].to_numpy()
    if not label.any():
        return weights
    none = np.zeros(0, np.int32)
    words, sentences = ([none if x.values is None else x.values.to_numpy() for x in found[c]] for c in ("words", "sentences"))
    kept = uneven_features(words, label)
    place_of = np.full(1 << FEATURE_BITS, -1)
    place_of[kept] = np.arange(len(kept))
    # Sentences that hold words are numbered through the sample; of their words only features stay in memory.
    pairs, spoken = [np.zeros(0, np.int64)], []
    for own, numbers in zip(words, sentences, strict=True):
        _, dense = np.unique(numbers, return_inverse=True)
        places = place_of[own]
        used = places >= 0
        pairs.append(np.unique((dense[used] + sum(spoken[-1:])) * max(len(kept), 1) + places[used]))
        spoken.append(sum(spoken[-1:]) + (int(dense[-1]) + 1 if len(dense) else 0))
    owner = np.repeat(np.arange(len(label)), np.diff([0, *spoken]))
    sentence, place = np.divmod(np.concatenate(pairs), max(len(kept), 1))

    fitted = np.zeros(len(kept) + 1)
    fitted[-1] = -5.0
    optimiser = linear.Adam(len(fitted), 0.1)
    for _ in range(steps):
        z = np.bincount(sentence, fitted[place], minlength=len(owner)) + fitted[-1]
        total = np.bincount(owner, np.logaddexp(0, z), minlength=len(label))
        slope = np.where(label == 1, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0) / len(label)
        back = slope[owner] * linear.sigmoid(z)
        gradient = np.append(np.bincount(place, back[sentence], minlength=len(kept)), back.sum())
        gradient[:-1] += decay * fitted[:-1]
        fitted += optimiser.step(gradient)
    weights[kept], weights[-1] = fitted[:-1], fitted[-1]
    return weights


def toxicity_udf(weights: np.ndarray):
    chosen = np.flatnonzero(weights[:-1])
    values, intercept = weights[chosen], float(weights[-1])

    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << FEATURE_BITS)
        table[chosen] = values
        scores, sizes, spans = [np.zeros(0)], [np.zeros(1, np.int64)], []
        for block in blocks(texts):
            s = Sentences.of(block)
            # A word counts once in a sentence, as in training.
            known = np.flatnonzero(table[s.features])
            pairs = np.unique(s.sentence[known] * (1 << FEATURE_BITS) + s.features[known])
            z = np.bincount(pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)], minlength=len(s.starts))
            spoken = np.bincount(s.sentence, minlength=len(s.starts)) > 0
            weight = np.where(spoken, np.logaddexp(0, z + intercept), 0.0)
            scores.append(-np.expm1(-np.bincount(s.rows, weight, minlength=block.rows)))
            bad = np.flatnonzero(spoken & (z + intercept >= 0))
            chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            base = chars[block.bounds[s.rows[bad]]]
            spans.append((chars[s.starts[bad]] - base, chars[s.ends[bad]] - base, linear.sigmoid(z[bad] + intercept)))
            sizes.append(np.bincount(s.rows[bad], minlength=block.rows))
        start, end, p = (np.concatenate([np.zeros(0), *(x[k] for x in spans)]) for k in range(3))
        items = pa.StructArray.from_arrays(
            [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(p)], ["start", "end", "score"])
        offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(offsets, items)], ["score", "offending"])

    return F.arrow_udf(score, RESULT)


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, ``predicted`` and ``offending``: sentences at least as likely toxic as
    not, as code point spans (end exclusive) in text order."""
    scored = docs.withColumn("_t", toxicity_udf(weights)(F.col("text").cast("binary")))
    return (scored.withColumn("score", F.col("_t.score")).withColumn("offending", F.col("_t.offending")).drop("_t")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those never learned from."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    weights = train_toxicity(docs, read_table(spark, folder, "labels"))
    held_out = linear.fold() == linear.HELD_OUT_FOLD
    return score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending")
