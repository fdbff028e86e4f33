"""Quality rules: text statistics plus a calibrated classifier with fixed thresholds.

A document is kept when it passes the base rules (enough words, little repeated
text) and a logistic regression over hashed words and character trigrams gives
it at least ``MIN_GOOD`` probability of being good.  The model learns from
labelled rows; its probabilities are calibrated on rows it was not fitted on.

Null and empty texts have no words, so they fail the base rules.  Repeated rows
are judged alike.  Without labels every document has probability 0.5 and only
the base rules decide.  Extra columns of the input are carried along; columns
named like the results are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm import linear
from linkscope.llm.text import SPACE, Block, blocks, counts_per_row, row_of, run_hashes, runs, sliding
from linkscope.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Least calibrated probability of being good at which a document is kept.
MIN_GOOD = 0.5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FEATURE_BITS = 18
WORD_BASE, GRAM_BASE = 0, 1 << FEATURE_BITS
FEATURES = 2 << FEATURE_BITS

RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
          "n_repeat_words:bigint,p_good:double>")


def per_row(member: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many places of each text are true."""
    total = np.concatenate([[0], np.cumsum(member, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of keys in text order: which occur twice or more in their text, and which did so before."""
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    own = keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(own)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = np.searchsorted(twice, own)
        at[at == len(twice)] = 0
        again = twice[at] == own
        places = np.flatnonzero(again)
        _, first = np.unique(own[places], return_index=True)
        earlier[places] = True
        earlier[places[first]] = False
    return again, earlier


def measures(block: Block, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    data, bounds, n = block.data, block.bounds, block.rows
    n_words = counts_per_row(rows, n)
    word_chars = per_row(~SPACE[data] & ((data & 0xC0) != 0x80), bounds)
    n_symbols = per_row(SYMBOLS[data], bounds)

    line_starts, line_ends = runs(data != 0x0A, bounds)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_rows = row_of(line_starts, bounds)
    _, earlier = repeats(run_hashes(data, line_starts, line_ends), line_rows)
    n_dup_lines = counts_per_row(line_rows[earlier], n)

    windows, first = sliding(hashes, rows, REPEAT_WINDOW)
    again, _ = repeats(windows, rows[first])
    step = np.zeros(len(hashes) + 1, np.int64)
    step[first[again]] += 1
    step[first[again] + REPEAT_WINDOW] -= 1
    n_repeat_words = counts_per_row(rows[np.cumsum(step[:-1]) > 0], n)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]


def gram_features(data: np.ndarray) -> np.ndarray:
    """Hashed feature of the three bytes from each place but the last two."""
    codes = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)


@dataclass
class QualityModel:
    """Feature weights, calibration, and the intercept as the last weight."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def scores(self, block: Block, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Mean word weight plus mean trigram weight plus intercept, of each text."""
        n, bounds = block.rows, block.bounds
        word = self.weights[(hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)]
        total = np.bincount(rows, word, minlength=n) / np.maximum(counts_per_row(rows, n), 1)
        if len(block.data) > 2:
            gram = self.weights[GRAM_BASE:][gram_features(block.data)]
            sums = np.concatenate([[0.0], np.cumsum(gram, dtype=np.float64), [0.0, 0.0]])
            last = np.maximum(bounds[1:] - 2, bounds[:-1])
            total += (sums[last] - sums[bounds[:-1]]) * (last > bounds[:-1]) / np.maximum(last - bounds[:-1], 1)
        return total + float(self.weights[-1])


def words_in(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = runs(~SPACE[block.data], block.bounds)
    return starts, ends, run_hashes(block.data, starts, ends), row_of(starts, block.bounds)


def features_of(texts: pa.Array) -> pa.Array:
    features, values = [], []
    for block in blocks(texts):
        _, _, hashes, rows = words_in(block)
        cuts = np.searchsorted(rows, np.arange(block.rows + 1))
        for i in range(block.rows):
            word = (hashes[cuts[i] : cuts[i + 1]] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            gram = gram_features(block.data[block.bounds[i] : block.bounds[i + 1]]).astype(np.int64)
            found = [np.unique(x, return_counts=True) for x in (word, gram)]
            features.append(np.concatenate([found[0][0] + WORD_BASE, found[1][0] + GRAM_BASE]))
            values.append(np.concatenate([c / max(len(x), 1) for (_, c), x in zip(found, (word, gram), strict=True)]))
    return pa.StructArray.from_arrays(
        [pa.array(features, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["features", "values"])


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = linear.SAMPLE_ROWS) -> QualityModel:
    """Fit on ``labels.quality`` (1: good) of at most ``sample_rows`` documents outside the held-out fold."""
    sample = linear.labelled_sample(docs, labels, "quality", sample_rows)
    extract = F.arrow_udf(features_of, "struct<features:array<int>,values:array<float>>")
    found = sample.select("label", "fold", extract(F.col("text").cast("binary")).alias("x")).select(
        "label", "fold", "x.*").toArrow()
    label, fold = found["label"].to_numpy(), found["fold"].to_numpy()
    features, values = (found[c].to_pylist() if len(found) == 0 else [x.values.to_numpy() if x.values is not None
                        else np.zeros(0) for x in found[c]] for c in ("features", "values"))
    parts = []
    for chosen in (fold != linear.CALIBRATION_FOLD, fold == linear.CALIBRATION_FOLD):
        at = np.flatnonzero(chosen)
        parts.append((linear.Rows.of([features[i] for i in at], [values[i] for i in at]), label[at]))
    weights = linear.fit_logistic(*parts[0], FEATURES)
    raw = parts[1][0].dot(weights) + weights[-1]
    slope, offset = linear.fit_calibration(raw, parts[1][1])
    return QualityModel(weights.astype(np.float32), slope, offset)


def quality_udf(model: QualityModel):
    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)] + [[np.zeros(0)]]
        for block in blocks(texts):
            starts, ends, hashes, rows = words_in(block)
            found = measures(block, starts, ends, hashes, rows)
            found.append(linear.sigmoid(model.slope * model.scores(block, hashes, rows) + model.offset))
            for column, part in zip(columns, found, strict=True):
                column.append(part)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "p_good"]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)

    return judge


def judge_quality(docs: DataFrame, model: QualityModel, min_good: float = MIN_GOOD) -> DataFrame:
    """Add the text statistics, ``p_good``, ``base_failed`` and ``kept`` to every row."""
    judged = docs.withColumn("_q", quality_udf(model)(F.col("text").cast("binary")))
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "p_good"):
        judged = judged.withColumn(name, F.col(f"_q.{name}"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (judged.drop("_q").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_good)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, model).drop("text")
