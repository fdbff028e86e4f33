"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers encode each text, the byte-level one with a space in front, as the other
adds it itself.  Tokens are byte ranges, so the two lists can be laid over each other:

1. All tokens of both lists are sorted by start, and the ends accumulated to their running
   maximum.  Where a token starts at or behind it, both lists have a common border, and a
   new group begins.
2. Within the groups, each pair of tokens whose ranges overlap is a link.

No token of either side reaches over a single space between two words.  So texts are cut
there, and of equal stretches in neighbouring texts one is encoded and aligned for all.

Links are counted per pair of ids over the whole corpus, and each text then learns how
common its own links are.  For that, texts stay in the chunks in which they were encoded:
a chunk asks once for the counts of its distinct pairs, however often its texts hold them.
No count is broadcast, so the number of distinct pairs has no limit.

Null and empty texts have no tokens, nor do texts that a tokenizer doesn't give back byte by
byte.  Strings of special tokens are plain text.  Repeated rows each count.  A text is
encoded whole, however long.  Columns other than ``doc_id`` and ``text`` are not looked at.
An empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.session import ensure_checkpoint_dir, scratch_path
from linkscope.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: How the byte-level tokenizer cuts a text before it merges bytes, and its special token.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Bytes of text that are aligned at once, one longer text aside.
CHUNK_BYTES = 8 << 20
#: A space between two words, where no token of either side continues.
BORDER = re.compile(r"(?<=\S) (?=\S)")

FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = (f"chunk bigint, doc_id bigint, {', '.join(f'{f} bigint' for f in FIGURES)}, groups_sha256 string, "
           "pairs array<bigint>, times array<int>")


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies spell printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level vocabulary whose ids are in the order of its merges."""

    def __init__(self, path: str):
        from tiktoken import Encoding
        with open(path, encoding="utf-8") as file:
            ids, spelled = json.load(file)["model"]["vocab"], byte_of_character()
        ranks = {bytes(spelled[c] for c in token): i for token, i in ids.items() if token != SPECIAL}
        self.bytes = sorted(ranks, key=ranks.get)
        self.model = Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        encode = self.model.encode_ordinary
        return [encode(" " + t) for t in texts]


class Pieces:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())]
        if any(re.search(b"[^ ] ", piece) for piece in self.bytes):
            raise ValueError(f"{path} has pieces that reach over a space between words")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache
def tokenizers_in(folder: str) -> tuple[ByteLevel, Pieces]:
    """Loaded once per Python worker."""
    return ByteLevel(os.path.join(folder, BYTE_LEVEL)), Pieces(os.path.join(folder, PIECES))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)


class Tokens:
    """The tokens of one tokenizer for some stretches, as byte ranges in the stretches laid end to end."""

    def __init__(self, ids: list[list[int]], table: list[bytes]):
        self.counts = np.array([len(x) for x in ids], np.int64)
        self.id = np.fromiter(chain.from_iterable(ids), np.int64, self.counts.sum())
        self.stretch = np.repeat(np.arange(len(ids)), self.counts)
        lengths = np.array([len(x) for x in table])[self.id]
        self.end = np.cumsum(lengths)
        self.start = self.end - lengths


def groups(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The order of all tokens (those of b numbered behind a's) by start, and whether each opens a group."""
    start, end = np.concatenate([a.start, b.start]), np.concatenate([a.end, b.end])
    order = np.lexsort((end, start))
    opens = np.ones(len(order), bool)
    opens[1:] = start[order][1:] >= np.maximum.accumulate(end[order])[:-1]
    return order, opens


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an a token and a b token with a byte in common."""
    first = np.searchsorted(b.end, a.start, "right")
    counts = np.searchsorted(b.start, a.end, "left") - first
    return np.repeat(np.arange(len(a.id)), counts), ranges(first, counts)


def group_texts(a: Tokens, b: Tokens, order: np.ndarray, opens: np.ndarray) -> list[str]:
    """Each stretch's groups as ``a1,a2|b1;a3|b2,b3``."""
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens)
    second = np.arange(len(order)) >= len(a.id)
    listed = np.lexsort((second, group))
    group, second, stretch = group[listed], second[listed], np.concatenate([a.stretch, b.stretch])[listed]
    mark = np.full(len(listed), ",")
    mark[:-1][second[1:] != second[:-1]] = "|"
    mark[:-1][group[1:] != group[:-1]] = ";"
    mark[np.flatnonzero(np.append(stretch[1:] != stretch[:-1], True))[: len(mark)]] = ""
    words = [f"{i}{m}" for i, m in zip(np.concatenate([a.id, b.id])[listed].tolist(), mark.tolist(), strict=True)]
    ends = np.searchsorted(stretch, np.arange(len(a.counts) + 1))
    return ["".join(words[first:last]) for first, last in zip(ends, ends[1:])]


def encoded(stretches: list[str], left: ByteLevel, right: Pieces) -> tuple[Tokens, Tokens, np.ndarray]:
    """Tokens of both sides, and whether both give a stretch back byte by byte."""
    a, b, whole = left.encode(stretches), right.encode(stretches), np.ones(len(stretches), bool)
    for i, stretch in enumerate(stretches):
        raw = b" " + stretch.encode()
        if any(b"".join([side.bytes[t] for t in ids[i]]) != raw for side, ids in ((left, a), (right, b))):
            a[i], b[i], whole[i] = [], [], False
    return Tokens(a, left.bytes), Tokens(b, right.bytes), whole


def split(text: bytes | None) -> list[str] | None:
    """The stretches of a text, each without its leading space; None for an empty text or invalid UTF-8."""
    try:
        return BORDER.split(text.decode()) if text else None
    except UnicodeDecodeError:
        return None


def align_texts(texts: list[bytes | None], left: ByteLevel, right: Pieces) -> list[pa.Array]:
    """Per text: the figures, the digest of its groups, and its distinct pairs of linked ids with their counts."""
    number: dict[str, int] = {}
    parts = [split(t) for t in texts]
    codes = [np.array([number.setdefault(p, len(number)) for p in part or ()], np.int64) for part in parts]
    a, b, whole = encoded(list(number), left, right)
    codes = [own if whole[own].all() else own[:0] for own in codes]

    order, opens = groups(a, b)
    linked, other = overlaps(a, b)
    n, n_groups = len(number), np.concatenate([a.stretch, b.stretch])[order[opens]]
    n_links = np.bincount(a.stretch[linked], minlength=n)
    bounds, every = np.cumsum([0, *map(len, codes)]), np.concatenate([np.zeros(0, np.int64), *codes])
    figures = [np.diff(np.append(0, np.cumsum(f[every]))[bounds])
               for f in (a.counts, b.counts, np.bincount(n_groups, minlength=n), n_links)]
    listed = group_texts(a, b, order, opens)
    digests = [hashlib.sha256(";".join([listed[c] for c in own.tolist()]).encode()).hexdigest() if len(own) else "" for own in codes]

    used = n_links[every]
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), used)
    pairs = (a.id[linked] << 32 | b.id[other])[ranges((np.cumsum(n_links) - n_links)[every], used)]
    ordered = np.lexsort((pairs, text))
    pairs, text = pairs[ordered], text[ordered]
    firsts = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1]))[: len(pairs)])
    cuts = pa.array(np.searchsorted(text[firsts], np.arange(len(texts) + 1)).astype(np.int32))
    times = np.diff(np.append(firsts, len(pairs))).astype(np.int32)
    return [*map(pa.array, figures), pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(cuts, pa.array(pairs[firsts])), pa.ListArray.from_arrays(cuts, pa.array(times))]


def align_batches(folder: str):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = tokenizers_in(folder)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            ends = np.cumsum([len(t or b"") for t in texts])
            first = 0
            while first < len(texts):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
                found = align_texts(texts[first:last], left, right)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(last - first, chunk)), batch["doc_id"].slice(first, last - first), *found],
                    ["chunk", "doc_id", *FIGURES, "groups_sha256", "pairs", "times"])
                first, chunk = last, chunk + 1

    return align


def add_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """A chunk's texts with the sum of their links' corpus-wide counts, and how many links are their b id's commonest."""
    listed, times = texts["pairs"].combine_chunks(), texts["times"].combine_chunks().flatten().to_numpy()
    known, n, best = (counts[c].to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(known)
    at = order[np.searchsorted(known, listed.flatten().to_numpy(), sorter=order)] if len(known) else np.zeros(0, np.int64)
    bounds = np.concatenate([[0], np.cumsum(listed.value_lengths().to_numpy())])

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    return (texts.select(["doc_id", *FIGURES, "groups_sha256"])
            .append_column("n_best", pa.array(total(times * best[at]))).append_column("count_sum", pa.array(total(times * n[at]))))


def align_tokenizers(docs: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The texts with their figures, and the corpus-wide counts (a_id, b_id, n, best) of linked ids.

    ``folder`` holds the two vocabulary files; it defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "aligned-texts")
    (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(align_batches(folder or os.environ["TOKENIZER_DIR"]), ALIGNED).write.option("compression", "zstd").parquet(path))
    texts = spark.read.parquet(path)

    each = texts.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = each.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    counts = (each.withColumn("b_id", b_id).join(most, "b_id")
              .select("pair", F.shiftright("pair", 32).alias("a_id"), "b_id", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
              .checkpoint())

    wanted = texts.select(F.col("chunk").alias("chunk"), F.explode("pairs").alias("pair")).distinct().join(counts.select("pair", "n", "best"), "pair")
    figures = ", ".join(f"{f} bigint" for f in FIGURES)
    scored = texts.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(
        add_counts, f"doc_id bigint, {figures}, groups_sha256 string, n_best bigint, count_sum bigint")
    return scored, counts.drop("pair")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its tokens, groups and links under two tokenizers, and how common its links are in the corpus."""
    return align_tokenizers(read_table(spark, folder, "documents", ["doc_id", "text"]))[0]
