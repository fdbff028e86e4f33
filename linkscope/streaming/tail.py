"""Tail growing log files as a stream of completed lines.

Spark's file stream source ignores bytes appended to a file it has already
listed, so tailing needs its own source.  The driver lists files and their
sizes but reads none of them: an offset is a size per file, and the tasks find
the line ends.  A line belongs to the batch in whose bytes its LF lies, so a
partial last line is never delivered and is picked up whole once its LF arrives.

With a cap on lines per file and batch, where a batch ends depends on the lines
before it.  Each task then leaves the position it reached in ``positions_dir``,
one small record per log file, and the next batch starts there.  A record also
keeps where its own batch started, so a repeated batch delivers the same lines.

Exactly-once delivery comes from Spark: offsets are logged before a batch runs
and committed after the sink commits, and a restarted query replays the logged
batch.

The log folder and ``positions_dir`` must be visible to the driver and every
executor as POSIX paths (a shared mount), since ordinary file I/O is used.
They may be named by ``file:`` URIs.
"""

from __future__ import annotations

import codecs
import fnmatch
import hashlib
import json
import os
import re
import sys
import uuid
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

BOM = b"\xef\xbb\xbf"
SOURCE_NAME = "linkscope_tail"
SCHEMA = "file_name string, line_offset bigint, raw binary"
#: Lines that a task may read where a batch takes a few of each file.
LINES_PER_TASK = 10_000


class _Files(InputPartition):
    """Work of one task: files by name, each from offset ``start`` to ``end``, pairs of turn and size."""

    def __init__(self, files: list[tuple[str, list[int], list[int]]]):
        self.files = files


def posix_path(path: str) -> str:
    """The path as ordinary file calls take it: a ``file:`` URI without its scheme."""
    return re.sub(r"^file:(//)?(?=/)", "", path)


def _list_files(root: str, pattern: str) -> dict[str, int]:
    """Relative path -> size of every matching file; a missing folder is empty."""
    found = {}
    if not os.path.isdir(root):
        return found
    for dirpath, _dirs, files in os.walk(root):
        for fname in files:
            full = os.path.join(dirpath, fname)
            rel = os.path.relpath(full, root)
            if fnmatch.fnmatch(rel, pattern) or fnmatch.fnmatch(fname, pattern):
                try:
                    found[rel] = os.path.getsize(full)
                except OSError:
                    continue
    return found


def _line_start(fh, pos: int, block: int = 1 << 16) -> int:
    """Start of the line that holds byte ``pos``."""
    while pos > 0:
        step = min(block, pos)
        fh.seek(pos - step)
        found = fh.read(step).rfind(b"\n")
        if found >= 0:
            return pos - step + found + 1
        pos -= step
    return 0


def _completed(fh, pos: int, size: int):
    """(position, line with its LF) of the lines from ``pos`` on that end within ``size`` bytes."""
    fh.seek(pos)
    while True:
        line = fh.readline()
        if not line.endswith(b"\n") or pos + len(line) > size:
            return
        yield pos, line
        pos += len(line)


class TailReader(DataSourceStreamReader):
    """Offsets are ``{file: [turn, size]}``.  The turn counts a file's batches if lines are capped, else it stays 0."""

    def __init__(self, options: dict):
        self.root = posix_path(options["path"])
        self.pattern = options.get("pattern", "*")
        self.positions = posix_path(options.get("positionsDir", ""))
        self.max_lines = int(options.get("maxLinesPerFile", "100")) if self.positions else 0
        self.planned: dict[str, list[int]] = {}
        self.records: dict[str, dict] = {}

    def _record_path(self, name: str) -> str:
        return os.path.join(self.positions, hashlib.md5(name.encode()).hexdigest() + ".json")

    def _record(self, name: str) -> dict | None:
        """The position a file's last batch left: its turn, from, to and size, and whether more lines were there."""
        try:
            with open(self._record_path(name), encoding="utf-8") as fh:
                return json.load(fh)
        except FileNotFoundError:
            return None

    def _next_turn(self, name: str, size: int) -> list[int]:
        record = self.records.get(name)
        if record is None or record["turn"] < self.planned.get(name, [0])[0]:
            record = self.records[name] = self._record(name)
        if record is None:
            return [1, size]
        if record["more"] or size != record["size"]:
            return [record["turn"] + 1, size]
        return [record["turn"], size]

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        for name, size in _list_files(self.root, self.pattern).items():
            self.planned[name] = self._next_turn(name, size) if self.max_lines else [0, size]
        return {"files": dict(self.planned)}

    def partitions(self, start: dict, end: dict):
        begin = start.get("files", {})
        files = [(name, begin.get(name, [0, 0]), stop) for name, stop in sorted(end.get("files", {}).items())
                 if stop != begin.get(name, [0, 0])]
        # A task costs far more than the few lines that a capped batch takes of a file.
        per_task = max(1, LINES_PER_TASK // self.max_lines) if self.max_lines else 1
        return [_Files(files[i:i + per_task]) for i in range(0, len(files), per_task)]

    def read(self, partition: _Files):
        for name, (_, done), (turn, size) in partition.files:
            with open(os.path.join(self.root, name), "rb") as fh:
                if self.max_lines:
                    lines = self._capped(fh, name, turn, size)
                else:
                    # A file that shrank was started anew.
                    lines = _completed(fh, _line_start(fh, done) if done <= size else 0, size)
                for pos, line in lines:
                    mark = len(BOM) if pos == 0 and line.startswith(BOM) else 0
                    yield (name, pos + mark, bytearray(line[mark:-1]))

    def _capped(self, fh, name: str, turn: int, size: int) -> list[tuple[int, bytes]]:
        record = self._record(name) or {"turn": 0, "to": 0}
        first = record["to"] if record["turn"] < turn else record["from"]
        if size < first:
            first = 0
        found = _completed(fh, first, size)
        lines = list(islice(found, self.max_lines))
        last = lines[-1][0] + len(lines[-1][1]) if lines else first
        os.makedirs(self.positions, exist_ok=True)
        path = self._record_path(name)
        draft = f"{path}.{uuid.uuid4().hex}"
        with open(draft, "w", encoding="utf-8") as out:
            json.dump({"turn": turn, "from": first, "to": last, "size": size, "more": next(found, None) is not None}, out)
        os.replace(draft, path)
        return lines

    def commit(self, end: dict) -> None:
        return None


class TailDataSource(DataSource):
    """``spark.readStream.format("linkscope_tail").option("path", dir)``:
    completed lines of every file under ``path`` matching ``pattern``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TailReader(self.options)


def tail_lines(spark: SparkSession, directory: str, pattern: str = "*",
               max_lines_per_file: int = 100, positions_dir: str | None = None) -> DataFrame:
    """Streaming DataFrame of completed lines: file_name, line_offset, raw.

    A batch holds at most ``max_lines_per_file`` lines of a file; this needs ``positions_dir``,
    without which it holds all completed ones.
    """
    spark.dataSource.register(TailDataSource)
    reader = (spark.readStream.format(SOURCE_NAME).option("path", directory)
              .option("pattern", pattern).option("maxLinesPerFile", str(max_lines_per_file)))
    if positions_dir:
        reader = reader.option("positionsDir", positions_dir)
    return reader.load()


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the raw bytes as UTF-8, NULL when not valid UTF-8."""
    return lines.withColumn("text", F.try_validate_utf8(F.col("raw").cast("string")))


def _decoder(charset: str, policy: str):
    """Bytes to text in a charset that Python knows; with ``skip``, NULL where that fails."""
    codecs.lookup(charset)

    def text_of(line: bytes | None) -> str | None:
        try:
            return None if line is None else line.decode(charset, "replace" if policy == "replace" else "strict")
        except UnicodeDecodeError:
            if policy == "skip":
                return None
            raise

    def decode(raw: pa.Array) -> pa.Array:
        return pa.array([text_of(line) for line in raw.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")


def decode_lines(lines: DataFrame, charset: str = "UTF-8", policy: str = "skip") -> DataFrame:
    """Decode raw lines with a charset and an error policy: ``skip`` drops
    undecodable lines, ``replace`` substitutes U+FFFD, ``fail`` stops the job.
    A trailing CR is removed.  Output: file_name, line_offset, text."""
    if policy not in ("skip", "replace", "fail"):
        raise ValueError(f"unknown policy {policy!r}")
    raw = F.col("raw")
    if charset.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        as_text = raw.cast("string")
        valid = F.is_valid_utf8(as_text)
        if policy == "skip":
            out = lines.filter(valid).withColumn("text", as_text)
        elif policy == "replace":
            out = lines.withColumn("text", F.make_valid_utf8(as_text))
        else:
            out = lines.withColumn("text", F.when(valid, as_text).otherwise(
                F.raise_error(F.concat(F.lit("undecodable line in "), F.col("file_name")))))
    else:
        # Spark's own decoder knows few charsets and can't skip or replace.
        out = lines.withColumn("text", _decoder(charset, policy)(raw))
        if policy == "skip":
            out = out.filter(F.col("text").isNotNull())
    return out.select("file_name", "line_offset",
                      F.regexp_replace("text", r"\r\z", "").alias("text"))


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Per file: completed lines received, lines that are valid UTF-8, and
    bytes (LF excluded)."""
    valid = F.is_valid_utf8(F.col("raw").cast("string"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(valid).alias("accepted"),
        F.sum(F.octet_length("raw")).cast("long").alias("bytes"))


def observed_counts(lines: DataFrame, name: str = "ingest") -> DataFrame:
    """Attach per-batch counters (events received and accepted) that appear in
    the query's progress reports under ``observedMetrics``."""
    valid = F.is_valid_utf8(F.col("raw").cast("string"))
    return lines.observe(name, F.count(F.lit(1)).alias("received"),
                         F.count_if(valid).alias("accepted"))


def ingest_metrics(query, name: str = "ingest") -> list[dict]:
    """Per-batch counters of a running or finished query built on
    ``observed_counts``: batch id, rows received and accepted."""
    out = []
    for progress in query.recentProgress:
        metrics = (progress.get("observedMetrics") or {}).get(name)
        if metrics is not None:
            out.append({"batch": progress["batchId"], **metrics.asDict()})
    return out


# The reader runs in Python workers; ship its code with the query so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
