"""Keyed tables: (key, value) rows laid out in key ranges, sorted by key.

Range layout replaces region pre-splitting: rows go to ``range_id=<i>``
folders by the split points, each file is sorted by key, and files of one
task cover one contiguous key interval, so a scan filtered on key reads few
row groups and a join can prune by range.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.sources.versioned import VersionedTable


def sorted_splits(splits) -> list[str]:
    """Split points in binary (UTF-8) order; a repeated point is an error."""
    pts = list(splits)
    if len(set(pts)) != len(pts):
        raise ValueError("repeated split points")
    return sorted(pts, key=lambda s: s.encode("utf-8"))


def range_index(key: Column | str, splits) -> Column:
    """0 for keys below the first split, else the 1-based index of the greatest
    split not above the key."""
    k = F.col(key) if isinstance(key, str) else key
    arr = F.array(*[F.lit(s) for s in sorted_splits(splits)])
    return F.size(F.filter(arr, lambda s: s <= k))


def even_hex_splits(ranges: int, width: int = 4) -> list[str]:
    """Split points cutting uniformly distributed hex keys into ``ranges``
    ranges of equal width (used for digest keys)."""
    space = 16 ** width
    return [format(space * i // ranges, f"0{width}x") for i in range(1, ranges)]


def layout_by_range(df: DataFrame, splits, key: str = "key") -> DataFrame:
    """Tag rows with ``range_id`` and lay them out by (range_id, key): a range
    shuffle (large ranges split over several tasks) and a per-task sort."""
    tagged = df.withColumn("range_id", range_index(key, splits))
    return tagged.repartitionByRange("range_id", key).sortWithinPartitions("range_id", key)


#: Keys that a lookup searches for one by one; more are joined.
FEW_KEYS = 100

ROW = "key STRING, value STRING"


class KeyedTable:
    """A versioned keyed table of (key, value) rows.

    A version lists a folder for each of its key ranges.  An upsert writes only the
    ranges that hold incoming keys; the others' folders are shared with the version
    before, which stays readable.
    """

    def __init__(self, spark: SparkSession, path: str, splits=None):
        """``splits`` lays out a new table; an existing one keeps its own unless it is replaced."""
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self.splits = sorted_splits(splits or [])

    def _ranges(self, version: int | None = None) -> tuple[list[str], dict[int, str]]:
        """Split points and the folder per range of a version (default: the latest).  Both are as few as the split points."""
        version = self.table.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.table.path}")
        rows = self.spark.read.schema("range_id INT, starts STRING, folder STRING").json(
            f"{self.table.path}/_ranges/{self.table.record(version).folder}").collect()
        return ([r.starts for r in sorted(rows, key=lambda r: r.range_id) if r.range_id > 0],
                {r.range_id: r.folder for r in rows if r.folder})

    def _store(self, rows: DataFrame, kept: dict[int, str], note: str) -> int:
        """Write ``rows`` by range and log a version of them and the ``kept`` ranges."""
        version = (self.table.current_version() or 0) + 1
        folder = self.table.new_folder(version)
        path = f"{self.table.path}/{folder}"
        (layout_by_range(rows.select("key", "value"), self.splits).write.partitionBy("range_id")
         .option("parquet.bloom.filter.enabled#key", "true").parquet(path))
        files = self.spark.read.schema(f"{ROW}, range_id INT").parquet(path).inputFiles()
        written = {int(i): f"{folder}/range_id={i}" for i in {f.rsplit("range_id=", 1)[1].split("/")[0] for f in files}}
        folders = kept | written
        listing = [(i, start, folders.get(i)) for i, start in enumerate([None, *self.splits])]
        (self.spark.createDataFrame(listing, "range_id INT, starts STRING, folder STRING").coalesce(1)
         .write.json(f"{self.table.path}/_ranges/{folder}"))
        self.table.log_version(version, folder, note)
        return version

    def write(self, rows: DataFrame, note: str = "load") -> int:
        """Replace the table's contents with ``rows`` as a new version."""
        return self._store(rows, {}, note)

    def scan(self, version: int | None = None, ranges=None) -> DataFrame:
        """Rows as (key, value), of all key ranges or of the listed ones."""
        folders = self._ranges(version)[1]
        paths = [f"{self.table.path}/{folder}" for i, folder in sorted(folders.items()) if ranges is None or i in ranges]
        return self.spark.read.schema(ROW).parquet(*paths) if paths else self.spark.createDataFrame([], ROW)

    def _ranges_of(self, keys: DataFrame, splits: list[str]) -> set[int]:
        return {r[0] for r in keys.select(range_index("key", splits)).distinct().collect()}

    def upsert(self, rows: DataFrame, note: str = "upsert") -> int:
        """Merge ``rows`` in, an incoming key replacing the stored one.

        Each range with incoming keys is written anew: its stored rows whose key is not
        incoming, plus the incoming rows.
        """
        if self.table.current_version() is None:
            return self.write(rows, note)
        self.splits, folders = self._ranges()
        incoming = rows.select("key", "value")
        touched = self._ranges_of(incoming, self.splits)
        merged = self.scan(ranges=touched).join(incoming.select("key"), "key", "left_anti").unionByName(incoming)
        return self._store(merged, {i: f for i, f in folders.items() if i not in touched}, note)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The stored rows whose key is in ``keys`` (column ``key``).

        Only ranges that may hold a key are read.  Up to ``FEW_KEYS`` keys become filters,
        for which Parquet skips row groups by their bounds and Bloom filters; more are joined.
        """
        wanted = keys.select("key").filter("key is not null").distinct()
        few = wanted.limit(FEW_KEYS + 1)
        listed = [r.key for r in few.collect()]
        splits = self._ranges()[0]
        if len(listed) > FEW_KEYS:
            return self.scan(ranges=self._ranges_of(wanted, splits)).join(wanted, "key", "left_semi")
        ranges = {sum(s.encode() <= k.encode() for s in splits) for k in listed}
        return self.scan(ranges=ranges).filter(reduce(or_, [F.col("key") == k for k in listed], F.lit(False)))
