"""Versioned Parquet tables.

A table folder holds one sub-folder per version and a ``_versions`` log of JSON
records appended by Spark after each version's data is committed.  Readers
always take the latest logged version, so a version being written (or a failed
write) is never seen, and no version is ever overwritten while it may be read.
Everything goes through Spark's own readers and writers, so the folder may live
on any file system the cluster can reach.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("note", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("folder", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
])


class VersionedTable:
    """A table whose every write creates a new, immutable version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self) -> list:
        """All committed version records, oldest first (a small list)."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.path}/_versions").collect()
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: r.version)

    def current_version(self) -> int | None:
        log = self.log()
        return log[-1].version if log else None

    def record(self, version: int):
        """The log record of a committed version."""
        return next(r for r in self.log() if r.version == version)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{self.record(version).folder}"

    def new_folder(self, version: int) -> str:
        """A folder name no other attempt uses, so an interrupted write blocks nothing."""
        return f"v{version:06d}-{uuid.uuid4().hex[:8]}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """Read a version (default: the latest); None when nothing is committed."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame, note: str = "", partition_by=None) -> int:
        """Write ``df`` as the next version, then log it."""
        current = self.current_version()
        version = 1 if current is None else current + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        folder = self.new_folder(version)
        writer.parquet(f"{self.path}/{folder}")
        self.log_version(version, folder, note)
        return version

    def log_version(self, version: int, folder: str, note: str = "", buckets: int | None = None) -> None:
        """Record a fully written version; readers see it from now on."""
        entry = self.spark.createDataFrame(
            [(version, note, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), folder, buckets)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(f"{self.path}/_versions")

    def notes(self) -> list[str]:
        return [r.note for r in self.log()]


class BucketedTable(VersionedTable):
    """A versioned table whose every version is bucketed and sorted on its
    keys (one file per bucket) and registered over its folder.

    A join or aggregation on the keys then reads the stored rows in place:
    only the other side is shuffled, into the same buckets.
    """

    def __init__(self, spark: SparkSession, path: str, keys, schema: str,
                 buckets: int | None = None):
        super().__init__(spark, path)
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.schema = schema
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tag = hashlib.md5(self.path.encode()).hexdigest()[:12]
        self._written: list[str] = []

    def _name(self, folder: str) -> str:
        return f"versioned_{self._tag}_{folder.replace('-', '_')}"

    def _register(self, version: int) -> str:
        """Register a version with the bucket count it was written with."""
        record = self.record(version)
        name = self._name(record.folder)
        cols = ", ".join(self.keys)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {record.buckets} BUCKETS "
            f"LOCATION '{self.path}/{record.folder}'")
        return name

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        return None if version is None else self.spark.table(self._register(version))

    def write(self, df: DataFrame, note: str = "", partition_by=None) -> int:
        current = self.current_version()
        version = 1 if current is None else current + 1
        folder = self.new_folder(version)
        (df.repartition(self.buckets, *self.keys).write.mode("errorifexists")
         .bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
         .option("path", f"{self.path}/{folder}").saveAsTable(self._name(folder)))
        self._written.append(folder)
        self.log_version(version, folder, note, self.buckets)
        return version

    def drop_written(self) -> None:
        """Remove the versions that this object wrote, for tables that serve one run only."""
        for folder in self._written:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(folder)}")
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written = []


class TableRelease(VersionedTable):
    """Several tables that are published together.

    A release is a folder with one sub-folder per table.  It is logged once all of
    them are written, so readers see either the whole new release or the previous one.
    """

    def publish(self, tables: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]], note: str = "") -> int:
        """Build and write the tables in order.  Each builder gets a reader of the tables before it."""
        current = self.current_version()
        version = 1 if current is None else current + 1
        folder = self.new_folder(version)

        def written(name: str) -> DataFrame:
            return self.spark.read.parquet(f"{self.path}/{folder}/{name}")

        for name, build in tables.items():
            build(written).write.mode("errorifexists").parquet(f"{self.path}/{folder}/{name}")
        self.log_version(version, folder, note)
        return version

    def table(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table of a release (default: the latest); None when nothing is published."""
        version = self.current_version() if version is None else version
        return None if version is None else self.spark.read.parquet(f"{self.version_path(version)}/{name}")
