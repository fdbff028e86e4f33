"""Raw text inputs: line files, delimited records addressed by position,
records whose field names depend on the file name, key lists and weight
vectors.  All are read by Spark's text source (splittable, one scan)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths, line_sep: str | None = None,
               max_bytes: int | None = None) -> DataFrame:
    """Every line of every file under the paths (directory trees included):
    (value, file_path, file_name).  A leading byte-order mark is removed.
    With ``max_bytes``, records whose UTF-8 size plus the separator reaches the
    limit are skipped."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(list(paths) if not isinstance(paths, str) else paths)
    df = df.select(F.regexp_replace("value", "^\ufeff", "").alias("value"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_name").alias("file_name"))
    if max_bytes is not None:
        sep_len = len((line_sep or "\n").encode("utf-8"))
        df = df.filter(F.octet_length("value") + sep_len < max_bytes)
    return df


@dataclass
class Layout:
    """How to address a delimited record: a delimiter regex and a name ->
    0-based index map (-1 means the last field)."""

    delimiter: str = "\t"
    fields: dict[str, int] = field(default_factory=dict)

    def validate(self) -> None:
        if not self.delimiter:
            raise ValueError("empty delimiter")
        for name, idx in self.fields.items():
            if not isinstance(idx, int) or idx < -1:
                raise ValueError(f"bad index for {name}: {idx!r}")


def java_split(value: Column, delimiter: str) -> Column:
    """Split like Java's ``String.split``: trailing empty fields are dropped."""
    trimmed = F.regexp_replace(value, f"(?:{delimiter})+\\z", "")
    return F.split(trimmed, delimiter)


def is_short(parts: Column, layout: Layout) -> Column:
    """Whether a split record lacks a field of the layout."""
    return F.size(parts) < max([*layout.fields.values(), 0]) + 1


def short_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """The lines that ``read_delimited`` drops as too short, for a quarantine."""
    layout.validate()
    return lines.filter(is_short(java_split(F.col("value"), layout.delimiter), layout))


def read_delimited(lines: DataFrame, layout: Layout, on_short: str = "drop",
                   keep=("file_path",)) -> DataFrame:
    """Named string columns picked by position.  A record too short for the
    layout is dropped (``on_short="drop"``) or stops the job (``"fail"``)."""
    layout.validate()
    parts = F.col("_f")
    df = lines.withColumn("_f", java_split(F.col("value"), layout.delimiter))
    short = is_short(parts, layout)
    if on_short == "drop":
        df = df.filter(~short)
    elif on_short == "fail":
        df = df.withColumn("_f", F.when(short, F.raise_error(F.concat(
            F.lit("short record: "), F.col("value")))).otherwise(parts))
    else:
        raise ValueError(f"unknown on_short {on_short!r}")
    cols = [(F.element_at(parts, -1) if i == -1 else F.get(parts, i)).alias(n)
            for n, i in layout.fields.items()]
    return df.select(*[c for c in keep if c in lines.columns], *cols)


def read_named(lines: DataFrame, fields_by_file: dict[str, list[str]]) -> DataFrame:
    """Tab-separated records whose field names depend on the file's base name.

    Output has one column per field name of any file (NULL where a file has no
    such field).  Extra fields are ignored; a record shorter than its file's
    field list stops the job.
    """
    parts = F.split(F.col("value"), "\t")
    names = sorted({n for fields in fields_by_file.values() for n in fields})
    df = lines.withColumn("_f", parts)
    known = F.col("file_name").isin(list(fields_by_file))
    need = None
    for fname, fields in fields_by_file.items():
        cond = F.col("file_name") == fname
        need = F.when(cond, len(fields)) if need is None else need.when(cond, len(fields))
    df = df.filter(known).withColumn("_f", F.when(F.size("_f") < need, F.raise_error(
        F.concat(F.lit("short record in "), F.col("file_name")))).otherwise(F.col("_f")))
    cols = []
    for name in names:
        expr = None
        for fname, fields in fields_by_file.items():
            if name in fields:
                cond = F.col("file_name") == fname
                val = F.get(F.col("_f"), fields.index(name))
                expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        cols.append(expr.alias(name))
    return df.select("file_name", *cols)


def read_keys(lines: DataFrame, sep: str | None = None, index: int | None = None,
              prefix_len: int | None = None, unquote: bool = False,
              distinct: bool = True) -> DataFrame:
    """A key list from text lines: the whole trimmed line, or field ``index``
    of ``sep``-separated lines (optionally unquoted), optionally cut to a
    prefix.  Empty keys are dropped.  Output: key."""
    value = F.col("value")
    if sep is not None and index is not None:
        value = F.get(F.split(value, sep), index)
    value = F.regexp_replace(value, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    if unquote:
        value = F.regexp_replace(value, '^"|"$', "")
    if prefix_len:
        value = F.substring(value, 1, prefix_len)
    keys = lines.select(value.alias("key")).filter(F.col("key").isNotNull() & (F.col("key") != ""))
    return keys.distinct() if distinct else keys


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """A weight vector, one double per line, indexed by zero-based line
    number: (degree, w).  The file is small by nature (one row per degree)."""
    whole = spark.read.text(path, wholetext=True)
    return (whole.select(F.posexplode(F.split(F.col("value"), "\r?\n")).alias("degree", "v"))
            .filter(F.trim("v") != "")
            .select(F.col("degree").cast("int"), F.trim("v").cast("double").alias("w")))


def with_snapshot(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Tag rows with their parent directory's name as an integer snapshot."""
    parent = F.element_at(F.split(F.col(path_col), "/"), -2)
    return df.withColumn("snapshot", parent.try_cast("int"))
