"""Text outputs: unquoted delimited lines, packed lists and coded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, columns=None, partitions: int | None = None,
                    key=None, line_sep: str = "\n", sort_by=None, delimiter: str = "\t",
                    partition_by=None) -> None:
    """Replace ``path`` with unquoted delimited lines.

    ``partitions`` (with an optional hash ``key``) fixes the number of output
    files; ``sort_by`` sorts rows within each of these, or over all
    part files without ``partitions``; ``partition_by`` writes one folder per value, replacing
    only the folders present in ``df`` (dynamic partition overwrite).
    """
    columns = list(columns or [c for c in df.columns if c not in (partition_by or [])])
    line = F.concat_ws(delimiter, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    out = df.select(*(partition_by or []), *(sort_by or []), line.alias("value"))
    if partitions:
        out = out.repartition(partitions, *([key] if isinstance(key, str) else (key or [])))
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    writer = out.select(*(partition_by or []), "value").write.mode("overwrite").option("lineSep", line_sep)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.text(path)
