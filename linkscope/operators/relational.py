"""Generic relational operators: de-duplication, keyed picks, counts, rankings,
semi joins and lookups.

Every "first", "last" and ranking takes an explicit order with a full tie-break,
so results never depend on shuffle order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def one_per_record(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Keep one row per record id.

    Re-delivered rows are whole copies, so de-duplicating the projected rows
    (which include the id) keeps exactly one row per record.  ``distinct``
    plans as a hash aggregate with map-side combining, where
    ``dropDuplicates(id)`` would need a sort-based ``first()`` aggregate over
    the string columns.  The shuffle key includes the id, so it spreads evenly.
    """
    missing = [k for k in _cols(keys) if k not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing from projection: {missing}")
    return df.distinct()


def latest_per_key(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """One row per key: the row whose ``order`` struct is largest.

    Runs as a hash aggregate with partial aggregation (``max_by``), so a hot key
    is reduced map-side instead of being gathered into one task.
    """
    keys = _cols(keys)
    columns = columns or [c for c in df.columns if c not in keys]
    row = F.struct(*columns)
    picked = df.groupBy(*keys).agg(F.max_by(row, F.struct(*_cols(order))).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key: a hash aggregate with map-side combine."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def with_group_count(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Attach each row's group size, keeping every row.

    Counted with a partial aggregate and joined back rather than with a window,
    so a hot key is never buffered in one task; adaptive execution broadcasts the
    counts when they are small or splits a skewed join partition otherwise.
    """
    keys = _cols(keys)
    counts = count_by(df, keys, name)
    return df.join(counts, keys, "inner")


def rank_within(df: DataFrame, partition, order, name: str = "rank",
                limit: int | None = None, start: int = 1) -> DataFrame:
    """Number rows within each partition key by ``order`` (gap-free).

    With ``limit`` Spark plans a ``WindowGroupLimit`` that keeps only the top
    rows per key before and after the shuffle.
    """
    w = Window.partitionBy(*_cols(partition)).orderBy(*_cols(order))
    out = df.withColumn(name, F.row_number().over(w))
    if limit is not None:
        out = out.filter(F.col(name) <= limit)
    if start != 1:
        out = out.withColumn(name, F.col(name) - (1 - start))
    return out


def top_overall(df: DataFrame, order, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps its
    own top ``n`` and only those reach the final merge, so the numbering window
    sees at most ``n`` rows.
    """
    order = _cols(order)
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def first_n_distinct(df: DataFrame, key: str, value: str, order, n: int = 5,
                     name: str = "ordinal") -> DataFrame:
    """First ``n`` distinct values per key by their earliest ``order``, numbered
    from 1.  Values are de-duplicated with a partial aggregate first, so a key's
    repeated values never reach the window."""
    first_seen = df.groupBy(key, value).agg(F.min(F.struct(*_cols(order))).alias("_first"))
    return rank_within(first_seen, key, [F.col("_first"), F.col(value)], name, limit=n) \
        .select(key, name, value)


def lookup(keys: DataFrame, table: DataFrame, key: str = "key", value: str = "value",
           how: str = "inner", missing: str = "") -> DataFrame:
    """Look keys up in a (key, value) table.

    ``how="inner"`` returns hits only; ``how="left"`` also returns misses with
    ``missing`` as the value.
    """
    joined = keys.join(table, key, how)
    if how == "left":
        joined = joined.withColumn(value, F.coalesce(F.col(value), F.lit(missing)))
    return joined


def split_hits(probes: DataFrame, table: DataFrame, probe_key: str = "digest",
               table_key: str = "key", table_value: str = "value",
               probe_id: str = "probe_id") -> DataFrame:
    """Tag every probe as hit or miss; a hit carries the table's value, a miss
    its own id as text.  Hits and misses together are exactly the probes."""
    t = table.select(F.col(table_key).alias("_k"), F.col(table_value).alias("_v"))
    joined = probes.join(t, probes[probe_key] == t["_k"], "left")
    return joined.select(
        *probes.columns,
        F.col("_k").isNotNull().alias("hit"),
        F.coalesce(F.col("_v"), F.col(probe_id).cast("string")).alias("value"),
    )


def rank_unbounded(df: DataFrame, key: str, order: list[tuple[str, bool]], name: str = "rank",
                   partitions: int | None = None) -> DataFrame:
    """Exact 1-based ``row_number`` within ``key`` for groups of any size.

    ``order`` is a list of (column, descending) pairs ending in a unique
    tie-break; ``key`` must not be NULL.  A window would send a whole group to one task; here the rows
    are range-partitioned on (key, order), so a hot key is split over several
    tasks, and numbered within each task by an Arrow-batched pandas pass.  A
    key continuing from earlier partitions gets an offset: only the first key
    of a partition can continue, so the offset table has at most one row per
    partition and is broadcast.  The numbered rows are checkpointed because
    they are read twice.
    """
    from linkscope.session import ensure_checkpoint_dir
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_cols = [F.col(key)] + [F.col(c).desc() if desc else F.col(c).asc() for c, desc in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols) \
        .withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(list(spread.schema.fields) + [T.StructField("_local", T.LongType())])

    def number(batches):
        # Rows arrive sorted; number each run of equal keys, carrying the count
        # of the last run into the next Arrow batch of the same partition.
        last_key, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_local=pdf.index.astype("int64"))
                continue
            keys = pdf[key]
            runs = (keys != keys.shift()).cumsum()
            local = keys.groupby(runs).cumcount() + 1
            if carry and keys.iloc[0] == last_key:
                local = local + (runs == 1) * carry
            pdf["_local"] = local.astype("int64")
            last_key, carry = keys.iloc[-1], int(pdf["_local"].iloc[-1])
            yield pdf

    numbered = spread.mapInPandas(number, schema).checkpoint()
    # Per partition: its first key and how many rows of each boundary key it holds.
    per_part = numbered.groupBy("_pid", key).agg(F.max("_local").alias("_cnt"))
    spans = per_part.join(per_part.groupBy(key).agg(F.count(F.lit(1)).alias("_parts"))
                          .filter(F.col("_parts") > 1).select(key), key)
    w = Window.partitionBy(key).orderBy("_pid")
    offsets = spans.select("_pid", key, (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_offset")) \
        .filter(F.col("_offset") > 0)
    out = numbered.join(F.broadcast(offsets), ["_pid", key], "left")
    return out.withColumn(name, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int")) \
        .drop("_pid", "_local", "_offset")


def union_sources(*dfs: DataFrame, name: str = "source_rank") -> DataFrame:
    """Bag union of same-shaped inputs, each row tagged with its input's
    position, so "first seen" can follow the order the sources were given."""
    out = None
    for i, df in enumerate(dfs):
        tagged = df.withColumn(name, F.lit(i))
        out = tagged if out is None else out.unionByName(tagged)
    return out


HOT_GROUP_ROWS = 1_000_000
MAX_BROADCAST_KEYS = 100_000


def rank_groups(df: DataFrame, key: str, order: list[tuple[str, bool]], name: str = "rank",
                hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Exact 1-based ``row_number`` within ``key``, splitting hot groups.

    The input is checkpointed, then sized with a partial aggregate.  Groups of
    at most ``hot_rows``
    rows are ranked with an ordinary window; larger groups go through
    ``rank_unbounded``, which spreads them over several tasks.  The hot-key set
    is counted first and broadcast only when that count is small (it can hold
    at most rows / ``hot_rows`` keys); otherwise it is joined normally.
    """
    from linkscope.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    # Staged: sized by an action, then ranked, so it is read twice.
    df = df.checkpoint()
    w = Window.partitionBy(key).orderBy(
        *[F.col(c).desc() if desc else F.col(c).asc() for c, desc in order])
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.filter(F.col("_size") > hot_rows).select(key)
    n_hot = hot.count()
    if n_hot == 0:
        return df.withColumn(name, F.row_number().over(w))
    hot_side = F.broadcast(hot) if n_hot <= MAX_BROADCAST_KEYS else hot
    ordinary = df.join(hot_side, key, "left_anti").withColumn(name, F.row_number().over(w))
    big = rank_unbounded(df.join(hot_side, key, "left_semi"), key, order, name)
    return ordinary.unionByName(big.select(*ordinary.columns))
