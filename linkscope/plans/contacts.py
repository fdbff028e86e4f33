"""Contact graph from switch call records: edges, merged edges, ranked lists,
degrees, hubs, inversion, snapshots and delivery audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import ALLOWED_PREFIXES, normalise_phone
from linkscope.functions.times import utc_date
from linkscope.operators.graph import (hubs, invert_lists, label_communities, list_degrees,
                                       merge_edges, ranked_lists)
from linkscope.operators.relational import one_per_record, rank_within, with_group_count
from linkscope.plans.inputs import HUB_LIMIT, period_edges, seeds
from linkscope.sources.packed import pack_lists, split_key_line, unpack_lists
from linkscope.session import ensure_checkpoint_dir, scratch_path
from linkscope.sources.tables import read_table
from linkscope.sources.versioned import BucketedTable, TableRelease


def call_contact_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Per-period weighted contact edges, every call counted in both directions."""
    return period_edges(spark, folder).select("period", "src", "dst", "weight", "periods")


def merged_edges(spark: SparkSession, folder: str, periods=None, stage: bool = False) -> DataFrame:
    """Edges merged over all periods, or over the listed ``periods`` only.

    With ``stage`` the result is checkpointed, for callers that read it more
    than once (hub detection and ranking), so the raw records are not
    re-processed for the second read.
    """
    e = period_edges(spark, folder)
    if periods is not None:
        e = e.filter(F.col("period").isin(list(periods)))
    merged = merge_edges(e)
    if stage:
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint()
    return merged


def merge_contact_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One edge per pair: total calls and the number of periods in contact."""
    return merged_edges(spark, folder).select("src", "dst", "weight", "periods")


def ranked_contact_lists(spark: SparkSession, folder: str, hub_limit: int | None = HUB_LIMIT) -> DataFrame:
    """Each subscriber's contacts ranked by total calls; hubs dropped (``hub_limit`` None: none is)."""
    return ranked_lists(merged_edges(spark, folder, stage=True), hub_limit)


def contact_degrees(spark: SparkSession, folder: str, hub_limit: int | None = HUB_LIMIT) -> DataFrame:
    """Length of each ranked contact list (hubs have none)."""
    return list_degrees(merged_edges(spark, folder), hub_limit)


def top_contacts_per_subscriber(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each subscriber's ``k`` most-called contacts (no hub limit).

    The rank filter becomes a WindowGroupLimit, so every task keeps only its
    top ``k`` per subscriber before the shuffle, hubs included.
    """
    ranked = rank_within(merged_edges(spark, folder).select("src", "dst", "weight"), "src",
                         [F.col("weight").desc(), F.col("dst").asc()], "rank", limit=k)
    return ranked.select("src", "rank", "dst", "weight")


def new_contacts_recent(spark: SparkSession, folder: str, recent: int = 3) -> DataFrame:
    """Pairs with an edge in the recent period and none before it.

    One aggregation over all periods instead of an anti join: the recent
    weight and an "earlier" flag are gathered per pair in the same shuffle.
    """
    e = period_edges(spark, folder)
    per_pair = e.groupBy("src", "dst").agg(
        F.sum(F.when(F.col("period") == recent, F.col("weight"))).alias("weight"),
        F.max(F.col("period") < recent).alias("_earlier"))
    return (per_pair.filter(F.col("weight").isNotNull() & ~F.col("_earlier"))
            .select("src", "dst", F.col("weight").cast("long").alias("weight")))


def hub_numbers(spark: SparkSession, folder: str, hub_limit: int = HUB_LIMIT) -> DataFrame:
    """Numbers removed by the hub limit, with contact and call counts."""
    return hubs(merged_edges(spark, folder), hub_limit).select("node", "contacts", "calls")


def inverted_contact_lists(spark: SparkSession, folder: str, hub_limit: int | None = HUB_LIMIT) -> DataFrame:
    """Per number, the subscribers whose lists hold it, ranked again; numbers
    listed by more than the limit are dropped."""
    lists = ranked_contact_lists(spark, folder, hub_limit).checkpoint()
    return invert_lists(lists, hub_limit).select("key", "rank", "item", "weight")


def late_call_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records per delivery day and days of delay, with NULL/empty called counts."""
    raw = read_table(spark, folder, "call_records", ["cdr_id", "called", "start_time", "batch_date"])
    recs = one_per_record(raw, "cdr_id")
    delay = F.datediff(F.col("batch_date"), utc_date("start_time"))
    empty_called = F.col("called").isNull() | (F.col("called") == "")
    return (recs.groupBy("batch_date", delay.cast("int").alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(empty_called).alias("null_called")))


def call_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with the first failing check, or 'ok'."""
    raw = read_table(spark, folder, "call_records", ["cdr_id", "calling", "called"])
    recs = one_per_record(raw, "cdr_id")
    a, b = normalise_phone("calling"), normalise_phone("called")
    prefixes = list(ALLOWED_PREFIXES)
    reason = (F.when(a.isNull(), "short_calling")
              .when(b.isNull(), "short_called")
              .when(~F.substring(a, 1, 3).isin(prefixes) | ~F.substring(b, 1, 3).isin(prefixes),
                    "prefix")
              .when(~a.rlike("^[0-9]{11}$") | ~b.rlike("^[0-9]{11}$"), "not_digits")
              .otherwise("ok"))
    return recs.select("cdr_id",
                       F.coalesce(a, F.col("calling")).alias("calling"),
                       F.coalesce(b, F.col("called")).alias("called"),
                       reason.alias("reason"))


# ------------------------------------------------------------------- snapshots

def snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored contact-list lines with a tab: (snapshot, key, value)."""
    raw = read_table(spark, folder, "contact_snapshots", ["snapshot", "line"])
    key, rest = split_key_line("line")
    return raw.select("snapshot", key.alias("key"), rest.alias("value")) \
        .filter(F.col("key").isNotNull())


def snapshot_edge_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Edges unpacked from every snapshot, summed over snapshots.

    Within a snapshot a repeated (key, item) keeps its largest weight.  Both
    aggregations share one shuffle on (key, item).
    """
    raw = read_table(spark, folder, "contact_snapshots", ["snapshot", "line"])
    entries = unpack_lists(raw, "line", keep=("snapshot",)).repartition("key", "item")
    per_snapshot = entries.groupBy("key", "item", "snapshot").agg(F.max("weight").alias("weight"))
    return per_snapshot.groupBy("key", "item").agg(
        F.sum("weight").cast("long").alias("weight"),
        F.count(F.lit(1)).alias("snapshots"))


def first_snapshot(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Each key's line from the lowest-numbered snapshot holding it: (key, snapshot, value)."""
    first = lines.join(keys, "key", "left_semi").groupBy("key").agg(F.min(F.struct("snapshot", "value")).alias("_f"))
    return first.select("key", F.col("_f.snapshot").alias("snapshot"), F.col("_f.value").alias("value"))


def seed_contact_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each seed's line from the lowest-numbered snapshot holding it."""
    return first_snapshot(snapshot_lines(spark, folder), seeds(spark, folder).select(F.col("seed").alias("key")))


def seed_contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored line of the seeds across all snapshots (a multiset)."""
    lines = snapshot_lines(spark, folder).join(
        seeds(spark, folder).select(F.col("seed").alias("key")), "key", "left_semi")
    return lines.select("snapshot", "key", "value")


# ---------------------------------------------------------- running edge table

class EdgeAccumulator:
    """A stored running edge table that folds in one period at a time.

    Each application reads the current version, merges the period's edges
    (weight added, periods + 1, last_period raised) and writes the next
    version; the version log records which periods were applied, so applying
    one again changes nothing.

    Versions are bucketed on (src, dst), so the merge join reads the stored
    history in place and shuffles only the new period's edges.
    """

    SCHEMA = "src STRING, dst STRING, weight BIGINT, periods BIGINT, last_period INT"

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.table = BucketedTable(spark, path, ["src", "dst"], self.SCHEMA, buckets)

    def applied(self) -> set[int]:
        return {int(n.split("=", 1)[1]) for n in self.table.notes() if n.startswith("period=")}

    def read(self) -> DataFrame | None:
        return self.table.read()

    def apply(self, period: int, edges: DataFrame) -> bool:
        """Fold one period's (src, dst, weight) edges in; False if already applied."""
        if period in self.applied():
            return False
        new = edges.select("src", "dst", F.col("weight").alias("_w"))
        current = self.read()
        if current is None:
            merged = new.select("src", "dst", F.col("_w").cast("long").alias("weight"),
                                F.lit(1).cast("long").alias("periods"),
                                F.lit(period).cast("int").alias("last_period"))
        else:
            hit = F.col("_w").isNotNull()
            merged = current.join(new, ["src", "dst"], "full").select(
                "src", "dst",
                (F.coalesce("weight", F.lit(0)) + F.coalesce("_w", F.lit(0))).cast("long").alias("weight"),
                (F.coalesce("periods", F.lit(0)) + F.when(hit, 1).otherwise(0)).cast("long").alias("periods"),
                F.when(hit, F.greatest(F.coalesce("last_period", F.lit(period)), F.lit(period)))
                .otherwise(F.col("last_period")).cast("int").alias("last_period"))
        self.table.write(merged, note=f"period={period}")
        return True


def accumulate_contact_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Fold each period's edges, in period order, into a fresh running table."""
    base = scratch_path(spark, "edge-accumulator")
    # Stage the per-period edges once, partitioned by period, so each fold
    # reads only its own period's files.
    period_edges(spark, folder).write.partitionBy("period").parquet(f"{base}/edges")
    edges = spark.read.parquet(f"{base}/edges")
    acc = EdgeAccumulator(spark, f"{base}/table")
    periods = sorted(r[0] for r in edges.select("period").distinct().collect())
    for p in periods:
        acc.apply(p, edges.filter(F.col("period") == p))
    result = acc.read()
    if result is None:
        return merge_edges(edges).withColumn("last_period", F.lit(None).cast("int"))
    return result.select("src", "dst", "weight", "periods", "last_period")


def snapshot_new_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs listed in the latest snapshot and in no earlier one, with their
    weight there (a pair repeated within the snapshot keeps its largest weight).

    One aggregation per pair gathers the latest weight and an "earlier" flag;
    the latest snapshot number is a scalar subquery, not a join.
    """
    raw = read_table(spark, folder, "contact_snapshots", ["snapshot", "line"])
    entries = unpack_lists(raw, "line", keep=("snapshot",))
    latest = raw.select(F.max("snapshot")).scalar()
    per_pair = entries.groupBy("key", "item").agg(
        F.max(F.when(F.col("snapshot") == latest, F.col("weight"))).alias("weight"),
        F.max(F.col("snapshot") < latest).alias("_earlier"))
    return (per_pair.filter(F.col("weight").isNotNull() & ~F.col("_earlier"))
            .select("key", "item", F.col("weight").cast("long").alias("weight")))


def packed_contact_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked contact lists in their exchange format: one line per subscriber,
    ``src TAB dst:weight|dst:weight|...`` in rank order (hubs dropped)."""
    packed = pack_lists(ranked_contact_lists(spark, folder))
    return packed.select("src", "line")


def contact_communities(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Groups of subscribers who mainly call each other, with each group's size."""
    labels = label_communities(merged_edges(spark, folder), rounds)
    named = labels.select(F.col("node").alias("subscriber"), F.col("label").alias("community"))
    return with_group_count(named, "community", "size").select("subscriber", "community", "size")


# --------------------------------------------------------- the graph as a release

#: Per table of a release: its key column and the column that its total sums.
RELEASE_TABLES = {"edges": ("src", "weight"), "merged": ("src", "weight"), "lists": ("src", "weight"),
                  "inverse": ("key", "weight"), "degrees": ("node", "degree")}


def release_manifest(read) -> DataFrame:
    """Rows, distinct keys and total of every table of a release."""
    sizes = [read(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("records"),
                            F.countDistinct(key).alias("keys"),
                            F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total"))
             for name, (key, value) in RELEASE_TABLES.items()]
    return reduce(DataFrame.unionByName, sizes)


def publish_contact_graph(spark: SparkSession, folder: str, path: str, hub_limit: int | None = HUB_LIMIT) -> TableRelease:
    """Build all contact-graph tables from the call records and publish them at ``path`` as one release.

    Each table is built from the stored one before it, so the records are read once.
    The last table, ``manifest``, states the sizes of the others.
    """
    release = TableRelease(spark, path)
    release.publish({
        "edges": lambda read: call_contact_edges(spark, folder),
        "merged": lambda read: merge_edges(read("edges")),
        "lists": lambda read: ranked_lists(read("merged"), hub_limit),
        "inverse": lambda read: invert_lists(read("lists"), hub_limit),
        "degrees": lambda read: list_degrees(read("merged"), hub_limit),
        "manifest": release_manifest,
    })
    return release


def contact_graph_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the contact graph to a new folder and return the release's manifest."""
    return publish_contact_graph(spark, folder, scratch_path(spark, "contact-graph")).table("manifest")
