"""Edges that an iterative job joins with the state of its nodes in every step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.relational import MAX_BROADCAST_KEYS
from linkscope.session import ensure_checkpoint_dir, scratch_path
from linkscope.sources.versioned import BucketedTable

#: Edges of one node that lie together.
PART_EDGES = 1_000_000


class StoredEdges:
    """Edges (src, dst, value) in a table bucketed on src, so that a step moves only the nodes' state.

    The edges of a hub are dealt to parts in different buckets, and its state is
    copied to each of them, so no task reads all edges of one node.  The set of hubs
    has at most one row per ``part_edges`` edges; it is broadcast when it is small.
    """

    def __init__(self, edges: DataFrame, value: str, part_edges: int = PART_EDGES):
        spark = edges.sparkSession
        ensure_checkpoint_dir(spark)
        hubs = (edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / part_edges).cast("int").alias("parts"))
                .filter(F.col("parts") > 1).checkpoint())
        count = hubs.count()
        self.hubs = None if count == 0 else F.broadcast(hubs) if count <= MAX_BROADCAST_KEYS else hubs
        types = dict(edges.dtypes)
        self.table = BucketedTable(spark, scratch_path(spark, "edges"), ["src", "part"],
                                   f"src {types['src']}, part INT, dst {types['dst']}, {value} {types[value]}")
        part = F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part")
        self.table.write(self._with_parts(edges).select("src", part, "dst", value))
        self.edges = self.table.read()

    def _with_parts(self, df: DataFrame) -> DataFrame:
        if self.hubs is None:
            return df.withColumn("parts", F.lit(1))
        return df.join(self.hubs, "src", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    def join(self, state: DataFrame) -> DataFrame:
        """The edges of each node of ``state``, whose key is ``src``, with the node's other columns."""
        parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        return self._with_parts(state).select(*state.columns, parts).join(self.edges, ["src", "part"]).drop("part")

    def drop(self) -> None:
        """Remove the table; results must be stored by then."""
        self.table.drop_written()
