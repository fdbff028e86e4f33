"""Inputs and interruptions that the supplied tables don't hold; all rows here are made up."""

import pytest
from pyspark.sql import functions as F

from linkscope.operators.graph import connected_components
from linkscope.session import scratch_path
from linkscope.sources.packed import unpack_lists
from linkscope.sources.requests import parse_requests
from linkscope.sources.versioned import BucketedTable, VersionedTable
from linkscope.streaming.runner import read_changelog, run_append, run_changelog, table_stream


def test_bucketed_table_keeps_rows_when_partitions_and_catalog_change(spark):
    path = scratch_path(spark, "edges")
    table = BucketedTable(spark, path, "k", "k BIGINT, n BIGINT", buckets=8)
    table.write(spark.range(100).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n")))
    name = table._register(1)
    spark.sql(f"DROP TABLE {name}")
    again = BucketedTable(spark, path, "k", "k BIGINT, n BIGINT", buckets=5)
    more = spark.range(100).select(F.col("id").alias("k"), F.lit(2).cast("long").alias("n"))
    again.write(again.read().unionByName(more).groupBy("k").agg(F.sum("n").alias("n")))
    assert again.read().agg(F.count("*"), F.sum("n")).first() == (100, 300)


def test_write_succeeds_after_an_interrupted_one(spark, monkeypatch):
    table = VersionedTable(spark, scratch_path(spark, "plain"))
    monkeypatch.setattr(table, "log_version", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.write(spark.range(3))
    monkeypatch.undo()
    assert table.write(spark.range(5)) == 1
    assert table.read().count() == 5


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_folder_table_streams_from_a_path_or_uri(spark, scheme):
    folder = scratch_path(spark, "tables").removeprefix("file:")
    spark.range(20, numPartitions=4).write.parquet(f"{folder}/numbers.parquet")
    stream = table_stream(spark, f"{scheme}{folder}", "numbers")
    out = f"{folder}/out"
    run_append(stream, out, f"{folder}/state")
    assert spark.read.parquet(out).count() == 20
    run_changelog(stream.groupBy((F.col("id") % 2).alias("k")).count(), f"{folder}/log", f"{folder}/state2")
    assert {tuple(r) for r in read_changelog(spark, f"{folder}/log", ["k"]).select("k", "count").collect()} == {(0, 10), (1, 10)}


def test_requests_must_be_one_object(spark):
    bodies = ['{"guid":"a"}', ' {"guid":"b"} ', '{"guid":"c"} trailing', '{"guid":"d"}{"guid":"e"}',
              '{"guid":"f"},{"guid":"g"}', '{"guid":"h"}]', '["i"]', "", None]
    rows = spark.createDataFrame([(i, b, None) for i, b in enumerate(bodies)], "line_no int, body string, received_at timestamp")
    assert [r.case_id for r in parse_requests(rows).orderBy("line_no").collect()] == ["a", "b"]


def test_weight_ending_in_a_line_end_is_not_a_number(spark):
    lines = spark.createDataFrame([("k\ta:3\r|b:4\n|c:5|",)], "line string")
    assert [r.item for r in unpack_lists(lines).collect()] == ["c"]


def test_components_that_do_not_settle_raise(spark):
    path = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    with pytest.raises(RuntimeError):
        connected_components(path, max_rounds=1)
