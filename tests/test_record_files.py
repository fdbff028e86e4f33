"""Record files with made-up contents."""

import datetime as dt

from linkscope.plans.record_files import count_values, file_records, short_records, typed_traffic


def test_records_follow_their_files_layout(spark):
    files = spark.createDataFrame([
        ("d/1/a.log", None, "\ufeff20260301010203\tx\r\nshort\n20260301010260\ty\textra\r20260301\tx\t\t"),
        ("d/2/b.log", "\\E|", "x\t\nz\\E|y\\E|"),
        ("d/2/other.log", None, "x\tx")], "file_name string, record_separator string, content string")
    layouts = spark.createDataFrame([("a.log", ["ts", "name"]), ("b.log", ["name"])], "base_name string, fields array<string>")
    found = file_records(files, layouts)
    assert {r.name: r.n for r in count_values(found).collect()} == {"x": 3, "y": 2}
    assert [tuple(r) for r in short_records(found).collect()] == [("d/1/a.log", 1, "short")]
    times = {(r.file_name, r.record_no): r.t for r in typed_traffic(found).selectExpr(
        "file_name", "record_no", "unix_seconds(ts) AS t").collect()}
    first = int(dt.datetime(2026, 3, 1, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp())
    assert times == {("d/1/a.log", 0): first, ("d/1/a.log", 2): None, ("d/1/a.log", 3): None,
                     ("d/2/b.log", 0): None, ("d/2/b.log", 1): None}
    # "short" and its line end reach the limit; so do the longer records.
    assert {r.record for r in file_records(files, layouts, max_record_bytes=6).collect()} == {"y"}
