"""Job outputs in the formats downstream tools read: tab-separated lines,
packed lists, coded result lines, split clean/quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.plans import accounts, cases, contacts, customers, dictionaries, record_files, seeds, traffic
from linkscope.plans.inputs import HUB_LIMIT
from linkscope.sources.keyed import KeyedTable
from linkscope.sources.packed import pack_lists
from linkscope.sources.requests import skipped_requests
from linkscope.sources.sinks import write_delimited
from linkscope.sources.tables import read_table


def ranked_lists_packed(spark: SparkSession, tables: str, out: str, hub_limit: int | None = HUB_LIMIT) -> None:
    """One ``src TAB dst:weight|...`` line per subscriber."""
    packed = pack_lists(contacts.ranked_contact_lists(spark, tables, hub_limit))
    packed.select("line").write.mode("overwrite").text(out)


def inverted_lists_packed(spark: SparkSession, tables: str, out: str, hub_limit: int | None = HUB_LIMIT) -> None:
    packed = pack_lists(contacts.inverted_contact_lists(spark, tables, hub_limit), key="key", item="item")
    packed.select("line").write.mode("overwrite").text(out)


def uin_owner_lists_packed(spark: SparkSession, tables: str, out: str) -> None:
    packed = pack_lists(seeds.uin_owner_lists(spark, tables), key="uin", item="subscriber", weight="n")
    packed.select("line").write.mode("overwrite").text(out)


def merged_edges_lines(spark: SparkSession, tables: str, out: str) -> None:
    write_delimited(contacts.merge_contact_edges(spark, tables), out)


def contact_degree_lines(spark: SparkSession, tables: str, out: str, hub_limit: int | None = HUB_LIMIT) -> None:
    """``node TAB degree`` lines sorted by node."""
    write_delimited(contacts.contact_degrees(spark, tables, hub_limit), out, sort_by=["node"])


def first_five_lines(spark: SparkSession, tables: str, out: str) -> None:
    """``case_id 10 ordinal TAB phone`` lines ending in CR LF."""
    rows = cases.case_first_five_phones(spark, tables)
    lines = rows.select(F.concat("case_id", F.lit(cases.MATCH_CODE), F.col("ordinal").cast("string"))
                        .alias("head"), "phone")
    write_delimited(lines, out, line_sep="\r\n")


def phones_by_source_lines(spark: SparkSession, tables: str, out: str) -> tuple[int, int]:
    """``case_id 10 ordinal TAB phone`` lines ending in CR LF; returns and prints the numbers of cases and phones."""
    rows = cases.case_phones_by_source(spark, tables).checkpoint()
    head = F.concat("case_id", F.lit(cases.MATCH_CODE), F.col("ordinal").cast("string")).alias("head")
    write_delimited(rows.select(head, "phone"), out, line_sep="\r\n")
    kept = rows.agg(F.count_distinct("case_id"), F.count(F.lit(1))).first()
    print(f"cases: {kept[0]}, phones: {kept[1]}")
    return tuple(kept)


def write_similar(rows: DataFrame, out: str) -> None:
    """``case_id 3 rank TAB candidate`` lines."""
    lines = rows.select(F.concat("case_id", F.lit(cases.SIMILAR_CODE), F.col("rank").cast("string"))
                        .alias("head"), "candidate")
    write_delimited(lines, out)


def similar_lines(spark: SparkSession, tables: str, out: str) -> None:
    write_similar(seeds.similar_subscribers_top3(spark, tables), out)


def linked_lines(spark: SparkSession, tables: str, out: str) -> None:
    rows = seeds.identifier_linked_subscribers(spark, tables)
    lines = rows.select(F.concat("case_id", F.lit(cases.LINK_CODE), F.col("rank").cast("string"))
                        .alias("head"), "linked")
    write_delimited(lines, out)


def case_result_file(spark: SparkSession, tables: str, out: str) -> None:
    """All coded result lines in order, as part files of one folder, replacing the previous ones."""
    rows = cases.case_result_lines(spark, tables)
    write_delimited(rows.select("line", "case_id", "code", "ordinal"), out, columns=["line"],
                    sort_by=["case_id", "code", "ordinal"])


def phone_owner_table(spark: SparkSession, tables: str, out: str) -> None:
    """Upsert the customer lines into the phone-keyed owner table at ``out``."""
    cases.load_owners(cases.owner_table(spark, out), read_table(spark, tables, "crm_records"))


def device_pair_lines(spark: SparkSession, tables: str, out: str, files: int = 8) -> None:
    write_delimited(traffic.subscriber_device_pairs(spark, tables), out, partitions=files,
                    key=["subscriber"])


def watchlist_lines(spark: SparkSession, tables: str, out: str) -> None:
    write_delimited(traffic.watchlist_mac_sightings(spark, tables), out, sort_by=["subscriber", "log_id"])


def dictionary_lines(spark: SparkSession, tables: str, out: str) -> None:
    write_delimited(dictionaries.id_number_md5_dictionary(spark, tables), out)


def probe_split_outputs(spark: SparkSession, tables: str, out: str) -> None:
    """Hits as ``digest TAB value`` and misses as ``digest TAB probe_id``."""
    rows = dictionaries.digest_probe_split(spark, tables).checkpoint()
    write_delimited(rows.filter("hit"), f"{out}/hits", columns=["digest", "value"])
    write_delimited(rows.filter("NOT hit"), f"{out}/misses", columns=["digest", "probe_id"])


def traffic_clean_and_quarantine(spark: SparkSession, tables: str, out: str) -> None:
    checked = traffic.traffic_checks(spark, tables).checkpoint()
    checked.filter(F.col("reason") == "ok").drop("reason", "subscriber_norm") \
        .write.mode("overwrite").parquet(f"{out}/clean")
    checked.filter(F.col("reason") != "ok").drop("subscriber_norm") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")


def write_identifier_pairs(pairs: DataFrame, out: str) -> None:
    """``subscriber TAB identifier TAB n`` lines in one folder per kind.  A kind without
    pairs gets an empty folder, so no earlier output stays."""
    pairs = pairs.checkpoint()
    for kind in traffic.IDENTIFIER_KINDS:
        write_delimited(pairs.filter(F.col("kind") == kind), f"{out}/{kind}", columns=["subscriber", "identifier", "n"])


def exported_pair_lines(spark: SparkSession, tables: str, out: str) -> None:
    write_identifier_pairs(record_files.exported_identifier_pairs(spark, tables), out)


def exported_traffic_table(spark: SparkSession, tables: str, out: str) -> None:
    """The typed traffic rows of exported files, and the records that are too short for their layout."""
    found = record_files.records(spark, tables)
    record_files.typed_traffic(found).write.mode("overwrite").parquet(f"{out}/records")
    record_files.short_records(found).write.mode("overwrite").parquet(f"{out}/quarantine")


def named_field_count_lines(spark: SparkSession, tables: str, out: str, field: str = "name",
                            max_record_bytes: int = record_files.MAX_RECORD_BYTES) -> int:
    """``value TAB n`` lines; short records go to a table, and their number is returned and printed."""
    found = record_files.records(spark, tables, max_record_bytes=max_record_bytes)
    write_delimited(record_files.count_values(found, field), f"{out}/counts")
    record_files.short_records(found).write.mode("overwrite").parquet(f"{out}/quarantine")
    short = spark.read.parquet(f"{out}/quarantine").count()
    print(f"short records: {short}")
    return short


def erased_tables(spark: SparkSession, tables: str, out: str) -> None:
    """Publish the tables without departed subscribers at ``out``, and print what was deleted."""
    erased = customers.erase_departed(spark, tables, out).table("erasures.parquet")
    totals = erased.agg(F.count(F.lit(1)).alias("phones"), *[F.sum(c).alias(c) for c in erased.columns[1:]]).first()
    print(", ".join(f"{name}: {n or 0}" for name, n in totals.asDict().items()))


def calls_clean_and_quarantine(spark: SparkSession, tables: str, out: str) -> None:
    checked = contacts.call_record_validation(spark, tables).checkpoint()
    checked.filter(F.col("reason") == "ok").write.mode("overwrite").parquet(f"{out}/clean")
    checked.filter(F.col("reason") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")


def account_lines_parsed(spark: SparkSession, tables: str, out: str) -> None:
    accounts.account_line_parse(spark, tables).write.mode("overwrite").parquet(f"{out}/records")
    accounts.account_line_quarantine(spark, tables).write.mode("overwrite").parquet(f"{out}/quarantine")


def requests_parsed(spark: SparkSession, tables: str, out: str) -> int:
    """Write parsed requests; return (and print) the number of skipped lines."""
    seeds.request_parse(spark, tables).write.mode("overwrite").parquet(out)
    skipped = skipped_requests(read_table(spark, tables, "case_requests")).count()
    print(f"request lines skipped: {skipped}")
    return skipped


def phone_keyed_table(spark: SparkSession, tables: str, out: str) -> None:
    """The phone digest dictionary as a keyed table laid out at split points
    chosen from a seeded sample."""
    splits = [r.split_key for r in dictionaries.phone_split_points(spark, tables).collect()]
    table = KeyedTable(spark, out, splits)
    rows = dictionaries.keyed_rows(dictionaries.phone_md5_dictionary(spark, tables))
    table.write(rows, note="load")


def id_keyed_table(spark: SparkSession, tables: str, out: str) -> None:
    dictionaries.load_id_table(spark, tables, out)


def contact_graph(spark: SparkSession, tables: str, out: str, hub_limit: int | None = HUB_LIMIT) -> None:
    """Publish the contact graph at ``out`` as a new release, and print its manifest."""
    release = contacts.publish_contact_graph(spark, tables, out, hub_limit)
    for row in release.table("manifest").orderBy("table_name").collect():
        print(f"{row.table_name}: {row.records} rows, {row['keys']} keys")


EXPORTS = {
    "case_phones_by_source": phones_by_source_lines,
    "departed_subscriber_erasure": erased_tables,
    "delimited_traffic_load": exported_traffic_table,
    "exported_identifier_pairs": exported_pair_lines,
    "named_field_counts": named_field_count_lines,
    "contact_graph_release": contact_graph,
    "ranked_contact_lists": ranked_lists_packed,
    "inverted_contact_lists": inverted_lists_packed,
    "uin_owner_lists": uin_owner_lists_packed,
    "merge_contact_edges": merged_edges_lines,
    "contact_degrees": contact_degree_lines,
    "case_first_five_phones": first_five_lines,
    "similar_subscribers_top3": similar_lines,
    "identifier_linked_subscribers": linked_lines,
    "case_result_lines": case_result_file,
    "crm_phone_current_owner": phone_owner_table,
    "subscriber_device_pairs": device_pair_lines,
    "watchlist_mac_sightings": watchlist_lines,
    "id_number_md5_dictionary": dictionary_lines,
    "digest_probe_split": probe_split_outputs,
    "traffic_quarantine": traffic_clean_and_quarantine,
    "call_record_validation": calls_clean_and_quarantine,
    "account_line_parse": account_lines_parsed,
    "request_parse": requests_parsed,
    "phone_key_split_points": phone_keyed_table,
    "id_keyed_table_load": id_keyed_table,
}
