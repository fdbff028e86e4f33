"""Known answers for the column helpers.

All phone numbers, MACs, identity numbers and corrupted strings here are made
up for the test."""

import pytest
from pyspark.sql import functions as F

from linkscope.functions import (base64_text, check_char, digest_hex, embeds_mobile,
                                 has_allowed_prefix, has_mac, java_trim, last_mac,
                                 normalise_mac, normalise_phone, slash_host, uin_param,
                                 uri_host, url_decode_strict)


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalise_phone_and_prefix(spark):
    df = spark.createDataFrame([("8613300000001",), ("10000",), ("12000000001",), (None,)], "v string")
    rows = df.select(normalise_phone("v").alias("n")).select(
        "n", has_allowed_prefix("n").alias("ok")).collect()
    assert [tuple(r) for r in rows] == [("13300000001", True), (None, None),
                                        ("12000000001", False), (None, None)]


def test_base64_text(spark):
    # URL-safe alphabet, missing padding, stray characters, a 1-char tail and bad UTF-8.
    values = ["dWluPTE", "a", "dWluPTE=", "Pz8_", "dW!luPTE", "/w", None, ""]
    assert one(spark, base64_text, values) == ["uin=1", None, "uin=1", "???", "uin=1", None, None, ""]


def test_url_decode_strict(spark):
    values = ["a+b%3Ac", "a%zz", "%C3%A9x", "%C3x", "%EF%BF%BD", "x%", "�", "%ED%A0%80"]
    assert one(spark, url_decode_strict, values) == [
        "a b:c", None, "éx", None, "�", None, "�", None]


def test_slash_and_uri_host(spark):
    assert one(spark, slash_host, ["http://h.example:80/x", "h.example/x"]) == ["h.example:80", None]
    values = ["h.example/x", "index.html", "http://a b/x", "HTTPS://Up.Example:8/x", "http://a_b.example/x",
              "http://x.example/a.HTM"]
    assert one(spark, uri_host, values) == ["h.example", "", "", "Up.Example", "", "x.example"]


def test_uin_param(spark):
    values = ["x?xuin=9&uin=12", "uin=5&uin=&a", "uin=", "a=1", "p?uin=77", None]
    assert one(spark, uin_param, values) == ["9", None, None, None, "77", None]


def test_last_mac_and_normalise(spark):
    values = ["u=AA:BB:CC:DD:EE:01&v=aa-bb-cc-dd-ee-02", "AA:BB:CC:DD:EE:01", "xAA:BB:CC:DD:EE:01"]
    assert one(spark, last_mac, values) == ["aa-bb-cc-dd-ee-02", None, "AA:BB:CC:DD:EE:01"]
    assert one(spark, lambda c: normalise_mac(last_mac(c)), values[:1]) == ["aabbccddee02"]
    assert one(spark, lambda c: has_mac(c), ["hw=02,00,0A,01,02,03", "02,00,0A,01,02,03"]) == [True, False]


def test_embeds_mobile(spark):
    assert one(spark, embeds_mobile, ["a/p=13300000001&", "a/p=13300000001", "x=113300000001&"]) == \
        [True, False, False]


def test_java_trim(spark):
    assert one(spark, java_trim, [" \tab\x01 ", "a b"]) == ["ab", "a b"]


def test_digests(spark):
    assert one(spark, lambda c: digest_hex(c, "md5"), ["111111"]) == ["96e79218965eb72c92a549dd5a330112"]
    assert one(spark, lambda c: digest_hex(c, "sha1"), ["abc"]) == ["a9993e364706816aba3e25717850c26c9cd0d89d"]
    assert one(spark, lambda c: digest_hex(c, "sm3"), ["abc", None]) == [
        "66C7F0F462EEEDD9D1F2D46BDC10E4E24167C4875CF2F7A2297DA02B8F4BA8E0", None]
    with pytest.raises(ValueError):
        digest_hex(F.col("v"), "crc")


def test_check_char(spark):
    values = ["99000120200101000", "99000120200101001", "99000120200101002", "9900012020", "9900012020010100a"]
    assert one(spark, check_char, values) == ["X", "8", "6", " ", " "]


def test_utc_fields_ignore_session_zone(spark):
    import datetime as dt
    from linkscope.functions.times import parse_utc, utc_date, utc_day_of_month, utc_hour_start
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-03-10 20:45:00",)], "s string").select(
            F.from_utc_timestamp(F.to_timestamp("s"), F.current_timezone()).alias("t"))  # 20:45 UTC
        row = df.select(utc_date("t").alias("d"), utc_day_of_month("t").alias("m"),
                        F.date_format(F.to_utc_timestamp(utc_hour_start("t"), F.current_timezone()),
                                      "yyyy-MM-dd HH:mm").alias("h"),
                        F.date_format(F.to_utc_timestamp(parse_utc(F.lit("20260301000000"), "yyyyMMddHHmmss"),
                                                         F.current_timezone()), "yyyy-MM-dd HH:mm").alias("p")
                        ).first()
        assert row.d == dt.date(2026, 3, 10) and row.m == 10
        assert row.h == "2026-03-10 20:00" and row.p == "2026-03-01 00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
