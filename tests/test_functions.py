"""Column rules checked value by value against their stated behaviour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from warchest.functions.names import destination_key, is_safe_local_name, partial_name
from warchest.functions.text import is_rfc3339, parse_rfc3339, parse_u64
from warchest.functions.transfer import backoff_due, is_retryable, part_count, part_size, percent, range_check


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_safe_local_names(spark):
    safe = ["part-7.warc", "two words", " padded ", "..hidden", "trailing/", "trailing/."]
    unsafe = ["", ".", "..", "/rooted", "year/month", "../up", "./here", "deep/er/still"]
    assert one_column(spark, safe + unsafe, "string", is_safe_local_name) == [True] * 6 + [False] * 8


def test_partial_name_and_keys(spark):
    df = spark.createDataFrame([("x.warc.gz",)], "f string")
    row = df.select(partial_name("f"), destination_key("f", "warcs/"), destination_key("f", None),
                    destination_key("f", "")).first()
    assert tuple(row) == ("x.warc.gz.part", "warcs/x.warc.gz", "x.warc.gz", "x.warc.gz")


def test_part_sizes(spark):
    mib8 = 8 * 1024 * 1024
    sizes = [1, mib8 * 10_000, mib8 * 10_000 + 1, 83886080001, 32 * 1024 ** 4]
    df = spark.createDataFrame([(s,) for s in sizes], "size bigint")
    rows = df.select(part_size("size").alias("p")).select("p").collect()
    got = [r.p for r in rows]
    assert got[:4] == [mib8, mib8, mib8 + 1, 8388609]
    counts = df.select(part_count("size", part_size("size"))).collect()
    assert all(c[0] <= 10_000 for c in counts)


def test_u64_parse(spark):
    values = ["5", "+5", " 5 ", "5.7", "-5", "x", "", "18446744073709551615", "18446744073709551616",
              "000000000000000000000000000000012"]
    got = one_column(spark, values, "string", parse_u64)
    assert got[:2] == [5, 5]
    assert got[2:7] == [None] * 5
    assert got[7] == 18446744073709551615
    assert got[8] is None
    assert got[9] == 12


def test_rfc3339(spark):
    values = ["2024-03-11T02:15:00Z", "2024-03-11T02:15:00.123+02:00", "2024-03-11", "2024-03-11T02:15:00",
              "2024-03-11 02:15:00Z", "2024-02-30T00:00:00Z", None]
    assert one_column(spark, values, "string", is_rfc3339) == [True, True, False, False, False, False, False]
    parsed = one_column(spark, values[:2], "string", parse_rfc3339)
    assert parsed[0] == dt.datetime(2024, 3, 11, 2, 15)
    assert parsed[1] == dt.datetime(2024, 3, 11, 0, 15, 0, 123000)


def test_percent_and_retry(spark):
    df = spark.createDataFrame([(5, 10), (0, 0), (None, 10), (3, None)], "r bigint, t bigint")
    assert [r[0] for r in df.select(percent("r", "t")).collect()] == [50.0, 100.0, None, None]
    df = spark.createDataFrame([(429, None), (500, None), (599, None), (404, None), (403, None), (None, "timeout"),
                                (None, "connect"), (None, "io")], "s int, k string")
    assert [r[0] for r in df.select(is_retryable("s", "k")).collect()] == [True, True, True, False, False, True, True,
                                                                           False]


def test_backoff(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1), 1), (dt.datetime(2026, 1, 1), 3)], "ts timestamp, n int")
    got = [r[0] for r in df.select(backoff_due("ts", "n", 250)).collect()]
    assert got == [dt.datetime(2026, 1, 1, 0, 0, 0, 250000), dt.datetime(2026, 1, 1, 0, 0, 1)]


def test_range_check(spark):
    big = "9" * 40
    cases = {
        "ok": [(206, "bytes 7-41/42"), (206, "bytes 007-/0042"), (206, "bytes 7-later/42")],
        "restart": [(200, None), (200, "bytes 7-41/42")],
        "bad_status": [(304, "bytes 7-41/42"), (500, None)],
        "missing": [(206, None)],
        "bad_format": [(206, "octets 7-41/42"), (206, "bytes 7-41"), (206, "bytes 7/42"), (206, "")],
        "bad_start": [(206, "bytes -41/42"), (206, "bytes +7-41/42")],
        "bad_total": [(206, "bytes 7-41/"), (206, "bytes 7-41/42\n"), (206, "bytes 7-41/4e1")],
        "wrong_start": [(206, "bytes 8-41/42"), (206, f"bytes {big}-41/43")],
        "wrong_total": [(206, "bytes 7-41/43"), (206, f"bytes 7-41/{big}")],
    }
    rows = [(status, header, 7, 42, result) for result, given in cases.items() for status, header in given]
    df = spark.createDataFrame(rows, "s int, h string, es bigint, et bigint, result string")
    for row in df.select("*", range_check("s", "h", "es", "et").alias("got")).collect():
        assert row.got == row.result, row


def test_strict_texts_and_large_numbers(spark):
    assert one_column(spark, ["5\n", "5"], "string", parse_u64) == [None, 5]
    texts = ["2024-03-11T02:15:00Z\n", "2016-12-31T23:59:60Z", "2024-03-11T02:15:00+19:00", "2024-03-11T02:15:61Z",
             "2024-03-11T02:15:00+24:00", "2024-03-11T24:15:00Z", "2024-03-11T02:15:00.1234567-00:30"]
    assert one_column(spark, texts, "string", parse_rfc3339) == [
        None, dt.datetime(2017, 1, 1), dt.datetime(2024, 3, 10, 7, 15), None, None, None,
        dt.datetime(2024, 3, 11, 2, 45, 0, 123456)]
    df = spark.createDataFrame([(404, "timeout"), (None, "timeout"), (502, "io")], "s int, k string")
    assert [r[0] for r in df.select(is_retryable("s", "k")).collect()] == [False, True, True]
    df = spark.createDataFrame([((1 << 63) - 1,)], "size bigint")
    assert df.select(part_size("size")).first()[0] == -(-((1 << 63) - 1) // 10_000)
