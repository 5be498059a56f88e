"""Edge rows of single jobs, checked by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from warchest import jobs
from warchest.plans import outcomes
from warchest.sources.landed import hash_landed_bytes
from warchest.sources.listing import file_rows

EVENT = "seq bigint, ts timestamp, run_id bigint, name string, kind string, received bigint, total bigint"


def at(second):
    return dt.datetime(2026, 1, 1, 0, 0, second)


def test_latest_progress_keeps_nameless_transfers(spark):
    rows = [(1, at(1), 1, None, "progress", 5, 10), (2, at(2), 1, None, "progress", 6, 10),
            (3, at(1), 1, "a", "downloaded", None, 10)]
    got = outcomes.latest_progress(spark.createDataFrame(rows, EVENT)).collect()
    assert [(r.name, r.received, r.finished) for r in got] == [(None, 6, False)]


def test_thinning_keeps_large_numbers_beside_nulls(spark):
    rows = [(1, at(1), 1, "a", "progress", (1 << 60) + 1, None), (2, at(5), 1, "a", "progress", None, None)]
    got = outcomes.thin_progress(spark.createDataFrame(rows, EVENT)).orderBy("seq").collect()
    assert [r.received for r in got] == [(1 << 60) + 1, None]


def test_first_failing_field_of_a_listed_file(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/listing_pages.parquet").limit(1)
    broken = F.transform("files", lambda f: f.withField("account", F.lit(-1).cast("bigint")).withField(
        "store_time", F.lit(None).cast("string")))
    assert {r.reason for r in file_rows(pages.withColumn("files", broken)).collect()} == {"account"}


def test_pages_are_ordered_over_many_partitions(spark, sf0001):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = [r.id for r in jobs.page_opts(spark, sf0001).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert ids == sorted(ids)
    by_name = jobs.paged_listing(spark, sf0001, order=("filename",)).orderBy("row_number").collect()
    assert [r.filename for r in by_name] == sorted(r.filename for r in by_name)


def test_hashes_of_landed_pieces(spark):
    body = bytes(range(256)) * 40
    pieces = [("a", 0, body[:5000]), ("a", 5000, body[5000:]), ("a", 0, body[:5000]), ("empty", 0, b""),
              ("gap", 100, body), (None, 0, body), ("a", None, body)]
    got = {r.name: r for r in hash_landed_bytes(
        spark.createDataFrame(pieces, "name string, offset bigint, data binary").repartition(3)).collect()}
    assert set(got) == {"a", "empty", "gap"}
    assert (got["a"].length, got["a"].sha1, got["a"].md5) == (
        len(body), hashlib.sha1(body).hexdigest(), hashlib.md5(body).hexdigest())
    assert got["empty"].complete and got["empty"].sha1 == hashlib.sha1().hexdigest()
    assert not got["gap"].complete and got["gap"].sha1 is None
