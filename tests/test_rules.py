"""Truth tables of the match, resume and audit rules over small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from warchest.plans import audit, transfer
from warchest.schemas import BUCKET_OBJECTS, INVENTORY_COLUMNS, LANDED_FILES

FILES_DDL = "filename string, size bigint, sha1 string"


def objects(spark, rows):
    full = [(k, n, m, e, dt.datetime(2026, 12, 1), "STANDARD") for k, n, m, e in rows]
    return spark.createDataFrame(full, BUCKET_OBJECTS)


def test_store_skip_truth_table(spark):
    files = spark.createDataFrame([
        ("a", 100, "abc"), ("b", 100, "abc"), ("c", 100, "abc"), ("d", 100, "abc"),
        ("e", 100, None), ("f", 100, None), ("g", 100, "abc"), ("h", 0, None), ("i", 100, "abc"), ("j", 100, ""),
    ], FILES_DDL)
    objs = objects(spark, [
        ("warcs/a", 100, {"sha1": "abc"}, None),
        ("warcs/b", 100, {"sha1": "xxx"}, None),
        ("warcs/c", 100, {"md5": "m"}, None),
        ("warcs/d", 99, None, None),
        ("warcs/e", 100, {"sha1": "zzz"}, None),
        ("warcs/f", 99, {"sha1": "zzz"}, None),
        ("warcs/h", 5, None, None),
        ("warcs/i", None, None, "AccessDenied"),
        ("warcs/j", 100, {"sha1": ""}, None),
    ])
    got = {r.filename: r.action for r in transfer.store_skip_plan(files, objs).collect()}
    assert got == {"a": "skip", "b": "upload", "c": "skip", "d": "upload", "e": "skip", "f": "upload",
                   "g": "upload", "h": "refused", "i": "error", "j": "skip"}


def test_local_skip_and_verify(spark):
    files = spark.createDataFrame([("a", 10, "h1"), ("b", 10, "h1"), ("c", 10, None), ("d", 10, None),
                                   ("e", 10, "h1")], FILES_DDL)
    landed = spark.createDataFrame([
        ("a", 3, "h1", None, dt.datetime(2026, 12, 1)),
        ("b", 10, "H1", None, dt.datetime(2026, 12, 1)),
        ("c", 10, "zz", None, dt.datetime(2026, 12, 1)),
        ("d", 9, "zz", None, dt.datetime(2026, 12, 1)),
        ("e.part", 10, "h1", None, dt.datetime(2026, 12, 1)),
    ], LANDED_FILES)
    skip = {r.filename: r.skip for r in transfer.local_skip_plan(files, landed).collect()}
    assert skip == {"a": True, "b": False, "c": True, "d": False, "e": False}
    status = {r.name: r.status for r in transfer.verify_landed(files, landed).collect()}
    assert status == {"a": "size_mismatch", "b": "checksum_mismatch", "c": "unverified", "d": "size_mismatch"}


def test_resume_states(spark):
    files = spark.createDataFrame([("none", 10, None), ("empty", 10, None), ("half", 10, None),
                                   ("whole_ok", 10, "h"), ("whole_bad", 10, "h"), ("long", 10, None),
                                   ("zero", 0, "h")], FILES_DDL)
    when = dt.datetime(2026, 12, 1)
    landed = spark.createDataFrame([
        ("empty.part", 0, None, None, when), ("half.part", 5, None, None, when),
        ("whole_ok.part", 10, "h", None, when), ("whole_bad.part", 10, "x", None, when),
        ("long.part", 11, None, None, when), ("zero.part", 0, "x", None, when),
    ], LANDED_FILES)
    got = {r.filename: (r.state, r.offset) for r in transfer.resume_plan(files, landed).collect()}
    assert got == {"none": ("fresh", 0), "empty": ("fresh", 0), "half": ("resume", 5), "whole_ok": ("done", 10),
                   "whole_bad": ("stuck", 10), "long": ("restart", 0), "zero": ("stuck", 0)}


def inventory_row(name, size="100", store="2024-01-01T00:00:00Z", sha1=None, cid="1"):
    row = dict.fromkeys(INVENTORY_COLUMNS)
    row.update(collection_id=cid, filename=name, size_bytes=size, store_time=store, sha1=sha1, filetype="warc")
    return tuple(row[c] for c in INVENTORY_COLUMNS)


def test_audit_truth_table(spark):
    inv = spark.createDataFrame([
        inventory_row(None),
        inventory_row("bad_size", size=" 5 "),
        inventory_row("bad_time", store="2024-01-01"),
        inventory_row("gone_old", store="2010-01-01T00:00:00Z"),
        inventory_row("gone"),
        inventory_row("err"),
        inventory_row("old", store="2010-01-01T00:00:00+02:00"),
        inventory_row("sha_ok", sha1="abc"),
        inventory_row("sha_blank"),
        inventory_row("sha_bad", sha1="abc"),
        inventory_row("size_ok"),
        inventory_row("size_bad"),
        inventory_row("neg_len", size="0"),
    ], ",".join(f"{c} string" for c in INVENTORY_COLUMNS))
    objs = objects(spark, [
        ("warcs/err", None, None, "timeout"),
        ("warcs/old", 100, {"sha1": "abc"}, None),
        ("warcs/sha_ok", 1, {"sha1": "abc"}, None),
        ("warcs/sha_blank", 100, {"sha1": "abc"}, None),
        ("warcs/sha_bad", 100, {"sha1": "ABC"}, None),
        ("warcs/size_ok", 100, {"md5": "x"}, None),
        ("warcs/size_bad", 99, None, None),
        ("warcs/neg_len", -1, None, None),
    ])
    rows = audit.audit_rows(inv, objs, "2027-01-01T00:00:00Z", 5, "warcs/").collect()
    got = {r.filename: (r.outcome, r.reason, r.queued) for r in rows}
    assert got == {
        None: ("skipped", "missing_field", False),
        "bad_size": ("skipped", "bad_size", False),
        "bad_time": ("skipped", "bad_store_time", False),
        "gone_old": ("skipped", "not_found_expired", False),
        "gone": ("not_found", None, True),
        "err": ("errored", None, False),
        "old": ("expired", None, False),
        "sha_ok": ("matched_sha1", None, False),
        "sha_blank": ("unmatched", "sha1_differs", True),
        "sha_bad": ("unmatched", "sha1_differs", True),
        "size_ok": ("matched_size", None, False),
        "size_bad": ("unmatched", "size_differs", True),
        "neg_len": ("matched_size", None, False),
    }
    summary = audit.audit_summary(audit.audit_rows(inv, objs, "2027-01-01T00:00:00Z", 5, "warcs/")).first()
    assert summary.total == 13 == sum(summary[o] for o in audit.OUTCOMES)


def test_retention_cutoff_keeps_time_and_clamps_leap_day(spark):
    df = spark.range(1).select(audit.retention_cutoff("2024-02-29T10:11:12Z", 5).alias("c"))
    assert df.first().c == dt.datetime(2019, 2, 28, 10, 11, 12)


def test_multipart_rows_sum_to_size(spark):
    files = spark.createDataFrame([("a", 83886080001, None), ("b", 1, None), ("c", 0, None),
                                   ("d", 8388608 * 3 + 7, None)], FILES_DDL)
    parts = transfer.multipart_plan(files)
    sums = {r.filename: (r.total, r.n, r.parts) for r in parts.groupBy("filename").agg(
        F.sum("length").alias("total"), F.count("*").alias("n"), F.max("parts").alias("parts")).collect()}
    assert sums == {"a": (83886080001, 10000, 10000), "b": (1, 1, 1), "d": (8388608 * 3 + 7, 4, 4)}
    sizes = {r.filename: r.part_size for r in parts.select("filename", "part_size").distinct().collect()}
    assert sizes["a"] == 8388609


def test_any_table_feeds_the_plans_as_transfer_items(spark, sf001):
    """Bucket objects adapted to transfer items: every stored object sized and cut into parts."""
    from warchest.sources.tables import read_table

    objects = read_table(spark, sf001, "bucket_objects")
    items = transfer.transfer_items(objects, "key", "content_length", F.col("metadata")["sha1"], keep=["storage_class"])
    assert items.columns == ["filename", "size", "sha1", "storage_class"]
    assert dict(items.dtypes)["size"] == "bigint"
    sized = items.filter(F.col("size") > 0)
    parts = transfer.multipart_plan(sized)
    per_file = parts.groupBy("filename").agg(F.sum("length").alias("bytes"))
    mismatched = sized.join(per_file, "filename", "left").filter(
        F.coalesce(F.col("bytes"), F.lit(-1)) != F.col("size")
    )
    assert mismatched.count() == 0
