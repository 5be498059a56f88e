"""Landing all sources: counts agree with each source's own job, and a second landing adds nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from warchest import jobs
from warchest.schemas import INVENTORY_ROWS
from warchest.sources import landing

OWN_JOBS = {
    "accounts": (jobs.land_accounts, "get(reasons, 0)"),
    "collections": (jobs.land_collections, "get(reasons, 0)"),
    "listing_pages": (jobs.land_listing_pages, "reason"),
    "inventory_rows": (jobs.parse_inventory, "reason"),
    "bucket_objects": (jobs.land_bucket_report, "reason"),
    "transfer_events": (jobs.land_transfer_events, "reason"),
}


def counts(report):
    return {(r.source, r.reason): r.records for r in report.collect()}


def test_landing_twice(spark, odd, sf0001, scratch):
    for folder in (odd, sf0001):
        out = os.path.join(scratch, os.path.basename(folder))
        want = {(name, r.reason): r["count"] for name, (job, reason) in OWN_JOBS.items()
                for r in job(spark, folder).groupBy(F.expr(reason).alias("reason")).count().collect()}
        assert counts(jobs.landing_report(spark, folder, out)) == want
        assert counts(jobs.landing_report(spark, folder, out)) == want


def test_landed_tables_are_typed(spark, odd, scratch):
    jobs.landing_report(spark, odd, scratch)
    inventory, events = landing.SOURCES[3], landing.SOURCES[5]
    assert dict(landing.read_landed(spark, scratch, inventory).dtypes)["size"] == "decimal(20,0)"
    assert set(landing.read_landed(spark, scratch, events).columns) == {
        f.name for f in landing.read_table(spark, odd, "transfer_events").schema}
    aside = landing.read_landed(spark, scratch, inventory, valid=False)
    assert aside.filter("reason is null or source <> 'inventory_rows'").count() == 0 < aside.count()


def test_responses_land_once(spark, sf0001, scratch):
    first = counts(jobs.land_api_responses(spark, sf0001, scratch))
    want = {r.reason: r["count"] for r in jobs.read_api_responses(spark, sf0001).groupBy("reason").count().collect()}
    got = {}
    for (_, reason), n in first.items():
        got[reason] = got.get(reason, 0) + n
    assert got == want and counts(jobs.land_api_responses(spark, sf0001, scratch)) == first


def test_strict_landing_and_new_files(spark, scratch):
    source, tables, out = landing.SOURCES[3], os.path.join(scratch, "in"), os.path.join(scratch, "out")
    path = os.path.join(tables, "inventory_rows.parquet")

    def add(size):
        row = [{"filename": "a.warc", "size_bytes": size, "store_time": "2026-01-01T00:00:00Z"}.get(f.name)
               for f in INVENTORY_ROWS]
        spark.createDataFrame([row, row], INVENTORY_ROWS).coalesce(1).write.mode("append").parquet(path)

    add("5")
    landing.land_source(spark, tables, out, source, strict=True)
    add("6")  # a later file brings its own rows, repeats included; the first is not landed again
    landing.land_source(spark, tables, out, source, strict=True)
    assert sorted(r.size for r in landing.read_landed(spark, out, source).collect()) == [5, 5, 6, 6]
    add("x")
    with pytest.raises(ValueError, match="bad_size"):
        landing.land_source(spark, tables, out, source, strict=True)
    assert landing.read_landed(spark, out, source).count() == 4
