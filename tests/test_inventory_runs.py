"""Incremental inventory runs: idempotence, CSV round trip, stream equals batch."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from warchest import jobs
from warchest.plans import inventory as inventory_plan
from warchest.schemas import INVENTORY_COLUMNS
from warchest.sources import listing
from warchest.sources.inventory import inventory_rows, read_inventory_csv, to_inventory_text, write_inventory_csv


def land_one_file(df, work: str, target: str) -> None:
    """Write ``df`` as one Parquet file at ``target`` (Spark writes a folder; its part file is moved)."""
    df.coalesce(1).write.parquet(work)
    part = next(f for f in os.listdir(work) if f.startswith("part-") and f.endswith(".parquet"))
    shutil.move(os.path.join(work, part), target)


def test_rerun_after_append_adds_nothing(spark, sf001, scratch):
    new_rows = jobs.build_inventory(spark, sf001, full=True)
    assert new_rows.count() > 0
    csv = os.path.join(scratch, "inventory")
    write_inventory_csv(inventory_rows(spark, sf001), csv)
    write_inventory_csv(to_inventory_text(new_rows), csv)
    merged = read_inventory_csv(spark, csv)
    again = inventory_plan.build_inventory(
        listing.land_files(spark, sf001), listing.read_listing_pages(spark, sf001),
        spark.read.parquet(os.path.join(sf001, "collections.parquet")), merged,
        jobs.DEFAULT_PRIMARY_PREFIX, full=True,
    )
    # a listed name '' is written blank, reads back as null and is never a cached name,
    # so only such rows can come back
    assert again.filter(F.col("filename") != "").count() == 0


def test_inventory_csv_round_trip(spark, sf001, scratch):
    rows = inventory_rows(spark, sf001)
    path = os.path.join(scratch, "roundtrip")
    write_inventory_csv(rows, path)
    back = read_inventory_csv(spark, path)
    blank_is_null = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in INVENTORY_COLUMNS]
    assert back.exceptAll(rows.select(*blank_is_null)).count() == 0
    assert rows.select(*blank_is_null).exceptAll(back).count() == 0


def test_ragged_csv_row_fails(spark, scratch):
    path = os.path.join(scratch, "ragged.csv")
    with open(path, "w") as fh:
        fh.write(",".join(INVENTORY_COLUMNS) + "\n")
        fh.write("1,name,2,f.warc.gz\n")
    with pytest.raises(Exception):
        read_inventory_csv(spark, path).collect()


def test_incremental_run_against_a_half_cached_inventory(spark, sf001):
    files = listing.land_files(spark, sf001)
    pages = listing.read_listing_pages(spark, sf001)
    collections = spark.read.parquet(os.path.join(sf001, "collections.parquet"))
    listed = jobs.build_inventory(spark, sf001, full=True)
    # the earlier inventory holds every file of the first collection and about half of the others
    first_cid = listed.agg(F.min("collection_id")).first()[0]
    cached = listed.filter((F.col("collection_id") == first_cid) | (F.crc32("filename") % 2 == 0))
    earlier = inventory_rows(spark, sf001).unionByName(to_inventory_text(cached))
    args = (files, pages, collections, earlier, jobs.DEFAULT_PRIMARY_PREFIX)
    plan = {r.collection_id: r.decision for r in inventory_plan.resync_plan(pages, collections, earlier).collect()}
    assert "delta" in plan.values()
    full = {(r.collection_id, r.filename) for r in inventory_plan.build_inventory(*args, full=True).collect()}
    got = {(r.collection_id, r.filename) for r in inventory_plan.build_inventory(*args, full=False).collect()}
    assert got <= full
    stops = inventory_plan.early_stop_pages(
        inventory_plan.resync_plan(pages, collections, earlier), inventory_plan.page_progress(pages, files, earlier)
    )
    read_pages = {(r.collection_id, r.page) for r in stops.filter("read").collect()}
    listed_on = {}
    for r in files.filter("valid").filter(F.col("filetype") == "warc").select(
            "page_collection_id", "filename", "page").collect():
        listed_on.setdefault((r.page_collection_id, r.filename), set()).add((r.page_collection_id, r.page))
    for cid, decision in plan.items():
        mine = {p for p in got if p[0] == cid}
        theirs = {p for p in full if p[0] == cid}
        if decision == "skip":
            assert not mine
        elif decision in ("first", "shrunk"):
            assert mine == theirs
        else:
            assert mine == {p for p in theirs if listed_on[p] & read_pages}
