"""The closed sync cycle: inventory files, queue file and plan, also after a stopped run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from warchest import jobs
from warchest.plans import audit, transfer
from warchest.schemas import  INVENTORY_COLUMNS, INVENTORY_ROWS
from warchest.sources.inventory import append_inventory, inventory_rows, read_inventory, to_inventory_text

PREFIX = jobs.DEFAULT_PRIMARY_PREFIX


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def inventory_row(collection, name, size="10", sha1=None, locations=f"{PREFIX}x", stored="2026-01-01T00:00:00Z"):
    values = {"collection_id": collection, "filename": name, "size_bytes": size, "sha1": sha1, "filetype": "warc",
              "all_locations": locations, "store_time": stored}
    return tuple(values.get(column) for column in INVENTORY_COLUMNS)


def test_cycle_equals_its_steps_and_repeats(spark, sf001, scratch):
    first = rows_of(jobs.sync_cycle(spark, sf001, scratch))
    inventory = os.path.join(scratch, "inventory")
    size = read_inventory(spark, inventory).filter("filename is not null").count()
    assert rows_of(jobs.sync_cycle(spark, sf001, scratch)) == first
    assert read_inventory(spark, inventory).filter("filename is not null").count() == size

    objects = spark.read.parquet(os.path.join(sf001, "bucket_objects.parquet"))
    merged = inventory_rows(spark, sf001).unionByName(to_inventory_text(jobs.build_inventory(spark, sf001, full=True)))
    merged = merged.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in merged.columns])
    queue = audit.requeue(audit.audit_rows(merged, objects, jobs.DEFAULT_AS_OF))
    assert rows_of(transfer.sync_plan(queue, objects, PREFIX)) == first and len(first) > 100


def test_stopped_run_is_not_read(spark, scratch):
    one = spark.createDataFrame([inventory_row("7", "a.warc")], INVENTORY_ROWS)
    append_inventory(one, scratch)
    stopped = append_inventory(one, scratch)
    os.remove(os.path.join(stopped, "_SUCCESS"))  # as if the job had ended before its last step
    assert read_inventory(spark, scratch).count() == 1
    assert read_inventory(spark, os.path.join(scratch, "nothing")).count() == 0
