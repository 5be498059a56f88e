"""The destination bucket report: one row per object key, standing in for per-object lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warchest.operators.records import first_reason


def object_reason() -> Column:
    """First reason a bucket report row cannot answer a lookup, or null."""
    return first_reason([
        ("missing_key", F.col("key").isNull() | (F.col("key") == "")),
        ("lookup_error", F.col("lookup_error").isNotNull()),
        ("missing_length", F.col("content_length").isNull()),
        ("negative_length", F.col("content_length") < 0),
    ])


def land_bucket_report(objects: DataFrame) -> DataFrame:
    """Bucket rows with their stored sha1 and the first reason a row cannot answer a lookup.

    Rows with lookup errors stay in the output, flagged: the audit reports them
    as errored instead of guessing.
    """
    return objects.select(
        "key",
        "content_length",
        F.col("metadata")["sha1"].alias("sha1"),
        object_reason().alias("reason"),
    ).withColumn("valid", F.col("reason").isNull()).select("key", "content_length", "sha1", "valid", "reason")


def store_report(objects: DataFrame, table: str, buckets: int) -> None:
    """Keep a bucket report as ``table``, laid out by key, so that audits join it without moving it again.

    Every audit of a report matches names with its keys. Read from files, the whole report is shuffled each time;
    from this table only the inventory is. Take at least as many ``buckets`` as ``spark.sql.shuffle.partitions``, as
    Spark otherwise prefers to spread both sides anew. An existing table is left as it is and fails the call.
    """
    objects.repartition(buckets, "key").write.bucketBy(buckets, "key").sortBy("key").saveAsTable(table)
