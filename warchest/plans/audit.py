"""Reconcile the inventory with what the destination bucket holds.

Every inventory row is parsed strictly, looked up in the bucket report by its
destination key (an equi-join on a plain key column, so Spark can pick a
sort-merge or hash join and split skewed partitions), and classified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from warchest.functions.names import bucket_location, destination_key
from warchest.functions.text import exact_sum, is_blank, parse_rfc3339, parse_u64
from warchest.schemas import INVENTORY_COLUMNS
from warchest.sources.bucket import object_reason
from warchest.sources.inventory import append_inventory

DEFAULT_KEY_PREFIX = "warcs/"
DEFAULT_RETENTION_YEARS = 5

# Audit outcomes, in the order the summary reports them.
OUTCOMES = ("matched_sha1", "matched_size", "unmatched", "not_found", "expired", "errored", "skipped")
# Outcomes that put a row on the re-transfer queue.
QUEUED_OUTCOMES = ("not_found", "unmatched")


def parse_rows(inventory: DataFrame) -> DataFrame:
    """Add ``size`` (DECIMAL(20,0)), ``store_time_at`` (UTC instant), ``ok`` and ``reason``.

    Checks run in order and the first failure names the reason: a blank
    filename or size (missing_field), a size that is not an optional '+' and
    digits within the unsigned 64-bit range (bad_size), a store time that is not
    RFC 3339 (bad_store_time). Other columns are not looked at.
    """
    parsed = inventory.withColumns({"size": parse_u64("size_bytes"), "store_time_at": parse_rfc3339("store_time")})
    reason = (
        F.when(is_blank("filename") | is_blank("size_bytes"), "missing_field")
        .when(F.col("size").isNull(), "bad_size")
        .when(F.col("store_time_at").isNull(), "bad_store_time")
    )
    ok = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).withColumns({
        "ok": ok, "size": F.when(ok, F.col("size")), "store_time_at": F.when(ok, F.col("store_time_at"))})


def parse_inventory(inventory: DataFrame) -> DataFrame:
    """Parsed view of each inventory row: key text, typed size and store time, reason."""
    return parse_rows(inventory).select(
        "collection_id",
        "filename",
        "size",
        F.col("store_time_at").alias("store_time"),
        "ok",
        "reason",
    )


def retention_cutoff(as_of: dt.datetime | str | Column, years: int) -> Column:
    """``as_of`` minus whole calendar years (29 Feb falls back to 28 Feb, time kept)."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return as_of_col - F.make_ym_interval(F.lit(years), F.lit(0))


def bucket_lookup(objects: DataFrame, key_prefix: str | None) -> DataFrame:
    """The bucket report columns the audit needs; keys outside the prefix are pruned at the scan."""
    if key_prefix:
        objects = objects.filter(F.col("key").startswith(key_prefix))
    return objects.select(
        F.col("key").alias("_obj_key"),
        F.col("content_length").alias("_obj_length"),
        F.col("metadata")["sha1"].alias("_obj_sha1"),
        F.col("lookup_error").alias("_obj_error"),
        F.col("storage_class").alias("_obj_class"),
    )


def audit_rows(inventory: DataFrame, objects: DataFrame, as_of, years: int = DEFAULT_RETENTION_YEARS,
               key_prefix: str | None = DEFAULT_KEY_PREFIX) -> DataFrame:
    """Every inventory row (repeats kept) with its destination key and audit outcome.

    The original 14 columns are kept so the re-transfer queue can be written in
    the inventory layout. First applying rule wins: parse failure (skipped),
    object absent (skipped when expired, else not_found), lookup error
    (errored), expired, stored sha1 equal to the row's (blank when null,
    case-sensitive: matched_sha1), stored sha1 different (unmatched), length
    (null or negative as 0) equal to size (matched_size), else unmatched.
    """
    parsed = parse_rows(inventory).withColumn("dest_key", destination_key("filename", key_prefix))
    # rows that fail to parse look up a key that no object has, one each, so that they spread over all tasks
    nowhere = F.concat(F.lit("\x00"), F.monotonically_increasing_id().cast("string"))
    rows = parsed.withColumn("_lookup", F.when(F.col("ok"), F.col("dest_key")).otherwise(nowhere)).join(
        bucket_lookup(objects, key_prefix), F.col("_lookup") == F.col("_obj_key"), "left")

    expired = F.col("store_time_at") < retention_cutoff(as_of, years)
    present = F.col("_obj_key").isNotNull()
    stored_sha1 = F.col("_obj_sha1")
    length = F.when(F.col("_obj_length") >= 0, F.col("_obj_length")).otherwise(F.lit(0)).cast("decimal(20,0)")
    told = lambda outcome, reason=None: F.struct(F.lit(outcome).alias("outcome"),
                                                 F.lit(reason).cast("string").alias("reason"))
    judged = (
        F.when(~F.col("ok"), F.struct(F.lit("skipped").alias("outcome"), F.col("reason")))
        .when(~present & expired, told("skipped", "not_found_expired"))
        .when(~present, told("not_found"))
        .when(F.col("_obj_error").isNotNull(), told("errored"))
        .when(expired, told("expired"))
        .when(stored_sha1 == F.coalesce(F.col("sha1"), F.lit("")), told("matched_sha1"))
        .when(stored_sha1.isNotNull(), told("unmatched", "sha1_differs"))
        .when(length == F.col("size"), told("matched_size"))
        .otherwise(told("unmatched", "size_differs"))
    )
    return rows.withColumn("_judged", judged).select(
        *INVENTORY_COLUMNS,
        "dest_key",
        "size",
        "store_time_at",
        "_judged.outcome",
        "_judged.reason",
        F.col("_obj_class").alias("storage_class"),
        F.col("_judged.outcome").isin(*QUEUED_OUTCOMES).alias("queued"),
    )


def audit_inventory(audited: DataFrame) -> DataFrame:
    """The audit report: key, typed size and time, outcome, reason, queued."""
    return audited.select(
        "collection_id",
        "filename",
        "dest_key",
        "size",
        F.col("store_time_at").alias("store_time"),
        "outcome",
        "reason",
        "queued",
    )


def outcome_counts(audited: DataFrame, *group: str) -> DataFrame:
    """Rows per outcome (one column each) and in all, optionally per group."""
    counts = [F.count_if(F.col("outcome") == o).cast("bigint").alias(o) for o in OUTCOMES]
    if group:
        return audited.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), *counts)
    return audited.agg(*counts, F.count(F.lit(1)).alias("total"))


def audit_summary(audited: DataFrame) -> DataFrame:
    """One row: rows per outcome and the total; the outcome counts sum to the total."""
    return outcome_counts(audited)


def requeue(audited: DataFrame) -> DataFrame:
    """Rows the destination lacks or holds wrongly, in the inventory layout, text as read."""
    return audited.filter("queued").select(*INVENTORY_COLUMNS)


def expiry_tag_list(audited: DataFrame) -> DataFrame:
    """Existing objects past the retention window: one row per key to tag."""
    return (
        audited.filter(F.col("outcome") == "expired")
        .groupBy("dest_key")
        .agg(F.min("store_time_at").alias("store_time"), F.max("storage_class").alias("storage_class"))
    )


def write_queue(audited: DataFrame, folder: str) -> tuple[str, dict[str, int]]:
    """Write the re-transfer queue as inventory CSV; returns its path and the outcome counts of the audit.

    Both come from one pass over the audited rows.
    """
    seen = Observation("audit")
    counts = [F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES]
    path = append_inventory(requeue(audited.observe(seen, *counts)), folder)
    return path, seen.get


def destination_keys(inventory: DataFrame, key_prefix: str | None, bucket: str) -> DataFrame:
    """Key and location text of every inventory row with a filename (repeats kept)."""
    rows = inventory.filter(~is_blank("filename"))
    key = destination_key("filename", key_prefix)
    return rows.select("filename", key.alias("dest_key"), bucket_location(bucket, key).alias("location"))


def orphan_objects(objects: DataFrame, files: DataFrame, inventory: DataFrame,
                   key_prefix: str | None = DEFAULT_KEY_PREFIX) -> DataFrame:
    """Objects whose key is that of no valid listed file and no inventory row: storage to review.

    Names are reduced to distinct keys first, so the join moves each key once.
    """
    names = files.filter("valid").select("filename").unionByName(
        inventory.filter(~is_blank("filename")).select("filename"))
    known = names.select(F.concat(F.lit(key_prefix or ""), "filename").alias("key")).distinct()
    return objects.join(known, "key", "left_anti").select("key", "content_length", "storage_class", "last_modified")


def per_collection_outcomes(audited: DataFrame) -> DataFrame:
    """Rows and rows per outcome for each collection id as written."""
    return outcome_counts(audited, "collection_id").select(
        "collection_id", "rows", *OUTCOMES
    )


def bucket_growth(objects: DataFrame) -> DataFrame:
    """Objects and bytes written to the destination per day of ``last_modified`` and storage class.

    Only rows that can answer a lookup count (see ``land_bucket_report``); a
    missing day or class is its own group, never dropped. ``stored_bytes`` is
    the running total of the class up to and including the day (missing days
    first), the figure capacity planning reads. The daily sums are partial
    aggregates per task, so a busy day or class never gathers in one place; the
    running total then reads only the daily rows, which grow with the calendar,
    not with the objects.
    """
    daily = objects.filter(object_reason().isNull()).groupBy(
        F.to_date("last_modified").alias("day"), "storage_class"
    ).agg(F.count(F.lit(1)).alias("objects"), exact_sum("content_length").alias("bytes"))
    to_date = Window.partitionBy("storage_class").orderBy(F.col("day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select("day", "storage_class", "objects", "bytes",
                        exact_sum("bytes").over(to_date).alias("stored_bytes"))
