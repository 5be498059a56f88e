"""Listing-API views over accounts, collections and listed files.

What the listing API answers one request at a time (filters, point lookups,
pages, the public projection) expressed as DataFrame operations over the
landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warchest.functions.text import exact_sum, parse_rfc3339
from warchest.operators.numbering import number_rows


def webdata(files: DataFrame, filename: str | None = None, filetype: str | None = None,
            collection: int | None = None, crawl: int | None = None,
            crawl_time_after=None, crawl_time_before=None,
            crawl_start_after=None, crawl_start_before=None) -> DataFrame:
    """Listed files meeting every given condition; an absent argument sets none.

    Strings compare exactly. Time bounds compare instants parsed from the RFC
    3339 text: ``after`` keeps ``>=``, ``before`` keeps ``<``; a null or
    unparsable time fails any bound on it. Conditions on stored columns reach
    the scan as pushed filters where the source allows.
    """
    conds = []
    if filename is not None:
        conds.append(F.col("filename") == F.lit(filename))
    if filetype is not None:
        conds.append(F.col("filetype") == F.lit(filetype))
    if collection is not None:
        conds.append(F.col("collection") == F.lit(collection))
    if crawl is not None:
        conds.append(F.col("crawl") == F.lit(crawl))
    for column, after, before in (("crawl_time", crawl_time_after, crawl_time_before),
                                  ("crawl_start", crawl_start_after, crawl_start_before)):
        at = parse_rfc3339(column)
        if after is not None:
            conds.append(F.coalesce(at >= F.lit(after).cast("timestamp"), F.lit(False)))
        if before is not None:
            conds.append(F.coalesce(at < F.lit(before).cast("timestamp"), F.lit(False)))
    for cond in conds:
        files = files.filter(cond)
    return files


def collections_of(collections: DataFrame, account: int | None = None) -> DataFrame:
    """Collections of one account, or all when no account is given; no other filter."""
    if account is None:
        return collections
    return collections.filter(F.col("account") == F.lit(account))


def _guard_nonempty(rows: DataFrame, message: str) -> DataFrame:
    """``rows`` unchanged, but evaluating it raises ``message`` when it is empty.

    The check is part of the plan (a one-row count), so the DataFrame stays lazy.
    """
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    never = n.filter(F.when(F.col("_n") == 0, F.raise_error(F.lit(message))).otherwise(F.lit(False)))
    filler = never.select(*[F.lit(None).cast(t).alias(c) for c, t in rows.dtypes])
    return rows.unionByName(filler)


def by_id(records: DataFrame, record_id: int, required: bool = False) -> DataFrame:
    """The record with ``record_id``: one row or none; with ``required`` an absent id raises."""
    found = records.filter(F.col("id") == F.lit(record_id))
    if required:
        return _guard_nonempty(found, f"no record with id {record_id}")
    return found


def first_record(records: DataFrame) -> DataFrame:
    """The first record of a listing (smallest id); an empty listing raises.

    A grouped ``min_by`` gives exactly one row without sorting the table.
    """
    first = records.agg(F.min_by(F.struct(*records.columns), F.col("id")).alias("_r"))
    checked = first.select(
        F.when(F.col("_r").isNull(), F.raise_error(F.lit("the account listing is empty")))
        .otherwise(F.col("_r"))
        .alias("_r")
    )
    return checked.select(*[F.col("_r")[c].alias(c) for c in records.columns])


def page_opts(records: DataFrame, limit: int | None = None, offset: int | None = None) -> DataFrame:
    """Records by id ascending, ``offset`` skipped, at most ``limit`` returned.

    Rows are numbered over range partitions, so a page far into a large table is found
    without sorting it in one task.
    """
    numbered = number_rows(records, ["id"], name="_rn")
    keep = F.col("_rn") > (offset or 0)
    if limit is not None:
        keep = keep & (F.col("_rn") <= (offset or 0) + limit)
    return numbered.filter(keep).drop("_rn").orderBy("id")


def first_n(records: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` records with the smallest id (a top-k, no full sort)."""
    return records.orderBy("id").limit(n)


def metadata_entries(collections: DataFrame) -> DataFrame:
    """One row per value of each metadata entry: collection id, key, value id, value."""
    entries = collections.select(F.col("id").alias("collection_id"), F.explode("metadata").alias("key", "values"))
    values = entries.select("collection_id", "key", F.explode("values").alias("v"))
    return values.select("collection_id", "key", F.col("v.id").alias("value_id"), F.col("v.value").alias("value"))


def total_bytes(collections: DataFrame) -> DataFrame:
    """Exact sum of stored WARC bytes over collection records; null or negative ones are counted apart."""
    usable = F.col("total_warc_bytes") >= 0
    return collections.agg(
        exact_sum(F.when(usable, F.col("total_warc_bytes")), 20).cast("decimal(20,0)").alias("total_bytes"),
        F.count_if(F.coalesce(usable, F.lit(False))).cast("bigint").alias("collections"),
        F.count_if(~F.coalesce(usable, F.lit(False))).cast("bigint").alias("excluded"),
    ).select(F.coalesce("total_bytes", F.lit(0).cast("decimal(20,0)")).alias("total_bytes"), "collections", "excluded")
