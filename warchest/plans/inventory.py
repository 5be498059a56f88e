"""Keep the inventory of archive files up to date from landed listing pages.

The incremental run decides per collection whether to read it at all (resync
plan), walks its pages counting new and already-known files (page progress),
stops reading once the expected number of new files is found (early stop),
keeps each file's first listing and appends rows the earlier inventory lacks.

Inputs are DataFrames: ``files`` are landed file rows (see
``warchest.sources.listing.file_rows``), ``pages`` landed page rows,
``inventory`` the earlier inventory as text and ``collections`` collection
records. Per-collection tables (one row per collection or page) are small next
to the file rows; the file rows are only ever shuffled on (collection, filename),
(collection, page) or (page_url, fetched_at) keys, which a hot collection cannot
skew: decisions and names reach them on page rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warchest.functions.locations import join_locations, primary_location
from warchest.functions.text import exact_sum, is_blank, parse_id
from warchest.operators.numbering import number_rows
from warchest.operators.running import running_sums
from warchest.sources.inventory import cached_pairs

WARC = "warc"
# Listing order of file rows: fetch time, page number, place on the page (page_url breaks ties).
LISTING_ORDER = ("fetched_at", "page", "pos", "page_url")


def _cid(df: DataFrame) -> Column:
    return F.col("page_collection_id").alias("collection_id")


def first_seen(files: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """First listing of each (page collection, filename), with how often it was listed.

    A grouped ``min_by`` over the listing order: combined map-side, so a file
    listed many times costs one row per task before the shuffle.
    """
    payload = payload or ["filetype", "size", "sha1", "store_time", "page_url", "pos", "account"]
    order = F.struct(*LISTING_ORDER)
    grouped = files.groupBy(_cid(files), "filename").agg(
        F.min_by(F.struct(*payload), order).alias("_first"),
        F.count(F.lit(1)).alias("seen_times"),
    )
    return grouped.select("collection_id", "filename", *[F.col("_first")[c].alias(c) for c in payload], "seen_times")


def first_seen_files(files: DataFrame) -> DataFrame:
    return first_seen(files.filter("valid")).select(
        "collection_id", "filename", "filetype", "size", "sha1", "store_time", "page_url", "pos", "seen_times"
    )


def cached_counts(inventory: DataFrame) -> DataFrame:
    """Distinct cached filenames per numeric collection id."""
    return cached_pairs(inventory).groupBy("collection_id").agg(F.count(F.lit(1)).alias("files"))


def first_page_totals(pages: DataFrame) -> DataFrame:
    """Server-reported count of each collection: its smallest page number, latest fetch."""
    best = F.max(F.struct((-F.col("page")).alias("neg_page"), F.col("fetched_at"), F.col("count")))
    return pages.groupBy("collection_id").agg(best["count"].alias("total"))


def resync_plan(pages: DataFrame, collections: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per listed collection: reported total, cached count, decision and expected new files.

    skip when the counts are equal and non-zero (equal adds and deletes are not
    seen, by design), shrunk when the cache holds more, first when it holds
    nothing, else delta. Here a cached id counts for a collection only if its
    text is the id in plain decimal, without '+' or leading zeros.
    """
    ids = collections.select(F.col("id").alias("collection_id")).distinct()
    totals = first_page_totals(pages).join(ids, "collection_id", "left_semi")
    cached = (
        inventory.filter(~is_blank("filename"))
        .select("collection_id", "filename").distinct()
        .groupBy(F.col("collection_id").alias("cid_text"))
        .agg(F.count(F.lit(1)).alias("cached"))
    )
    plan = totals.join(cached, F.col("collection_id").cast("string") == F.col("cid_text"), "left").select(
        "collection_id", "total", F.coalesce("cached", F.lit(0)).cast("bigint").alias("cached")
    )
    decision = (
        F.when((F.col("total") > 0) & (F.col("cached") == F.col("total")), "skip")
        .when(F.col("cached") > F.col("total"), "shrunk")
        .when(F.col("cached") == 0, "first")
        .otherwise("delta")
    )
    return plan.withColumn("decision", decision).withColumn(
        "expected_new", F.greatest(F.col("total") - F.col("cached"), F.lit(0)).cast("bigint")
    )


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """One fetch per (collection, page number): the latest (page_url breaks ties)."""
    latest = F.max(F.struct("fetched_at", "page_url", "count"))
    return pages.groupBy("collection_id", "page").agg(latest.alias("_l")).select(
        "collection_id",
        "page",
        F.col("_l.fetched_at").alias("fetched_at"),
        F.col("_l.page_url").alias("page_url"),
        F.col("_l.count").alias("count"),
    )


def drop_known(rows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows whose (collection_id, filename) the earlier inventory does not hold."""
    return rows.join(cached_pairs(inventory), ["collection_id", "filename"], "left_anti")


def page_progress(pages: DataFrame, files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per page (latest fetch of each page number): new and cached warc files, running total, percent.

    A file is new on the page where it is first met (page, then place) unless the
    earlier inventory holds it; every other warc row is cached. New files are
    counted per pair, so file rows are never joined back to their pair.
    """
    chosen = latest_page_fetches(pages)
    rows = files.filter("valid").filter(F.col("filetype") == WARC).join(
        chosen.select("page_url", "fetched_at"), ["page_url", "fetched_at"], "left_semi"
    ).select(_cid(files), "page", "pos", "filename")
    per_page = rows.groupBy("collection_id", "page").agg(F.count(F.lit(1)).alias("_rows"))
    firsts = rows.groupBy("collection_id", "filename").agg(F.min(F.struct("page", "pos"))["page"].alias("page"))
    new_per_page = drop_known(firsts, inventory).groupBy("collection_id", "page").agg(
        F.count(F.lit(1)).alias("new_files")
    )
    out = (
        chosen.join(per_page, ["collection_id", "page"], "left")
        .join(new_per_page, ["collection_id", "page"], "left")
        .select(
            "collection_id",
            "page",
            F.coalesce("new_files", F.lit(0)).cast("bigint").alias("new_files"),
            (F.coalesce("_rows", F.lit(0)) - F.coalesce("new_files", F.lit(0))).cast("bigint").alias("cached_files"),
        )
    )
    out = running_sums(out, ["collection_id"], "page", {"processed": F.col("new_files") + F.col("cached_files")})
    totals = chosen.groupBy("collection_id").agg(F.min_by("count", "page").alias("total"))
    out = out.join(totals, "collection_id")
    pct = F.when(F.col("total") == 0, F.lit(100.0)).otherwise(
        F.col("processed").cast("double") / F.col("total").cast("double") * 100.0
    )
    return out.withColumn("percent", pct).select(
        "collection_id", "page", "new_files", "cached_files", "processed", "total", "percent"
    )


def early_stop_pages(plan: DataFrame, progress: DataFrame) -> DataFrame:
    """Pages an incremental run reads: all while fewer new files than expected were found before it.

    The cut is whole pages: the page that reaches the expected count is read.
    Collections decided 'skip' are left out.
    """
    joined = progress.select("collection_id", "page", "new_files", "cached_files").join(
        plan.filter(F.col("decision") != "skip").select("collection_id", "expected_new", "decision"), "collection_id"
    )
    joined = running_sums(joined, ["collection_id"], "page", {"_new_through": F.col("new_files")})
    return joined.select(
        "collection_id",
        "page",
        (F.col("_new_through") - F.col("new_files")).alias("new_before"),
        "expected_new",
        "decision",
        "cached_files",
    ).withColumn("read", (F.col("expected_new") == 0) | (F.col("new_before") < F.col("expected_new")))


def pages_to_read(pages: DataFrame, collections: DataFrame, inventory: DataFrame, files: DataFrame,
                  full: bool = False, plan: DataFrame | None = None, stops: DataFrame | None = None) -> DataFrame:
    """(collection_id, page, collection_name) of every page number a run reads.

    A full run reads every page of a known collection. An incremental run reads
    nothing of 'skip' collections, every page of 'first' and 'shrunk' ones and
    the early-stop pages of 'delta' ones. Carrying the decision and the name on
    page rows lets file rows join on (collection, page) only.
    """
    current = (
        collections.groupBy("id")
        .agg(F.max_by("name", "fetched_at").alias("collection_name"))
        .withColumnRenamed("id", "collection_id")
    )
    if full:
        read = latest_page_fetches(pages).select("collection_id", "page")
    else:
        plan = plan if plan is not None else resync_plan(pages, collections, inventory)
        if stops is None:
            stops = early_stop_pages(plan, page_progress(pages, files, inventory))
        decision = F.col("decision")
        read = stops.filter(
            decision.isin("first", "shrunk") | ((decision == "delta") & F.col("read"))
        ).select("collection_id", "page")
    return read.join(current, "collection_id")


def build_inventory(files: DataFrame, pages: DataFrame, collections: DataFrame, inventory: DataFrame,
                    primary_prefix: str, full: bool = False, plan: DataFrame | None = None,
                    stops: DataFrame | None = None) -> DataFrame:
    """New inventory rows in the 14-column layout.

    Valid warc files on the pages the run reads (see ``pages_to_read``). First
    listing per (collection, filename) wins; pairs the earlier inventory holds
    are dropped, so appending the output and running again adds nothing.
    """
    read = pages_to_read(pages, collections, inventory, files, full, plan, stops)
    rows = (
        files.filter("valid").filter(F.col("filetype") == WARC)
        .withColumnRenamed("page_collection_id", "collection_id")
        .join(read, ["collection_id", "page"])
    )
    payload = ["collection_name", "account", "filetype", "size", "crawl", "crawl_time", "crawl_start", "store_time",
               "sha1", "md5", "locations"]
    firsts = rows.groupBy("collection_id", "filename").agg(
        F.min_by(F.struct(*payload), F.struct(*LISTING_ORDER)).alias("_f")
    ).select("collection_id", "filename", *[F.col("_f")[c].alias(c) for c in payload])
    fresh = drop_known(firsts, inventory)
    return fresh.select(
        F.col("collection_id").cast("bigint").alias("collection_id"),
        "collection_name",
        F.col("account").alias("account_id"),
        "filename",
        "filetype",
        F.col("size").alias("size_bytes"),
        F.col("crawl").alias("crawl_id"),
        "crawl_time",
        "crawl_start",
        "store_time",
        "sha1",
        "md5",
        primary_location("locations", primary_prefix).alias("primary_location"),
        join_locations("locations").alias("all_locations"),
    )


def merge_summary(pages: DataFrame, files: DataFrame, collections: DataFrame, inventory: DataFrame,
                  primary_prefix: str, plan: DataFrame | None = None, stops: DataFrame | None = None) -> DataFrame:
    """One row: collections read and skipped, rows written and cached hits of an incremental run.

    Partial one-row aggregates are stacked and summed, so no cross join is needed.
    ``plan`` and ``stops`` may be passed in when the caller already has them.
    """
    plan = plan if plan is not None else resync_plan(pages, collections, inventory)
    if stops is None:
        stops = early_stop_pages(plan, page_progress(pages, files, inventory))
    written = build_inventory(files, pages, collections, inventory, primary_prefix, full=False,
                              plan=plan, stops=stops)
    zero = F.lit(0).cast("bigint")
    read_pages = stops.filter(F.col("decision").isin("first", "shrunk") | F.col("read"))
    parts = [
        plan.select(
            F.when(F.col("decision") != "skip", 1).otherwise(0).cast("bigint").alias("collections_read"),
            F.when(F.col("decision") == "skip", 1).otherwise(0).cast("bigint").alias("collections_skipped"),
            zero.alias("rows_written"),
            F.when(F.col("decision") == "skip", F.col("cached")).otherwise(0).cast("bigint").alias("cached_hits"),
        ),
        written.select(zero.alias("collections_read"), zero.alias("collections_skipped"),
                       F.lit(1).cast("bigint").alias("rows_written"), zero.alias("cached_hits")),
        read_pages.select(zero.alias("collections_read"), zero.alias("collections_skipped"),
                          zero.alias("rows_written"), F.col("cached_files").alias("cached_hits")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c)
          for c in ("collections_read", "collections_skipped", "rows_written", "cached_hits")]
    )


def inventory_drift(files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pairs only the listing has ('added') or only the earlier inventory has ('removed').

    Both sides are stacked and grouped once instead of two anti-joins.
    """
    listed = files.filter("valid").filter(F.col("filetype") == WARC).select(
        _cid(files), "filename", F.lit(True).alias("_l"), F.lit(False).alias("_c")
    )
    cached = cached_pairs(inventory).select(
        "collection_id", "filename", F.lit(False).alias("_l"), F.lit(True).alias("_c"))
    sides = listed.unionByName(cached).groupBy("collection_id", "filename").agg(
        F.max("_l").alias("_l"), F.max("_c").alias("_c")
    )
    return sides.filter(F.col("_l") != F.col("_c")).select(
        "collection_id", "filename", F.when(F.col("_l"), "added").otherwise("removed").alias("change")
    )


def count_drift(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Collections whose reported count differs from the distinct filenames listed."""
    listed = (
        files.filter("valid").select(_cid(files), "filename").distinct()
        .groupBy("collection_id").agg(F.count(F.lit(1)).alias("listed"))
    )
    both = first_page_totals(pages).withColumnRenamed("total", "reported").join(listed, "collection_id", "left")
    both = both.withColumn("listed", F.coalesce("listed", F.lit(0)).cast("bigint"))
    return both.filter(F.col("reported") != F.col("listed")).select(
        "collection_id", "reported", "listed", (F.col("reported") - F.col("listed")).alias("diff")
    )


def duplicate_listings(files: DataFrame) -> DataFrame:
    """Filenames listed more than once, with where and whether size or sha1 disagree."""
    grouped = files.filter("valid").groupBy("filename").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("page_collection_id")).alias("collections"),
        (F.min("size") != F.max("size")).alias("sizes_differ"),
        F.coalesce(F.min("sha1") != F.max("sha1"), F.lit(False)).alias("sha1s_differ"),
    )
    return grouped.filter(F.col("listings") > 1)


def checksum_conflicts(firsts: DataFrame, parsed_inventory: DataFrame) -> DataFrame:
    """Pairs whose inventory row disagrees with the current listing on size or sha1.

    ``firsts`` is first-seen warc files; ``parsed_inventory`` is the parsed
    inventory. The inventory values shown are those of the first disagreeing
    row by size, then sha1.
    """
    listed = firsts.filter(F.col("filetype") == WARC).select(
        "collection_id", "filename", F.col("size").alias("listed_size"), F.col("sha1").alias("listed_sha1")
    )
    inv = parsed_inventory.filter("ok").select(
        parse_id("collection_id").alias("collection_id"),
        "filename",
        F.col("size").alias("inventory_size"),
        F.col("sha1").alias("inventory_sha1"),
    )
    pairs = listed.join(inv, ["collection_id", "filename"])
    size_differs = F.col("listed_size").cast("decimal(20,0)") != F.col("inventory_size")
    sha1_differs = F.coalesce(F.col("listed_sha1") != F.col("inventory_sha1"), F.lit(False))
    conflicts = pairs.withColumn("size_differs", size_differs).withColumn("sha1_differs", sha1_differs).filter(
        F.col("size_differs") | F.col("sha1_differs")
    )
    payload = ["listed_size", "inventory_size", "listed_sha1", "inventory_sha1", "size_differs", "sha1_differs"]
    picked = conflicts.groupBy("collection_id", "filename").agg(
        F.min_by(F.struct(*payload), F.struct("inventory_size", "inventory_sha1")).alias("_c")
    )
    return picked.select("collection_id", "filename", *[F.col("_c")[c].alias(c) for c in payload])


def account_bytes(firsts: DataFrame, accounts: DataFrame, collections: DataFrame) -> DataFrame:
    """Per current account: distinct listed warc files and bytes next to what its collections report."""
    listed = firsts.filter(F.col("filetype") == WARC).groupBy(F.col("account").alias("account_id")).agg(
        F.count(F.lit(1)).alias("listed_files"), exact_sum("size").alias("listed_bytes")
    )
    reported = (
        collections.filter(F.col("total_warc_bytes") >= 0)
        .groupBy(F.col("account").alias("account_id"))
        .agg(exact_sum("total_warc_bytes").alias("reported_bytes"))
    )
    ids = accounts.select(F.col("id").alias("account_id"))
    zero = F.lit(0).cast("decimal(38,0)")
    return ids.join(listed, "account_id", "left").join(reported, "account_id", "left").select(
        "account_id",
        F.coalesce("listed_files", F.lit(0)).cast("bigint").alias("listed_files"),
        F.coalesce("listed_bytes", zero).cast("decimal(38,0)").alias("listed_bytes"),
        F.coalesce("reported_bytes", zero).cast("decimal(38,0)").alias("reported_bytes"),
    )


def approx_files_per_collection(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct filenames per collection (1% standard error)."""
    return files.filter("valid").groupBy(_cid(files)).agg(
        F.approx_count_distinct("filename", rsd).cast("bigint").alias("approx_files")
    )


def size_quantiles(firsts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of size per file type (rank error about 1/accuracy)."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return firsts.groupBy("filetype").agg(F.count(F.lit(1)).alias("files"), q.alias("_q")).select(
        "filetype",
        "files",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def paged_listing(firsts: DataFrame, page_size: int = 50,
                  order: tuple[str, ...] = ("collection_id", "filename")) -> DataFrame:
    """Rows numbered in ``order``, cut into pages of ``page_size`` with count, next and previous.

    ``order`` may name any columns of ``firsts``; the collection and file name settle ties.
    """
    keys = ["collection_id", "filename"]
    numbered = number_rows(firsts.select(*dict.fromkeys([*keys, *order])), list(dict.fromkeys([*order, *keys])),
                           total_name="count")
    page = F.call_function("div", F.col("row_number") + (page_size - 1), F.lit(page_size).cast("bigint"))
    last_page = F.call_function("div", F.col("count") + (page_size - 1), F.lit(page_size).cast("bigint"))
    out = numbered.withColumn("page", page)
    return out.select(
        "collection_id",
        "filename",
        "row_number",
        "page",
        "count",
        F.when(F.col("page") < last_page, F.col("page") + 1).alias("next_page"),
        F.when(F.col("page") > 1, F.col("page") - 1).alias("previous_page"),
    )
