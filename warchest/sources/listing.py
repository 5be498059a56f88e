"""Landed listing pages: one row per page in, one row per listed file out.

A page's ``files`` array keeps listing order, so ``posexplode`` gives each file
its place (``pos``) on the page; ``(fetched_at, page, pos)`` is then the
listing order used by every first-seen rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.operators.records import first_reason
from warchest.schemas import LISTING_PAGE_JSON
from warchest.sources.tables import read_table

# Fields a file record must carry, in the order their absence is reported.
REQUIRED_FILE_FIELDS = (
    "filename",
    "filetype",
    "checksums",
    "account",
    "size",
    "collection",
    "store_time",
    "locations",
)
# Unsigned fields: a negative value is out of range.
UNSIGNED_FILE_FIELDS = ("account", "size", "collection")

FILE_COLUMNS = [
    "page_url",
    "fetched_at",
    "page",
    "pos",
    "filename",
    "filetype",
    "sha1",
    "md5",
    "account",
    "size",
    "collection",
    "crawl",
    "crawl_time",
    "crawl_start",
    "store_time",
    "locations",
    "valid",
    "reason",
]


PAGE_KEY = ["page_url", "fetched_at"]
# Keys of repeated pages are sent to every task up to this many; beyond, both sides are shuffled.
MOST_REPEATED = 100_000


def read_listing_pages(spark: SparkSession, tables_dir: str, collection: int | None = None,
                       copies: bool = False) -> DataFrame:
    """Landed pages, exact copies once (a copy repeats ``page_url`` and ``fetched_at``).

    With ``collection``, only that collection's pages. Copies are exact, so the
    filter runs before they are dropped and reaches the Parquet scan, which then
    skips row groups of other collections. With ``copies`` repeated pages stay
    in, for readers whose answer they cannot change.

    Repeats are found from the keys alone and told apart by their place in the
    landed files, so the nested file lists are not sorted or shuffled for them.
    """
    pages = read_table(spark, tables_dir, "listing_pages")
    if collection is not None:
        pages = pages.filter(F.col("collection_id") == F.lit(collection))
    if copies:
        return pages
    placed = pages.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    repeated = placed.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("_times"), F.min("_place").alias("_first")
    ).filter("_times > 1").drop("_times")
    few = repeated.limit(MOST_REPEATED + 1).count() <= MOST_REPEATED
    return (
        placed.join(F.broadcast(repeated) if few else repeated, PAGE_KEY, "left")
        .filter(F.col("_first").isNull() | (F.col("_place") == F.col("_first")))
        .select(*pages.columns)
    )


def read_listing_json(spark: SparkSession, path: str) -> DataFrame:
    """Pages saved as the listing API returned them (one JSON document per file).

    Kebab-case names become snake_case; the page URL is the file's path, the
    fetch time its modification time and the page number the ``page`` query
    parameter (1 when absent). The collection asked for is that of the files.
    """
    raw = (
        spark.read.schema(LISTING_PAGE_JSON)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
        .select("*", "_metadata.file_path", "_metadata.file_modification_time")
    )
    file_struct = F.transform(
        "files",
        lambda f: F.struct(
            f["filename"].alias("filename"),
            f["filetype"].alias("filetype"),
            f["checksums"].alias("checksums"),
            f["account"].alias("account"),
            f["size"].alias("size"),
            f["collection"].alias("collection"),
            f["crawl"].alias("crawl"),
            f["crawl-time"].alias("crawl_time"),
            f["crawl-start"].alias("crawl_start"),
            f["store-time"].alias("store_time"),
            f["locations"].alias("locations"),
        ),
    )
    page_no = F.coalesce(
        F.try_parse_url(F.col("`request-url`"), F.lit("QUERY"), F.lit("page")).try_cast("bigint"),
        F.lit(1).cast("bigint"),
    )
    return raw.select(
        F.col("file_path").alias("page_url"),
        F.get(F.col("files.collection"), 0).alias("collection_id"),
        page_no.alias("page"),
        F.col("file_modification_time").alias("fetched_at"),
        "count",
        "next",
        "previous",
        file_struct.alias("files"),
        F.col("`includes-extra`").alias("includes_extra"),
        F.col("`request-url`").alias("request_url"),
    )


def file_rows(pages: DataFrame) -> DataFrame:
    """One row per listed file with its page, place and validity.

    Text is kept as given; ``''`` stays ``''``. ``reason`` names the first
    required field that is missing or out of range.
    """
    exploded = pages.select(
        "page_url",
        "fetched_at",
        "page",
        F.col("collection_id").alias("page_collection_id"),
        F.posexplode("files").alias("pos", "f"),
    )
    flat = exploded.select(
        "page_url",
        "fetched_at",
        "page",
        "page_collection_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("f.filename").alias("filename"),
        F.col("f.filetype").alias("filetype"),
        F.col("f.checksums").alias("checksums"),
        F.col("f.checksums.sha1").alias("sha1"),
        F.col("f.checksums.md5").alias("md5"),
        F.col("f.account").alias("account"),
        F.col("f.size").alias("size"),
        F.col("f.collection").alias("collection"),
        F.col("f.crawl").alias("crawl"),
        F.col("f.crawl_time").alias("crawl_time"),
        F.col("f.crawl_start").alias("crawl_start"),
        F.col("f.store_time").alias("store_time"),
        F.col("f.locations").alias("locations"),
    )
    fields = [*REQUIRED_FILE_FIELDS, *[name for name in UNSIGNED_FILE_FIELDS if name not in REQUIRED_FILE_FIELDS]]
    missing = lambda name: F.col(name).isNull() if name in REQUIRED_FILE_FIELDS else F.lit(False)
    negative = lambda name: F.col(name) < 0 if name in UNSIGNED_FILE_FIELDS else F.lit(False)
    checks = [(name, missing(name) | negative(name)) for name in fields]
    reason = first_reason(checks)
    return flat.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("checksums")


def land_files(spark: SparkSession, tables_dir: str, collection: int | None = None,
               copies: bool = False) -> DataFrame:
    """Every listed file row of the landed pages, flagged; ``collection`` and ``copies`` as in
    ``read_listing_pages``."""
    return file_rows(read_listing_pages(spark, tables_dir, collection, copies))
