"""Crawls seen through their file names: ``CRAWL-TIME-SERIAL-REST``.

A crawler numbers the files it writes from 0. A number that no listed file has marks a file that was lost, or
never delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Any text, 14 to 17 digits, 5 digits, any text. The first part takes all it can.
NAME_PATTERN = r"(?s)^(.*)-[0-9]{14,17}-([0-9]{5})-.*\z"


def _crawl_files(names: DataFrame, name: Column, *keep: Column) -> DataFrame:
    """``crawl`` and ``serial`` of the rows whose name, or last path segment, has the crawler's form."""
    base = F.substring_index(F.btrim(name, F.lit(" /")), "/", -1)
    return names.select(base.alias("_base"), *keep).filter(F.col("_base").rlike(NAME_PATTERN)).select(
        F.regexp_extract("_base", NAME_PATTERN, 1).alias("crawl"),
        F.regexp_extract("_base", NAME_PATTERN, 2).cast("int").alias("serial"),
        *[c for c in names.select(*keep).columns])


def crawl_gaps(files: DataFrame, inventory: DataFrame, objects: DataFrame) -> DataFrame:
    """Serial numbers missing below each crawl's largest listed one, and where such a file still is.

    A crawl has at most 100,000 numbers, so its listed ones fit one array whatever the number of rows.
    """
    listed = _crawl_files(files.filter("valid"), F.col("filename")).groupBy("crawl").agg(
        F.collect_set("serial").alias("_found"))
    gaps = listed.select("crawl", F.explode(F.array_except(
        F.sequence(F.lit(0), F.array_max("_found")), F.col("_found"))).alias("serial"))
    place = lambda here: F.lit(here).alias("_in_inventory")
    held = _crawl_files(inventory, F.col("filename"), place(True)).unionByName(
        _crawl_files(objects, F.col("key"), place(False))).groupBy("crawl", "serial").agg(
        F.max("_in_inventory").alias("in_inventory"), F.max(~F.col("_in_inventory")).alias("in_bucket"))
    return gaps.join(held, ["crawl", "serial"], "left").select(
        "crawl", "serial", F.coalesce("in_inventory", F.lit(False)).alias("in_inventory"),
        F.coalesce("in_bucket", F.lit(False)).alias("in_bucket"))
