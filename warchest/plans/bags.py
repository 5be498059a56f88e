"""Hand collections over as BagIt 1.0 bags (RFC 8493) that list files to fetch instead of holding them.

A bag is a folder with ``bagit.txt``, ``manifest-sha1.txt`` (checksum and path of each file) and ``fetch.txt``
(where each file is, its size and path). The receiver fills ``data/`` from the latter and checks it by the former.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warchest.functions.locations import primary_location
from warchest.operators.records import first_reason
from warchest.sources.runs import new_run

DECLARATION = "BagIt-Version: 1.0\nTag-File-Character-Encoding: UTF-8\n"
#: Tag files of a bag and the column that holds their lines.
TAG_FILES = {"manifest-sha1.txt": "manifest_line", "fetch.txt": "fetch_line"}
NAMED_AT_ONCE = 16


def _escaped(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return text


def bag_lines(files: DataFrame, primary_prefix: str) -> DataFrame:
    """Per collection and file its lines of the manifest and of the fetch list, or the reason why it has none.

    ``files`` has one row per ``page_collection_id`` and ``filename`` with ``size``, ``sha1`` and ``locations``.
    """
    name, url = F.col("filename"), primary_location("locations", primary_prefix)
    reason = first_reason([
        ("unsafe_name", name.isin("", ".", "..") | name.contains("/")),
        ("no_primary_location", url.isNull()),
        ("no_sha1", ~F.coalesce(F.col("sha1").rlike(r"^[0-9A-Fa-f]{40}\z"), F.lit(False))),
    ])
    path = F.concat(F.lit("data/"), _escaped(name, "%\r\n"))  # '%' first: the others bring new ones
    manifest = F.concat("sha1", F.lit("  "), path)
    fetch = F.concat_ws(" ", _escaped(url, " \t\r\n"), F.col("size").cast("string"), path)
    return files.withColumn("reason", reason).select(
        F.col("page_collection_id").alias("collection_id"), "filename",
        F.when(F.col("reason").isNull(), manifest).alias("manifest_line"),
        F.when(F.col("reason").isNull(), fetch).alias("fetch_line"), "reason")


def write_bags(lines: DataFrame, folder: str) -> str:
    """Write a bag per collection below a new run of ``folder`` and return the run's path.

    Each run holds all bags (``bags/<collection_id>``), the files without lines (``set_aside``) and all lines
    as a table (``lines``); it counts once its ``_SUCCESS`` is there, so a rerun repeats no line. A bag has one
    file of each kind, so one task writes it, line by line.
    """
    spark = lines.sparkSession
    run = new_run(folder)
    lines.write.parquet(os.path.join(run, "lines"))
    lines = spark.read.parquet(os.path.join(run, "lines"))
    lines.filter("reason is not null").select("collection_id", "filename", "reason").write.parquet(
        os.path.join(run, "set_aside"))
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(run).getFileSystem(spark._jsc.hadoopConfiguration())
    place = files.makeQualified(path(run)).toUri()
    if place.getScheme() == "file":
        _write_in_tasks(lines, place.getPath())
    else:
        _write_and_name(lines, run, files)
    files.create(path(os.path.join(run, "_SUCCESS")), False).close()
    return run


def _write_in_tasks(lines: DataFrame, run: str) -> None:
    """Bags in a folder that every machine has mounted: the tasks write them under their final names.

    A bag is written aside and moved to its place when it is complete, so a task that is stopped or runs twice
    leaves no part of a bag there.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aside, bags = os.path.join(run, "attempts", uuid.uuid4().hex), os.path.join(run, "bags")
        os.makedirs(aside)
        os.makedirs(bags, exist_ok=True)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for collection_id, bag_rows in groupby(rows, itemgetter(0)):
            bag, place = os.path.join(aside, str(collection_id)), os.path.join(bags, str(collection_id))
            os.makedirs(os.path.join(bag, "data"))
            with open(os.path.join(bag, "bagit.txt"), "wb") as file:
                file.write(DECLARATION.encode())
            with ExitStack() as stack:
                tag_files = [stack.enter_context(open(os.path.join(bag, name), "wb")) for name in TAG_FILES]
                for _, *tag_lines in bag_rows:
                    for file, line in zip(tag_files, tag_lines):
                        if line is not None:
                            file.write(line + b"\n")
            try:
                os.rename(bag, place)
            except OSError:
                if not os.path.isdir(place):  # else another attempt of this task was first
                    raise
        yield from ()

    lines.select("collection_id", *[F.col(column).cast("binary") for column in TAG_FILES.values()]).repartition(
        "collection_id").sortWithinPartitions("collection_id").mapInArrow(write, "bags long").write.format(
        "noop").mode("overwrite").save()


def _write_and_name(lines: DataFrame, run: str, files: JavaObject) -> None:
    """Bags in a store that only Spark can write to: it picks the names of its files, and the driver changes them."""
    path = lines.sparkSession._jvm.org.apache.hadoop.fs.Path
    tagged = lines.filter("reason is null").select("collection_id", F.explode(F.array(*[
        F.struct(F.lit(file).alias("file"), F.col(column).alias("line")) for file, column in TAG_FILES.items()])))
    tagged.select("collection_id", "col.*").repartition("collection_id", "file").write.partitionBy(
        "collection_id", "file").text(os.path.join(run, "text"))

    def write(target: str, text: str) -> None:
        out = files.create(path(target), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def name_bag(collection_id: int) -> None:
        bag = os.path.join(run, "bags", str(collection_id))
        files.mkdirs(path(os.path.join(bag, "data")))
        write(os.path.join(bag, "bagit.txt"), DECLARATION)
        for file in TAG_FILES:
            found = files.globStatus(path(os.path.join(
                run, "text", f"collection_id={collection_id}", f"file={file}", "part-*")))
            if found:
                files.rename(found[0].getPath(), path(os.path.join(bag, file)))
            else:
                write(os.path.join(bag, file), "")

    collections = lines.select("collection_id").distinct()
    # each call waits for the file system: many bags at a time
    with ThreadPoolExecutor(NAMED_AT_ONCE) as pool:
        for _ in pool.map(name_bag, [row["collection_id"] for row in collections.toLocalIterator()]):
            pass
