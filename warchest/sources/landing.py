"""Land every source: valid records in typed tables, invalid ones in a quarantine with their reason.

Tables grow by whole runs (see ``warchest.sources.runs``). A run adds only records that are not there
yet, told by the columns that identify a record. Rows of the inventory and of the bucket report have no
such columns, since repeats count and a later report names the same keys; they are told by the file that
they were read from, so each input file is landed once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.plans.audit import parse_rows
from warchest.plans.outcomes import land_transfer_events
from warchest.sources import records
from warchest.sources.bucket import object_reason
from warchest.sources.listing import land_files
from warchest.sources.responses import ENDPOINTS, known_endpoint, read_records
from warchest.sources.runs import finished_runs, new_run
from warchest.sources.tables import read_table

INPUT_FILE = "input_file"


@dataclass(frozen=True)
class Source:
    """A landed source: its table's name, its records with ``reason`` (null if valid), what identifies one."""

    name: str
    records: Callable[[SparkSession, str], DataFrame]
    identity: Sequence[str] = (INPUT_FILE,)


def _with_input_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    file = F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return read_table(spark, tables_dir, name).withColumn(INPUT_FILE, file)


def _first_of_reasons(landed: DataFrame) -> DataFrame:
    return landed.withColumn("reason", F.get("reasons", 0)).drop("reasons", "valid")


def _responses(endpoint: str) -> Source:
    def read(spark: SparkSession, tables_dir: str) -> DataFrame:
        found = read_records(read_table(spark, tables_dir, "api_responses"), endpoint)
        return found.withColumn("pos", F.coalesce("pos", F.lit(-1)))  # a response without records is one record

    return Source(f"api_{endpoint}s", read, ("response_id", "pos"))


SOURCES = (
    Source("accounts", lambda spark, folder: _first_of_reasons(records.land_accounts(spark, folder)),
           ("id", "fetched_at")),
    Source("collections", lambda spark, folder: _first_of_reasons(records.land_collections(spark, folder)),
           ("id", "fetched_at")),
    Source("listing_pages", lambda spark, folder: land_files(spark, folder).drop("valid"),
           ("page_url", "fetched_at", "pos")),
    Source("inventory_rows", lambda spark, folder: parse_rows(
        _with_input_file(spark, folder, "inventory_rows")).drop("ok")),
    Source("bucket_objects", lambda spark, folder: _with_input_file(
        spark, folder, "bucket_objects").withColumn("reason", object_reason())),
    Source("transfer_events", lambda spark, folder: land_transfer_events(
        read_table(spark, folder, "transfer_events")).drop("valid"), ("seq",)),
)
#: Stored API responses: records of both endpoints, and responses that no endpoint reads.
RESPONSE_SOURCES = (
    *[_responses(endpoint) for endpoint in ENDPOINTS],
    Source("api_other", lambda spark, folder: read_table(spark, folder, "api_responses").filter(
        ~known_endpoint()).withColumn("reason", F.lit("bad_endpoint")), ("response_id",)),
)


def table_folder(out: str, source: Source, valid: bool) -> str:
    return os.path.join(out, "tables" if valid else "quarantine", source.name)


def read_landed(spark: SparkSession, out: str, source: Source, valid: bool = True) -> DataFrame | None:
    """The records of ``source`` landed so far below ``out``, or those set aside; None before the first run."""
    runs = finished_runs(spark, table_folder(out, source, valid))
    return spark.read.parquet(*runs) if runs else None


def land_source(spark: SparkSession, tables_dir: str, out: str, source: Source, strict: bool = False) -> None:
    """Add the records of ``source`` that ``out`` lacks to its table, invalid ones to its quarantine.

    With ``strict`` an invalid record stops the run before anything of its source is written.
    """
    found = source.records(spark, tables_dir)
    if strict:
        for row in found.filter("reason is not null").limit(1).collect():
            raise ValueError(f"invalid record in {source.name}: {row['reason']} in {row.asDict()}")
    for valid in (False, True):
        part = found.filter("reason is null").drop("reason") if valid else found.filter("reason is not null")
        known = read_landed(spark, out, source, valid)
        if known is not None:
            part = part.join(known.select(*source.identity).distinct(), list(source.identity), "left_anti")
        if not valid:
            part = part.withColumn("source", F.lit(source.name))
        part.write.parquet(new_run(table_folder(out, source, valid)))


def land_all(spark: SparkSession, tables_dir: str, out: str, strict: bool = False,
             sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Land every source below ``out`` and count what is there: source, reason (null for valid), records."""
    report = spark.createDataFrame([], "source string, reason string, records long")
    for source in sources:
        land_source(spark, tables_dir, out, source, strict)
        for valid in (True, False):
            reason = F.lit(None).cast("string") if valid else F.col("reason")
            report = report.unionByName(
                read_landed(spark, out, source, valid).groupBy(reason.alias("reason")).agg(
                    F.count("*").alias("records")).select(F.lit(source.name).alias("source"), "reason", "records"))
    return report
