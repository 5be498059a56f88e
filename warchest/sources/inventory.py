"""The inventory CSV: 14 text columns addressed by position.

Null is written as an empty field and an empty field reads back as null, so
null and ``''`` merge after one round trip. Quotes inside a value are doubled.
A ragged row (too few fields) fails the read instead of being padded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.functions.text import is_blank, parse_id
from warchest.schemas import INVENTORY_COLUMNS, INVENTORY_ROWS
from warchest.sources.runs import finished_runs, new_run
from warchest.sources.tables import read_table

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Rows of one CSV file at most: a file with line breaks inside values is read by one task.
FILE_ROWS = 1_000_000


def read_inventory_csv(spark: SparkSession, path: str | list[str], strict: bool = True) -> DataFrame:
    """Read inventory CSV files by position with every column as text.

    ``multiLine`` keeps quoted newlines inside one value; each part file is then
    read by one task, so inventories are kept as many part files.
    """
    reader = spark.read.schema(INVENTORY_ROWS).options(**CSV_OPTIONS).option("multiLine", "true")
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE").option("enforceSchema", "true")
    return reader.csv(path)


def write_inventory_csv(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Append rows in the inventory layout; every part file starts with the header."""
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in INVENTORY_COLUMNS])
    text.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).csv(path)


def append_inventory(rows: DataFrame, folder: str) -> str:
    """Add ``rows`` to the inventory kept in ``folder`` as one run: all of them, or none if the run stops."""
    path = new_run(folder)
    write_inventory_csv(rows, path, mode="error")
    return path


def read_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory kept in ``folder``: the rows of all finished runs, failing on a ragged row."""
    runs = finished_runs(spark, folder)
    return read_inventory_csv(spark, runs) if runs else spark.createDataFrame([], INVENTORY_ROWS)


def inventory_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier inventory as read (text, blanks null, repeats kept)."""
    return read_table(spark, tables_dir, "inventory_rows")


def cached_pairs(inventory: DataFrame) -> DataFrame:
    """Distinct (collection_id, filename) of usable inventory rows, the id as a number.

    Rows with a blank filename or a collection id that is no number are ignored (see ``parse_id``).
    """
    pairs = inventory.filter(~is_blank("filename")).select(parse_id("collection_id").alias("collection_id"), "filename")
    return pairs.filter("collection_id is not null").distinct()


def to_inventory_text(rows: DataFrame) -> DataFrame:
    """Typed inventory rows as the text the CSV holds (numbers in decimal, nulls null)."""
    return rows.select(*[F.col(c).cast("string").alias(c) for c in INVENTORY_COLUMNS])
