"""Versions of records that are fetched again and again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warchest.operators.numbering import number_rows

#: A collection has a new version when one of these fields changes.
COLLECTION_FIELDS = ("name", "account", "state", "publicly_visible", "deleted")


def record_versions(records: DataFrame, tracked: Sequence[str], key: str = "id",
                    order: Sequence[str] = ("fetched_at", "response_id", "pos")) -> DataFrame:
    """Runs of equal ``tracked`` values per key: key, version (from 1), valid_from, valid_to, the values.

    Records are taken in ``order``, whose first column gives the times; a value that returns later opens a
    new version. ``valid_to`` is the start of the next version, null for the last. All records are
    numbered over the whole table and meet their neighbours by number, so that one key with most of the
    records is still spread over all tasks.
    """
    time = order[0]
    rows = number_rows(records.select(key, *order, *tracked), [key, *order])
    before = rows.select((F.col("row_number") + 1).alias("row_number"), F.struct(key, *tracked).alias("_before"))
    same = F.lit(True)
    for name in (key, *tracked):
        same = same & F.col(name).eqNullSafe(F.col("_before")[name])
    starts = rows.join(before, "row_number", "left").filter(F.col("_before").isNull() | ~same).select(
        key, *order, *tracked)

    starts = number_rows(starts, [key, *order])
    first = starts.groupBy(key).agg(F.min("row_number").alias("_first"))
    after = starts.select((F.col("row_number") - 1).alias("row_number"), F.col(key).alias("_key"),
                          F.col(time).alias("_time"))
    return starts.join(after, "row_number", "left").join(first, key).select(
        key, (F.col("row_number") - F.col("_first") + 1).cast("int").alias("version"), F.col(time).alias("valid_from"),
        F.when(F.col("_key") == F.col(key), F.col("_time")).alias("valid_to"), *tracked)


def last_of_day(records: DataFrame, *values: str) -> DataFrame:
    """The last record of each id on each UTC day that has one: id, day and its ``values``."""
    order = F.struct("fetched_at", "response_id", "pos")
    return records.groupBy("id", F.to_date("fetched_at").alias("day")).agg(
        F.max_by(F.struct(*values), order).alias("_v")).select("id", "day", "_v.*")


def _on_each(days: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``rows`` hold from their ``day`` to the day before the key's next row: one copy per day of ``days`` in that time.

    There are no more days than the calendar has, so they travel as one small array.
    """
    until = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    all_days = days.agg(F.collect_set("day")).scalar()
    held = rows.withColumns({"_until": until, "_days": all_days})
    return held.withColumn("day", F.explode(F.filter(
        "_days", lambda day: (day >= F.col("day")) & (F.col("_until").isNull() | (day < F.col("_until")))))).drop(
        "_until", "_days")


def account_growth(collections: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per day and account: collections and bytes stored, growth since the account's last row, and its budget.

    A record counts from its fetch until the id is fetched again. Days are those on which a collection was
    fetched. Both tables hold each id's last record of a day (see ``last_of_day``): collections with ``account``
    and ``total_warc_bytes``, accounts with ``invoice_data_budget_in_gbs``. Each record adds to its account and takes its predecessor away from the account that one
    named, so what is summed over time is one row per account and day of change, not per collection.
    """
    by_day = Window.partitionBy("id").orderBy("day")
    last = collections.select(
        "day", "account", F.col("total_warc_bytes").cast("decimal(38,0)").alias("size"),
        F.lag("account").over(by_day).alias("old_account"),
        F.lag("total_warc_bytes").over(by_day).cast("decimal(38,0)").alias("old_size"))
    changes = last.selectExpr("day", "account account_id", "1L collections", "size stored_bytes").unionByName(
        last.selectExpr("day", "old_account account_id", "-1L collections", "-old_size stored_bytes"))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.filter("account_id is not null").groupBy("account_id", "day").agg(
        F.sum("collections").alias("collections"), F.sum("stored_bytes").alias("stored_bytes"),
    ).select("account_id", "day", F.sum("collections").over(so_far).alias("collections"),
             F.sum("stored_bytes").over(so_far).alias("stored_bytes"))
    days = collections.select("day").distinct()
    budgets = _on_each(days, accounts, "id").select(
        F.col("id").alias("account_id"), "day", F.col("invoice_data_budget_in_gbs").alias("budget_gbs"))
    before = F.lag("stored_bytes").over(Window.partitionBy("account_id").orderBy("day"))
    return _on_each(days, totals, "account_id").filter("collections > 0").withColumn(
        "growth", (F.col("stored_bytes") - before).cast("decimal(38,0)"),
    ).join(budgets, ["account_id", "day"], "left").select(
        "day", "account_id", "collections", F.col("stored_bytes").cast("decimal(38,0)").alias("stored_bytes"), "growth",
        "budget_gbs")
