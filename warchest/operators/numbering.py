"""Consecutive row numbers over a table of any size, without one task sorting it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warchest.session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_number",
                partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... following ``order``, which must be a total order.

    The table is sorted over range partitions and written to the checkpoint folder with
    each row's partition and place in it; a row's number is its place plus the rows of all
    partitions before. With ``total_name`` the total row count is added as well.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumns({"_partition": F.spark_partition_id(), "_place": place + 1}).checkpoint())
    counts = ranged.groupBy("_partition").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(  # one row per partition
        "_partition", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(F.lit(0))).alias("_total"))
    added = {name: F.col("_before") + F.col("_place")} | ({total_name: F.col("_total")} if total_name else {})
    return ranged.join(F.broadcast(offsets), "_partition").withColumns(added).drop(
        "_partition", "_place", "_before", "_total")
