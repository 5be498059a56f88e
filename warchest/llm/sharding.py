"""Assign rows to shards of a byte limit by extendible hashing.

A shard is a bucket of all rows whose hash begins with the shard's bits. A bucket over
the limit is split on the next bit, and only that one, so shards follow the data: small
where rows are dense, and unchanged elsewhere when the table grows. Bucket sizes are
summed for ``_STEP`` bits at a time, which settles that many splits in one pass; only
rows of buckets that are still too large enter the next one.

Rows are placed by a hash of their key. Rows that share all bits of it (one key with more
bytes than a shard holds) are split further by a hash of where the row lay in the table,
written down before it is used, so no key can overfill a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warchest.llm.frames import free_name, stored
from warchest.session import checkpoint_root

_STEP = 12
_BITS = 120
_SHARD = "struct<prefix: string, bytes: bigint, rows: bigint>"


def assign_shards(rows: DataFrame, key_columns: list[str], size: Column, limit: int,
                  output: str = "shard") -> DataFrame:
    """``rows`` with their shard: ``output``, a struct of prefix (bits as text), bytes and rows.

    ``size`` is a row's bytes (null counts as 0). The table that comes in is written to the
    checkpoint folder once, so pass the columns that are needed. Every shard holds at most
    ``limit`` bytes, but for one whose single row is larger. An empty table has no shards. A column
    named ``output`` is replaced; all others are returned as they are.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1 byte")
    checkpoint_root(rows.sparkSession)
    bits, weight, shard = (free_name(rows, name) for name in ("bits", "weight", "shard"))
    key = F.xxhash64(*[F.col(f"`{column}`") for column in key_columns])
    place = F.xxhash64(F.monotonically_increasing_id())
    half = lambda value: F.substring(F.lpad(F.bin(value), 64, "0"), 1, _BITS // 2)
    kept = rows.withColumns({weight: F.coalesce(size.cast("long"), F.lit(0)),
                             bits: F.concat(half(key), half(place))}).transform(stored)

    waiting = kept.select(F.col(bits).alias("bits"), F.col(weight).alias("weight"))
    directory = []
    for depth in range(0, _BITS, _STEP):
        cells = _cells(waiting, depth, limit).transform(stored)
        directory.append((depth + _STEP, cells.where("shard is not null")))
        too_large = cells.where("shard is null").select("cell")
        if too_large.isEmpty():
            break
        waiting = waiting.join(
            too_large, F.substring("bits", 1, depth + _STEP) == F.col("cell"), "left_semi")

    placed = kept.withColumn(shard, F.lit(None).cast(_SHARD))
    for length, cells in directory:
        found = cells.select(F.col("cell").alias(f"{bits}_cell"), F.col("shard").alias(f"{shard}_found"))
        placed = placed.join(found, F.substring(bits, 1, length) == F.col(f"{bits}_cell"), "left")
        placed = placed.withColumn(shard, F.coalesce(F.col(shard), F.col(f"{shard}_found"))).drop(
            f"{bits}_cell", f"{shard}_found")
    return placed.withColumn(output, F.col(shard)).drop(bits, weight, shard)


def _cells(waiting: DataFrame, depth: int, limit: int) -> DataFrame:
    """Each hash prefix of ``depth + _STEP`` bits with the shard it falls in; null if none fits.

    A prefix lies in one bucket per depth; its shard is the least deep one within the limit.
    """
    cells = waiting.groupBy(F.substring("bits", 1, depth + _STEP).alias("cell")).agg(
        F.sum("weight").alias("bytes"), F.count("*").alias("rows"))
    depths = F.sequence(F.lit(depth + 1 if depth else 0), F.lit(depth + _STEP))
    bucket = Window.partitionBy("depth", "prefix")
    buckets = (cells.withColumn("depth", F.explode(depths))
               .withColumn("prefix", F.expr("substring(cell, 1, depth)"))
               .withColumn("total", F.sum("bytes").over(bucket))
               .withColumn("members", F.sum("rows").over(bucket)))
    fits = (F.col("total") <= limit) | (F.col("members") == 1) | (F.col("depth") == _BITS)
    named = F.struct("prefix", F.col("total").alias("bytes"), F.col("members").alias("rows"))
    return buckets.groupBy("cell").agg(
        F.min(F.when(fits, F.struct("depth", named.alias("shard"))))["shard"].cast(_SHARD).alias("shard"))
