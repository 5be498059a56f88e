"""Record-level relational building blocks: copies, current records, first occurrences.

All of them are grouped aggregations, so Spark combines map-side before the
shuffle: a key that holds a third of all rows is reduced to one row per task
before it moves, and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row of each group of exact copies, identified by ``keys``.

    Use where the table promises that rows equal on ``keys`` are copies; only
    the key columns take part in the shuffle's hashing.
    """
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` per key (current record of each id).

    ``max_by`` keeps any column type (maps included) in the value and combines
    partially before the shuffle.
    """
    return _pick(df, keys, order, F.max_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the smallest ``order`` per key (first occurrence in listing order)."""
    return _pick(df, keys, order, F.min_by)


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], how) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(how(F.struct(*payload), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*df.columns)


def first_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failing check, null when every check passes.

    ``checks`` pairs a reason name with a Column that is true when the row fails.
    """
    expr = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def all_reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """Names of every failing check, in the given order (an empty array when none)."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in checks])
    ).cast("array<string>")
