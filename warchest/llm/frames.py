"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.session import run_folder

#: A table is sent whole to every task up to this many rows; beyond, both sides are shuffled.
MOST_SENT = 200_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def join_table(rows: DataFrame, table: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table that is already written down and of narrow rows.

    Its rows are counted first: only a small one is sent to every task.
    """
    small = table.limit(MOST_SENT + 1).count() <= MOST_SENT
    return rows.join(F.broadcast(table) if small else table, on, how)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, a job's shuffle files are deleted when it ends, not when memory runs low.

    For jobs whose result is written down: operators of many steps then hold the shuffles of one
    step at a time on the executors' disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table below the shared checkpoint folder, without the plan that made it."""
    path = run_folder(df.sparkSession, "step")
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
