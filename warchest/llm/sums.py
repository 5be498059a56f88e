"""Sums of numpy arrays over all rows of a table, added up on the executors before they reach the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warchest.llm.words import tidy

#: Partial sums of all tasks are added up by this many tasks, and theirs by the driver.
ADDERS = 8


def _batches(sums: dict[int, np.ndarray], task: int) -> Iterator[pa.RecordBatch]:
    for key, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([key], pa.int64()), pa.array([task], pa.int64()), pa.array([total.tobytes()], pa.binary())],
            ["key", "task", "total"])


def array_sums(rows: DataFrame, parts: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
               ) -> dict[int, np.ndarray]:
    """Per key the sum of the arrays that ``parts`` gives for the batches of ``rows``.

    All arrays of a key have one length and are summed as doubles. A task holds one sum per key.
    """

    def add(found: Iterable[tuple[int, np.ndarray]], sums: dict[int, np.ndarray]) -> None:
        for key, part in found:
            if key in sums:
                sums[key] += part
            else:
                sums[key] = part.astype(np.float64)

    def sum_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                add(parts(batch), sums)
        yield from _batches(sums, TaskContext.get().partitionId())

    def sum_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            add(((key.as_py(), np.frombuffer(total.as_buffer(), np.float64))
                 for key, total in zip(batch.column("key"), batch.column("total"))), sums)
        yield from _batches(sums, 0)

    schema = "key long, task long, total binary"
    partial = rows.mapInArrow(tidy(sum_task), schema)
    sums: dict[int, np.ndarray] = {}
    for row in partial.repartition(ADDERS, F.col("task")).mapInArrow(tidy(sum_sums), schema).collect():
        add([(row["key"], np.frombuffer(row["total"], np.float64))], sums)
    return sums
