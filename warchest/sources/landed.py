"""Hash landed files from the pieces in which their bytes arrived."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

HASHED_SCHEMA = "name string, length bigint, sha1 string, md5 string, complete boolean"


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feed each file's sorted pieces to running hashes; no more than a batch is held."""
    name, length, complete, sums = None, 0, True, None

    def result() -> list[dict]:
        if sums is None:
            return []
        sha1, md5 = (digest.hexdigest() if complete else None for digest in sums)
        return [{"name": name, "length": length, "sha1": sha1, "md5": md5, "complete": complete}]

    schema = pa.schema([("name", pa.string()), ("length", pa.int64()), ("sha1", pa.string()),
                        ("md5", pa.string()), ("complete", pa.bool_())])
    for batch in batches:
        done = []
        for file, offset, data in zip(*(column.to_pylist() for column in batch.columns)):
            if sums is None or file != name:
                done += result()
                name, length, complete, sums = file, 0, True, (hashlib.sha1(), hashlib.md5())
            end = offset + len(data)
            if offset > length:
                complete = False
            elif end > length:  # a piece that landed twice, in whole or in part, counts once
                for digest in sums:
                    digest.update(data[length - offset :])
            length = max(length, end)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    yield pa.RecordBatch.from_pylist(result(), schema=schema)


def hash_landed_bytes(chunks: DataFrame) -> DataFrame:
    """(name, length, sha1, md5, complete) of every file of ``chunks`` (name, offset, data).

    Pieces may come in any order and more than once. A file that lacks a piece before its
    last one is not complete and has no hashes. Pieces without a name, offset or data are left out.
    """
    pieces = chunks.select("name", "offset", "data").dropna()
    return (pieces.repartition("name").sortWithinPartitions("name", "offset")
            .mapInArrow(_hash, HASHED_SCHEMA))
