"""Draw the documents that read most like a target corpus, by importance weights of hashed word runs.

A regular expression splits the lower-cased text into words with their places. Every run of one to
three words, a pair of places in the words joined by spaces, falls into a bucket by its CRC. How much
likelier a bucket is in the target than in the corpus is its gain, and a document's weight is the sum
of the gains of its runs. A fixed random number per document is added to the weight (the Gumbel trick),
so that the highest scores are a draw without replacement in proportion to the weights.

Texts are split once: the buckets of each document are written down, two bytes per run, then counted
and weighed from there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from warchest.llm.frames import stored
from warchest.llm.words import slices, tidy
from warchest.operators.numbering import number_rows

#: Digits, letters and every non-ASCII character belong to words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST_RUN = 3
#: Longer texts are split piece by piece, cut beside a word, since the splitter keeps many bytes per character.
PIECE = 1 << 20
_BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@lru_cache(maxsize=1)
def _splitter() -> Split:
    return Split(Regex(WORD), "removed", invert=True)


def _pieces(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PIECE:
        cut = _BETWEEN.search(text, at + PIECE)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def run_buckets(text: str) -> tuple[int, np.ndarray]:
    """Words of a lower-cased text, and the bucket of each run of one to three of them."""
    words, sizes = [], []
    for piece in _pieces(text):
        split = PreTokenizedString(piece)
        _splitter().pre_tokenize(split)
        for word, (start, stop), _ in split.get_splits("original", "byte"):
            words.append(word)
            sizes.append(stop - start)
    line = " ".join(words).encode()
    sizes = np.array(sizes, np.int64)
    stops = np.cumsum(sizes + 1) - 1  # where the words stand in the line, one space apart
    starts, stops = (stops - sizes).tolist(), stops.tolist()
    runs = [np.fromiter(map(crc32, map(line.__getitem__, map(slice, starts, stops[size:]))), np.uint32)
            for size in range(LONGEST_RUN)]
    return len(words), (np.concatenate(runs) % BUCKETS).astype(np.uint16)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = pc.ascii_lower(part.column("text")).to_pylist()
            found = [run_buckets(text or "") for text in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([runs.tobytes() for _, runs in found], pa.binary())], ["id", "n_words", "runs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for row in batch.column("runs"):
            total += np.bincount(np.frombuffer(row.as_buffer(), np.uint16), minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])


def describe_runs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row: id, its words (0 for a null text) and the buckets of its runs, written down."""
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(tidy(_describe), f"id {kind}, n_words long, runs binary"))


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How many runs of the whole table each bucket holds."""
    counts = runs.select("runs").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # at most one per bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down.

    Every bucket counts one run more than it holds, so that none is impossible.
    """
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: str = "42",
             id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_features, weight, score and rank.

    ``percent`` of the documents of at least ``least_words`` words are drawn, those of the highest scores,
    ties to the smaller id; ``rank`` counts them from 1 and is null for the others. Null and empty texts have
    no runs and weigh 0. Rows that share an id share its random number and are ranked one after another.
    Rows with a null id have no random number: their score is null and they are not drawn or counted.
    An empty target or corpus is a corpus of no runs. Other columns are not looked at.
    """
    runs = describe_runs(docs, id_column, text_column)
    wanted = target.select(F.lit(0).alias("id"), F.col(f"`{target_text_column}`").alias("text"))
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(runs), bucket_counts(describe_runs(wanted, "id", "text"))))

    def weigh(column: pa.Array) -> pa.Array:
        return pa.array([int(gains.value[np.frombuffer(row.as_buffer(), np.uint16)].sum()) for row in column],
                        pa.int64())

    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    chance = (part.cast("double") + 0.5) / float(1 << 32)
    scored = stored(runs.select(
        "id", "n_words", F.floor(F.octet_length("runs") / 2).alias("n_features"),
        F.arrow_udf(weigh, "long")("runs").alias("weight"),
    ).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))

    able = F.coalesce((F.col("n_words") >= least_words) & F.col("id").isNotNull(), F.lit(False))
    ranked = number_rows(scored.where(able).withColumn("behind", -F.col("score")), ["behind", "id"], "rank",
                         total_name="able")
    drawn = F.col("rank") <= F.expr(f"{int(percent)} * able div 100")
    out = ["id", "n_features", "weight", "score"]
    return ranked.select(*out, F.when(drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~able).select(*out, F.lit(None).cast("long").alias("rank"))
    ).withColumnRenamed("id", id_column)
