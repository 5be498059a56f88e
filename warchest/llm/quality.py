"""Text quality from the shape of a text: a kernel regression over document statistics.

A text is described by a few statistics that don't depend on its language: which kinds of characters it
is made of, how long its words and lines are, and how much it repeats itself. Random Fourier features
approximate a Gaussian kernel over them, so that a linear fit can follow curved borders. The ridge
regression needs only sums over the labelled texts, which tasks add up (the normal equations). Fits
that leave out one part of the texts score that part, and isotonic regression turns those scores into
chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warchest.llm.frames import stored
from warchest.llm.sums import array_sums
from warchest.llm.words import SPACED_WORD, slices, text_buffer, words_of

#: Kinds of bytes: lower case, upper case, digit, space, line break, sentence mark, other symbol, non-ASCII, control.
KIND = np.full(256, 8, np.uint8)
KIND[128:] = 7
KIND[33:127] = 6
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'\"()-?")):
    KIND[list(_bytes)] = _kind
KINDS = 9

FEATURES = 384
#: Width of the kernel in standard deviations of one statistic.
WIDTH = 4.0
FOLDS = 4
#: Scores are calibrated over this many steps.
BINS = 2000


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros."""
    data, bounds = text_buffer(column)
    rows, size = len(column), np.diff(bounds)
    owner = np.repeat(np.arange(rows), size)
    kinds = np.bincount(owner * KINDS + KIND[data], minlength=rows * KINDS).reshape(rows, KINDS)
    words = words_of(data, bounds, SPACED_WORD)
    count = np.bincount(words.row, minlength=rows)
    length = (words.stop - words.start).astype(np.float64)
    letters = np.r_[0, np.cumsum((KIND[data] < 2) | (KIND[data] == 7))]
    bare = letters[words.stop] == letters[words.start]  # words without a letter
    marked = KIND[data[words.stop - 1]] == 6  # words that end in a symbol
    order = np.lexsort((words.key, words.row))
    key, row = words.key[order], words.row[order]
    fresh = np.r_[True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])] if len(key) else np.empty(0, bool)
    lines = words_of(data, bounds, np.arange(256) != 10)
    line_count = np.bincount(lines.row, minlength=rows)

    def per(total: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return total / np.maximum(whole, 1)

    mean = per(np.bincount(words.row, length, rows), count)
    square = per(np.bincount(words.row, length**2, rows), count)
    return np.column_stack([
        per(kinds, size[:, None]), np.log1p(count), mean, np.sqrt(np.maximum(square - mean**2, 0)),
        per(np.bincount(words.row, bare, rows), count), per(np.bincount(words.row, marked, rows), count),
        per(np.bincount(row, fresh, rows), count), np.log1p(per(count, line_count))])


def describe_texts(docs: DataFrame, text_column: str = "text", output: str = "stats") -> DataFrame:
    """``docs`` with ``output``, the statistics of each text, in place of the text; written down."""

    def describe(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        found = [text_statistics(part.column("text")) for part in slices(batch, "text")]
        return pa.array([row for part in found for row in part], pa.list_(pa.float64()))

    return stored(docs.withColumn(output, F.arrow_udf(describe, "array<double>")(F.col(f"`{text_column}`")))
                  .drop(text_column))


@dataclass
class QualityModel:
    """Scale of the statistics, random directions, ridge weights, and the steps from scores to chances."""

    mean: np.ndarray
    scale: np.ndarray
    turns: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of the scaled statistics, and a one."""
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.turns + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(x))])

    def chance(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.scores, self.chances)


def _stats(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never falling sequence nearest to ``values``: neighbours that fall are pooled to their mean."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, length = blocks.pop()
            below = blocks[-1]
            below[0] = (below[0] * below[1] + value * weight) / (below[1] + weight)
            below[1] += weight
            below[2] += length
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def train_quality(described: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                  stats_column: str = "stats", penalty: float = 1e-5) -> QualityModel | None:
    """Fit on every described text whose id has a label: 1 (good) or 0.

    An id labelled twice counts as good if one label says so; null labels and ids are left out. None
    without a labelled text. All labelled texts are used; only sums reach the driver.
    """
    marks = labels.groupBy(F.col(f"`{id_column}`").alias("id")).agg(
        F.max(F.col(f"`{label_column}`").cast("int")).alias("good")).where("good is not null")
    rows = described.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{stats_column}`").alias("stats"))
    rows = stored(rows.join(marks, "id").select(
        F.pmod(F.xxhash64("stats"), F.lit(FOLDS)).alias("fold"), "stats", F.col("good").cast("double").alias("good")))

    def moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = _stats(batch.column("stats"))
        yield 0, np.r_[len(x), x.sum(axis=0), (x**2).sum(axis=0)]

    total = array_sums(rows, moments).get(0)
    if total is None:
        return None
    n, (mean, square) = total[0], total[1:].reshape(2, -1) / total[0]
    spread = np.sqrt(np.maximum(square - mean**2, 0))
    rng = np.random.default_rng(7)
    empty = np.empty(0)
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1), rng.normal(size=(len(mean), FEATURES)) / WIDTH,
                         rng.uniform(0, 2 * np.pi, FEATURES), empty, empty, empty)

    def equations(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        folds = batch.column("fold").to_numpy()
        z, good = model.features(_stats(batch.column("stats"))), batch.column("good").to_numpy()
        for fold in np.unique(folds):
            part = z[folds == fold]
            yield int(fold), (part.T @ np.column_stack([part, good[folds == fold]])).ravel()

    parts = {fold: part.reshape(FEATURES + 1, -1) for fold, part in array_sums(rows, equations).items()}
    whole = sum(parts.values())

    def solve(sums: np.ndarray) -> np.ndarray:
        ridge = np.eye(FEATURES + 1) * penalty * n
        ridge[-1, -1] = 1e-9  # the mean is not drawn to zero
        return np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])

    model.weights = solve(whole)
    apart = {fold: solve(whole - part) if len(parts) > 1 else model.weights for fold, part in parts.items()}

    def steps(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        folds = batch.column("fold").to_numpy()
        z, good = model.features(_stats(batch.column("stats"))), batch.column("good").to_numpy()
        score = (z * np.array([apart[fold] for fold in folds.tolist()])).sum(axis=1)
        at = np.clip((score + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)  # most scores lie between 0 and 1
        yield 0, np.r_[np.bincount(at, minlength=BINS), np.bincount(at, good, BINS)]

    count, good = array_sums(rows, steps)[0].reshape(2, -1)
    used = np.flatnonzero(count)
    model.scores = (used + 0.5) / BINS * 2 - 0.5
    model.chances = isotonic(good[used] / count[used], count[used])
    return model


def score_quality(described: DataFrame, model: QualityModel | None, stats_column: str = "stats",
                  output: str = "good") -> DataFrame:
    """``described`` with ``output``: the chance that the text is good, 0 to 1.

    Null and empty texts have the chance of their zero statistics; without a model all have 0.5.
    An existing column named ``output`` is replaced; all others are returned as they are.
    """
    if model is None:
        return described.withColumn(output, F.lit(0.5))
    shared = described.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.chance(_stats(column)) if len(column) else [], pa.float64())

    return described.withColumn(output, F.arrow_udf(score, "double")(F.col(f"`{stats_column}`")))
