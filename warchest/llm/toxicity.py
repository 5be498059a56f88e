"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Reviewers confirm toxic texts; a text nobody reported may still be toxic, so it is not an
example of clean text. Positive-unlabelled learning treats the unlabelled texts as a mixture
in which a known share is toxic, and takes the toxic part's loss out of theirs. Its estimate
must not fall below zero, else the model only learns to tell the two samples apart; steps that
would take it there are turned back (the non-negative risk estimator).

The model is linear over the hashed words that a text contains, with most weights at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warchest.llm.words import LOWER, TEXT_WORD, slices, text_buffer, words_of

BITS = 20


def word_bins(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word bins of each text, one text after another, and their bounds."""
    data, bounds = text_buffer(column)
    words = words_of(LOWER[data], bounds, TEXT_WORD)
    bins = (words.key >> np.uint64(64 - BITS)).astype(np.int64)
    found = np.unique(words.row.astype(np.int64) << BITS | bins)
    return found & ((1 << BITS) - 1), np.searchsorted(found >> BITS, np.arange(len(bounds)))


def _sums(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[limits[1:]] - total[limits[:-1]]


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200,
        penalty: float = 0.07, least_texts: int = 4) -> tuple[np.ndarray, float]:
    """Weights per bin and bias that minimise the non-negative positive-unlabelled logistic risk.

    The fewer the confirmed texts, the more a word must explain to get a weight: ``penalty`` is
    shared out among them.
    """
    penalty /= len(positive)
    texts = [*positive, *unlabelled]
    limits = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    flat = np.concatenate(texts)
    used, place, count = np.unique(flat, return_inverse=True, return_counts=True)
    common = count >= least_texts
    used = used[common]
    keep = common[place]
    owner = np.repeat(np.arange(len(texts)), np.diff(limits))[keep]
    place = (np.cumsum(common) - 1)[place[keep]]
    limits = np.searchsorted(owner, np.arange(len(texts) + 1))
    toxic = np.arange(len(texts)) < len(positive)
    w, bias = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(used)), np.zeros(len(used))
    for step in range(1, steps + 1):
        z = _sums(w[place], limits) + bias
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        slope = np.where(toxic, -prior * chance / toxic.sum(), chance / (~toxic).sum())
        if clean_risk < 0:
            slope = -slope
        else:
            slope = slope + np.where(toxic, prior * (chance - 1) / toxic.sum(), 0)
        gradient = np.bincount(place, weights=slope[owner], minlength=len(used))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = 0.05 / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        w = w - rate * mean / (1 - 0.9**step)
        w = np.sign(w) * np.maximum(0, np.abs(w) - rate * penalty)
        bias -= 2.0 * slope.sum()
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = w
    return weights, bias


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", sample: int = 12000,
                   seed: int = 3) -> tuple[np.ndarray, float] | None:
    """Fit on at most about ``sample`` texts: a quarter confirmed toxic, the rest from all texts.

    ``labels`` marks ids with 1 (toxic), 0 (reviewed and clean) or null; an id labelled twice is
    toxic if one label says so. Zeros only serve to estimate the share of toxic texts. Labels are
    joined to ids alone, so no text is shuffled, and only word bins leave the cluster. None
    without a toxic text.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"),
                        F.col(f"`{text_column}`").alias("text")).where("text is not null")
    marks = labels.groupBy(F.col(f"`{id_column}`").alias("id")).agg(
        F.max(F.col(f"`{label_column}`").cast("int")).alias("toxic"))
    rows = texts.select("id").join(marks, "id", "left")
    n, reviewed, toxic = rows.agg(
        F.count("*"), F.count("toxic"), F.count(F.when(F.col("toxic") == 1, 1))).first()
    if not toxic:
        return None

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bins, limits = word_bins(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("positive"), pa.array(
                    [bins[a:b].astype(np.int32).tobytes() for a, b in zip(limits[:-1], limits[1:])],
                    pa.binary())], ["positive", "bins"])

    confirmed = rows.where((F.col("toxic") == 1) & (F.rand(seed) < sample / 4 / toxic)).select("id")
    positive = texts.join(F.broadcast(confirmed), "id", "left_semi")  # about sample / 4 ids
    others = texts.where(F.rand(seed + 1) < sample * 3 / 4 / n)
    drawn = positive.select("text", F.lit(True).alias("positive")).unionByName(
        others.select("text", F.lit(False).alias("positive")))
    found = drawn.mapInArrow(describe, "positive boolean, bins binary").toPandas()
    texts = [np.frombuffer(row, np.int32) for row in found["bins"]]
    positive, unlabelled = ([t for t, p in zip(texts, found["positive"]) if p == wanted]
                            for wanted in (True, False))
    if not positive or not unlabelled:
        return None
    return fit(positive, unlabelled, min(max(toxic / reviewed, 0.001), 0.9))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float] | None, text_column: str = "text",
                   output: str = "toxicity") -> DataFrame:
    """``docs`` with ``output``: the chance that the text is toxic, 0 to 1.

    A null or empty text has the chance of a text without known words; without a model all
    have 0. An existing column named ``output`` is replaced; all others are returned as they are.
    """
    if model is None:
        return docs.withColumn(output, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        weights, bias = shared.value
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        scores = [np.empty(0)]
        for part in slices(batch, "text"):
            bins, limits = word_bins(part.column("text"))
            scores.append(1 / (1 + np.exp(-np.clip(_sums(weights[bins], limits) + bias, -30, 30))))
        return pa.array(np.concatenate(scores))

    return docs.withColumn(output, F.arrow_udf(score, "double").asNondeterministic()(
        F.col(f"`{text_column}`")))
