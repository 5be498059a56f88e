"""Language-model scores that add up all ways to cut a word into subwords.

The vocabulary is that of an existing SentencePiece file. A word is a lattice: each piece
that occurs in it is an arc, and the word's probability is the sum over all paths, found by
a forward recursion in log space. Piece probabilities start from the file's own scores and are
fitted to the distinct training words by expected counts over the lattices. Words seen in training are
arcs as a whole too, with their own frequency; the share left for the pieces is the chance of a
new word, estimated from the words that training has seen once.

The work follows the words, not the texts. Each distinct word is counted and scored once. The
most frequent ones, a bounded number, go to every task; only the others of each document are
joined with their scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warchest.llm.frames import free_name, stored
from warchest.llm.rolling import BYTE_VALUES, mix
from warchest.llm.words import LOWER, SPACED_WORD, slices, text_buffer, words_of
from warchest.session import checkpoint_root

FREQUENT = 1 << 16
#: Fewer words of one length are scored one by one, in time proportional to their length.
FEW = 64
ROUNDS = 2
_STEP = np.uint64(0xD1342543DE82EF95)
_START = "▁".encode()
_LAST_ID = (1 << 63) - 1
_OWN = 0.5


@dataclass
class Pieces:
    """Hashes of all pieces, sorted, with their log-probabilities; pieces are bytes.

    A piece that begins a word carries the file's word mark as its first bytes.
    """

    keys: np.ndarray
    logs: np.ndarray
    longest: int

    @staticmethod
    def read(path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores = {}
        for k in range(model.get_piece_size()):
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
                piece = model.id_to_piece(k).encode()
                scores[piece.translate(LOWER.tobytes())] = model.get_score(k)
        # scores of a merge-ranked vocabulary are minus the rank: frequency falls off as its inverse
        chance = {piece: 1 / (2 - score) for piece, score in scores.items()}
        least = min(chance.values())
        for byte in range(256):  # every word can be spelt
            chance.setdefault(bytes([byte]), least / 16)
            chance.setdefault(_START + bytes([byte]), least / 16)
        keys = np.array([_key(piece) for piece in chance], np.uint64)
        order = np.argsort(keys)
        weights = np.array(list(chance.values()))[order]
        return Pieces(keys[order], np.log(weights / weights.sum()), max(map(len, chance)))


def _key(piece: bytes) -> int:
    state = np.zeros(1, np.uint64)
    for byte in piece:
        state = state * _STEP + BYTE_VALUES[byte]
    return int(mix(state)[0])


def _arcs(text: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For words of one length, a row each: (from, to, rows that have a piece there, its place)."""
    length = text.shape[1]
    for start in range(length):
        state = np.zeros(len(text), np.uint64)
        if start == 0:
            for byte in _START:
                state = state * _STEP + BYTE_VALUES[byte]
        for stop in range(start + 1, min(length, start + pieces.longest) + 1):
            state = state * _STEP + BYTE_VALUES[text[:, stop - 1]]
            key = mix(state)
            place = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
            rows = np.flatnonzero(pieces.keys[place] == key)
            if len(rows):
                yield start, stop, rows, place[rows]


def lattice_logs(text: np.ndarray, pieces: Pieces, weights: np.ndarray | None = None,
                 counts: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of words of one length, over all ways to cut them.

    With ``weights`` per word, adds the expected number of uses of each piece to ``counts``.
    """
    if len(text) < FEW:
        return np.array([_word_log(word, pieces, 0.0 if weights is None else weights[k], counts)
                         for k, word in enumerate(text)])
    forward = np.full((text.shape[1] + 1, len(text)), -np.inf)
    forward[0] = 0
    arcs = list(_arcs(text, pieces))
    for start, stop, rows, place in arcs:  # arcs come by their start, so it is complete
        forward[stop, rows] = np.logaddexp(forward[stop, rows], forward[start, rows] + pieces.logs[place])
    total = forward[-1]
    if counts is not None:
        backward = np.full_like(forward, -np.inf)
        backward[-1] = 0
        for start, stop, rows, place in reversed(arcs):
            behind = backward[stop, rows] + pieces.logs[place]
            used = np.exp(forward[start, rows] + behind - total[rows]) * weights[rows]
            counts += np.bincount(place, used, len(counts))
            backward[start, rows] = np.logaddexp(backward[start, rows], behind)
    return total


def _sweep(low: np.ndarray, high: np.ndarray, weight: np.ndarray, size: int, longest: int) -> np.ndarray:
    """Log of the summed weights of all paths from place 0 to each place up to ``size``.

    Sums are kept as plain numbers, those that later arcs can reach scaled up whenever they become small.
    """
    order = np.argsort(high, kind="stable")
    ends = np.searchsorted(high[order], np.arange(size + 2)).tolist()
    low, weight = low[order].tolist(), weight[order].tolist()
    sums, logs, scale = [1.0] + [0.0] * size, [0.0] * (size + 1), 0.0
    for place in range(1, size + 1):
        total = 0.0
        for arc in range(ends[place], ends[place + 1]):
            total += sums[low[arc]] * weight[arc]
        sums[place] = total
        logs[place] = math.log(total) + scale
        if total < 1e-100:
            for near in range(max(0, place - longest), place + 1):
                sums[near] *= 1e100
            scale -= math.log(1e100)
    return np.array(logs)


def _word_log(word: np.ndarray, pieces: Pieces, weight: float, counts: np.ndarray | None) -> float:
    """``lattice_logs`` of one word of any length: the arcs of one length are found at all places at once."""
    size = len(word)
    values, found = BYTE_VALUES[word], []
    state = np.zeros(size, np.uint64)
    for byte in _START:
        state[:1] = state[:1] * _STEP + BYTE_VALUES[byte]
    for length in range(1, min(size, pieces.longest) + 1):
        state = state[: size - length + 1] * _STEP + values[length - 1 :]
        key = mix(state)
        place = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
        start = np.flatnonzero(pieces.keys[place] == key)
        found.append(np.stack([start, start + length, place[start]]))
    if not found:
        return 0.0
    low, high, place = np.concatenate(found, axis=1)
    chance = np.exp(pieces.logs[place])
    forward = _sweep(low, high, chance, size, pieces.longest)
    if counts is not None:
        backward = _sweep(size - high, size - low, chance, size, pieces.longest)[::-1]
        used = np.exp(forward[low] + pieces.logs[place] + backward[high] - forward[-1])
        counts += np.bincount(place, used * weight, len(counts))
    return float(forward[-1])


def _by_length(words: pa.Array, cells: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix of bytes) of words of one length at a time, in parts of bounded size."""
    data, bounds = text_buffer(words)
    sizes = np.diff(bounds)
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(sizes[order]) > 0, True]) if len(order) else []
    for low, high in zip(edges[:-1], edges[1:]):
        length = int(sizes[order[low]])
        step = max(1, cells // max(length, 1) // 16)
        for at in range(low, high, step):
            part = order[at : min(at + step, high)]
            yield part, data[bounds[part][:, None] + np.arange(length)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of a part of the texts with their number in training texts."""
    for batch in batches:
        for part in slices(batch, "text", limit=16 << 20, rows=1 << 20):
            data, bounds = text_buffer(part.column("text"))
            data = LOWER[data]
            words = words_of(data, bounds, SPACED_WORD)
            learn = part.column("learn").to_numpy(zero_copy_only=False)[words.row]
            keys, first, place = np.unique(words.key, return_index=True, return_inverse=True)
            count = np.bincount(place, learn, len(keys)).astype(np.int64)
            start, size = words.start[first], (words.stop - words.start)[first]
            ends = np.concatenate([[0], np.cumsum(size)])
            flat = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            text = pa.Array.from_buffers(pa.binary(), len(keys), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), text, pa.array(count)], ["key", "word", "n"])


@dataclass
class Totals:
    """What training has seen: tokens, distinct tokens, texts, and words that occurred once."""

    tokens: int
    distinct: int
    texts: int
    once: int

    def base(self, count: np.ndarray | int) -> np.ndarray:
        """log10 of a token's smoothed frequency."""
        return np.log10((count + _OWN) / (self.tokens + _OWN * (self.distinct + 1)))


def _fit(vocabulary: DataFrame, pieces: Pieces) -> Pieces:
    """One round of expected piece counts over the distinct training words, which new words resemble
    more than frequent ones do; only sums leave the tasks."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pieces.keys))
        for batch in batches:
            for _, text in _by_length(batch.column("word")):
                lattice_logs(text, shared.value, np.ones(len(text)), counts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "uses"])

    uses = vocabulary.where("n > 0").select("word").mapInArrow(
        expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
    counts = np.full(len(pieces.keys), 0.01)
    counts[uses["piece"].to_numpy(int)] += uses["uses"].to_numpy(float)
    return Pieces(pieces.keys, np.log(counts / counts.sum()), pieces.longest)


def score_texts(docs: DataFrame, learn: Column, vocabulary_file: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score.

    ``learn`` says which documents the model is fitted on (null counts as no); all are scored. Tokens are
    the words between white space, A-Z lower-cased, and one end per text. ``base_score`` is the
    log10-probability under smoothed token frequencies, ``score`` that under the lattice model. A null
    text is an empty one. A row that occurs twice yields two rows. If nothing is learnt from, the pieces
    keep the probabilities of the file.
    """
    checkpoint_root(docs.sparkSession)
    taught = free_name(docs, "taught")
    texts = docs.withColumn(taught, F.coalesce(learn, F.lit(False))).select(
        F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_LAST_ID)).alias("doc"),
        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"), F.col(taught).alias("learn"))
    vocabulary = texts.select("text", "learn").mapInArrow(
        _count, "key long, word binary, n long").groupBy("key", "word").agg(F.sum("n").alias("n")).transform(stored)
    words, distinct, once = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    ends = texts.where("learn").count()
    totals = Totals(words + ends, distinct + (ends > 0), ends, once)

    pieces = Pieces.read(vocabulary_file)
    for _ in range(ROUNDS if words else 0):
        pieces = _fit(vocabulary, pieces)
    scores = _word_scores(vocabulary, pieces, totals).transform(stored)
    return _sums(texts, scores, totals).select(
        F.when(F.col("doc") != _LAST_ID, F.col("doc")).alias("doc_id"), F.col("learn").alias("learnt"),
        "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _word_scores(vocabulary: DataFrame, pieces: Pieces, totals: Totals) -> DataFrame:
    """(key, n, score): the lattice model's log10-probability of each distinct word."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(pieces)
    new_word = min(max((totals.once + 1) / (totals.tokens + 2), 1e-6), 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.empty(batch.num_rows)
            for rows, text in _by_length(batch.column("word")):
                logs[rows] = lattice_logs(text, shared.value)
            with np.errstate(divide="ignore"):
                whole = np.log(batch.column("n").to_numpy() / max(totals.tokens, 1)) + math.log1p(-new_word + 1e-12)
            logs = np.logaddexp(logs + math.log(new_word), whole) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(logs)],
                                             ["key", "n", "score"])

    return vocabulary.mapInArrow(score, "key long, n long, score double")


def _frequent_from(scores: DataFrame) -> int:
    """The least power of two that at most ``FREQUENT`` words reach in number."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    bins = scores.where("n > 0").groupBy(power).count().collect()
    least, held = 1 << 62, 0
    for row in sorted(bins, reverse=True):
        held += row["count"]
        if held > FREQUENT:
            break
        least = 1 << row["power"]
    return least


def _sums(texts: DataFrame, scores: DataFrame, totals: Totals) -> DataFrame:
    """Add up the scores of each text's words."""
    top = scores.where(F.col("n") >= _frequent_from(scores)).toPandas().sort_values("key")
    frequent = texts.sparkSession.sparkContext.broadcast(
        (top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64), top["score"].to_numpy(float)))
    end_base = float(totals.base(totals.texts))
    end_score = math.log10((totals.texts + _OWN) / (totals.tokens + 1))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, logs = frequent.value
        bases = totals.base(counts)
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(*_lowered(part.column("text")), SPACED_WORD)
                key, size = words.key.view(np.int64), part.num_rows
                place = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                found = keys[place] == key if len(keys) else np.zeros(len(key), bool)
                row, place = words.row[found], place[found]
                add = lambda values: np.bincount(row, values[place], size)
                whole = [np.arange(size), np.zeros(size, np.int64), np.zeros(size, np.int64),
                         np.bincount(words.row, minlength=size) + 1, add(counts > 0) + (totals.texts > 0),
                         add(bases) + end_base, add(logs) + end_score, np.ones(size, np.int64)]
                rare = np.stack([words.row[~found], key[~found]])
                order = np.lexsort(rare[::-1])
                rare = rare[:, order]
                at = np.flatnonzero(np.r_[True, (rare[:, 1:] != rare[:, :-1]).any(axis=0)]) if rare.shape[1] else []
                times = np.diff(np.r_[at, rare.shape[1]]).astype(np.int64)
                none = np.zeros(len(times))
                others = [rare[0][at] if len(times) else none, rare[1][at] if len(times) else none, times,
                          none, none, none, none, none]
                row, *values = [np.concatenate([a, b]) for a, b in zip(whole, others)]
                kinds = [np.int64, np.int64, np.int64, np.int64, float, float, np.int64]
                yield pa.RecordBatch.from_arrays(
                    [part.column(name).take(pa.array(row.astype(np.int64))) for name in ("doc", "mark", "learn")]
                    + [pa.array(v.astype(kind)) for v, kind in zip(values, kinds)],
                    ["doc", "mark", "learn", "key", "times", "tokens", "known", "base", "log", "rows"])

    marked = texts.withColumn("mark", F.xxhash64("text"))
    parts = marked.mapInArrow(look_up, "doc long, mark long, learn boolean, key long, times long, "
                                       "tokens long, known long, base double, log double, rows long")
    base = F.log10((F.col("n") + _OWN) / (totals.tokens + _OWN * (totals.distinct + 1)))
    # a text's own row has no word to find; its key is random so that these rows spread evenly
    key = F.when(F.col("times") > 0, F.col("key")).otherwise(F.xxhash64("doc", "mark"))
    joined = parts.withColumn("key", key).join(scores, "key", "left").withColumn(
        "n", F.when(F.col("times") > 0, F.col("n")))
    times = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    sums = joined.groupBy("doc", "mark", "learn").agg(
        F.sum("rows").alias("rows"), F.sum("tokens").alias("tokens"),
        F.sum(F.col("known") + F.when(F.col("n") > 0, times).otherwise(0)).alias("known"),
        F.sum(F.col("base") + times * F.coalesce(base, F.lit(0.0))).alias("base"),
        F.sum(F.col("log") + times * F.coalesce("score", F.lit(0.0))).alias("log"))
    # rows of the same id and text have been added up: share the sums out again
    each = lambda name: F.col(name) / F.col("rows")
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc", "learn", each("tokens").cast("long").alias("n_tokens"), each("known").cast("long").alias("n_known"),
        each("base").alias("base_score"), each("log").alias("score"))


def _lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_buffer(column)
    return LOWER[data], bounds
