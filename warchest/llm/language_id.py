"""Language identification in two steps: the language family, then the language within it.

Related languages share most of their letter patterns, so one classifier for all of them
spends its weights on telling families apart. Here one-versus-one linear support vector
machines first choose the family; others, trained on that family's texts alone, then
separate its languages. Features are the frequencies of hashed three-byte strings of the
whole text, letters only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warchest.llm.frames import free_name
from warchest.llm.words import LOWER, slices, text_buffer

#: Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "baltic": ["lt", "lv"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "tr", "uz"],
}
UNKNOWN = "und"
SIZE = 4096
_LETTER = LOWER.copy()
_LETTER[:65] = _LETTER[91:97] = _LETTER[123:128] = 32


def features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of its three-byte strings, as a unit vector."""
    data, bounds = text_buffer(column)
    rows = len(bounds) - 1
    counts = np.zeros(rows * SIZE)
    if len(data) > 2:
        letters = _LETTER[data].astype(np.uint32)
        grams = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
        row = np.repeat(np.arange(rows), np.diff(bounds))
        inside = (row[:-2] == row[2:]) & (grams & 0xFFFF != 0x2020) & (grams >> 8 != 0x2020)
        bins = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts = np.bincount(row[:-2][inside] * SIZE + bins[inside], minlength=rows * SIZE)
    counts = np.sqrt(counts.reshape(rows, SIZE).astype(np.float32))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


@dataclass
class Duels:
    """One linear support vector machine for every two classes."""

    names: list[str]
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def train(x: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> Duels:
        names = sorted(set(labels.tolist()))
        weights, bias = [], []
        for first, second in combinations(names, 2):
            rows = (labels == first) | (labels == second)
            w = _machine(x[rows], np.where(labels[rows] == first, 1.0, -1.0), steps, penalty)
            weights.append(w[:-1])
            bias.append(w[-1])
        return Duels(names, np.array(weights, np.float32).reshape(-1, x.shape[1]), np.array(bias))

    def judge(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class that wins most clearly, and its mean chance over its duels."""
        if len(self.names) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        chance = 1 / (1 + np.exp(-3 * (x @ self.weights.T + self.bias)))
        total = np.zeros((len(x), len(self.names)))
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            total[:, a] += chance[:, k]
            total[:, b] += 1 - chance[:, k]
        best = total.argmax(axis=1)
        return best, total[np.arange(len(x)), best] / (len(self.names) - 1)


def _machine(x: np.ndarray, y: np.ndarray, steps: int, penalty: float) -> np.ndarray:
    """Weights and bias of least squared hinge loss, classes weighted alike, by accelerated descent."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        short = (np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * share * y).astype(np.float32)
        new = ahead - (penalty * ahead - 2 * np.append(short @ x, short.sum())) / 4
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """Machines between families, and between the languages of each family."""

    families: Duels
    languages: dict[str, Duels]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.judge(x)
        names = np.full(len(x), "", object)
        for k, name in enumerate(self.families.names):
            rows = np.flatnonzero(family == k)
            if len(rows):
                best, sure = self.languages[name].judge(x[rows])
                names[rows] = np.array(self.languages[name].names, object)[best]
                score[rows] *= sure
        return names, score


def train_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    sample: int = 4000, seed: int = 1) -> LanguageModel | None:
    """Fit on about ``sample`` rows in all, drawn evenly over the languages; None without rows.

    Only features leave the cluster. Rows with a null text or language are left out.
    """
    rows = labelled.select(F.col(f"`{text_column}`").alias("text"),
                           F.col(f"`{lang_column}`").cast("string").alias("lang")).dropna()
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items()
                           for v in (lang, sample / len(counts) / n)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", limit=1 << 20, rows=512):
                x = features(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([row.tobytes() for row in x], pa.binary())], ["lang", "x"])

    found = rows.where(F.rand(seed) < share[F.col("lang")]).mapInArrow(
        describe, "lang string, x binary").toPandas()
    if not len(found):
        return None
    x = np.frombuffer(b"".join(found["x"]), np.float16).reshape(-1, SIZE).astype(np.float32)
    labels = found["lang"].to_numpy(object)
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families = np.array([family_of.get(lang, lang) for lang in labels], object)
    return LanguageModel(Duels.train(x, families), {
        family: Duels.train(x[families == family], labels[families == family])
        for family in sorted(set(families.tolist()))})


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text",
                       output: str = "language") -> DataFrame:
    """``docs`` with a struct ``output``: lang and score (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every text if there is
    no model. An existing column named ``output`` is replaced; all others are returned as they are.
    """
    text = F.col(f"`{text_column}`")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn(output, unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        parts = [shared.value.predict(features(part.column("text")))
                 for part in slices(batch, "text", limit=1 << 20, rows=512)]
        langs, scores = zip(*parts) if parts else ([], [])
        return pa.StructArray.from_arrays([
            pa.array(np.concatenate([*langs, np.empty(0, object)]), pa.string()),
            pa.array(np.concatenate([*scores, np.empty(0)]), pa.float64())], ["lang", "score"])

    found = free_name(docs, "found")
    # declared so that a filter on the language does not have it found a second time
    guess = F.arrow_udf(identify, "struct<lang: string, score: double>").asNondeterministic()(text)
    return docs.withColumn(found, guess).withColumn(
        output, F.when(has_letter(text), F.col(found)).otherwise(unknown)).drop(found)
