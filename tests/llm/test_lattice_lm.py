"""Lattice scores against plain sums over all segmentations, and base scores by hand."""

import math
import os
import re
import time
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from warchest.llm import lattice_lm
from warchest.llm.lattice_lm import Pieces, lattice_logs, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("few", [0, 64])
def test_word_probability_sums_all_segmentations(vocabulary_file, monkeypatch, few):
    monkeypatch.setattr(lattice_lm, "FEW", few)
    pieces = Pieces.read(vocabulary_file)
    chance = dict(zip(pieces.keys.tolist(), np.exp(pieces.logs)))

    def by_hand(word):
        @lru_cache(maxsize=None)
        def rest(at):
            if at == len(word):
                return 1.0
            return sum(chance.get(lattice_lm._key((lattice_lm._START if at == 0 else b"") + word[at:stop]), 0)
                       * rest(stop) for stop in range(at + 1, len(word) + 1))

        return rest(0)

    for word in ("the", "walking", "été", "\x00\xff", "a", "internationally"):
        data = word.encode()
        counts = np.zeros(len(pieces.keys))
        got = lattice_logs(np.frombuffer(data, np.uint8)[None], pieces, np.ones(1), counts)[0]
        assert math.isclose(got, math.log(by_hand(data)), rel_tol=1e-9)
        assert 1 <= counts.sum() <= len(data)


def test_long_words(vocabulary_file, monkeypatch):
    pieces = Pieces.read(vocabulary_file)
    rng = np.random.default_rng(5)
    word = rng.choice(np.frombuffer(b"etaoinshrdlu\xc3\xa9", np.uint8), 900)
    counts = np.zeros((2, len(pieces.keys)))
    one = lattice_logs(word[None], pieces, np.full(1, 3.0), counts[0])
    monkeypatch.setattr(lattice_lm, "FEW", 0)
    assert np.allclose(one, lattice_logs(word[None], pieces, np.full(1, 3.0), counts[1]), rtol=1e-10)
    assert np.allclose(counts[0], counts[1], atol=1e-9)
    monkeypatch.undo()
    began = time.process_time()
    assert lattice_logs(np.resize(word, 1_000_000)[None], pieces)[0] < -1e6
    assert time.process_time() - began < 60


def test_base_scores_and_counts(spark, vocabulary_file, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 3)
    texts = ["the cat", "The dog  the", "a cat cat", "new words here", "", None, "x" * 3000, "the cat", "dog"]
    rows = [(k, t, k % 3 != 1) for k, t in enumerate(texts)] + [(0, "the cat", True), (None, "dog", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    words = [WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")) + [None] for _, t, _ in rows]
    seen = Counter(w for ws, (_, _, learn) in zip(words, rows) if learn for w in ws)
    total, kinds = sum(seen.values()), len(seen)
    want = sorted((d if d is not None else -1, len(ws), sum(seen[w] > 0 for w in ws), total,
                   round(sum(math.log10((seen[w] + .5) / (total + .5 * (kinds + 1))) for w in ws), 9))
                  for ws, (d, _, _) in zip(words, rows))
    out = score_texts(df, F.col("learn"), vocabulary_file).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, r.train_tokens,
                   round(r.base_score, 9)) for r in out) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in out)
    assert score_texts(df.limit(0), F.col("learn"), vocabulary_file).count() == 0


def test_fitting_makes_new_texts_likelier(spark, data_root, vocabulary_file, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    mean = lambda: score_texts(docs, F.col("doc_id") % 5 != 1, vocabulary_file).where("not learnt").agg(
        F.sum("score") / F.sum("n_tokens")).first()[0]
    fitted = mean()
    monkeypatch.setattr(lattice_lm, "ROUNDS", 0)
    assert fitted > mean() + 0.5
