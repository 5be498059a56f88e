"""The draw against a plain version that splits, counts and ranks in one process."""

import hashlib
import math
import re
import zlib

from warchest.llm import importance_resampling
from warchest.llm.importance_resampling import resample

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def plain(docs, target, percent=5, least_words=20):
    def features(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    found = [(k, *features(text)) for k, text in docs]
    corpus, wanted = [0] * 10_000, [0] * 10_000
    for _, _, buckets in found:
        for b in buckets:
            corpus[b] += 1
    for text in target:
        for b in features(text)[1]:
            wanted[b] += 1
    s_all, t_all = sum(corpus) + 10_000, sum(wanted) + 10_000
    gain = [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus, wanted)]
    rows = []
    for k, n_words, buckets in found:
        weight, score = sum(gain[b] for b in buckets), None
        if k is not None:
            h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([k, len(buckets), weight, score, None, n_words])
    able = sorted((r for r in rows if r[5] >= least_words and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def result(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=repr)


def made_up_documents():
    words = "river bank Élan stone 42 wind, cloud! grain MILL road über sea-salt lamp".split()
    docs = [(k, " ".join(words[(k * k + j * (k % 7 + 1)) % len(words)] for j in range(5 + k % 40))) for k in range(300)]
    return docs + [(300, None), (301, ""), (302, "\x00?!"), (303, docs[7][1]), (7, docs[7][1]), (None, docs[9][1]),
                   (-5, "a\x7fb\x80c  D" * 9), (304, "long word " * 3000 + "x" * 5000)]


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "PIECE", 1000)
    docs, target = made_up_documents(), ["stone river bank", None, "Grain mill road " * 5]
    df = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, id string, runs int")
    bench = spark.createDataFrame([(text,) for text in target], "text string")
    expected = plain(docs, target)
    assert sum(r[4] is not None for r in expected) > 5
    assert result(resample(df.repartition(5), bench)) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame(made_up_documents()[:60], "doc_id long, text string")
    empty = docs.limit(0)
    assert resample(empty, docs).count() == 0
    assert result(resample(docs, empty)) == plain(made_up_documents()[:60], [])
