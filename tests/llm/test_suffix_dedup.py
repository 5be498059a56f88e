"""Suffix dedup against a plain scan over every 100-byte string. All texts are made up for the test."""

import random

import pyarrow as pa
import pytest

from warchest.llm import suffix_dedup
from warchest.llm.suffix_dedup import LENGTH, remove_repeats


def by_hand(rows):
    """{row index: removed spans}: strings in order of (id, start), earliest first."""
    first, out = {}, {}
    for i, (doc, text) in enumerate(rows):
        data = (text or "").encode()
        for start in range(len(data) - LENGTH + 1):
            key = data[start : start + LENGTH]
            place = (float("inf") if doc is None else doc, start)
            first[key] = min(first.get(key, place), place)
    for i, (doc, text) in enumerate(rows):
        data = (text or "").encode()
        hit = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            if first[data[start : start + LENGTH]] < (float("inf") if doc is None else doc, start):
                hit[start : start + LENGTH] = b"\1" * LENGTH
        out[i] = (bytes(b for b, h in zip(data, hit) if not h), sum(hit))
    return out


def made_up_rows(seed):
    """Random words with shared passages, exact and near copies, long runs and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(40) for _ in range(4)]
    rows = []
    for doc in range(60):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 40)
            parts += [passage[cut:], prose(rng.randint(0, 20))]
        rows.append((doc, " ".join(parts)))
    rows += [(60, rows[3][1]), (61, rows[3][1][:150] + "x" + rows[3][1][150:]), (62, "z" * 500),
             (63, "z" * 260 + rows[5][1]), (64, None), (65, ""), (66, "a" * 99), (67, "a" * 100),
             (68, "a" * 101), (7, rows[7][1]), (8, rows[9][1]), (None, rows[10][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_equals_plain_scan(spark, batches):
    rows = made_up_rows(batches)
    want = by_hand(rows)
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                               "n int, doc_id long, text string").repartition(5)
    got = {r.n: (bytes(r.dedup.kept), sum(s.stop - s.start for s in r.dedup.removed))
           for r in remove_repeats(df, batches=batches).collect()}
    assert got == want


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, _doc int")
    assert remove_repeats(empty).count() == 0
    one = spark.createDataFrame([(1, "short", 5, "x", 2)],
                                "doc_id long, text string, _doc int, mark string, _mark int")
    row = remove_repeats(one).first()
    assert (row._doc, row.mark, row._mark, bytes(row.dedup.kept)) == (5, "x", 2, b"short")


def test_text_longer_than_a_piece(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefgh ", k=(1 << 20) + 5000))
    rows = [(1, long), (2, "new " + long[(1 << 20) - 300 : (1 << 20) + 300] + " end")]
    got = {r.doc_id: r.dedup for r in remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not got[1].removed
    assert [(s.start, s.stop) for s in got[2].removed] == [(4, 604)]


@pytest.mark.parametrize("width", [8, 1])
def test_open_entries_of_many_texts_are_hashed_together(monkeypatch, width):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdeé ", k=rng.randint(200, 300))) for _ in range(150)] + ["", None]
    opened = [[{"start": 70, "n": 20, "pivot": 95}, {"start": 0, "n": 30, "pivot": 60}]] * 150 + [[], []]
    run = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("pivot", pa.int32())]))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(152), pa.int64()), pa.array([0] * 152, pa.int64()), pa.array(texts), pa.array(opened, run)],
        ["doc", "mark", "text", "opened"])
    hashed = []
    hashes = suffix_dedup.substring_hashes
    monkeypatch.setattr(suffix_dedup, "substring_hashes",
                        lambda data, sizes: hashed.append(len(data)) or hashes(data, sizes))

    def entries(batches):
        found = [row for out in suffix_dedup._cut(width)(iter(batches)) for row in out.to_pylist()]
        return sorted(tuple(row.values()) for row in found)

    together = entries([batch])
    assert len(hashed) == 1
    assert hashed[0] == 150 * 189  # the runs cover the first 189 bytes of each text
    assert together == entries([batch.slice(row, 1) for row in range(152)]) and len(together) >= 150 * 50 // width
