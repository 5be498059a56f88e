"""Near-duplicate join against all pairs. All texts are made up for the test."""

import random
import re
from collections import defaultdict

from warchest.llm import ngram_join
from warchest.llm.components import connected_components
from warchest.llm.ngram_join import keep_one_per_group, prefix_length, similar_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows, threshold=0.8):
    sets = [shingles(text) for _, text in rows]
    linked = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) / len(a | b) >= threshold:
                linked[i].add(j)
    out = []
    for i, (doc, text) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((doc, text or "", len(linked[i]), min(rows[k][0] for k in seen)))
    return sorted(out)


def made_up_rows():
    rng = random.Random(11)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for base in range(30):
        text = rng.choices(words, k=rng.randint(60, 200))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(500, None), (501, ""), (502, "Two words"), (503, "two, WORDS!"), (504, "?"), (505, "words two"),
             (506, rows[0][1]), (506, rows[0][1]), (507, "one two three four five")]
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, doc int").repartition(5)
    text = {(doc, t or "") for doc, t in rows}
    got = similar_documents(df).collect()
    want = by_hand(rows)
    assert sorted((r.doc, r.n_links, r.group_id) for r in got) == [(d, n, g) for d, _, n, g in want]
    assert all(r.kept == (r.doc == r.group_id) for r in got)
    left = keep_one_per_group(df).collect()
    assert {(r.doc_id, r.text or "") for r in left} == {(d, t) for d, t, _, g in want if d == g} <= text
    assert len(left) == len({r.doc_id for r in left})


def test_empty_table_and_recall(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    length = prefix_length(0.8)
    assert 1 - (1 - 0.8**length) ** ngram_join.TREES >= ngram_join.RECALL


def test_blocks_of_a_large_prefix():
    rng = random.Random(2)
    base = [rng.getrandbits(63) for _ in range(100)]
    rows = []
    for k in range(30):
        own = sorted({*base[: 100 - k % 15], *[rng.getrandbits(63) for _ in range(k % 15)]})
        rows.append((k, own))
    import numpy as np

    links = defaultdict(int)
    for low, high in ((0, 0), (0, 1), (1, 1)):
        part = [(k, own) for k, own in rows if k % 2 in (low, high)]
        group = {"set_id": [k for k, _ in part], "copies": [1] * len(part), "block": [k % 2 for k, _ in part],
                 "low": [low] * len(part), "high": [high] * len(part), "tree": [0] * len(part),
                 "trees": [[0]] * len(part),
                 "shingles": [np.array(own, np.uint64).tobytes() for _, own in part]}
        for a, n, _ in ngram_join._compare(group, 0.8):
            links[a] += n
    for k, own in rows:
        near = [j for j, o in rows if j != k and len({*own} & {*o}) / len({*own} | {*o}) >= 0.8]
        assert links[k] == len(near)


def test_components_of_a_chain(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (102, 101), (200, 200), (None, 3)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 100, 102: 100}
