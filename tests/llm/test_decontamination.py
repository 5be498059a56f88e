"""Benchmark windows in documents against a plain search. All texts are made up for the test."""

import random
import re

import pytest

from warchest.llm import decontamination, frames
from warchest.llm.decontamination import find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items, width=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        body = words(item_text)
        for k in range(max(len(body) - width, 0) + 1 if body else 0):
            window = body[k : k + width]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("most_sent", [frames.MOST_SENT, 0])
def test_equals_plain_search(spark, monkeypatch, most_sent):
    for module in (decontamination, frames):
        monkeypatch.setattr(module, "MOST_SENT", most_sent)
    rng = random.Random(3)
    vocabulary = ["the", "of", "É", "été", "a1", *("w%d" % k for k in range(30))]
    prose = lambda n: " ".join(rng.choices(vocabulary, weights=[9, 9, *[1] * 33], k=n))
    items = [(k, prose(rng.randint(5, 40))) for k in range(25)]
    items += [(25, "The of"), (26, ""), (27, None), (28, items[0][1]), (3, "unseen words here"),
              (29, "the " * 12)]
    rows = []
    for doc in range(80):
        _, leak = rng.choice(items)
        body = (leak or "").upper().replace(" ", ", ")
        rows.append((doc, f"{prose(rng.randint(0, 30))} {body if doc % 3 else ''} {prose(9)}"))
    rows += [(80, None), (81, ""), (82, "..."), (3, rows[3][1]), (4, rows[5][1]), (None, rows[1][1]),
             (83, "the " * 300)]
    df = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, doc string")
    out = find_leaks(df.repartition(4), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id or -1, r.text or "", (r.leaks.n_words, r.leaks.n_hit, r.leaks.items))
                 for r in out.collect())
    assert got == sorted((d or -1, t or "", by_hand(t, items)) for d, t in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).count() == 0
    row = find_leaks(docs, items.limit(0)).first()
    assert (row.leaks.n_words, row.leaks.n_hit, row.leaks["items"]) == (3, 0, [])


def test_texts_are_not_shuffled(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    stored = decontamination.stored
    monkeypatch.setattr(decontamination, "stored", lambda df: df.explain("formatted") or stored(df))
    find_leaks(docs, items).select("doc_id", "leaks").explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(shuffled) > 3 and not re.search(r"\b(text|words)#", " ".join(shuffled))
