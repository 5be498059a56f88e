"""The cleaning stages on a small table. All texts are made up for the test."""

import random

from corpus_pipeline import STAGES, known_language, run


def test_stages_keep_clean_documents_and_remove_the_rest(spark, scratch):
    rng = random.Random(6)
    words = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    clean = [prose(80) for _ in range(12)]
    item, passage = prose(30), prose(40)
    near = clean[0].split()
    near[40] = "other"
    texts = [*clean, " ".join(near), clean[1], f"{prose(30)} {item[:120]} {prose(30)}", f"{prose(50)} {passage}",
             f"{passage} {prose(50)}", None, "", "12 34", passage]
    rows = [(k, t, "en" if k % 2 else None, "s", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in STAGES:
        out = f"{scratch}/{name}"
        stage(spark, docs, scratch).write.parquet(out)
        docs = spark.read.parquet(out)
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert name == STAGES[-1][0] or docs.columns == columns
    assert set(left["language_id"]) == {*range(17), 20}
    assert set(left["near_duplicates"]) == {*range(12), 14, 15, 16, 20}
    assert set(left["repeated_passages"]) == {*range(12), 14, 15, 16}
    assert passage not in left["repeated_passages"][16].text and left["repeated_passages"][15].text == texts[15]
    assert set(left["benchmark_leaks"]) == {*range(12), 15, 16}
    assert all(r.n_tokens == len(r.ids) > 0 for r in left["tokens"].values())
    assert {r.doc_id for r in run(spark, scratch).collect()} == set(left["tokens"])


def test_documents_stay_where_none_names_a_language(spark, scratch):
    rows = [(1, "a plain text", None), (2, "ein anderer Text", None), (3, None, None), (4, "", None), (5, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = known_language(spark, docs, scratch)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.lang) for r in left.collect()) == [(*row[:2], None) for row in rows[:2]]


def test_odd_tables(spark, scratch):
    """No optional columns, extra ones whose names the stages use themselves, a very long text, and no rows."""
    rng = random.Random(8)
    long = " ".join(rng.choices([f"w{k}" for k in range(9000)], k=300_000))
    rows = [(1, long, "a", "b"), (2, "a short text of its own", "c", "d"), (3, None, None, None)]
    spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    table = spark.createDataFrame(rows, "doc_id long, text string, _dedup string, bpe string")
    for size in (3, 0):
        docs = table.limit(size)
        for name, stage in STAGES:
            out = f"{scratch}/{size}-{name}"
            stage(spark, docs, scratch).write.parquet(out)
            if name != STAGES[-1][0]:
                assert spark.read.parquet(out).columns == table.columns
            docs = spark.read.parquet(out)
        assert {r.doc_id for r in docs.collect()} == ({1, 2} if size else set())
