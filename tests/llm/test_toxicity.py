"""Toxicity scores on held-out labels and on odd rows."""

import os

from pyspark.sql import functions as F

from warchest.llm.toxicity import score_toxicity, train_toxicity


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id", "left")
    model = train_toxicity(docs.where("doc_id % 4 <> 2"), labels)
    found = score_toxicity(docs.where("doc_id % 4 = 2 and toxic is not null and text is not null"), model)
    hit, said, toxic = found.agg(F.sum(
        ((F.col("toxicity") >= 0.3) & (F.col("toxic") == 1)).cast("int")),
        F.sum((F.col("toxicity") >= 0.3).cast("int")), F.sum("toxic")).first()
    assert hit / said >= 0.9 and hit / toxic >= 0.8


def test_odd_rows(spark):
    # "grumbly" stands for an insult in these made-up texts
    rows = [("you grumbly person", 1)] * 20 + [("a person like you", 0), ("some other words", None)] * 120 + [(None, 1)]
    df = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = train_toxicity(df, df)
    odd = spark.createDataFrame([("so GRUMBLY!", 1), ("so nice", 2), (None, 3), ("", 4), ("words " * 100000, 5)],
                                "text string, toxic int")
    got = {r.toxic: r.toxicity for r in score_toxicity(odd, model).collect()}
    assert got[1] > 0.3 > max(got[k] for k in (2, 3, 4, 5)) and got[3] == got[4] and all(0 <= v <= 1 for v in got.values())
    assert score_toxicity(odd.limit(0), model).count() == 0
    assert train_toxicity(df, df.where("toxic = 0")) is None and score_toxicity(odd, None).first().toxicity == 0
